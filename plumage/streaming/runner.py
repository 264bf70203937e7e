"""Run a streaming aggregation to a folder of per-epoch results, and read its final state.

A stateful query runs in ``update`` mode and every micro-batch writes the
rows it changed to ``out/epoch=N/run=R``, where ``R`` names this start of
the query.  Nothing is ever overwritten or deleted: a batch replayed after a
restart writes the same rows again under its own run.  A run is committed once
everything of its epoch is written, and readers take one committed run per epoch.  With the checkpoint this gives exactly-once
results: a stopped query restarted on the same checkpoint resumes at the
first unfinished batch.  The current state is, for each key, its row from
the latest epoch that touched it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream, with the schema taken from the data."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # The file source lists a folder or a glob; a table stored as one file is
        # read through a glob that matches only that file, based at its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names one file rather than a folder of files."""
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def run_updates(stream: DataFrame, out: str, checkpoint: str, name: str | None = None,
                until_done: bool = True) -> None:
    """Run a stateful stream in update mode, writing each batch's changed rows per epoch."""
    run = new_run()

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("error").parquet(f"{out}/epoch={epoch}/run={run}")
        commit(batch.sparkSession, out, epoch, run)

    writer = (stream.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream to completion, handing every micro-batch to ``handle(batch, epoch)``."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_append(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append a stateless stream to a Parquet folder (the file sink is exactly-once)."""
    query = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def new_run() -> str:
    """A name for this start of a query; the letter keeps it text when it is read from a path."""
    return "r" + uuid.uuid4().hex[:12]


def commit(spark: SparkSession, out: str, epoch: int, run: str) -> None:
    """Note that ``run`` has written all of ``epoch`` below ``out``."""
    spark.range(1).write.mode("error").parquet(f"{out}-commits/epoch={epoch}/run={run}")


def committed(rows: DataFrame, out: str) -> DataFrame:
    """The rows of one committed run for every epoch; what a crash left half written is ignored.

    Replays of an epoch write equal rows, so any committed run will do.
    """
    runs = rows.sparkSession.read.parquet(f"{out}-commits").groupBy("epoch").agg(F.max("run").alias("run"))
    return rows.join(F.broadcast(runs), ["epoch", "run"]).drop("run")


def latest_state(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """For each key, its row from the latest epoch that wrote it.

    A ``max_by`` over the epoch, aggregated partially in every task: no sort,
    and a key updated in many epochs costs no more than one updated once.
    """
    rows = committed(spark.read.parquet(out), out)
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
