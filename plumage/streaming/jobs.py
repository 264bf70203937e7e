"""Streaming jobs over a checklist dataset folder.

Each job reads one of the dataset's tables as a stream, keeps its state in a
checkpoint under the session's checkpoint folder and, once all input has
been processed, returns the same answer as the batch job.  No watermark is
set: late rows, even weeks behind their neighbours, still count.  State is
bounded by the number of keys (groups, columns, distinct values, row ids),
never by the number of rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.cells import (has_lower_case, quote_ident, split_fields, sql_long_cells,
                                     sql_non_numeric, sql_present_value, sql_str)
from plumage.operators import schema, shares
from plumage.operators.validation import quarantine
from plumage.functions.cells import field_count
from plumage.plans.dataset import LOAD_TIME_COLUMN, RAW_PREFIX, ChecklistDataset
from plumage.session import scratch_path
from plumage.sources import arff
from plumage.sources import votes as vote_files
from plumage.streaming.runner import (commit, committed, latest_state, new_run, run_append, run_batches,
                                      run_updates, stream_table)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return base + "/out", base + "/checkpoint"


def species_state_shares_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-state sums of the reported species; returns the current share report."""
    ds = ChecklistDataset(spark, folder)
    measures = ds.measures
    rows = stream_table(spark, f"{ds.folder}/checklist_rows.parquet", max_files_per_trigger)
    run_updates(shares.keyed_group_counts(rows, shares.state_group(), measures), out, checkpoint)
    return shares.share_of_total(latest_state(spark, out, ["measure", "grp"]))


def streaming_species_state_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The state share report kept current while checklist rows stream in."""
    out, ckpt = _paths(spark, "stream-shares")
    return species_state_shares_stream(spark, folder, out, ckpt)


def validation_counts_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                             quarantine_out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-file accepted and rejected line counts, plus an appended quarantine of rejected lines."""
    ds = ChecklistDataset(spark, folder)
    width = len(ds.header)
    lines = stream_table(spark, f"{ds.folder}/checklist_text.parquet", max_files_per_trigger)
    raw = lines.where(F.col("file_name").startswith(RAW_PREFIX))
    ok = field_count("line") == F.lit(width)
    counts = raw.groupBy("file_name").agg(F.count(F.when(ok, F.lit(1))).alias("n_ok"),
                                          F.count(F.when(~ok, F.lit(1))).alias("n_bad"))
    run_updates(counts, out, checkpoint)
    run_append(quarantine(raw, width), quarantine_out, checkpoint + "-quarantine")
    return latest_state(spark, out, ["file_name"]).select("file_name", "n_ok", "n_bad")


def streaming_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected raw lines per file as files stream in; rejected lines quarantined."""
    out, ckpt = _paths(spark, "stream-validation")
    return validation_counts_stream(spark, folder, out, ckpt, out + "-quarantine")


def column_kinds_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Column kinds of the raw files maintained as lines arrive (numeric only ever turns nominal)."""
    ds = ChecklistDataset(spark, folder)
    header, width = ds.header, len(ds.header)
    lines = stream_table(spark, f"{ds.folder}/checklist_text.parquet", max_files_per_trigger)
    valid = lines.where(F.col("file_name").startswith(RAW_PREFIX) & (field_count("line") == width))
    wide = valid.select(split_fields("line").alias("_f")).selectExpr(
        *[f"get(_f, {i}) AS {quote_ident(n)}" for i, n in enumerate(header)])
    flags = [F.expr(f"bool_or({sql_non_numeric(quote_ident(n))}) AS _f{i}")
             for i, n in enumerate(header) if not has_lower_case(n)]
    state = wide.groupBy(F.lit(0).alias("_all")).agg(*flags)
    run_updates(state, out, checkpoint)
    current = latest_state(spark, out, ["_all"])
    cells = ", ".join(
        f"struct({i + 1} AS pos, {sql_str(n)} AS name, "
        f"{'true' if has_lower_case(n) else f'coalesce(_f{i}, false)'} AS flag)"
        for i, n in enumerate(header))
    kinds = current.select(F.expr(f"inline(array({cells}))"))
    empty = spark.createDataFrame([(i + 1, n, has_lower_case(n)) for i, n in enumerate(header)],
                                  "pos int, name string, flag boolean")
    # Before any line has arrived, kinds follow from the names alone.
    kinds = kinds.unionByName(empty.join(kinds.select("pos"), "pos", "left_anti"))
    return kinds.select("pos", "name", F.when(F.col("flag"), "nominal").otherwise("numeric").alias("kind"))


def streaming_column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of the raw files' columns maintained while lines stream in."""
    out, ckpt = _paths(spark, "stream-kinds")
    return column_kinds_stream(spark, folder, out, ckpt)


def nominal_domains_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Value sets of the wide table's nominal columns, grown as rows arrive, with first load time.

    Every column's distinct present values are kept, so a column that turns
    nominal late still lists the values of all earlier rows.
    """
    ds = ChecklistDataset(spark, folder)
    cols = ds.observation_columns()
    rows = stream_table(spark, f"{ds.folder}/checklist_rows.parquet", max_files_per_trigger)
    names = f"array({', '.join(map(sql_str, cols))})"
    values = rows.select(F.col(LOAD_TIME_COLUMN), F.expr(sql_long_cells(cols))).select(
        LOAD_TIME_COLUMN, F.expr(f"get({names}, pos) AS name"),
        F.expr(f"{sql_present_value('col')} AS value")).where(F.col("value").isNotNull())
    state = values.groupBy("name", "value").agg(F.min(LOAD_TIME_COLUMN).alias("first_loaded"))
    run_updates(state, out, checkpoint)
    current = latest_state(spark, out, ["name", "value"])
    lower = [c for c in cols if has_lower_case(c)]
    nominal_by_value = current.groupBy("name").agg(
        F.bool_or(F.expr(sql_non_numeric("value"))).alias("_any"))
    nominal = nominal_by_value.where(F.col("_any") | F.col("name").isin(*lower)).select("name")
    return current.join(F.broadcast(nominal), "name").select("name", "value", "first_loaded")


def streaming_nominal_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Value sets of the wide table's nominal columns grown while rows stream in."""
    out, ckpt = _paths(spark, "stream-domains")
    return nominal_domains_stream(spark, folder, out, ckpt)


def vote_averages_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-row vote sums and counts maintained as vote files arrive; returns the scores."""
    ds = ChecklistDataset(spark, folder)
    lines = stream_table(spark, f"{ds.folder}/vote_lines.parquet", max_files_per_trigger)
    votes = vote_files.parse_votes(lines)
    state = votes.groupBy("row_id").agg(F.sum("prediction").alias("_sum"),
                                        F.count(F.lit(1)).alias("n_votes"),
                                        F.min("label").alias("label"))
    run_updates(state, out, checkpoint)
    current = latest_state(spark, out, ["row_id"])
    return current.select("row_id", (F.col("_sum") / F.col("n_votes")).alias("mean_prediction"),
                          "label", "n_votes")


def streaming_vote_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Scores kept current while vote files arrive."""
    out, ckpt = _paths(spark, "stream-votes")
    return vote_averages_stream(spark, folder, out, ckpt)


def arff_append_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append ARFF data lines for arriving raw lines; issue a new header when kinds or value sets grow.

    A batch's data lines go to ``out/data/epoch=N``, rendered with the kinds known
    after the batch.  ``out/state/values`` gets only the values that no earlier
    batch has written, in the form in which they were written and for numeric
    columns too: should such a column turn nominal later, its new value set
    holds the earlier numbers.  So each header (``out/header/epoch=N``) accepts
    every line written until then.  Returns the written lines with their section
    and epoch.
    """
    ds = ChecklistDataset(spark, folder)
    header = ds.header
    lines = stream_table(spark, f"{ds.folder}/checklist_text.parquet", max_files_per_trigger)
    valid = lines.where(F.col("file_name").startswith(RAW_PREFIX) &
                        (field_count("line") == len(header)))
    run = new_run()

    def earlier(session: SparkSession, name: str, epoch: int) -> DataFrame | None:
        """All that was committed to a state table before ``epoch``, if anything."""
        try:
            return committed(session.read.parquet(f"{out}/state/{name}"), out).where(F.col("epoch") < epoch)
        except AnalysisException:
            return None

    def handle(batch: DataFrame, epoch: int) -> None:
        session, version = batch.sparkSession, f"epoch={epoch}/run={run}"
        wide = ds.wide_from_lines(batch).persist()
        kinds_now = schema.infer_kinds(wide, columns=header)
        old_kinds, old_values = earlier(session, "kinds", epoch), earlier(session, "values", epoch)
        if old_kinds is not None:
            kinds_now = schema.merge_kinds(old_kinds.drop("epoch").unionByName(kinds_now)).drop("nominal_files")
        kinds_now.write.mode("error").parquet(f"{out}/state/kinds/{version}")
        kinds = schema.collect_kinds(session.read.parquet(f"{out}/state/kinds/{version}"))
        values = schema.written_values(wide, kinds, header)
        if old_values is not None:
            values = values.join(old_values, ["pos", "value"], "left_anti")
        values.select("pos", "name", "value").write.mode("error").parquet(f"{out}/state/values/{version}")
        wide.select(arff.data_line(kinds, header).alias("line")).write.mode("error").parquet(f"{out}/data/{version}")
        wide.unpersist()

        nominal = [k.pos for k in kinds if k.nominal]
        values = session.read.parquet(f"{out}/state/values/{version}").where(F.col("pos").isin(nominal))
        turned = old_kinds is None or old_kinds.where((F.col("kind") == schema.NOMINAL)).select(
            "pos").distinct().count() < len(nominal)
        if turned or not values.isEmpty():
            if old_values is not None:
                values = values.unionByName(old_values.drop("epoch").where(F.col("pos").isin(nominal)))
            arff.header_lines(session, kinds, schema.with_codes(values), "observations") \
                .write.mode("error").parquet(f"{out}/header/{version}")
        commit(session, out, epoch, run)

    run_batches(valid, handle, checkpoint)
    data = committed(spark.read.parquet(f"{out}/data"), out).select(
        F.lit("data").alias("section"), "epoch", F.lit(None).cast("int").alias("line_no"), "line")
    head = committed(spark.read.parquet(f"{out}/header"), out).select(
        F.lit("header").alias("section"), "epoch", "line_no", "line")
    return head.unionByName(data)


def streaming_arff_data_append(spark: SparkSession, folder: str) -> DataFrame:
    """ARFF data lines appended as raw lines stream in, with re-issued headers as kinds grow."""
    out, ckpt = _paths(spark, "stream-arff")
    return arff_append_stream(spark, folder, out, ckpt)
