"""Token files: tokenized documents in ascending id order, entropy coded in independent blocks.

Documents are range-partitioned by id, so every task writes one file that
continues the one before it.  A file holds segments of some million ids, each
with a frequency table of its own that its blocks share; a block holds whole
documents and can be read and checked alone.  The directory (one row per block)
is a Parquet table and lists only files of successful tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.range_coding import Coder, scaled_frequencies
from plumage.llm.storage import NewFile, RangeReader
from plumage.llm.tables import written
from plumage.llm.word_ids import encoder
from plumage.session import scratch_path

SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1 << 20
BATCH_DOCS = 256
END_ID = 2

_DIRECTORY = ("file string, first_doc bigint, doc_ids binary, doc_lengths binary, n_ids bigint, "
              "table_at bigint, table_size bigint, block_at bigint, block_size bigint")


def _segment(out: NewFile, doc_ids: list[int], ids: list[np.ndarray]) -> list[dict]:
    """Write documents as one segment; a directory entry per block."""
    coder = Coder(scaled_frequencies(np.concatenate(ids)))
    table = coder.table()
    table_at, entries, first = out.append(table), [], 0
    lengths = np.array([len(x) for x in ids], "<i8")
    while first < len(ids):
        last = first + 1 + int(np.searchsorted(np.cumsum(lengths[first:]), BLOCK_IDS))
        block = coder.encode(np.concatenate(ids[first:last]))
        entries.append({
            "file": out.uri, "first_doc": doc_ids[first],
            "doc_ids": np.array(doc_ids[first:last], "<i8").tobytes(),
            "doc_lengths": lengths[first:last].tobytes(), "n_ids": int(lengths[first:last].sum()),
            "table_at": table_at, "table_size": len(table),
            "block_at": out.append(block), "block_size": len(block)})
        first = last
    return entries


def write_token_files(docs: DataFrame, tokenizer_file: str, *, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize and write all documents; returns the directory of blocks.

    A null or empty text is a document of the end id alone.  Ids must not be
    null; rows that repeat an id follow each other.  An empty table writes no
    file and has an empty directory.
    """
    folder = scratch_path(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("doc_ids", pa.binary()),
                            ("doc_lengths", pa.binary()), *[(n, pa.int64()) for n in (
                                "n_ids", "table_at", "table_size", "block_at", "block_size")]])
        out, doc_ids, ids, held = None, [], [], 0
        words = encoder(tokenizer_file)
        end = np.array([end_id], "<u4")
        for batch in batches:
            encoded = words.encode(batch.column(1))
            for at in range(0, batch.num_rows, BATCH_DOCS):
                for doc_id, tokens in zip(batch.column(0).slice(at, BATCH_DOCS).to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    ids.append(np.concatenate([tokens, end]))
                    held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    out = out or NewFile(folder, ".tokens")
                    yield pa.RecordBatch.from_pylist(_segment(out, doc_ids, ids), schema)
                    doc_ids, ids, held = [], [], 0
        if ids:
            out = out or NewFile(folder, ".tokens")
            yield pa.RecordBatch.from_pylist(_segment(out, doc_ids, ids), schema)
        if out:
            out.close()

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    return written(ordered.mapInArrow(write, _DIRECTORY), "token-directory")


def with_starts(directory: DataFrame) -> DataFrame:
    """Add ``start``: how many ids precede a block over all files.

    The sum over files runs over one row per file; blocks are summed per file.
    """
    files = directory.groupBy("file").agg(F.min("first_doc").alias("at"), F.sum("n_ids").alias("n"))
    before = Window.orderBy("at", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("block_at").rowsBetween(Window.unboundedPreceding, -1)
    return (directory.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
            .join(files, "file").withColumn("start", F.col("file_start") + F.col("inside"))
            .drop("file_start", "inside"))


def read_token_files(directory: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Read every block back: ``doc_id, start, n_tokens, ids_crc32`` and the ids if wanted."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, table, coder = RangeReader(), None, None
        for batch in batches:
            for row in batch.to_pylist():
                if table != (row["file"], row["table_at"]):
                    table = (row["file"], row["table_at"])
                    coder = Coder.from_table(reader.read(row["file"], row["table_at"], row["table_size"]))
                ids = coder.decode(reader.read(row["file"], row["block_at"], row["block_size"]))
                lengths = np.frombuffer(row["doc_lengths"], "<i8")
                ends = np.cumsum(lengths)
                parts = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]
                columns = [np.frombuffer(row["doc_ids"], "<i8"), row["start"] + ends - lengths, lengths,
                           np.array([zlib.crc32(p) for p in parts], np.int64)]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(parts, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
        reader.close()

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    blocks = with_starts(directory).repartition("file", "table_at").sortWithinPartitions("file", "block_at")
    return blocks.mapInArrow(read, schema)
