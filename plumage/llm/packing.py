"""Packs tokenized documents into sequences of a fixed length with little padding.

Documents longer than a sequence are cut at whole sequences; every other
document stays in one piece.  Piece lengths are rounded up to size classes,
whose histogram is all the driver sees; column generation turns it into packing
patterns.  Pieces are ranked within their class across all tasks, and a piece's
rank alone says which sequence it belongs to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.cutting_stock import whole_patterns
from plumage.llm.tables import written
from plumage.llm.word_ids import encoder
from plumage.operators.ranking import number_within

SEQUENCE = 4096
CLASS_WIDTH = 16
END_ID = 2
BATCH_DOCS = 256


def cut_documents(docs: DataFrame, tokenizer_file: str, *, sequence: int = SEQUENCE, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut them into pieces of at most ``sequence`` ids.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens`` and the
    ids if wanted.  A null or empty text is one piece holding the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            encoded = words.encode(batch.column(1))
            for at in range(0, batch.num_rows, BATCH_DOCS):
                rows, pieces = [], []
                for doc_id, tokens in zip(batch.column(0).slice(at, BATCH_DOCS).to_pylist(), encoded):
                    ids = np.concatenate([tokens, end])
                    for start in range(0, len(ids), sequence):
                        piece = ids[start:start + sequence].tobytes()
                        rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids)))
                        pieces.append(piece)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if with_ids:
                    columns, names = [*columns, pa.array(pieces, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids binary" * with_ids)


def assign_sequences(pieces: DataFrame, *, sequence: int = SEQUENCE,
                     class_width: int = CLASS_WIDTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, start, length``.

    ``pieces`` is read more than once, so pass a written table.  Every piece
    gets one place; offsets within a sequence have no gaps.
    """
    classes = pieces.withColumn("size_class", F.ceil(F.col("length") / class_width).cast("int"))
    histogram = sorted(tuple(r) for r in classes.groupBy("size_class").count().collect())
    sizes = np.array([s for s, _ in histogram], np.int64)
    patterns, counts = whole_patterns(sizes, np.array([n for _, n in histogram], np.int64),
                                      sequence // class_width)
    first = np.cumsum(counts) - counts
    # One row per pattern and class it holds: at most classes x items of a sequence.
    slots = []
    for k, size in enumerate(sizes):
        using = np.flatnonzero(patterns[:, k])
        ends = np.cumsum(counts[using] * patterns[using, k])
        slots.append((int(size), ends.tolist(), (ends - counts[using] * patterns[using, k]).tolist(),
                      patterns[using, k].tolist(), first[using].tolist()))
    schema = ("size_class int, slot_ends array<bigint>, slot_starts array<bigint>, per_sequence array<bigint>, "
              "first_sequence array<bigint>")
    table = pieces.sparkSession.createDataFrame(slots, schema)
    ranked = number_within(classes, ["size_class"], ["doc_id", "start"], "rank").join(
        F.broadcast(table), "size_class")
    ranked = ranked.withColumn("at", F.size(F.filter("slot_ends", lambda end: end <= F.col("rank"))))
    ranked = ranked.withColumn("sequence_id", F.expr(
        "first_sequence[at] + (rank - slot_starts[at]) DIV per_sequence[at]"))
    before = (Window.partitionBy("sequence_id").orderBy("size_class", "doc_id", "start", "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranked.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, **options) -> DataFrame:
    """Cut and place all documents: one row per piece with its sequence and offset."""
    return assign_sequences(written(cut_documents(docs, tokenizer_file, **options), "pieces"))
