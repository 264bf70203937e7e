"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside tasks.

A task sends the words it has not met yet to its own in-memory DuckDB: the
token positions of each word join the merge table, the leftmost pair of the
lowest rank is contracted, and this repeats until no pair is left.  Decoding
joins ids with the vocabulary and puts the bytes together by position.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.word_ids import texts_of

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 100 << 20
LONG_WORD = 512
BATCH_DOCS = 256
BATCH_WORDS = 50_000
BATCH_IDS = 500_000

_ENCODE = """
WITH RECURSIVE state(word, ids) AS (
  SELECT word, ids FROM fresh
  UNION ALL
  SELECT word, ids[:(best % 1024) - 1] || [best // 1024] || ids[(best % 1024) + 2:]
  FROM state JOIN (
    SELECT word, min(merged * 1024 + position) AS best
    FROM (SELECT word, unnest(ids[:-2]) * 4294967296 + unnest(ids[2:]) AS pair,
                 unnest(range(1, len(ids))) AS position FROM state)
    JOIN merges USING (pair) GROUP BY word) USING (word)
)
SELECT word, arg_min(ids, len(ids)) AS ids FROM state GROUP BY word ORDER BY word
"""

_DECODE = """
SELECT doc, string_agg(hex, '' ORDER BY position) AS hex
FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


class ByteBpe:
    """Encoder and decoder for one file of base64 tokens and ranks."""

    def __init__(self, rank_file: str):
        import duckdb
        import regex

        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.irregular = regex.compile(r"\s | \s|^ | $").search
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}
        self.size = 0
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merges = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", {"pair": [p for p, _ in merges], "merged": [r for _, r in merges]})
        self._table("vocabulary", {"id": list(self.ranks.values()), "hex": [t.hex() for t in self.ranks]})

    def _table(self, name: str, columns: dict[str, list]) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(text) for text in texts]
        fresh = list(set().union(*split).difference(self.known)) if split else []
        extra = {}
        for at in range(0, len(fresh), BATCH_WORDS):
            part = fresh[at:at + BATCH_WORDS]
            extra.update(zip(part, self._encode_words(part)))
        size = sum(map(len, extra)) + sum(map(len, extra.values()))
        if len(self.known) + len(extra) <= REMEMBERED_WORDS and self.size + size <= REMEMBERED_BYTES:
            self.known.update(extra)
            self.size += size
            extra = {}
        table = {**self.known, **extra} if extra else self.known
        return [np.frombuffer(b"".join(map(table.__getitem__, words)), "<u4") for words in split]

    def _words(self, text: str) -> list[str]:
        """Parts that the split pattern never matches across.

        A lone space between two other characters always starts a match, so
        such texts are cut there; others are split by the pattern itself.
        """
        if self.irregular(text):
            return self.pieces(text)
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]] if text else []

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = [[p.encode() for p in self.pieces(word)] for word in words]
        pieces = {p: None for parts in split for p in parts}
        for p in pieces:
            if p in self.ranks:
                pieces[p] = np.array([self.ranks[p]], "<u4").tobytes()
            elif len(p) > LONG_WORD:
                pieces[p] = self._merge_long(p)
        short = [p for p, ids in pieces.items() if ids is None]
        if short:
            ends = np.concatenate([[0], np.cumsum([len(p) for p in short])]).astype(np.int32)
            ids = pa.array(self.bytes[np.frombuffer(b"".join(short), np.uint8)])
            self.db.register("fresh", pa.table({
                "word": np.arange(len(short)), "ids": pa.ListArray.from_arrays(pa.array(ends), ids)}))
            done = self.db.sql(_ENCODE).to_arrow_table().column("ids").combine_chunks()
            self.db.unregister("fresh")
            values = done.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            borders = np.cumsum(done.value_lengths().to_numpy(zero_copy_only=False))[:-1]
            pieces.update(zip(short, (part.tobytes() for part in np.split(values, borders))))
        return [b"".join(pieces[p] for p in parts) for parts in split]

    def _merge_long(self, word: bytes) -> bytes:
        """The same contraction for one very long word, with a queue instead of repeated passes."""
        size = len(word)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := self.ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, at, stop = heapq.heappop(queue)
            middle = end[at]
            if middle == 0 or middle >= size or end[middle] != stop:
                continue
            end[at], end[middle] = stop, 0
            if stop < size:
                before[stop] = at
            for left in (before[at], at):
                if left >= 0 and end[left] < size:
                    merged = end[end[left]]
                    rank = self.ranks.get(word[left:merged])
                    if rank is not None:
                        heapq.heappush(queue, (rank, left, merged))
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[word[at:end[at]]])
            at = end[at]
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids; long lists take several queries."""
        lengths = np.array([len(x) for x in ids], np.int64)
        docs = np.repeat(np.arange(len(ids)), lengths)
        flat = np.concatenate([*ids, np.empty(0, "<u4")]).astype(np.int64)
        found: list[list[bytes]] = [[] for _ in ids]
        for at in range(0, len(flat), BATCH_IDS):
            part = flat[at:at + BATCH_IDS]
            self.db.register("tokens", pa.table({
                "doc": docs[at:at + BATCH_IDS], "position": np.arange(len(part)), "id": part}))
            for doc, text in self.db.execute(_DECODE).fetchall():
                found[doc].append(bytes.fromhex(text))
            self.db.unregister("tokens")
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=2)
def codec(rank_file: str) -> ByteBpe:
    """This process's encoder for a rank file."""
    return ByteBpe(rank_file)


def _document_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_DOCS):
            yield batch.slice(at, BATCH_DOCS)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` for every document; ids are packed little-endian unsigned 32-bit integers.

    A null or empty text has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _document_batches(batches):
            ids = [x.tobytes() for x in codec(rank_file).encode(texts_of(part.column(1)))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Digests of ids and of the bytes they decode to: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _document_batches(batches):
            packed = part.column(1).to_pylist()
            texts = codec(rank_file).decode([np.frombuffer(p, "<u4") for p in packed])
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()),
                pa.array([hashlib.sha256(p).hexdigest() for p in packed], pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
