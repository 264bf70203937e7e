"""Language identification with error-correcting output codes.

Every language has a codeword.  For each of its bits a binary classifier tells
the languages with a 1 from those with a 0 by the letter trigrams of a text.
The text gets the language whose codeword costs least, each bit weighted by how
surely its classifier contradicts it, so a few wrong bits do no harm.

The classifiers are log-odds of trigrams hashed into a fixed number of cells.
They come from one aggregation over all training texts; what reaches the
driver is at most one row per language and cell.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 16
MOST_BITS = 31
UNDETERMINED = "und"
BATCH_DOCS = 256


def codewords(n: int, most_bits: int = MOST_BITS) -> np.ndarray:
    """One codeword of -1 and 1 per language, as far apart as possible.

    With few languages the bits are all ways to split them in two.  With more,
    they are the best of several draws of random even splits.
    """
    if n < 2:
        return np.zeros((n, 0))
    if 2 ** (n - 1) - 1 <= most_bits:
        splits = [[1 if split >> i & 1 else -1 for i in range(n)] for split in range(1, 2 ** (n - 1))]
        return np.array(splits, float).T
    draw, best, apart = random.Random(n), None, -1
    for _ in range(200):
        splits = [[1 if rank < n // 2 else -1 for rank in draw.sample(range(n), n)] for _ in range(most_bits)]
        code = np.array(splits, float).T
        agree = code @ code.T - 2 * most_bits * np.eye(n)
        if (most_bits - agree.max()) > apart:
            best, apart = code, most_bits - agree.max()
    return best


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def trigram_cells(text: str | None) -> np.ndarray:
    """The cells of a text's letter trigrams; empty if it has no letter.

    Upper and lower case count alike, and anything between two words is one blank.
    """
    points = np.frombuffer(f" {text or ''}  ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    keep = letter | np.concatenate([[True], letter[:-1]])
    points = np.where(letter, points, 0)[keep]
    mixed = (points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA6B)) + points[2:]
    return (mixed * np.uint32(0xC2B2AE35) >> np.uint32(16)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, their codewords and the log-odds of every cell for every bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether another language is nearly as likely.

        ``und`` with score 0 is the answer for a text without letters, or if nothing was learned.
        """
        cells = trigram_cells(text)
        if not len(cells) or not self.languages:
            return UNDETERMINED, 0.0, True
        bits = self.weights[cells].sum(axis=0, dtype=np.float64)
        costs = np.logaddexp(0, -self.code * bits).sum(axis=1)
        # Every other language differs in about half of the bits, and each of them tells the same story.
        chances = np.exp((costs.min() - costs) / max(1, self.code.shape[1] / 2))
        best = int(costs.argmin())
        score = float(chances[best] / chances.sum())
        return self.languages[best], score, score < 0.75


def count_trigrams(texts: DataFrame, language: str = "lang") -> DataFrame:
    """``lang, cell, n`` over all texts whose language is known."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                found: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found.setdefault(lang, []).append(trigram_cells(text))
                for lang, cells in found.items():
                    totals[lang] = totals.get(lang, 0) + np.bincount(np.concatenate(cells), minlength=CELLS)
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(counts[cells])],
                ["lang", "cell", "n"])

    known = texts.where(F.col(language).isNotNull()).select(F.col(language).alias("lang"), "text")
    return known.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def fit_languages(texts: DataFrame, language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn the bits of every language from texts with a known one; rows with a null language are ignored."""
    counted = count_trigrams(texts, language).toArrow()
    names = counted.column("lang").to_pylist()
    languages = tuple(sorted(set(names)))
    index = {lang: i for i, lang in enumerate(languages)}
    counts = np.zeros((len(languages), CELLS))
    counts[[index[lang] for lang in names], counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    shares = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = (np.log((ones / np.maximum(ones.sum(axis=0), 1)).T @ shares)
               - np.log((zeros / np.maximum(zeros.sum(axis=0), 1)).T @ shares))
    return LanguageModel(languages, code, np.ascontiguousarray(weights.T, np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every document.

    Each row stands for itself.  A null text, or one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                found = [shared.value.predict(text) for text in part.column(1).to_pylist()]
                lang, score, ambiguous = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous)],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
