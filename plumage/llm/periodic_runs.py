"""Finds stretches of a text that repeat one block of words, and collapses them.

A run is a longest stretch in which every word equals the one ``period`` words
before it.  The search is a sparse dynamic program over the diagonals of the
text compared with itself: a diagonal is one distance back ("lag"), and it is
only followed where a word recurs with enough equal words in front of it.

Looking at the nearest earlier occurrence is enough if that context is at least
one period long, since a whole period cannot recur inside itself at a shorter
distance.  So each word is looked up with contexts of growing length, each
serving the periods up to its own length, and a text of n words costs
O(n log n) however often its words repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"
BATCH_DOCS = 64


def _recurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number per distinct key, and how far back each key occurred last (0: never)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    ids, lags = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    ids[order[1:]] = np.cumsum(~same)
    lags[order[1:]] = np.where(same, order[1:] - order[:-1], 0)
    return ids, lags


def _diagonals(lags: Iterable[int], context: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of each diagonal, given out as soon as it ends.

    ``lags`` holds, for each start of a context, the distance to its last
    occurrence.  As long as the distance stays the same, each word adds one to
    the length of the active diagonal.
    """
    active = matched = 0
    for at, lag in enumerate(lags):
        if lag == active:
            matched += 1
            continue
        if active:
            yield at - matched - active, matched + context - 1 + active, active
        active, matched = lag, 1


def find_runs(words: list[str], *, shortest: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` by start, then period.

    A run has at least ``shortest`` words and ``repeats`` (3 or more) periods;
    ``period`` is its smallest one and no neighbouring word extends the run.
    """
    if repeats < 3 or shortest < 2:
        raise ValueError("runs need at least 3 repeats and 2 words")
    if len(words) < shortest:
        return []
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found, width, target, served = [], 1, shortest // 2, 0
    while served * repeats < len(words):
        # Contexts of the next width are pairs of overlapping shorter ones.
        while width < target:
            step = min(width, target - width)
            ids, lags = _recurrences(ids[:-step] * len(words) + ids[step:])
            width += step
            if not lags.any():
                return sorted(found)
        if target == 1:
            ids, lags = _recurrences(ids)
        own = np.where((lags > served) & (lags <= width), lags, 0)
        if own.any():
            found += [run for run in _diagonals([*own.tolist(), 0], width)
                      if run[1] >= max(shortest, repeats * run[2])]
        served, target = width, 2 * width
        if target > len(words):
            break
    return sorted(found)


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words without those that any run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return words if not runs else [words[i] for i in np.flatnonzero(kept).tolist()]


def find_periodic_runs(docs: DataFrame, *, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """``doc_id``, its ``runs`` and its ``collapsed`` text (kept words joined by one space).

    Each row stands for itself, so repeated rows give repeated results.  A null
    or empty text has no runs and an empty collapsed text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(at, BATCH_DOCS)
                runs, texts = [], []
                for text in part.column(1).to_pylist():
                    words = WORDS(text or "")
                    found = find_runs(words, shortest=shortest, repeats=repeats)
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    texts.append(" ".join(collapse(words, found)))
                run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id bigint, runs {RUN_TYPE}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods (exact fraction; then the earliest, then the shortest period)."""
    def before(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(left > right, -1).when(left < right, 1)
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.signum(a["period"] - b["period"]).cast("int")))

    return F.get(F.array_sort(runs, before), 0)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", strongest(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
