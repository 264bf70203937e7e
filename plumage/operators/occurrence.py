"""How often species are found: per group, and together with each other.

A species is found on a checklist when its cell is ``X`` (seen, not counted) or
a count above 0.  Missing cells and negative counts say nothing and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.cells import quote_ident, sql_found, sql_str
from plumage.operators.shares import block_aggregates, check_measures

PAIR_COUNTS = ("n_checklists", "n_a", "n_b", "n_both")


def found_rates(df: DataFrame, group: Column, measures: list[str]) -> DataFrame:
    """``measure, grp, n_checklists, n_found, pct`` where at least one cell says something."""
    counts = block_aggregates(df, group, measures, {
        "n_checklists": lambda cell: f"count({sql_found(cell)})", "n_found": lambda cell: f"sum({sql_found(cell)})"})
    return counts.where("n_checklists > 0").withColumn("pct", 100.0 * F.col("n_found") / F.col("n_checklists"))


def _pair_counts(flags: DataFrame, n: int) -> DataFrame:
    """``a, b`` and their counts in each task, for all places ``a < b`` in arrays of ``n`` found flags."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, n, n), np.int64)
        for batch in batches:
            cells = batch.column(0).flatten()
            # Sums of 0 and 1 stay exact in single precision, as a batch has far fewer than 2^24 rows.
            known = cells.is_valid().to_numpy(zero_copy_only=False).reshape(-1, n).astype(np.float32)
            found = cells.fill_null(0).to_numpy().reshape(-1, n).astype(np.float32)
            for total, x, y in zip(totals, (known, found, known, found), (known, known, found, found)):
                total += (x.T @ y).astype(np.int64)
        a, b = np.triu_indices(n, 1)
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (a, b, *totals[:, a, b])],
                                         ["a", "b", *PAIR_COUNTS])

    return flags.mapInArrow(count, ", ".join(f"{c} bigint" for c in ("a", "b", *PAIR_COUNTS)))


def cooccurrence(df: DataFrame, measures: list[str]) -> DataFrame:
    """How often each pair of measures is found together, against what chance would give.

    Columns: ``species_a, species_b`` (in byte order), ``n_checklists``, ``n_a``, ``n_b``, ``n_both``, ``lift``.
    A row counts for a pair when neither cell is left out.

    Each task counts all pairs of its rows as products of matrices, so only one
    row per pair and task is shuffled, however many species a checklist names.
    """
    measures = sorted(check_measures(df, measures), key=lambda m: m.encode())
    n = len(measures)
    flags = F.expr(f"array({', '.join(sql_found(quote_ident(m)) for m in measures)})")
    counts = _pair_counts(df.select(flags.alias("found")), n)
    # Pairs are listed beside the counts, so that a table without rows has them too.
    every = df.sparkSession.range(n).select(F.col("id").alias("a"), F.explode(
        F.when(F.col("id") < n - 1, F.sequence(F.col("id") + 1, F.lit(n - 1)))).alias("b"),
        *[F.lit(0).cast("long").alias(c) for c in PAIR_COUNTS])
    names = f"array({', '.join(map(sql_str, measures))})"
    return counts.unionByName(every).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in PAIR_COUNTS]).select(
        F.expr(f"get({names}, int(a))").alias("species_a"), F.expr(f"get({names}, int(b))").alias("species_b"),
        *PAIR_COUNTS).withColumn(
        "lift", F.expr("CASE WHEN n_a > 0 AND n_b > 0 THEN double(n_both) * n_checklists / (double(n_a) * n_b) END"))
