"""Share of total: each group's percentage of every measure's total.

The observation table is wide: one row per checklist, one text column per
measure (a species count).  Counts are read leniently (see
``plumage.functions.cells.lenient_count``) and negative counts are skipped.

The plan aggregates before it unpivots.  Measures are cut into blocks of fixed
width; each row gives one narrow row per block, and a hash aggregation per group
and block sums the block's columns side by side, partially in every task.  So
tables of any width have the same plan, and only (groups x blocks x tasks) rows
cross the shuffle, however skewed the groups are.  The small result is then
turned long, and measure totals (one row per measure, a proven size) are
broadcast back to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.cells import quote_ident, sql_counted, sql_lenient_count, sql_str, trimmed_group
from plumage.functions.text import percent_text
from plumage.operators.ranking import number_within


# Measures summed side by side; with more of them the generated code gets too large to pay off.
BLOCK_WIDTH = 16


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_measures(df: DataFrame, measures: list[str]) -> list[str]:
    """Measures de-duplicated in listing order; each must be a column of ``df``."""
    out = list(dict.fromkeys(measures))
    missing = [m for m in out if m not in df.columns]
    if missing:
        raise ValueError(f"measures are not columns of the table: {missing}")
    return out


def melt_counts(df: DataFrame, group: Column | str, measures: list[str],
                id_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and measure with its lenient count; negative counts dropped.

    Columns: ``*id_cols, measure, grp, n`` (``n`` int, zeros kept, repeats kept).
    """
    measures = check_measures(df, measures)
    counts = df.select(*id_cols, _as_col(group).alias("grp"),
                       *[F.expr(f"{sql_lenient_count(quote_ident(m))} AS {quote_ident(m)}")
                         for m in measures])
    long = counts.unpivot([*id_cols, "grp"], measures, "measure", "n")
    return long.where(F.col("n") >= 0).select(*id_cols, "measure", "grp", F.col("n").cast("int"))


def block_aggregates(df: DataFrame, group: Column, measures: list[str],
                     aggregates: dict[str, Callable[[str], str]]) -> DataFrame:
    """Aggregates of every measure's cells per group: ``measure, grp`` and one column per aggregate.

    ``aggregates`` maps a column name to SQL text made from the SQL of a cell.
    Measures are aggregated side by side in blocks of ``BLOCK_WIDTH``.
    """
    measures = check_measures(df, measures)
    width = min(BLOCK_WIDTH, len(measures))
    blocks = ", ".join(f"array({', '.join(map(quote_ident, measures[at:at + width]))})"
                       for at in range(0, len(measures), width))
    wide = (df.select(group.alias("grp"), F.expr(f"posexplode(array({blocks}))").alias("_block", "_cells"))
            .groupBy("grp", "_block").agg(*[F.expr(f"{sql(f'get(_cells, {i})')} AS _{name}{i}")
                                            for i in range(width) for name, sql in aggregates.items()]))
    long = ", ".join(f"struct({i} AS _i, {', '.join(f'_{name}{i} AS {name}' for name in aggregates)})"
                     for i in range(width))
    # The last block may be short; its spare places have no measure.
    measure = F.expr(f"get(array({', '.join(map(sql_str, measures))}), _block * {width} + _i)").alias("measure")
    return (wide.select("grp", "_block", F.expr(f"inline(array({long}))"))
            .select(measure, "grp", *aggregates).where("measure IS NOT NULL"))


def group_counts(df: DataFrame, group: Column | str, measures: list[str]) -> DataFrame:
    """Sum of non-negative lenient counts per (measure, grp).

    A (measure, grp) row exists when at least one of its counts is not
    negative; its ``n`` may be 0.  Columns: ``measure, grp, n`` (bigint).
    """
    counts = {"n": lambda cell: f"sum({sql_counted(cell)})"}
    return block_aggregates(df, _as_col(group), measures, counts).where("n IS NOT NULL")


def keyed_group_counts(df: DataFrame, group: Column | str, measures: list[str]) -> DataFrame:
    """``group_counts`` with one sum per (measure, grp), as a stream needs it.

    A stream's state outlives changes to the list of measures, so it goes by
    their names and not by their places in blocks.
    """
    measures = check_measures(df, measures)
    cells = ", ".join(f"struct({sql_str(m)} AS measure, {sql_lenient_count(quote_ident(m))} AS _c)"
                      for m in measures)
    return (df.select(_as_col(group).alias("grp"), F.expr(f"inline(array({cells}))"))
            .where(F.col("_c") >= 0)
            .groupBy("measure", "grp").agg(F.sum("_c").cast("long").alias("n")))


def measure_totals(counts: DataFrame) -> DataFrame:
    """Per-measure total of a ``(measure, grp, n)`` table: one row per measure."""
    return counts.groupBy("measure").agg(F.sum("n").cast("long").alias("total"))


def share_of_total(counts: DataFrame) -> DataFrame:
    """Add ``total`` (the measure's sum over groups) and ``pct`` (100*n/total, 0 for a zero total)."""
    totals = measure_totals(counts)
    return (counts.join(F.broadcast(totals), "measure")
            .withColumn("pct", F.when(F.col("total") == 0, F.lit(0.0))
                        .otherwise(F.lit(100.0) * F.col("n") / F.col("total")))
            .select("measure", "grp", "n", "total", "pct"))


def relative_counts(df: DataFrame, group: Column | str, measures: list[str]) -> DataFrame:
    """The share-of-total report: ``measure, grp, n, total, pct``."""
    return share_of_total(group_counts(df, group, measures))


def group_subtotals(counts: DataFrame) -> DataFrame:
    """Per-group sums plus one subtotal row per measure (``is_total`` true, ``grp`` null)."""
    detail = counts.select("measure", "grp", F.lit(False).alias("is_total"), "n")
    totals = measure_totals(counts).select("measure", F.lit(None).cast("string").alias("grp"),
                                           F.lit(True).alias("is_total"), F.col("total").alias("n"))
    return detail.unionByName(totals)


def species_totals(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per measure: sum of non-negative counts and the number of rows that have one."""
    measures = check_measures(df, measures)
    cells = ", ".join(f"struct({sql_str(m)} AS measure, {sql_lenient_count(quote_ident(m))} AS _c)"
                      for m in measures)
    return (df.select(F.expr(f"inline(array({cells}))")).where(F.col("_c") >= 0)
            .groupBy("measure").agg(F.sum("_c").cast("long").alias("total"),
                                    F.count(F.lit(1)).alias("n_rows")))


def with_percent_text(shares: DataFrame) -> DataFrame:
    """Add ``pct_text``: float32 percent text, ``0%`` for a zero total."""
    return shares.withColumn("pct_text", percent_text("n", "total"))


def report_lines(shares: DataFrame) -> DataFrame:
    """Report lines ``measure,grp,pct_text`` numbered by measure then grp (bytewise, null first).

    A null group prints ``?``.  Columns: ``line_no, line``.
    """
    text = with_percent_text(shares).select(
        "measure", "grp",
        F.concat_ws(",", "measure", F.coalesce("grp", F.lit("?")), "pct_text").alias("line"))
    numbered = number_within(text, [], ["measure", "grp"], "line_no", start=1)
    return numbered.select("line_no", "line")


def latest_revisions(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """One row per id: its latest revision by ``time_col``; re-sent copies collapse to one.

    Rows of one id loaded at the same time are ordered by their remaining
    columns in table order (nulls first, text by UTF-8 bytes), and the
    largest wins, so the choice never depends on file order.  The pick is a
    ``max`` over a struct, aggregated partially in every task: an id with
    very many copies costs no more than any other.
    """
    rest = [c for c in df.columns if c not in (id_col, time_col)]
    picked = df.groupBy(id_col).agg(
        F.max(F.struct(F.col(time_col), *[F.col(quote_ident(c)) for c in rest])).alias("_latest"))
    return picked.select(id_col, *[F.col("_latest")[c].alias(c) for c in [time_col, *rest]]).select(
        *df.columns)


def state_group(col_name: str = "STATE_PROVINCE") -> Column:
    """The usual group key: the column trimmed, empty as null, case kept."""
    return trimmed_group(F.col(col_name))
