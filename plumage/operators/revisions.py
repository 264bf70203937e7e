"""Revisions of records: rows that share an id, told apart by when they were loaded.

Rows with the same id and load time are copies of one revision.  Should they
differ, each column takes its largest text by UTF-8 bytes (null is smallest),
so results depend neither on file order nor on how often a row was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.cells import quote_ident, sql_str


def latest_values(df: DataFrame, id_col: str, time_col: str, columns: list[str]) -> DataFrame:
    """One row per id with the given columns as its latest revision has them."""
    newest = [F.max(F.struct(F.col(time_col), F.col(quote_ident(c)).alias("v"))).alias(c) for c in columns]
    return df.groupBy(id_col).agg(*newest).select(id_col, *[F.col(quote_ident(c))["v"].alias(c) for c in columns])


def revision_changes(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Every cell that differs from the revision before it.

    Columns: the id, ``previous_<time_col>``, ``time_col``, ``name``, ``old_value``, ``new_value``.  Few records
    are ever revised; only their rows go long, one row per cell.
    """
    revised = df.groupBy(id_col).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last")).where(
        "_first < _last").select(id_col)
    cells = ", ".join(f"struct({sql_str(c)} AS name, {quote_ident(c)} AS value)"
                      for c in df.columns if c not in (id_col, time_col))
    values = (df.join(revised, id_col, "left_semi").select(id_col, time_col, F.expr(f"inline(array({cells}))"))
              .groupBy(id_col, time_col, "name").agg(F.max("value").alias("new_value")))
    before = Window.partitionBy(id_col, "name").orderBy(time_col)
    previous = f"previous_{time_col}"
    return (values.withColumn(previous, F.lag(time_col).over(before))
            .withColumn("old_value", F.lag("new_value").over(before))
            .where(F.col(previous).isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(id_col, previous, time_col, "name", "old_value", "new_value"))
