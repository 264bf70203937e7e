"""Positions within groups without sending a whole group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts each group in
a single task, which fails when one group (an id-like column's values, one
tree's bag) holds a large share of the rows.  Here the rows are range
partitioned and sorted by ``(g, k)`` across all tasks instead; each task
counts its rows per group, a tiny table of those counts gives every
(task, group) its starting position, and each row adds its place inside its
task.  The sorted, tagged rows are checkpointed first, so both uses of them
see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.session import checkpoint_dir


def number_within(df: DataFrame, part_cols: list[str], order_cols: list[str],
                  out_col: str, start: int = 0) -> DataFrame:
    """Add ``out_col``: the row's position within its ``part_cols`` group by ``order_cols``.

    Positions are consecutive from ``start``.  Rows that tie on all order
    columns get distinct positions in an unspecified order, so pass distinct
    keys (or a tie-breaking column) when positions must be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    keys = list(part_cols) + list(order_cols)
    tagged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_task = tagged.groupBy("_task", *part_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*part_cols).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1) if part_cols else Window.orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    # At most (tasks + groups) rows: every task holds a contiguous key range.
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(F.broadcast(per_task.drop("_n")), ["_task", *part_cols])
    return (joined.withColumn(out_col, (F.col("_before") + F.col("_seq") - F.col("_first")
                                        + F.lit(start)).cast("long"))
            .drop("_task", "_seq", "_first", "_before"))
