"""Connected components of a graph held in a DataFrame.

Large-star and small-star steps hang every node under the smallest node it can
see until only stars are left, in a few rounds even for long chains.  Each
round is written to shared storage; no links ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written


def _is_done(links: DataFrame) -> bool:
    """Whether every node hangs under one root that hangs under nothing."""
    several = links.groupBy("a").count().where("count > 1").limit(1).count()
    inner = links.select(F.col("b").alias("a")).join(links, "a", "left_semi").limit(1)
    return not several and not inner.count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with a link; ``root`` is the smallest node of its component.

    ``links`` has two columns of one type, in any order and with repeats; links
    of a node to itself and null ends are ignored.  Nodes without links have no row.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col("a").isNotNull() & F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
    stars = written(stars.distinct(), "links")
    while not _is_done(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = written(large.distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = written(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
