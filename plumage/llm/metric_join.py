"""Exact near-duplicate links between vectors, joined in metric cells.

Vectors on the unit sphere belong to the cell of their nearest pivot.  By the
triangle inequality a vector can only have a partner within ``r`` in another
cell if that cell's pivot is at most ``2 r`` farther away than its own, so it is
copied to the joins with just those cells.  Each pair of cells is joined by
itself, in blocks of bounded size; equal vectors are compared once.

A block reports per vector how many others it links with and one link to the
smallest vector it can reach there, never the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.components import connected_components
from plumage.llm.tables import written

MIN_COSINE = 0.93
CELL_ROWS = 2000
MAX_PIVOTS = 512
BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, none null, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    # Scaling first keeps very large and very small vectors from overflowing.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _choose_pivots(nodes: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, int]]:
    """Per label and dimension: unit pivots and the number of parts each cell is dealt into.

    Pivots are a keyed sample, one per ``CELL_ROWS`` vectors up to ``MAX_PIVOTS``,
    so dense regions get more of them.
    """
    groups = nodes.groupBy("label", "dim").count().collect()
    wanted = {(g["label"], g["dim"]): (min(MAX_PIVOTS, math.ceil(g["count"] / CELL_ROWS)), g["count"]) for g in groups}
    if not wanted:
        return {}
    rates = nodes.sparkSession.createDataFrame(
        [(k[0], k[1], 1.5 * pivots / n) for k, (pivots, n) in wanted.items()], "label int, dim int, rate double")
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30)
    found = nodes.join(F.broadcast(rates), ["label", "dim"]).where(drawn < F.col("rate")).select(
        "label", "dim", "embedding").toPandas()
    sampled = {key: part for key, part in found.groupby(["label", "dim"])} if len(found) else {}
    return {key: (_unit(sampled[key].embedding[:pivots]) if key in sampled else np.eye(1, key[1]),
                  max(1, math.ceil(n / CELL_ROWS / MAX_PIVOTS))) for key, (pivots, n) in wanted.items()}


def _deal_to_blocks(nodes: DataFrame, radius: float) -> DataFrame:
    pivots = nodes.sparkSession.sparkContext.broadcast(_choose_pivots(nodes))

    def deal(batches):
        for batch in batches:
            for (label, dim), part in batch.groupby(["label", "dim"]):
                centres, parts = pivots.value[label, dim]
                away = np.sqrt(np.maximum(2 - 2 * _unit(part.embedding) @ centres.T, 0))
                home = away.argmin(axis=1)
                near = away - away.min(axis=1, keepdims=True) <= 2 * radius + 1e-9
                own = home * parts + part.node.to_numpy() % parts
                row, cell = np.nonzero(np.repeat(near, parts, axis=1))
                out = part.iloc[row].copy()
                out["cell"] = own[row]
                out["low"], out["high"] = np.minimum(own[row], cell), np.maximum(own[row], cell)
                yield out

    return nodes.mapInPandas(deal, "label int, dim int, node bigint, copies bigint, embedding array<float>, "
                                   "cell bigint, low bigint, high bigint")


def _join_block(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one pair of cells: per vector the linked others and the smallest vector reached."""
    low, high = rows.low.iloc[0], rows.high.iloc[0]
    rows = rows.iloc[np.argsort(rows.cell.to_numpy(), kind="stable")]
    left = int((rows.cell == low).sum())
    unit, copies = _unit(rows.embedding), rows.copies.to_numpy()
    links, ends = np.zeros(len(rows), np.int64), []
    for at in range(0, left, BLOCK_ROWS):
        stop = min(at + BLOCK_ROWS, left)
        start = at if low == high else left
        i, j = np.nonzero(unit[at:stop] @ unit[start:].T >= min_cosine)
        i, j = i + at, j + start
        keep = i < j
        i, j = i[keep], j[keep]
        links += np.bincount(i, copies[j], len(rows)).astype(np.int64)
        links += np.bincount(j, copies[i], len(rows)).astype(np.int64)
        ends.append(_spanning(i, j, len(rows)))
    i, j = (np.concatenate(x) for x in zip(*ends)) if ends else (np.empty(0, int),) * 2
    node = rows.node.to_numpy()
    return pd.DataFrame({"node": np.concatenate([node, node[i]]), "other": np.concatenate([node, node[j]]),
                         "links": np.concatenate([links, np.zeros(len(i), np.int64)])}).query("links > 0 or node != other")


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` links that connect what the links ``i, j`` connect."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            moved = np.flatnonzero(root != np.arange(n))
            return moved, root[moved]


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of one label (not null) link when their cosine is at least
    ``min_cosine``.  Vectors without a direction (null, zero, or with null or
    non-finite components) link with nothing, and neither do vectors of different length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    nodes = rows.where(F.col("label").isNotNull() & usable(F.col("embedding"))).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = written(nodes.select("label", F.size("embedding").alias("dim"), "node", "copies", "embedding"), "vectors")
    radius = math.sqrt(2 - 2 * min_cosine)
    found = written(_deal_to_blocks(nodes, radius).groupBy("label", "dim", "low", "high").applyInPandas(
        lambda block: _join_block(block, min_cosine), "node bigint, other bigint, links bigint"), "vector-links")
    roots = connected_components(found.select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(counts, "node", "left").join(roots, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(nodes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
