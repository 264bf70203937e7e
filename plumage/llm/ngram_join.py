"""Groups documents whose sets of word n-grams overlap by a Jaccard threshold.

Each document's n-grams are ordered rare first.  Two similar documents must
share an n-gram within a short prefix of that order, so only prefixes are
joined; length, position and a comparison of short sketches of the whole sets
discard nearly all others, and each remaining pair is verified once on the full
sets.  Wide columns and texts are only shuffled for the documents in such pairs.

Copies have one node (a digest of the set).  Large groups of near copies would
still give a quadratic number of pairs, so every node is first compared with
one central member of its neighbourhood, then with the centres of other large
groups, until that links nothing more.  After that only pairs between
different components can add anything, and all of those are verified.  No pair
is verified twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.components import connected_components
from plumage.llm.tables import written

WORDS = 5
PERCENT = 80
#: Size of the frequency table that orders n-grams; fixed, whatever the corpus size.
CELLS = 1 << 21
SLICES = 32
#: Fewest and most bits of a set's sketch, as powers of two.
SKETCH_BITS = (8, 16)
SPLIT_ABOVE = 20_000
#: Bits in one row of Spark's bitmap functions.
BITMAP = 1 << 15
#: About how many sets are compared with one centre in one group.
GROUP = 2_000
#: Links that make a node the centre of a group whose strays are compared with it first.
HUB = 8


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word n-grams, ASCII letters in lower case.

    A text with fewer words has its whole word sequence as one n-gram; a text
    without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    size, mixed = len(found) - width + 1, np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part.column(0).to_pylist(), [ngram_set(t, words) for t in part.column(1).to_pylist()]


def _digest(ngrams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(ngrams.tobytes())


def _cell(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & (CELLS - 1)


def set_sketch(ngrams: np.ndarray) -> bytes:
    """One bit for each hash bucket: whether an odd number of the n-grams lies in it; about two bits an n-gram."""
    low, high = SKETCH_BITS
    bits = 1 << min(max(len(ngrams).bit_length() + 1, low), high)
    odd = np.bincount((ngrams >> 32) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """At least so many n-grams are in only one of the two sets with these sketches."""
    a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    # Buckets whose numbers agree in the lower bits are one bucket of the shorter sketch.
    b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)
    return int(np.bitwise_count(a ^ b).sum())


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, node, sketch``: set size, digest and sketch."""
    def describe(batches):
        for ids, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([set_sketch(s) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "node", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, node binary, sketch binary")


def _packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), "<i8")


def ngram_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents hold an n-gram of each hash cell, over all documents.

    Tasks send compressed slices of their counts, which are added up in two
    steps, so a task unpacks only one slice at a time.
    """
    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for _, sets in _sets(batches, words):
            total += np.bincount(_cell(np.concatenate([*sets, np.empty(0, np.int64)])), minlength=CELLS)
        if total.any():
            slices = np.split(total.astype("<i8"), SLICES)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(SLICES), pa.int32()), pa.array(map(_packed, slices), pa.binary())],
                ["part", "counts"])

    def add(batches):
        part, total = None, None
        for batch in batches:
            for key, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                if key != part:
                    if part is not None:
                        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [_packed(total)]})
                    part, total = key, np.zeros(CELLS // SLICES, "<i8")
                total += _unpacked(counts)
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [_packed(total)]})

    schema = "part int, counts binary"
    counts = docs.select("doc_id", "text").mapInArrow(count, schema)
    for spread in (16, 1):
        counts = counts.repartition("part", (F.spark_partition_id() % spread)).sortWithinPartitions("part")
        counts = counts.mapInArrow(add, schema)
    table = np.zeros((SLICES, CELLS // SLICES), np.int64)
    for row in counts.collect():
        table[row["part"]] += _unpacked(row["counts"])
    return table.reshape(-1)


def prefix_ngrams(docs: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """``token, node, size, position, salt``: the rare-first prefix of every document's set.

    Tokens met very often have their rows spread over several salts from 1 on;
    all rows of any other token have salt 0.
    """
    spark = docs.sparkSession
    levels = np.minimum(np.round(8 * np.log2(np.maximum(frequencies, 1))), 255).astype(np.uint8)
    salts = np.minimum(frequencies // SPLIT_ABOVE, 30_000).astype(np.int16)
    shared = spark.sparkContext.broadcast((levels, salts))

    def prefixes(batches):
        level, salt = shared.value
        for _, sets in _sets(batches, words):
            columns = [[], [], [], [], []]
            for ngrams in sets:
                size = len(ngrams)
                if not size:
                    continue
                length = size - -(-size * percent // 100) + 1
                order = (level[_cell(ngrams)].astype(np.uint64) << np.uint64(56)) | (
                    ngrams.view(np.uint64) >> np.uint64(8))
                first = np.argpartition(order, length - 1)[:length] if length < size else np.arange(size)
                tokens = ngrams[first[np.argsort(order[first], kind="stable")]]
                digest = _digest(ngrams)
                columns[0].append(tokens)
                columns[1] += [digest] * length
                columns[2].append(np.full(length, size, np.int32))
                columns[3].append(np.arange(length, dtype=np.int32))
                salts_of = salt[_cell(tokens)].astype(np.int32)
                columns[4].append(np.where(salts_of > 0, 1 + (digest[0] | digest[1] << 8) % (salts_of + 1), 0))
            if columns[0]:
                flat = [pa.array(np.concatenate(c)) if i != 1 else pa.array(c, pa.binary())
                        for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(t) for c, t in zip(flat, (pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int32()))],
                    ["token", "node", "size", "position", "salt"])

    return docs.select("doc_id", "text").mapInArrow(
        prefixes, "token bigint, node binary, size int, position int, salt int")


def _may_match(x: str, y: str, percent: int) -> Column:
    """Length and position filters for a token shared by the prefixes of ``x`` and ``y``."""
    size = [F.col(f"{p}size").cast("long") for p in (x, y)]
    left = [s - F.col(f"{p}position") for s, p in zip(size, (x, y))]
    return ((100 * F.least(*size) >= percent * F.greatest(*size))
            & ((100 + percent) * F.least(*left) >= percent * (size[0] + size[1])))


def _shared(entries: DataFrame, percent: int) -> DataFrame:
    """``token, node, size, position`` of n-grams that can lead to a match: with several nodes, or two that fit."""
    same = Window.partitionBy("token", "salt")
    # As one column, so that the digest crosses the shuffle once.
    entries = entries.select("token", "salt", F.struct("node", "size", "position").alias("place"))
    entries = entries.withColumn("a", F.min("place").over(same)).withColumn("b", F.max("place").over(same))
    third = F.max((F.col("place.node") != F.col("a.node")) & (F.col("place.node") != F.col("b.node"))).over(same)
    # One salt does not show whether a spread token has several nodes, so all of its nodes stay.
    entries = entries.withColumn("third", third).where((F.col("salt") > 0) | (
        (F.col("a.node") != F.col("b.node")) & (F.col("third") | _may_match("a.", "b.", percent))))
    # A node has one salt for a token, so copies already lie together.
    return entries.select("token", "salt", "place.*").distinct().drop("salt")


def _marked_cells(ids: DataFrame) -> np.ndarray:
    """A bitmap over hash cells of the values in ``ids``, about 16 bits for each and at most 16 MB."""
    cells = 1 << min(max(16 * ids.count(), 1 << 16).bit_length(), 27)
    cell = F.pmod(F.xxhash64(*ids.columns), F.lit(cells)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marked = np.zeros((-(-cells // BITMAP), BITMAP // 8), np.uint8)
    for row in parts.toLocalIterator():
        marked[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marked.reshape(-1)


def may_be_among(value: Column, ids: DataFrame) -> Column:
    """Whether a value may be one of ``ids``: true for all that are and for few others, without a shuffle."""
    marked = ids.sparkSession.sparkContext.broadcast(_marked_cells(ids))

    @F.pandas_udf("boolean")
    def hit(hashes: pd.Series) -> pd.Series:
        # The low bits of the hash are the cell in a bitmap of any size.
        bits = marked.value
        cell = hashes.to_numpy() & (8 * len(bits) - 1)
        return pd.Series((bits[cell >> 3] >> (cell & 7) & 1).astype(bool))

    return hit(F.xxhash64(value))


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` whose sketches leave the threshold possible, with a document of each as ``dx, dy``."""
    pairs = written(pairs, "candidates")
    ends = pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    nodes = written(nodes.where(may_be_among(F.col("node"), ends)), "candidate-nodes")
    for side in ("x", "y"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("first_doc").alias(f"d{side}"), F.col(
            "n_shingles").alias(f"n{side}"), F.col("sketch").alias(f"s{side}")), side)

    def compare(batches):
        for batch in batches:
            apart = np.fromiter(map(least_difference, *(batch.column(n).to_pylist() for n in ("sx", "sy"))), np.int64)
            both = batch.column("both").to_numpy()
            near = (100 + percent) * (both - apart) >= 2 * percent * both
            yield batch.select(["x", "y", "dx", "dy"]).filter(pa.array(near))

    return pairs.select("x", "y", "dx", "dy", "sx", "sy", (F.col("nx") + F.col("ny")).alias("both")).mapInArrow(
        compare, "x binary, y binary, dx bigint, dy bigint")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs of ``_plausible`` whose whole sets reach the threshold, as ``x, y``.

    The sets of all ``x`` paired with one ``y`` stream past the set of ``y``.
    A ``y`` with many partners has them spread over several groups.
    """
    groups = pairs.groupBy("y", "dy").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    members = pairs.join(groups.select("y", "parts"), "y").select(
        F.col("dx").alias("doc_id"), "y", F.pmod(F.xxhash64("x"), F.col("parts")).cast("int").alias("part"), "x")
    centres = groups.select(F.col("dy").alias("doc_id"), "y", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(
        "part"), F.lit(None).cast("binary").alias("x"))
    places = written(members.unionByName(centres), "compared-sets")

    def sets(batches):
        for ids, found in _sets(batches, words):
            packed = pa.array([s.tobytes() for s in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), packed], ["doc_id", "ngrams"])

    def compare(batches):
        centre = np.empty(0, np.int64)
        for batch in batches:
            near = []
            for x, y, data in zip(*(batch.column(i) for i in range(3))):
                ngrams = np.frombuffer(data.as_buffer(), np.int64)
                if not x.is_valid:
                    centre = ngrams.copy()
                    continue
                common = len(np.intersect1d(centre, ngrams, assume_unique=True))
                if 100 * common >= percent * (len(centre) + len(ngrams) - common):
                    near.append((x.as_py(), y.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in near], pa.binary()) for i in (0, 1)], ["x", "y"])

    wanted = docs.where(may_be_among(F.col("doc_id"), places.select("doc_id").distinct()))
    sets_of = wanted.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, ngrams binary")
    placed = sets_of.join(places, "doc_id").select("x", "y", "ngrams", "part")
    return placed.repartition("y", "part").sortWithinPartitions("y", "part", F.col("x").asc_nulls_first()).mapInArrow(
        compare, "x binary, y binary")


def _centres(entries: DataFrame, rank: Column) -> DataFrame:
    """For every n-gram of ``entries`` the node with the least ``rank``."""
    columns = ("node", "size", "position", "root")
    return entries.groupBy("token").agg(F.min(F.struct(rank.alias("r"), *columns)).alias("c")).select(
        "token", *[F.col(f"c.{n}").alias(f"c_{n}") for n in columns])


def _centre_pairs(entries: DataFrame, centres: DataFrame, tried: DataFrame | None, percent: int) -> DataFrame:
    """``x, y``: every node beside the centre it shares most n-grams with, of another component and not yet tried."""
    near = entries.join(centres, "token").where((F.col("root") != F.col("c_root")) & _may_match("", "c_", percent))
    near = _new_pairs(near.groupBy(F.col("node").alias("x"), F.col("c_node").alias("y")).count(), tried)
    return near.groupBy("x").agg(F.max(F.struct("count", "y")).alias("best")).select("x", F.col("best.y").alias("y"))


def _new_pairs(pairs: DataFrame, tried: DataFrame | None) -> DataFrame:
    """``pairs`` without those compared before, in either order."""
    if tried is None:
        return pairs
    seen = tried.select("x", "y").unionByName(tried.select(F.col("y").alias("x"), F.col("x").alias("y")))
    return pairs.join(seen, ["x", "y"], "left_anti")


def _placed(entries: DataFrame, links: DataFrame) -> DataFrame:
    """``entries`` with the ``root`` of each node's component and its number of ``links``."""
    degrees = links.select(F.explode(F.array("x", "y")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    about = written(connected_components(links).join(degrees, "node"), "placed-nodes")
    return entries.join(about, "node", "left").withColumn(
        "root", F.coalesce("root", "node")).withColumn("links", F.coalesce("links", F.lit(0)))


def _pairs_across(placed: DataFrame, percent: int) -> DataFrame:
    """All pairs ``x, y`` of nodes in different components that share an n-gram where a match is possible."""
    # A member can only match sets up to the size that its place in the order leaves room for.
    reach = (100 + percent) * (F.col("size") - F.col("position")) / percent - F.col("size")
    groups = placed.groupBy("token", "root").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.max(reach).alias("reach"), F.count("*").alias("n"))
    x, y = (groups.select("token", *[F.col(c).alias(f"{side}_{c}") for c in groups.columns[1:]]) for side in "xy")
    # The smaller group is x, so that few rows are made before the filters of the second join apply.
    across = x.join(y, "token").where(
        "x_n < y_n OR (x_n = y_n AND x_root < y_root)").where("x_root <> y_root").where(
        "x_reach >= y_low AND y_reach >= x_low").where(
        f"100 * x_high >= {percent} * y_low AND 100 * y_high >= {percent} * x_low").select("token", "x_root", "y_root")
    across = written(across, "open-groups")
    placed = placed.where(may_be_among(F.col("token"), across.select("token").distinct()))
    for side in ("x", "y"):
        member = placed.select("token", F.col("root").alias(f"{side}_root"), *[
            F.col(n).alias(f"{side}_{n}") for n in ("node", "size", "position")])
        across = across.join(member, ["token", f"{side}_root"])
    return across.where(_may_match("x_", "y_", percent)).select(
        F.col("x_node").alias("x"), F.col("y_node").alias("y")).distinct()


def group_similar(docs: DataFrame, *, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their n-gram sets share at least ``percent`` per
    cent of their union; ``component_id`` is the smallest ``doc_id`` reachable
    by links.  Documents without words link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(describe_sets(docs, words), "ngram-nodes")
    nodes = written(described.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch")), "ngram-nodes")
    entries = prefix_ngrams(docs, ngram_frequencies(docs, words), words, percent)
    entries = written(_shared(entries, percent), "shared-ngrams")

    placed = entries.withColumn("root", F.col("node"))
    tried = written(_plausible(_centre_pairs(
        placed, _centres(placed, F.col("position") / F.col("size")), None, percent), nodes, percent), "pairs")
    links = written(_verified(tried, docs, words, percent), "similar")
    while True:
        placed = _placed(entries, links)
        # A node with many links is the likeliest original of its copies, so those that missed it are compared with it.
        hubs = written(_centres(placed.where(F.col("links") >= HUB), -F.col("links")), "centres")
        near = written(_plausible(_centre_pairs(placed, hubs, tried, percent), nodes, percent), "pairs")
        if near.isEmpty():
            break
        found, tried = written(_verified(near, docs, words, percent), "similar"), tried.unionByName(near)
        if found.isEmpty():
            break
        links = links.unionByName(found)
    across = written(_plausible(_new_pairs(_pairs_across(placed, percent), tried), nodes, percent), "pairs")
    if not across.isEmpty():
        links = links.unionByName(_verified(across, docs, words, percent))

    first = nodes.select("node", "first_doc")
    for side in ("x", "y"):
        links = links.join(first.select(F.col("node").alias(side), F.col("first_doc").alias(f"{side}_doc")), side)
    roots = connected_components(links.select("x_doc", "y_doc"))
    components = first.join(roots.withColumnRenamed("node", "first_doc"), "first_doc", "left").select(
        "node", F.coalesce("root", "first_doc").alias("root"))
    return described.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
