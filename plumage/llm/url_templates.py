"""URL filtering by path templates learned per host.

Paths become templates in which variable segments are wildcards; sibling branches
whose labelled pages look alike are merged at every level; a template is rejected when
its smoothed share of bad pages is high.  A list of rules can overrule it.
Everything is aggregated before it is joined, so a host with a third of all
pages costs a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.tables import written
from plumage.llm.url_parts import host_of, path_of

MIN_SHARE = 0.02
MIN_PAGES = 5
SMOOTHING = 10.0
REJECT_ABOVE = 0.5
MERGE_DEVIATIONS = 2.0


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, from a path prefix on (``example.net/en/``)."""

    verdict: str
    pattern: str


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null where no rule fits."""
    pattern, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, slash, rest = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        pattern = F.when(fits, rule.pattern).otherwise(pattern)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pattern, verdict


def path_shape(path: Column) -> Column:
    """All segments of a path with every run of digits as ``0``, between an empty first and last one."""
    return F.split(F.concat(F.regexp_replace(F.regexp_replace(path, r"\d+", "0"), r"/+\z", ""), F.lit("/")), "/")


def _grow_tree(shapes: DataFrame) -> tuple[DataFrame, int]:
    """``shapes`` with the ``template`` of each, and the number of levels on which shapes part.

    Level by level, segments too rare under their parent become wildcards.  A
    shape that is alone under its parent is taken over to its end at once.
    """
    parent, level, done = ["host", "template"], 0, []
    growing = shapes.withColumn("template", F.lit(""))
    while True:
        level += 1
        growing = growing.withColumn("segment", F.col("shape")[level])
        seen = growing.groupBy(*parent, "segment").agg(F.sum("pages").alias("n"), F.count("*").alias("shapes"))
        total = seen.groupBy(*parent).agg(
            F.sum("n").alias("all"), F.count("*").alias("kinds"), F.sum("shapes").alias("under"))
        kinds = seen.join(total, parent).select(*parent, "segment", (F.col("under") == 1).alias("alone"), (
            (F.col("kinds") == 1) | (F.col("segment") == "")
            | (F.col("n") >= F.greatest(F.lit(MIN_PAGES), MIN_SHARE * F.col("all")))).alias("fixed"))
        rest = F.array_join(F.slice("shape", F.lit(level + 1), F.size("shape")), "/")
        kept = F.when(F.col("alone"), rest).when(F.col("fixed"), F.col("segment")).otherwise("*")
        # Each level reads the one before three times; unwritten, the plan would triple per level.
        tree = written(growing.join(kinds, [*parent, "segment"]).select(
            *shapes.columns, F.concat("template", F.lit("/"), kept).alias("template"),
            (F.col("alone") | (F.size("shape") == level + 1)).alias("ended")), "url-tree")
        done.append(tree.where("ended").drop("ended"))
        growing = tree.where("NOT ended").drop("ended")
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, done), level


def _merge_siblings(leaves: DataFrame, levels: int) -> DataFrame:
    """``host, template, merged, labelled, bad, pages``: each template's branch after merging, with the branch's counts.

    From the deepest level up, branches that differ only in the segment of that
    level are compared with their common share of bad pages; those near it become one.
    """
    sums = [F.sum(c).alias(c) for c in ("labelled", "bad", "pages")]
    leaves = leaves.withColumn("merged", F.col("template"))
    for level in range(levels, 0, -1):
        branches = leaves.groupBy("host", "merged").agg(*sums).withColumn(
            "rest", F.regexp_replace("merged", rf"^((?:/[^/]*){{{level - 1}}})/[^/]*(?=/)", "$1/*"))
        common = branches.groupBy("host", "rest").agg(
            F.count("*").alias("siblings"), F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
        share = (F.col("b") + 1) / (F.col("n") + 2)
        spread = F.sqrt(share * (1 - share) / F.col("labelled"))
        alike = branches.where("labelled > 0").join(common.where("siblings > 1"), ["host", "rest"]).where(
            F.abs(F.col("bad") / F.col("labelled") - share) <= MERGE_DEVIATIONS * spread)
        leaves = written(leaves.join(alike.select("host", "merged", "rest"), ["host", "merged"], "left").withColumn(
            "merged", F.coalesce("rest", "merged")).drop("rest"), "url-branches")
    return leaves.select("host", "template", "merged").join(
        leaves.groupBy("host", "merged").agg(*sums), ["host", "merged"])


def learn_templates(shapes: DataFrame) -> DataFrame:
    """Templates of path shapes: ``host, shape, template, branch_pages, bad_share, rejected``.

    ``shapes`` has one row per host and shape with ``pages, labelled, bad``.
    """
    tree, levels = _grow_tree(shapes)
    leaves = _merge_siblings(tree.groupBy("host", "template").agg(
        F.sum("pages").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")), levels)
    overall = shapes.agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("base"))
    base = overall.first()["base"] or 0.0
    purity = (F.col("bad") + SMOOTHING * base) / (F.col("labelled") + SMOOTHING)
    return tree.select("host", "shape", "template").join(leaves, ["host", "template"]).select(
        "host", "shape", F.col("merged").alias("template"), F.col("pages").alias("branch_pages"),
        purity.alias("bad_share"), (purity > REJECT_ABOVE).alias("rejected"))


def judge_urls(pages: DataFrame, bad: Column, rules: Sequence[Rule] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, bad_share`` for every page.

    ``bad`` labels a page of ``pages`` as bad or good; null leaves it unlabelled.
    URLs without a host share one template tree.  Without labels nothing is rejected.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parts = written(pages.select("page_id", host.alias("host"), path.alias("path"), bad.alias("bad"))
                    .withColumn("shape", path_shape(F.col("path"))), "url-parts")
    shapes = written(parts.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"),
        F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")), "url-shapes")
    judged = parts.join(learn_templates(shapes), ["host", "shape"], "left")
    pattern, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", pattern.alias("rule"),
                         F.coalesce(verdict, learned).alias("verdict"), "template", "bad_share")


def looks_like_junk(html: Column) -> Column:
    """A label for a page from its own text: many words end in symbols; null without enough words."""
    text = F.regexp_replace(html, r"<[^>]*>", " ")
    words = F.length(F.regexp_replace(text, r"[^ ]+", ""))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%|]+", ""))
    return F.when(words >= 20, symbols > 0.25 * words)
