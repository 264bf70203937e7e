"""Counts that describe a whole text, as Spark column expressions.

Words are runs of characters other than space and the controls tab to carriage
return.  All counts are exact and cover the whole text; an empty or null text
has zeros everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[ \t-\r]+"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN))


def count_chars(text: Column, char_class: str) -> Column:
    """Number of characters inside a regular-expression character class."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def run_hashes(hashes: Column, step: int, parts: int) -> Column:
    """Hashes of runs built from ``parts`` shorter runs that start ``step`` words apart.

    Positions too close to the end to start a full run are left out.
    """
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - step * (parts - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(
        h, *[F.get(hashes, i + step * k) for k in range(1, parts)]))


def repeated_coverage(hashes: Column, width: int = WINDOW) -> Column:
    """Words inside runs of ``width`` words that occur at least twice, first occurrence included."""
    def covered(ordered: Column) -> Column:
        # Neighbours with equal hashes in sorted order are repeated windows.
        after = F.slice(ordered, F.lit(2), F.size(ordered))
        before = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered)
        flagged = F.zip_with(ordered, F.arrays_zip(before.alias("b"), after.alias("a")),
                             lambda x, n: F.when((x["h"] == n["b"]["h"]) | (x["h"] == n["a"]["h"]), x["i"]))
        starts = F.sort_array(F.filter(flagged, lambda i: i.isNotNull()))
        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(starts, start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(pairs, covered)


def repeated_words(word_hashes: Column) -> Column:
    """Words inside 8-word runs found at least twice in the text.

    Runs of 8 are only looked at where a run of 4 repeats, which most texts lack.
    """
    return let(run_hashes(word_hashes, 1, 4), lambda fours: F.when(
        F.size(F.array_distinct(fours)) < F.size(fours),
        repeated_coverage(run_hashes(fours, 4, 2))).otherwise(F.lit(0)))


def with_text_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` as one struct column ``row`` beside one column per statistic in ``STATS``.

    Keeping the input row in a struct lets any input column names pass through.
    """
    staged = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    staged = staged.withColumn("words", words_of(F.col("text")))
    staged = staged.withColumn("lines", F.filter(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
    staged = staged.withColumn("ones", F.transform("words", lambda w: F.xxhash64(w)))
    return staged.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("ones")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("ones")).cast("long").alias("n_distinct_words"),
        count_chars(F.col("text"), r"\p{Lu}").cast("long").alias("n_upper"),
        count_chars(F.col("text"), r"!?").cast("long").alias("n_exclaims"),
    )


STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
         "n_distinct_words", "n_upper", "n_exclaims")
