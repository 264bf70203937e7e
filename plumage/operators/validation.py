"""Field-count validation of raw CSV lines.

A line is valid when splitting it at every comma (quotes ignored, trailing
empty fields dropped) gives exactly as many fields as the header has names.
The count is computed from comma positions without materialising the fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.cells import field_count


def with_field_check(lines: DataFrame, width: int) -> DataFrame:
    """Add ``n_fields`` and ``ok`` (field count equals ``width``)."""
    return (lines.withColumn("n_fields", field_count("line"))
            .withColumn("ok", F.col("n_fields") == F.lit(width)))


def filter_field_count(lines: DataFrame, width: int) -> DataFrame:
    """Keep lines whose field count equals ``width``; other columns unchanged."""
    return lines.where(field_count("line") == F.lit(width))


def validation_counts(lines: DataFrame, width: int, by: str = "file_name",
                      with_total: bool = True) -> DataFrame:
    """Accepted (``n_ok``) and rejected (``n_bad``) lines per ``by`` value.

    With ``with_total`` one more row with ``by`` null sums all of them; it is
    computed from the per-key rows, so the raw lines are aggregated once.
    """
    ok = field_count("line") == F.lit(width)
    per = lines.groupBy(by).agg(F.count(F.when(ok, F.lit(1))).alias("n_ok"),
                                F.count(F.when(~ok, F.lit(1))).alias("n_bad"))
    if not with_total:
        return per
    total = per.agg(F.lit(None).cast(lines.schema[by].dataType).alias(by),
                    F.sum("n_ok").cast("long").alias("n_ok"),
                    F.sum("n_bad").cast("long").alias("n_bad"))
    return per.unionByName(total)


def quarantine(lines: DataFrame, width: int) -> DataFrame:
    """Malformed lines with ``n_fields`` and a reason: ``empty``, ``short`` or ``long``."""
    checked = with_field_check(lines, width).where(~F.col("ok"))
    reason = (F.when((F.col("n_fields") == 0) | (F.col("line") == ""), "empty")
              .when(F.col("n_fields") < F.lit(width), "short")
              .otherwise("long"))
    return checked.withColumn("reason", reason).drop("ok")


def split_valid(lines: DataFrame, width: int, clean_path: str, quarantine_path: str) -> None:
    """Write valid lines to ``clean_path`` and malformed ones, with reasons, to ``quarantine_path``.

    Both outputs are Parquet with the line's file name and line number, so
    nothing is lost and a quarantined line can be traced to its source.
    """
    checked = with_field_check(lines, width)
    checked.where(F.col("ok")).drop("ok", "n_fields").write.mode("error").parquet(clean_path)
    quarantine(lines, width).write.mode("error").parquet(quarantine_path)
