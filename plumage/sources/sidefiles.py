"""One-line side files: the header of a headerless CSV, a measure list, options.

Side files are schema-sized, so their single line is read on the driver and
turned into names and positions that shape the Spark plans.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Trimming removes U+0000-U+0020, like the CSV rules for cells.
_TRIM_CHARS = "".join(chr(i) for i in range(0x21))

HEADER_FILE = "header/checklists.header"
SPECIES_FILE = "species/report.species"
NOMINAL_FILE = "options/nominal.columns"


def trim_name(name: str) -> str:
    return name.strip(_TRIM_CHARS)


def side_line(side_files: DataFrame, file_name: str) -> str:
    """The line of one side file from a ``(file_name, line)`` table."""
    rows = side_files.where(F.col("file_name") == file_name).select("line").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"side file {file_name!r}: expected one line, found {len(rows)}")
    return rows[0][0] or ""


def read_side_line(spark: SparkSession, path: str) -> str:
    """The first line of a one-line text file."""
    rows = spark.read.text(path).limit(1).collect()
    if not rows:
        raise ValueError(f"side file {path!r} is empty")
    return rows[0][0]


def require_unique(names: list[str]) -> list[str]:
    """The names themselves, if none appears twice."""
    doubled = sorted(n for n, k in Counter(names).items() if k > 1)
    if doubled:
        raise ValueError(f"header names appear more than once: {doubled}")
    return names


def parse_header(line: str, unique: bool = True) -> list[str]:
    """Column names from a header line: split at commas, trimmed, in position order."""
    names = [trim_name(n) for n in line.split(",")]
    return require_unique(names) if unique else names


def parse_measures(line: str, header: list[str] | None = None) -> list[str]:
    """Measures from a list line: trimmed, first listing kept, checked against the header."""
    seen: dict[str, None] = {}
    for name in (trim_name(n) for n in line.split(",")):
        if name:
            seen.setdefault(name, None)
    measures = list(seen)
    if header is not None:
        unknown = [m for m in measures if m not in set(header)]
        if unknown:
            raise ValueError(f"measures not in the header: {unknown}")
    return measures


def parse_positions(line: str) -> list[int]:
    """1-based column positions from a comma-separated option line."""
    return [int(trim_name(p)) for p in line.split(",") if trim_name(p)]


def species_list(side_files: DataFrame, header_file: str = HEADER_FILE,
                 species_file: str = SPECIES_FILE) -> DataFrame:
    """Resolve the reported measure list against the header, in Spark.

    One row per distinct listed name in order of first listing (``list_no``
    from 1), its 1-based header ``pos`` and how often it was listed; a name
    missing from the header fails the job.
    """
    def items(file_name: str, name: str) -> DataFrame:
        return (side_files.where(F.col("file_name") == file_name)
                .select(F.posexplode(F.split("line", ",", -1)).alias("i", "raw"))
                .select((F.col("i") + 1).alias("i"),
                        F.regexp_replace("raw", r"^[\x00-\x20]+|[\x00-\x20]+\z", "").alias(name)))

    header = items(header_file, "species").withColumnRenamed("i", "pos")
    listed = (items(species_file, "species").where(F.col("species") != "")
              .groupBy("species").agg(F.min("i").alias("_first"),
                                       F.count(F.lit(1)).cast("int").alias("times_listed")))
    resolved = listed.join(F.broadcast(header), "species", "left")
    resolved = resolved.withColumn(
        "pos", F.when(F.col("pos").isNull(),
                      F.raise_error(F.concat(F.lit("species not in the header: "), F.col("species"))))
        .otherwise(F.col("pos")).cast("int"))
    return resolved.select(
        F.dense_rank().over(Window.orderBy("_first"))
        .cast("int").alias("list_no"), "species", "pos", "times_listed")
