"""Access to a checklist dataset stored as Parquet tables in one folder.

Tables: ``checklist_rows`` (the wide table, one text column per field),
``checklist_text`` (raw CSV lines: ``file_name, line_no, line``),
``side_files`` (one-line side files: ``file_name, line``),
``arff_header_lines`` and ``arff_data_lines`` (an ARFF export as lines) and
``vote_lines`` (saved per-tree votes as lines).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.cells import quote_ident, split_fields
from plumage.operators.validation import filter_field_count
from plumage.sources import sidefiles

RAW_PREFIX = "raw/"
# Columns of the wide table that are bookkeeping, not observations.
LOAD_TIME_COLUMN = "loaded_at"
GROUP_COLUMN = "STATE_PROVINCE"
ID_COLUMN = "SAMPLING_EVENT_ID"


def split_columns(lines: DataFrame, columns: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Split lines at commas into one untrimmed text column per name (absent cells null)."""
    fields = lines.select(*keep, split_fields("line").alias("_f"))
    return fields.selectExpr(*[quote_ident(k) for k in keep],
                             *[f"get(_f, {i}) AS {quote_ident(n)}" for i, n in enumerate(columns)])


class ChecklistDataset:
    """Lazy handles on the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def rows(self) -> DataFrame:
        return self.table("checklist_rows")

    @property
    def text(self) -> DataFrame:
        return self.table("checklist_text")

    @property
    def side(self) -> DataFrame:
        return self.table("side_files")

    @property
    def arff_header(self) -> DataFrame:
        return self.table("arff_header_lines")

    @property
    def arff_data(self) -> DataFrame:
        return self.table("arff_data_lines")

    @property
    def votes(self) -> DataFrame:
        return self.table("vote_lines")

    @cached_property
    def side_lines(self) -> dict[str, str]:
        """All one-line side files, read once (the table holds a few schema-sized lines)."""
        rows = self.spark.read.parquet(f"{self.folder}/side_files.parquet").collect()
        return {r["file_name"]: r["line"] or "" for r in rows}

    def side_line(self, name: str) -> str:
        if name not in self.side_lines:
            raise ValueError(f"side file {name!r} is missing")
        return self.side_lines[name]

    @cached_property
    def header(self) -> list[str]:
        return sidefiles.parse_header(self.side_line(sidefiles.HEADER_FILE))

    @cached_property
    def measures(self) -> list[str]:
        return sidefiles.parse_measures(self.side_line(sidefiles.SPECIES_FILE), self.header)

    @cached_property
    def forced_positions(self) -> list[int]:
        return sidefiles.parse_positions(self.side_line(sidefiles.NOMINAL_FILE))

    def raw_lines(self) -> DataFrame:
        """Lines of the headerless files (under ``raw/``)."""
        return self.text.where(F.col("file_name").startswith(RAW_PREFIX))

    def valid_raw_lines(self) -> DataFrame:
        return filter_field_count(self.raw_lines(), len(self.header))

    def wide_from_lines(self, lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Split lines into one untrimmed text column per header name (absent cells null)."""
        return split_columns(lines, self.header, keep)

    def observation_columns(self) -> list[str]:
        """Columns of the wide table, without the load time."""
        return [c for c in self.rows.columns if c != LOAD_TIME_COLUMN]

    def species_columns(self) -> list[str]:
        """Count columns: every name with a lower-case letter, except the load time."""
        return [c for c in self.observation_columns() if c != c.upper()]
