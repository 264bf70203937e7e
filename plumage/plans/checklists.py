"""Share-of-total, line and schema jobs over a checklist dataset folder.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Jobs whose
purpose includes files (reports, kinds files, clean and quarantine folders)
write them to a new folder under the session's checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.cells import split_fields, trimmed_group
from plumage.operators import schema, shares, validation
from plumage.plans.dataset import ID_COLUMN, LOAD_TIME_COLUMN, ChecklistDataset
from plumage.session import scratch_path
from plumage.sources import lines as line_source
from plumage.sources import sidefiles


# --- share of total -------------------------------------------------------

def species_state_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's percentage of every reported species' total over the wide table."""
    ds = ChecklistDataset(spark, folder)
    return shares.relative_counts(ds.rows, shares.state_group(), ds.measures)


def latest_revision_state_shares(spark: SparkSession, folder: str) -> DataFrame:
    """The state share report counting each checklist once, in its latest revision.

    Re-sent copies and earlier revisions of a checklist (same id, earlier
    load time) are left out, so a corrected count replaces the first one.
    """
    ds = ChecklistDataset(spark, folder)
    # Only the group and the measures reach the report, so only they break ties between
    # revisions loaded at the same time, and only they cross the shuffle.
    needed = ds.rows.select(ID_COLUMN, LOAD_TIME_COLUMN, "STATE_PROVINCE", *ds.measures)
    latest = shares.latest_revisions(needed, ID_COLUMN, LOAD_TIME_COLUMN)
    return shares.relative_counts(latest, shares.state_group(), ds.measures)


def species_state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of lenient species counts per state (negative counts skipped)."""
    ds = ChecklistDataset(spark, folder)
    return shares.group_counts(ds.rows, shares.state_group(), ds.measures)


def species_count_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state sums and one subtotal row per species in one result."""
    ds = ChecklistDataset(spark, folder)
    return shares.group_subtotals(shares.group_counts(ds.rows, shares.state_group(), ds.measures))


def species_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total lenient count of each reported species and the rows that carry one."""
    ds = ChecklistDataset(spark, folder)
    return shares.species_totals(ds.rows, ds.measures)


def melt_species_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per checklist and reported species with its lenient count (negatives dropped)."""
    ds = ChecklistDataset(spark, folder)
    return shares.melt_counts(ds.rows, shares.state_group(), ds.measures, id_cols=(ID_COLUMN,))


def species_shares_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """The share report with the county as the group."""
    ds = ChecklistDataset(spark, folder)
    return shares.relative_counts(ds.rows, trimmed_group(F.col("COUNTY")), ds.measures)


def share_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The state share report as numbered text lines, also written as one ordered text file."""
    report = shares.report_lines(species_state_shares(spark, folder))
    out = scratch_path(spark, "share-report")
    report.write.parquet(out + "/rows")
    saved = spark.read.parquet(out + "/rows")
    line_source.write_lines(saved, out + "/report", single_file=True, order_by="line_no")
    return saved


def _shares_from_lines(ds: ChecklistDataset, lines: DataFrame) -> DataFrame:
    wide = ds.wide_from_lines(lines)
    return shares.relative_counts(wide, shares.state_group(), ds.measures)


def species_state_share_report(spark: SparkSession, folder: str) -> DataFrame:
    """The state share report from raw headerless lines, names bound from the header side file.

    Every raw line counts; absent cells of short lines read as missing.  The
    rows carry ``pct_text`` and the report is written as ordered text lines.
    """
    ds = ChecklistDataset(spark, folder)
    result = shares.with_percent_text(_shares_from_lines(ds, ds.raw_lines()))
    out = scratch_path(spark, "share-report")
    result.write.parquet(out + "/rows")
    saved = spark.read.parquet(out + "/rows")
    line_source.write_lines(shares.report_lines(saved), out + "/report", single_file=True,
                            order_by="line_no")
    return saved


def species_shares_validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The state share report over raw lines that pass the field-count check."""
    ds = ChecklistDataset(spark, folder)
    return _shares_from_lines(ds, ds.valid_raw_lines())


def report_species_list(spark: SparkSession, folder: str) -> DataFrame:
    """The reported species resolved against the header: list order, position, repeats."""
    ds = ChecklistDataset(spark, folder)
    return sidefiles.species_list(ds.side)


def cell_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing, X, negative, zero, counted and other cells per species column."""
    ds = ChecklistDataset(spark, folder)
    return schema.cell_profile(ds.rows, ds.species_columns())


# --- lines ----------------------------------------------------------------

def raw_lines_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Every checklist file line with its byte offset in the file."""
    ds = ChecklistDataset(spark, folder)
    return line_source.with_offsets(ds.text).select("file_name", "offset", "line")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per checklist file: lines, bytes and first line."""
    ds = ChecklistDataset(spark, folder)
    return line_source.file_summaries(ds.text)


def count_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The number of lines of all checklist files."""
    return line_source.count_rows(ChecklistDataset(spark, folder).text)


def distinct_line_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line start offsets over all files, ascending; also written one per line."""
    ds = ChecklistDataset(spark, folder)
    offsets = line_source.distinct_offsets(ds.text)
    out = scratch_path(spark, "offsets")
    offsets.select(F.col("offset").cast("string").alias("line")).write.text(out)
    return offsets


def raw_line_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """A stable unique 64-bit id per line from its file and byte offset."""
    ds = ChecklistDataset(spark, folder)
    with_off = line_source.with_offsets(ds.text.select("file_name", "line_no", "line"))
    return line_source.row_ids(with_off).select("file_name", "offset", "row_id")


def split_csv_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line split into numbered fields (no trimming)."""
    ds = ChecklistDataset(spark, folder)
    return ds.text.select("file_name", "line_no",
                          F.posexplode(split_fields("line")).alias("i", "field")).select(
        "file_name", "line_no", (F.col("i") + 1).cast("int").alias("field_no"), "field")


def field_count_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose field count equals the header width."""
    ds = ChecklistDataset(spark, folder)
    return ds.valid_raw_lines().select("file_name", "line_no", "line")


def validation_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected raw lines per file, plus a total row with a null file name."""
    ds = ChecklistDataset(spark, folder)
    return validation.validation_counts(ds.raw_lines(), len(ds.header))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid raw lines to a clean folder and malformed ones with reasons to a quarantine.

    Returns the quarantine.
    """
    ds = ChecklistDataset(spark, folder)
    out = scratch_path(spark, "validated")
    validation.split_valid(ds.raw_lines(), len(ds.header), out + "/clean", out + "/quarantine")
    return spark.read.parquet(out + "/quarantine").select(
        "file_name", "line_no", "n_fields", "reason", "line")
