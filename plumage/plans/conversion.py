"""Schema discovery and CSV-to-ARFF jobs over a checklist dataset folder.

Kinds are inferred on the raw headerless lines that pass the field-count
check (or on the wide table), value sets are collected for nominal columns,
and ARFF header and data lines are rendered from both.  Jobs that produce
files write them under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import schema
from plumage.plans.dataset import ChecklistDataset
from plumage.session import scratch_path
from plumage.sources import arff, kinds_file
from plumage.sources.lines import read_lines
from plumage.functions.cells import quote_ident, sql_str

RELATION = "observations"


def _raw_wide(ds: ChecklistDataset, keep: tuple[str, ...] = ()) -> DataFrame:
    return ds.wide_from_lines(ds.valid_raw_lines(), keep=keep)


def raw_kinds(ds: ChecklistDataset) -> DataFrame:
    """Kinds of the raw lines that pass the field-count check."""
    return schema.infer_kinds(_raw_wide(ds), columns=ds.header)


# --- kinds ---------------------------------------------------------------

def infer_column_kinds_table(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric or nominal for every column of the wide table (load time excluded)."""
    ds = ChecklistDataset(spark, folder)
    return schema.infer_kinds(ds.rows, columns=ds.observation_columns())


def column_kinds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of the raw files' columns after dropping malformed lines; writes the kinds file."""
    ds = ChecklistDataset(spark, folder)
    out = scratch_path(spark, "kinds")
    kinds = raw_kinds(ds)
    kinds.write.parquet(out + "/table")
    saved = spark.read.parquet(out + "/table")
    kinds_file.write_kinds(saved, out + "/kinds")
    return saved


def merge_column_kinds_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds inferred per raw file and merged (nominal wins), with the count of nominal files."""
    ds = ChecklistDataset(spark, folder)
    per_file = schema.infer_kinds(_raw_wide(ds, keep=("file_name",)), columns=ds.header,
                                  by="file_name")
    return schema.merge_kinds(per_file, by="file_name")


def kinds_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw files' kinds as a kinds file and read it back against the header."""
    ds = ChecklistDataset(spark, folder)
    out = scratch_path(spark, "kinds-roundtrip")
    kinds_file.write_kinds(raw_kinds(ds), out)
    return kinds_file.read_kinds(spark, out, ds.header)


def forced_nominal_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-file kinds with the positions of the options side file forced nominal."""
    ds = ChecklistDataset(spark, folder)
    return schema.force_nominal(raw_kinds(ds), ds.forced_positions)


def apply_column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table typed by its kinds: numeric columns as doubles, nominal as trimmed text."""
    ds = ChecklistDataset(spark, folder)
    cols = ds.observation_columns()
    kinds = schema.collect_kinds(schema.infer_kinds(ds.rows, columns=cols))
    return schema.apply_kinds(ds.rows, kinds, cols)


# --- value sets ----------------------------------------------------------

def nominal_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every nominal column of the raw files, with codes by UTF-8 order."""
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    return schema.nominal_domains(_raw_wide(ds), kinds, ds.header)


def merge_nominal_domains_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Value sets collected per raw file and united, counting the files holding each value."""
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    per_file = schema.nominal_values(_raw_wide(ds, keep=("file_name",)), kinds, ds.header,
                                     by="file_name")
    return schema.domains_by_part(per_file, "file_name")


def _table_kinds(ds: ChecklistDataset) -> tuple[list[str], list[schema.ColumnKind]]:
    cols = ds.observation_columns()
    return cols, schema.collect_kinds(schema.infer_kinds(ds.rows, columns=cols))


def nominal_domain_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct present values of each nominal column of the wide table."""
    ds = ChecklistDataset(spark, folder)
    cols, kinds = _table_kinds(ds)
    return schema.domain_sizes(schema.nominal_values(ds.rows, kinds, cols), kinds)


def approx_nominal_domain_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of each nominal column's distinct values, in one pass."""
    ds = ChecklistDataset(spark, folder)
    cols, kinds = _table_kinds(ds)
    return schema.approx_domain_sizes(ds.rows, kinds, cols)


# --- ARFF ----------------------------------------------------------------

def _raw_header_lines(ds: ChecklistDataset, kinds: list[schema.ColumnKind]) -> DataFrame:
    domains = schema.nominal_domains(_raw_wide(ds), kinds, ds.header)
    return arff.header_lines(ds.spark, kinds, domains, RELATION)


def arff_header_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """ARFF header lines for the raw files; written to their own folder."""
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    out = scratch_path(spark, "arff-header")
    lines = _raw_header_lines(ds, kinds)
    lines.write.parquet(out + "/table")
    saved = spark.read.parquet(out + "/table")
    saved.repartition(1).sortWithinPartitions("line_no").select("line").write.text(out + "/header")
    return saved


def arff_data_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """One ARFF data line per valid raw line; written as data shards."""
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    out = scratch_path(spark, "arff-data")
    _raw_wide(ds).select(arff.data_line(kinds, ds.header).alias("line")).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def _convert(ds: ChecklistDataset, wide: DataFrame, columns: list[str],
             kinds: list[schema.ColumnKind], name: str) -> DataFrame:
    out = scratch_path(ds.spark, name)
    domains = schema.nominal_domains(wide, kinds, columns)
    head = arff.header_lines(ds.spark, kinds, domains, RELATION)
    body = wide.select(arff.data_line(kinds, columns).alias("line"))
    head_path, data_path = arff.write_arff(head, body, out)
    header = ds.spark.read.text(head_path).select(F.lit("header").alias("section"),
                                                  F.col("value").alias("line"))
    data = ds.spark.read.text(data_path).select(F.lit("data").alias("section"),
                                                F.col("value").alias("line"))
    return header.unionByName(data)


def csv_to_arff_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the raw files to one ARFF data set (header folder plus data shards).

    Returns the written lines with their section (``header`` or ``data``).
    """
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    return _convert(ds, _raw_wide(ds), ds.header, kinds, "csv-to-arff")


def checklist_table_to_arff(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the wide table itself to an ARFF data set with inferred kinds and value sets."""
    ds = ChecklistDataset(spark, folder)
    cols, kinds = _table_kinds(ds)
    return _convert(ds, ds.rows, cols, kinds, "table-to-arff")


def _canonical(kinds: list[schema.ColumnKind], columns: list[str]) -> str:
    """SQL array of a row's typed values as text (doubles in their shortest form)."""
    parts = []
    for k, c in zip(kinds, columns):
        typed = schema.typed_column_sql(k, c)
        parts.append(typed if k.nominal else f"CAST({typed} AS STRING)")
    return f"array({', '.join(parts)})"


def arff_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid raw lines to ARFF, read the files back and report cells that changed.

    Each raw line's typed row is compared, column by column, with the row
    parsed back from the line written for it.  A line missing from the
    written data is reported once with ``column_name`` ``*``.  The law is
    that there are no rows.  Value sets are compared by a join and never reach
    the driver; a written value that the header lacks fails the job.
    """
    ds = ChecklistDataset(spark, folder)
    kinds = schema.collect_kinds(raw_kinds(ds))
    wide = _raw_wide(ds, keep=("file_name", "line_no"))
    out = scratch_path(spark, "arff-roundtrip")
    wide.select("file_name", "line_no", arff.data_line(kinds, ds.header).alias("line"),
                F.expr(_canonical(kinds, ds.header)).alias("_before")).write.parquet(out + "/before")
    before = spark.read.parquet(out + "/before")
    head_path, data_path = arff.write_arff(_raw_header_lines(ds, kinds), before.select("line"),
                                           out + "/arff")
    head = read_lines(spark, head_path)
    header = arff.read_header(head, most_values=0)
    written = spark.read.text(data_path).withColumnRenamed("value", "line").distinct()
    back_kinds = [schema.ColumnKind(i + 1, a.name, a.kind) for i, a in enumerate(header.attributes)]
    after = arff.read_arff(written, header, keep=("line",))
    arff.require_declared(after, header, arff.declared_values(head))
    after = after.select("line", F.lit(True).alias("_seen"),
                         F.expr(_canonical_typed(back_kinds)).alias("_after"))
    names = ", ".join(sql_str(k.name) for k in kinds)
    changed = (f"CASE WHEN _seen IS NULL THEN array('*') ELSE "
               f"transform(filter(sequence(1, {len(kinds)}), "
               f"i -> NOT (element_at(_before, i) <=> element_at(_after, i))), "
               f"i -> element_at(array({names}), i)) END")
    return (before.join(after, "line", "left")
            .select("file_name", "line_no", F.explode(F.expr(changed)).alias("column_name")))


def _canonical_typed(kinds: list[schema.ColumnKind]) -> str:
    """SQL array of already typed columns as text, matching ``_canonical``."""
    parts = [quote_ident(k.name) if k.nominal else f"CAST({quote_ident(k.name)} AS STRING)"
             for k in kinds]
    return f"array({', '.join(parts)})"
