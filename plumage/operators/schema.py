"""Schema discovery for wide text tables: column kinds and nominal value sets.

A column is **nominal** when its name contains a lower-case letter (the
species columns), or when any present cell, trimmed, is not a number;
otherwise it is **numeric**, including a column with only missing cells.  A
cell is missing when null or when it trims to empty or ``?``.

Kinds are one aggregation with a ``bool_or`` per column, so a table of any
length costs one scan and a one-row-per-task shuffle.  Value sets go long
(``pos, name, value``) and are de-duplicated with map-side partial
aggregation; codes are 0-based ranks by UTF-8 bytes, computed without sending
an id-like column's values to one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.cells import (has_lower_case, quote_ident, sql_is_missing, sql_lenient_int,
                                     sql_long_cells, sql_non_numeric, sql_present_value, sql_str)
from plumage.functions.text import sql_plain_number_text
from plumage.operators.ranking import number_within

NOMINAL = "nominal"
NUMERIC = "numeric"


def qcol(name: str) -> Column:
    """A column reference that tolerates dots and other odd characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class ColumnKind:
    pos: int
    name: str
    kind: str

    @property
    def nominal(self) -> bool:
        return self.kind == NOMINAL


def collect_kinds(kinds: DataFrame) -> list[ColumnKind]:
    """Bring a ``(pos, name, kind)`` table (one row per column) to the driver, in pos order."""
    return [ColumnKind(r["pos"], r["name"], r["kind"])
            for r in kinds.select("pos", "name", "kind").orderBy("pos").collect()]


def infer_kinds(df: DataFrame, columns: list[str] | None = None, by: str | None = None,
                lowercase_is_nominal: bool = True, names: list[str] | None = None) -> DataFrame:
    """Kinds of the text columns of ``df``: ``pos`` (1-based), ``name``, ``kind``.

    ``columns`` picks and orders the columns (default: all); ``names`` gives
    the reported names when they differ from the column names.  With ``by``,
    kinds are inferred separately for each value of that column.

    Cells go long and one narrow aggregation decides all columns, whatever
    their number.  Columns that are nominal by name contribute a constant
    flag, so every (part, column) pair with rows gets a result; without
    ``by``, a schema-sized catalogue of the columns covers an empty table.
    """
    columns = list(columns if columns is not None else [c for c in df.columns if c != by])
    names = list(names if names is not None else columns)
    by_name = [lowercase_is_nominal and has_lower_case(n) for n in names]
    # Without parts, the catalogue below already settles the columns that are nominal by name.
    unsettled = [i for i in range(len(columns)) if by or not by_name[i]]
    if not unsettled:
        return df.sparkSession.createDataFrame([(i + 1, n, NOMINAL) for i, n in enumerate(names)],
                                               "pos int, name string, kind string")
    places = f"array({', '.join(str(i + 1) for i in unsettled)})"
    settled = f"get(array({', '.join(str(by_name[i]).lower() for i in unsettled)}), pos)"
    keys = [by] if by else []
    flags = (df.select(*keys, F.expr(sql_long_cells([columns[i] for i in unsettled])))
             .select(*keys, F.expr(f"get({places}, pos) AS pos"),
                     F.expr(f"({settled} OR {sql_non_numeric('col')}) AS flag"))
             .groupBy(*keys, "pos").agg(F.bool_or("flag").alias("flag")))
    kind = F.when(F.col("flag"), F.lit(NOMINAL)).otherwise(F.lit(NUMERIC)).alias("kind")
    if by:
        name = F.expr(f"element_at(array({', '.join(sql_str(n) for n in names)}), pos)").alias("name")
        return flags.select(by, F.col("pos").cast("int"), name, kind)
    catalogue = df.sparkSession.createDataFrame(
        [(i + 1, n, by_name[i]) for i, n in enumerate(names)], "pos int, name string, _by_name boolean")
    return (catalogue.join(flags, "pos", "left")
            .withColumn("flag", F.coalesce("flag", "_by_name"))
            .select("pos", "name", kind))


def merge_kinds(*kinds: DataFrame, by: str | None = None) -> DataFrame:
    """Merge kinds found on separate parts: nominal wins.

    Accepts several ``(pos, name, kind)`` tables, or one table with a ``by``
    column naming the part.  Adds ``nominal_files``: the number of parts in
    which the column is nominal.  Parts must have the same width.
    """
    if by is None and len(kinds) > 1:
        widths = {r[0] for k in kinds for r in k.agg(F.max("pos")).collect()}
        if len(widths) > 1:
            raise ValueError(f"cannot merge kinds of different widths: {sorted(widths)}")
    union = kinds[0]
    for k in kinds[1:]:
        union = union.unionByName(k)
    merged = union.groupBy("pos", "name").agg(
        F.bool_or(F.col("kind") == NOMINAL).alias("_nom"),
        F.count(F.when(F.col("kind") == NOMINAL, F.lit(1))).alias("nominal_files"))
    return merged.select("pos", "name",
                         F.when(F.col("_nom"), F.lit(NOMINAL)).otherwise(F.lit(NUMERIC)).alias("kind"),
                         "nominal_files")


def force_nominal(kinds: DataFrame, positions: list[int]) -> DataFrame:
    """Make the listed 1-based positions nominal whatever they hold; adds ``forced``."""
    forced = F.col("pos").isin(*positions) if positions else F.lit(False)
    return kinds.select("pos", "name",
                        F.when(forced, F.lit(NOMINAL)).otherwise(F.col("kind")).alias("kind"),
                        forced.alias("forced"))


def typed_column_sql(kind: ColumnKind, column: str, force_nominal: bool = False) -> str:
    """SQL text of ``typed_column``."""
    value = sql_present_value(quote_ident(column))
    if kind.nominal or force_nominal:
        return value
    return f"CAST({value} AS DOUBLE)"


def typed_column(kind: ColumnKind, column: str, force_nominal: bool = False) -> Column:
    """One typed cell: the double of the trimmed text, or the trimmed text; missing is null."""
    value = sql_present_value(quote_ident(column))
    if kind.nominal or force_nominal:
        return F.expr(value)
    return F.expr(f"CAST({value} AS DOUBLE)")


def apply_kinds(df: DataFrame, kinds: list[ColumnKind], columns: list[str] | None = None,
                nominal: tuple[int, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Type a text table by its kinds in one ``select``.

    Numeric columns become doubles of the trimmed cell, nominal columns keep
    the trimmed text; missing cells (null, empty, ``?``) become null.  Columns
    whose position is in ``nominal`` stay text whatever their kind; ``keep``
    columns are carried unchanged.
    """
    columns = list(columns if columns is not None else [k.name for k in kinds])
    # One rule over an array of the cells stays small in generated code, however wide the table is.
    cells = ", ".join(f"CAST({quote_ident(c)} AS STRING)" for c in columns)
    present = df.select(*keep, F.expr(f"transform(array({cells}), x -> {sql_present_value('x')}) AS _present"))
    values = [F.get("_present", F.lit(i)) for i in range(len(columns))]
    return present.select(*keep, *[(v if k.nominal or k.pos in nominal else v.cast("double")).alias(k.name)
                                   for k, v in zip(kinds, values)])


def nominal_values(df: DataFrame, kinds: list[ColumnKind], columns: list[str] | None = None,
                   by: str | None = None) -> DataFrame:
    """Distinct present trimmed values of every nominal column: ``[by,] pos, name, value``."""
    columns = list(columns if columns is not None else [k.name for k in kinds])
    nominal = [(k, c) for k, c in zip(kinds, columns) if k.nominal]
    keys = [by] if by else []
    if not nominal:
        schema_cols = [F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("name"),
                       F.lit(None).cast("string").alias("value")]
        return df.select(*keys, *schema_cols).where(F.lit(False))
    places = f"array({', '.join(str(k.pos) for k, _ in nominal)})"
    names = f"array({', '.join(sql_str(k.name) for k, _ in nominal)})"
    return (df.select(*keys, F.expr(sql_long_cells([c for _, c in nominal])))
            .select(*keys, "pos", F.expr(f"{sql_present_value('col')} AS value"))
            .where(F.col("value").isNotNull())
            .distinct()
            .select(*keys, F.expr(f"get({places}, pos) AS pos"), F.expr(f"get({names}, pos) AS name"), "value"))


def written_values(df: DataFrame, kinds: list[ColumnKind], columns: list[str]) -> DataFrame:
    """Distinct values of every column as an ARFF line shows them: ``pos, name, value``.

    Numbers take the form in which a numeric column prints them.
    """
    cells = []
    for k, c in zip(kinds, columns):
        value = sql_present_value(quote_ident(c))
        cells.append(f"struct({k.pos} AS pos, {sql_str(k.name)} AS name, "
                     f"{value if k.nominal else sql_plain_number_text(value)} AS value)")
    return df.select(F.expr(f"inline(array({', '.join(cells)}))")).where(F.col("value").isNotNull()).distinct()


def with_codes(values: DataFrame) -> DataFrame:
    """Add ``code``: 0-based rank of ``value`` by UTF-8 bytes within its column (``pos``)."""
    return number_within(values, ["pos"], ["value"], "code").withColumn("code", F.col("code").cast("int"))


def nominal_domains(df: DataFrame, kinds: list[ColumnKind], columns: list[str] | None = None) -> DataFrame:
    """Value sets of the nominal columns with codes: ``pos, name, value, code``."""
    return with_codes(nominal_values(df, kinds, columns)).select("pos", "name", "value", "code")


def merge_domains(*domains: DataFrame) -> DataFrame:
    """Union of value sets found on separate parts, renumbered: ``pos, name, value, code``."""
    union = domains[0].select("pos", "name", "value")
    for d in domains[1:]:
        union = union.unionByName(d.select("pos", "name", "value"))
    return with_codes(union.distinct()).select("pos", "name", "value", "code")


def domains_by_part(values_by_part: DataFrame, by: str) -> DataFrame:
    """Unite per-part value sets, counting the parts that hold each value (``n_files``)."""
    counted = values_by_part.groupBy("pos", "name", "value").agg(
        F.countDistinct(by).alias("n_files"))
    return with_codes(counted).select("pos", "name", "value", "code", "n_files")


def domain_sizes(values: DataFrame, kinds: list[ColumnKind]) -> DataFrame:
    """Number of distinct values per nominal column, 0 if all its cells are missing: ``pos, name, n_values``."""
    columns = values.sparkSession.createDataFrame([(k.pos, k.name) for k in kinds if k.nominal],
                                                  "pos int, name string")
    sizes = values.groupBy("pos").agg(F.count(F.lit(1)).alias("n_values"))
    return columns.join(sizes, "pos", "left").select("pos", "name", F.coalesce("n_values", F.lit(0)).alias("n_values"))


def approx_domain_sizes(df: DataFrame, kinds: list[ColumnKind], columns: list[str] | None = None,
                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of each nominal column's distinct present values.

    Cells go long as ``(column, value)`` and one sketch per column is
    aggregated, partially in every task; only the sketches are shuffled, never
    the values.  ``rsd`` is the relative standard deviation of the estimate.
    """
    columns = list(columns if columns is not None else [k.name for k in kinds])
    nominal = [(k, c) for k, c in zip(kinds, columns) if k.nominal]
    names = f"array({', '.join(sql_str(k.name) for k, _ in nominal)})"
    return (df.select(F.expr(sql_long_cells([c for _, c in nominal])))
            .select("pos", F.expr(f"{sql_present_value('col')} AS value"))
            .groupBy("pos")
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("n_values_est"))
            .select(F.expr(f"get({names}, pos) AS name"), "n_values_est"))


# Classes of a count cell, in the order they are tested.
PROFILE_CLASSES = ("missing", "x", "negative", "zero", "counted", "other")


def cell_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Classify every cell of the count columns and count each class per column.

    missing: null, or trims to empty or ``?``; x: exactly ``X``; negative,
    zero, counted: a lenient integer below, at or above 0; other: the rest.
    The class of each cell is a small code, and the counting runs as one
    narrow ``(column, class)`` aggregation: it stays in generated code and
    is partially aggregated in every task, where one wide aggregation with
    six counters per column would exceed the code generator's field limit.
    """
    # The sign of a readable number picks its class: 2, 3 or 4.
    code = (f"pos * 8 + CASE WHEN {sql_is_missing('col')} THEN 0 WHEN col = 'X' THEN 1 "
            f"ELSE coalesce(3 + CAST(sign({sql_lenient_int('col')}) AS INT), 5) END")
    counted = (df.select(F.expr(sql_long_cells(columns))).select(F.expr(f"{code} AS _k"))
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    names = F.expr(f"array({', '.join(sql_str(c) for c in columns)})")
    per_col = counted.groupBy((F.col("_k") / 8).cast("int").alias("_i")).agg(
        *[F.sum(F.when(F.col("_k") % 8 == j, F.col("_n")).otherwise(0)).cast("long")
          .alias(f"n_{name}") for j, name in enumerate(PROFILE_CLASSES)])
    return per_col.select(F.element_at(names, F.col("_i") + 1).alias("name"),
                          *[f"n_{name}" for name in PROFILE_CLASSES])
