"""ARFF datasets: a header of ``@relation``/``@attribute``/``@data`` lines plus data lines.

Only dense rows of numeric and nominal attributes are supported, the two
kinds the schema discovery produces.  The header is schema-sized and is parsed
on the driver; data lines are tokenised and typed by Spark expressions, and
rows that break the header (wrong cell count, undeclared nominal value) fail
the job.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.text import arff_cell, arff_unquote
from plumage.sources.lines import read_lines

# A data cell: a single-quoted token with backslash escapes, or a run of non-commas.
# The possessive repeat keeps the matcher from recursing once per character of a long cell.
_CELL = r"('(?:[^'\\]|\\.)*+'|[^,]*)"
_NUMERIC_TYPES = {"numeric", "real", "integer"}


@dataclass(frozen=True)
class Attribute:
    name: str
    kind: str                               # "numeric", "nominal" or "string"
    values: tuple[str, ...] | None = ()     # declared order, for nominal attributes; None: not read

    @property
    def nominal(self) -> bool:
        return self.kind == "nominal"


@dataclass(frozen=True)
class ArffHeader:
    relation: str
    attributes: tuple[Attribute, ...]

    def names(self) -> list[str]:
        return [a.name for a in self.attributes]

    def attribute(self, name: str) -> Attribute:
        for a in self.attributes:
            if a.name == name:
                return a
        raise KeyError(name)


_UNESCAPE = {"n": "\n", "t": "\t", "r": "\r"}


def _read_token(text: str, i: int) -> tuple[str, int]:
    """One possibly quoted token of a header line starting at ``i``."""
    if text[i] in "'\"":
        quote, out, i = text[i], [], i + 1
        while i < len(text) and text[i] != quote:
            if text[i] == "\\" and i + 1 < len(text):
                out.append(_UNESCAPE.get(text[i + 1], text[i + 1]))
                i += 2
            else:
                out.append(text[i])
                i += 1
        return "".join(out), i + 1
    m = re.compile(r"[^\s,{}]+").match(text, i)
    return m.group(0), m.end()


def parse_attribute(line: str) -> Attribute:
    """Parse one ``@attribute NAME TYPE`` line."""
    rest = line.strip()[len("@attribute"):].lstrip()
    name, i = _read_token(rest, 0)
    spec = rest[i:].strip()
    if spec.startswith("{"):
        body, values, j = spec[1:spec.rindex("}")], [], 0
        while j < len(body):
            while j < len(body) and body[j] in " \t,":
                j += 1
            if j >= len(body):
                break
            value, j = _read_token(body, j)
            values.append(value.strip() if body[j - 1] not in "'\"" else value)
        return Attribute(name, "nominal", tuple(values))
    if spec.lower() in _NUMERIC_TYPES:
        return Attribute(name, "numeric")
    if spec.lower() == "string":
        return Attribute(name, "string")
    if spec == _LEFT_OUT:
        return Attribute(name, "nominal", None)
    raise ValueError(f"unsupported attribute type in {line!r}: only numeric, nominal and string")


def parse_header(lines: list[str]) -> ArffHeader:
    """Parse header lines (comments and blank lines allowed) into a relation and attributes."""
    relation, attrs = "", []
    for line in lines:
        s = line.strip()
        low = s.lower()
        if not s or s.startswith("%"):
            continue
        if low.startswith("@relation"):
            relation, _ = _read_token(s[len("@relation"):].strip() or "''", 0)
        elif low.startswith("@attribute"):
            attrs.append(parse_attribute(s))
        elif low.startswith("@data"):
            break
    return ArffHeader(relation, tuple(attrs))


# The start of an attribute line up to its type, and the values between the braces.
_DECLARATION = r"""(?is)\A(\s*@attribute\s+(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|[^\s{]+)\s*)(?:\{(.*)\}\s*)?"""
# Stands for a value set that is too long to bring to the driver.
_LEFT_OUT = "(long value set)"


def _declared_name() -> Column:
    """The attribute that a header line declares."""
    return cell_value(F.regexp_replace(F.regexp_extract("line", _DECLARATION, 1), r"(?i)\A\s*@attribute\s+|\s+\z", ""))


def read_header(header_lines: DataFrame, most_values: int | None = None, whole: tuple[str, ...] = ()) -> ArffHeader:
    """Parse a header held as ``(file_name, line_no, line)`` rows.

    With ``most_values``, longer value sets stay on the executors: such an
    attribute has the values ``None``, and ``declared_values`` holds them.
    Lengths are taken from the commas, those inside values included.  The
    attributes named in ``whole`` keep their values, however many there are.
    """
    line = F.col("line")
    if most_values is not None:
        body = F.regexp_extract("line", _DECLARATION, 2)
        n_values = F.length(body) - F.length(F.replace(body, F.lit(","), F.lit(""))) + 1
        line = F.when((body != "") & (n_values > most_values) & ~_declared_name().isin(*whole), F.concat(
            F.regexp_extract("line", _DECLARATION, 1), F.lit(_LEFT_OUT))).otherwise(line)
    rows = header_lines.select("file_name", "line_no", line.alias("line")).orderBy("file_name", "line_no").collect()
    return parse_header([r["line"] for r in rows])


def declared_values(header_lines: DataFrame) -> DataFrame:
    """The value sets of a header as a table ``name, value, code``, however long they are."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_extract("line", _DECLARATION, 2)),
                                  F.lit(r",\s*" + _CELL), 1)
    # The name is read before the values are spread: beside every value, the whole line would be copied and searched.
    return (header_lines.where(F.col("line").rlike(r"(?i)\A\s*@attribute\s"))
            .select(_declared_name().alias("name"), tokens.alias("tokens"))
            .select("name", F.posexplode("tokens").alias("code", "token"))
            .select("name", cell_value(F.col("token")).alias("value"), "code").where("value <> ''"))


def require_declared(typed: DataFrame, header: ArffHeader, declared: DataFrame) -> None:
    """Fail if a typed table holds a nominal value that the header does not declare.

    Distinct values meet the declared ones in a join, so neither side has to fit on one machine.
    """
    from plumage.functions.cells import quote_ident, sql_str

    cells = ", ".join(f"struct({sql_str(a.name)} AS name, {quote_ident(a.name)} AS value)"
                      for a in header.attributes if a.nominal)
    if not cells:
        return
    held = typed.select(F.expr(f"inline(array({cells}))")).where("value IS NOT NULL").distinct()
    unknown = held.join(declared, ["name", "value"], "left_anti").limit(1).collect()
    if unknown:
        raise ValueError(f"undeclared value of {unknown[0].name}: {unknown[0].value}")


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty, whitespace-only and ``%`` comment lines."""
    return lines.where(~F.col("line").rlike(r"\A\s*\z") & ~F.col("line").startswith("%"))


def cells(line: Column | str) -> Column:
    """Raw cell tokens of a data line (quotes kept), split at commas outside quotes."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit("," + _CELL), 1)


def sql_cell_value(token: str) -> str:
    """SQL text of the value of a raw token: ``?`` is null, quoted tokens unescaped, others trimmed."""
    t = f"trim({token})"
    unquoted = _sql_unquote(t)
    return (f"CASE WHEN startswith({t}, \"'\") THEN {unquoted} "
            f"WHEN {t} = '?' THEN CAST(NULL AS STRING) ELSE {t} END")


def _sql_unquote(t: str) -> str:
    """SQL text of ``arff_unquote``: strip the quotes, cut at escaped backslashes, undo the rest."""
    from plumage.functions.text import ARFF_ESCAPES, sql_lit

    inner = f"regexp_replace(regexp_replace({t}, {sql_lit(chr(92) + 'A' + chr(39))}, ''), " \
            f"{sql_lit(chr(39) + chr(92) + 'z')}, '')"
    piece = "p"
    for raw, esc in ARFF_ESCAPES[1:]:
        piece = f"replace({piece}, {sql_lit(esc)}, {sql_lit(raw)})"
    two_backslashes_re = sql_lit("\\\\\\\\")
    return f"array_join(transform(split({inner}, {two_backslashes_re}, -1), p -> {piece}), {sql_lit(chr(92))})"


def cell_value(token: Column) -> Column:
    """Value of a raw token: ``?`` is null, quoted tokens are unescaped, others trimmed."""
    t = F.trim(token)
    return (F.when(t.startswith("'"), arff_unquote(t))
            .when(t == "?", F.lit(None).cast("string"))
            .otherwise(t))


def first_cell_id(line: Column | str) -> Column:
    """The first cell of a data line as a 64-bit integer (a row id)."""
    line = F.col(line) if isinstance(line, str) else line
    return cell_value(F.regexp_extract(line, "^" + _CELL, 1)).cast("bigint")


def _in_list(values: tuple[str, ...]) -> str:
    from plumage.functions.cells import sql_str
    return ", ".join(sql_str(v) for v in values)


def read_cells(lines: DataFrame, header: ArffHeader, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``cells`` of data lines as one array of text, missing ones null; a row of another width fails the job."""
    from plumage.functions.cells import quote_ident, sql_str

    n = len(header.attributes)
    tokens = data_lines(lines).select(*keep, "line", cells("line").alias("_c"))
    wrong_width = sql_str(f"ARFF row does not have {n} cells: ")
    # Spark may check a row before it drops it, so lines without data pass here.
    has_data = r"NOT (line RLIKE r'\A\s*\z' OR startswith(line, '%'))"
    return tokens.selectExpr(*[quote_ident(k) for k in keep], (
        f"CASE WHEN size(_c) <> {n} AND {has_data} THEN raise_error(concat({wrong_width}, line)) "
        f"ELSE transform(_c, x -> {sql_cell_value('x')}) END AS cells"))


def read_arff(lines: DataFrame, header: ArffHeader, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type data lines by the header: numeric attributes as doubles, nominal ones as text.

    ``lines`` needs a ``line`` column; ``keep`` lists other columns to carry.
    A line whose cell count differs from the header, or that holds an
    undeclared nominal value, fails the job.  The checks live inside the
    column expressions (the converted cells, and each nominal column), so a
    filter pushed below the conversion can never repeat it per reference.
    Declared value lists become hash-set lookups; where the header was read
    without an attribute's values, ``require_declared`` checks them.
    """
    from plumage.functions.cells import quote_ident, sql_str

    attrs = header.attributes
    keep_sql = [quote_ident(k) for k in keep]
    vals = read_cells(lines, header, keep).withColumnRenamed("cells", "_vs")
    typed = []
    for i, a in enumerate(attrs):
        v = f"get(_vs, {i})"
        if a.kind == "string" or a.values is None:
            typed.append(f"{v} AS {quote_ident(a.name)}")
        elif a.nominal:
            declared = f"{v} IN ({_in_list(a.values)})" if a.values else "false"
            message = sql_str(f"undeclared value of {a.name}: ")
            typed.append(f"CASE WHEN {v} IS NOT NULL AND NOT ({declared}) "
                         f"THEN raise_error(concat({message}, {v})) ELSE {v} END AS {quote_ident(a.name)}")
        else:
            typed.append(f"CAST({v} AS DOUBLE) AS {quote_ident(a.name)}")
    return vals.selectExpr(*keep_sql, *typed)


def read_arff_files(spark: SparkSession, header_path: str, data_path: str) -> DataFrame:
    """Read an ARFF dataset written as a header folder and a folder of data shards."""
    header = read_header(read_lines(spark, header_path))
    data = spark.read.text(data_path).withColumnRenamed("value", "line")
    return read_arff(data, header)


def header_lines(spark: SparkSession, kinds: list, domains: DataFrame, relation: str) -> DataFrame:
    """ARFF header lines ``(line_no, line)`` from column kinds and coded value sets.

    Nominal value lists are assembled per column in code order by Spark; the
    relation and ``@data`` lines frame them.
    """
    n = len(kinds)
    kinds_df = spark.createDataFrame([(k.pos, k.name, k.kind) for k in kinds],
                                     "pos int, name string, kind string")
    lists = domains.groupBy("pos").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("code", arff_cell(F.col("value"))
                                                                       .alias("cell")))),
                                 lambda s: s["cell"]), ",").alias("_vals"))
    attrs = kinds_df.join(lists, "pos", "left").select(
        (F.col("pos") + 1).alias("line_no"),
        F.concat(F.lit("@attribute "), arff_cell(F.col("name")), F.lit(" "),
                 F.when(F.col("kind") == "nominal",
                        F.concat(F.lit("{"), F.coalesce("_vals", F.lit("")), F.lit("}")))
                 .otherwise(F.col("kind"))).alias("line"))
    frame = spark.createDataFrame([(1, f"@relation {relation}"), (n + 2, "@data")],
                                  "line_no int, line string")
    return frame.unionByName(attrs.select(F.col("line_no").cast("int"), "line"))


def write_arff(header: DataFrame, data: DataFrame, path: str) -> tuple[str, str]:
    """Write ``path/header`` (one ordered file) and ``path/data`` (shards); returns both paths.

    The header file followed by the data shards in name order is one valid ARFF file.
    """
    head, body = f"{path}/header", f"{path}/data"
    header.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("error").text(head)
    data.select("line").write.mode("error").text(body)
    return head, body


def data_line(kinds: list, columns: list[str] | None = None) -> Column:
    """One ARFF data line per row of a text table, cells rendered by kind.

    Missing cells print ``?``; numeric cells print the double of the trimmed
    text as the shortest exact decimal without a trailing ``.0``; nominal
    cells print the trimmed text as an ARFF cell.  The cells go through one
    ``transform`` over an array, so the generated code stays small however
    wide the table is.
    """
    from plumage.functions.cells import quote_ident, sql_present_value
    from plumage.functions.text import sql_arff_cell, sql_plain_number_text

    columns = list(columns if columns is not None else [k.name for k in kinds])
    nominal = ", ".join("false" if k.kind == "numeric" else "true" for k in kinds)
    cells = ", ".join(quote_ident(c) for c in columns)
    render = (f"CASE WHEN t IS NULL THEN '?' WHEN get(array({nominal}), i) THEN {sql_arff_cell('t')} "
              f"ELSE {sql_plain_number_text('CAST(t AS DOUBLE)')} END")
    present = f"transform(array({cells}), x -> {sql_present_value('x')})"
    return F.expr(f"array_join(transform({present}, (t, i) -> {render}), ',')")
