"""Cell-level rules for text tables, as Spark SQL expressions.

Lines are split the way the original line-based jobs split them: at every
comma, ignoring quotes, with trailing empty fields dropped.  Counts are read
leniently, kinds are decided by a fixed number pattern, and values are trimmed
of the control and space characters U+0000-U+0020.

Each rule exists as SQL text (``sql_*``, taking the SQL of its input) and as a
Column.  Jobs over tables of a thousand columns build their per-column
expressions as text and hand each to Spark in one call: constructing them
call by call through the Python API costs dozens of round trips per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a number when it fully matches this pattern.
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Characters removed by trimming: U+0000 through U+0020 (controls and space).
_TRIM_RE = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Missing: the cell trims to empty or to a single question mark.
_MISSING_RE = r"\A[\x00-\x20]*\??[\x00-\x20]*\z"
# Present numbers, allowing the padding that trimming removes.
_PADDED_NUMBER_RE = r"\A[\x00-\x20]*" + NUMBER_PATTERN + r"[\x00-\x20]*\z"
# A count cell is an optional sign followed by ASCII digits (32-bit range checked by the cast).
_INT_RE = r"\A[+-]?[0-9]+\z"


def quote_ident(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_str(text: str) -> str:
    """A raw SQL string literal (no backslash processing)."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + text + "'"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_trim(c: str) -> str:
    """Remove leading and trailing U+0000-U+0020 (Spark's ``trim`` keeps tabs).

    Text whose first and last characters come after the space is left as it is, without a pattern search.
    """
    return (f"CASE WHEN {c} >= '!' AND substring({c}, -1) >= '!' THEN {c} "
            f"ELSE regexp_replace({c}, {sql_str(_TRIM_RE)}, '') END")


def sql_is_missing(c: str) -> str:
    """Null, or text that trims to empty or ``?``; only text that starts like that is searched."""
    return (f"({c} IS NULL OR ({c} < '!' OR ({c} >= '?' AND {c} < '@')) "
            f"AND {c} RLIKE {sql_str(_MISSING_RE)})")


def sql_non_numeric(c: str) -> str:
    """Present, and its trimmed text is not a number."""
    return f"(NOT {sql_is_missing(c)} AND NOT {c} RLIKE {sql_str(_PADDED_NUMBER_RE)})"


def sql_lenient_int(c: str) -> str:
    """The int32 the untrimmed text spells, else null (padded, decimal, overflow, X, ?)."""
    return f"CASE WHEN {c} RLIKE {sql_str(_INT_RE)} THEN try_cast({c} AS INT) END"


def sql_lenient_count(c: str) -> str:
    """Lenient count: every unreadable cell counts 0."""
    return f"coalesce({sql_lenient_int(c)}, 0)"


def sql_counted(c: str) -> str:
    """The lenient count, null where it is negative."""
    return f"nullif(greatest({sql_lenient_count(c)}, -1), -1)"


def sql_found(c: str) -> str:
    """1 where the species was found (``X``, or a count above 0), 0 where not, null for missing or negative cells."""
    return (f"CASE WHEN {sql_is_missing(c)} OR {sql_lenient_count(c)} < 0 THEN CAST(NULL AS INT) "
            f"WHEN {c} = 'X' OR {sql_lenient_count(c)} > 0 THEN 1 ELSE 0 END")


def sql_present_value(c: str) -> str:
    """The trimmed text of a present cell, null for a missing one."""
    return f"CASE WHEN {sql_is_missing(c)} THEN CAST(NULL AS STRING) ELSE {sql_trim(c)} END"


def sql_long_cells(columns: list[str]) -> str:
    """A generator of ``pos, col``: every text cell of a row with its column's 0-based place in ``columns``.

    Rules applied to ``col`` afterwards are compiled once, not once per column.
    """
    cells = ", ".join(f"CAST({quote_ident(c)} AS STRING)" for c in columns)
    return f"posexplode(array({cells}))"


def trim_ctl(c: Column | str) -> Column:
    return F.regexp_replace(_c(c), _TRIM_RE, "")


def null_if_empty(c: Column | str) -> Column:
    c = _c(c)
    return F.when(c != "", c)


def trimmed_group(c: Column | str) -> Column:
    """A group key: trimmed text, with null or empty mapped to null; case kept."""
    return null_if_empty(trim_ctl(c))


def is_missing(c: Column | str) -> Column:
    c = _c(c)
    return c.isNull() | c.rlike(_MISSING_RE)


def is_number_token(token: Column | str) -> Column:
    """True when the (already trimmed) token fully matches the number pattern."""
    return _c(token).rlike(r"\A" + NUMBER_PATTERN + r"\z")


def is_non_numeric_cell(c: Column | str) -> Column:
    c = _c(c)
    return ~is_missing(c) & ~c.rlike(_PADDED_NUMBER_RE)


def lenient_int(c: Column | str) -> Column:
    c = _c(c)
    return F.when(c.rlike(_INT_RE), c.try_cast("int"))


def lenient_count(c: Column | str) -> Column:
    return F.coalesce(lenient_int(c), F.lit(0))


def split_fields(line: Column | str) -> Column:
    """Split at every comma (quotes ignored) and drop trailing empty fields.

    An empty line gives one empty field; a line of only commas gives none.
    """
    line = _c(line)
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def field_count(line: Column | str) -> Column:
    """Number of fields ``split_fields`` gives, computed without building the array."""
    line = _c(line)
    stripped = F.regexp_replace(line, r",+\z", "")
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    return F.when((stripped == "") & (line != ""), F.lit(0)).otherwise(commas + 1).cast("int")


def field(fields: Column | str, pos: int) -> Column:
    """The 1-based field ``pos`` of a split line, null when the line is too short."""
    return F.get(_c(fields), pos - 1)


def has_lower_case(name: str) -> bool:
    """Names that differ from their upper-case form are nominal whatever they hold."""
    return name != name.upper()
