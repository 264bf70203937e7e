"""Number and cell text in the formats the files use.

Spark prints doubles and floats the way the JVM does: the shortest digits
that read back, with E notation below 0.001 and from 10^7 up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: Column | str) -> Column:
    """Shortest round-tripping text of a double, with at least one digit after the point (``1.0``)."""
    return _col(x).cast("double").cast("string")


def plain_number_text(x: Column | str) -> Column:
    """Shortest round-tripping text of a double without a trailing ``.0`` (``2``, ``0.25``)."""
    return F.regexp_replace(double_text(x), r"\.0\z", "")


def _float32(c: Column) -> Column:
    # Through double first: a direct long-to-float cast can be folded away by the optimizer.
    return c.cast("double").cast("float")


def percent_text(n: Column | str, total: Column | str) -> Column:
    """Share of ``n`` in ``total`` as float32 percent text.

    float32(n) / float32(total) * float32(100) is evaluated in float32 and
    printed as the shortest decimal that reads back to that float, then ``%``.
    A zero total prints ``0%``.
    """
    n, total = _col(n), _col(total)
    ratio = (_float32(n) / _float32(total)).cast("float")
    pct = (ratio * F.lit(100).cast("float")).cast("float")
    return F.when(total == 0, F.lit("0%")).otherwise(F.concat(pct.cast("string"), F.lit("%")))


# Characters that force an ARFF cell into single quotes (besides empty, ``?`` and a leading ``@``).
_ARFF_QUOTE_TRIGGER = r"[\s,{}'\"\\%]"
# Characters escaped with a backslash inside a quoted ARFF cell, and the replacement.
_ARFF_ESCAPE_CLASS = r"([\\'\"%])"
_ARFF_ESCAPE_WITH = r"\\$1"
# Escapes written inside a quoted ARFF cell, backslash first.
ARFF_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("%", "\\%"),
                 ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def arff_cell(value: Column | str) -> Column:
    """Text of one ARFF cell: ``?`` for null, quoted and escaped when needed."""
    v = _col(value)
    escaped = F.regexp_replace(v, _ARFF_ESCAPE_CLASS, _ARFF_ESCAPE_WITH)
    for raw, esc in ARFF_ESCAPES[4:]:
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    needs_quotes = (v == "") | (v == "?") | v.startswith("@") | v.rlike(_ARFF_QUOTE_TRIGGER)
    return (F.when(v.isNull(), F.lit("?"))
            .when(needs_quotes, F.concat(F.lit("'"), escaped, F.lit("'")))
            .otherwise(v))


def arff_unquote(token: Column | str) -> Column:
    """Inverse of ``arff_cell`` for a quoted token: strip the quotes and undo escapes.

    The text between the quotes is cut at each escaped backslash, the other
    escapes are undone piece by piece, and the pieces are joined with one
    backslash, so ``\\\\t`` stays a backslash followed by ``t``.
    """
    t = _col(token)
    inner = F.regexp_replace(F.regexp_replace(t, r"\A'", ""), r"'\z", "")
    pieces = F.split(inner, r"\\\\", -1)

    def undo(p: Column) -> Column:
        for raw, esc in ARFF_ESCAPES[1:]:
            p = F.replace(p, F.lit(esc), F.lit(raw))
        return p

    return F.array_join(F.transform(pieces, undo), "\\")


def sql_plain_number_text(x: str) -> str:
    """SQL text of ``plain_number_text``."""
    return f"regexp_replace(CAST(CAST({x} AS DOUBLE) AS STRING), r'\\.0\\z', '')"


def sql_arff_cell(v: str) -> str:
    """SQL text of ``arff_cell`` for the SQL expression ``v``."""
    escaped = f"regexp_replace({v}, {sql_lit(_ARFF_ESCAPE_CLASS)}, {sql_lit(_ARFF_ESCAPE_WITH)})"
    for raw, esc in ARFF_ESCAPES[4:]:
        escaped = f"replace({escaped}, {sql_lit(raw)}, {sql_lit(esc)})"
    needs = (f"({v} = '' OR {v} = '?' OR startswith({v}, '@') OR "
             f"{v} RLIKE {sql_lit(_ARFF_QUOTE_TRIGGER)})")
    return (f"CASE WHEN {v} IS NULL THEN '?' WHEN {needs} THEN concat('\\'', {escaped}, '\\'') "
            f"ELSE {v} END")


def sql_lit(text: str) -> str:
    """A SQL string literal with backslash escapes for any character."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\r":
            out.append("\\r")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"
