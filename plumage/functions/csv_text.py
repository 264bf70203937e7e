"""Fields of CSV lines whose cells may be quoted, as Spark SQL text.

A field that starts with a double quote runs to its closing quote: commas
inside do not separate, two quotes stand for one, and the outer quotes are
dropped.  A quote further inside a field is an ordinary character.
"""

from __future__ import annotations

from plumage.functions.cells import sql_str

# Possessive repeats keep the matcher from going back, so long cells and wide lines stay cheap.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|)'


def sql_is_closed(line: str) -> str:
    """Whether every quoted field of the line has its closing quote."""
    pattern = sql_str(rf"(?s)\A{_FIELD}(?:,{_FIELD})*+\z")
    return f"(NOT contains({line}, '\"') OR {line} RLIKE {pattern})"


def sql_quoted_fields(line: str) -> str:
    """The fields of a line as an array of text, trailing empty ones included."""
    quoted = sql_str(rf'(?s)\A"({_INSIDE})"')
    value = (f"concat(replace(regexp_extract(f, {quoted}, 1), '\"\"', '\"'), "
             f"regexp_replace(f, {quoted}, ''))")
    tokens = f"regexp_extract_all(concat(',', {line}), {sql_str(rf'(?s),({_FIELD})')}, 1)"
    return (f"CASE WHEN contains({line}, '\"') "
            f"THEN transform({tokens}, f -> CASE WHEN startswith(f, '\"') THEN {value} ELSE f END) "
            f"ELSE split({line}, ',', -1) END")
