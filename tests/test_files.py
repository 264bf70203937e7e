"""Jobs over plain files, saved forests and vote files, on small files that the tests write."""

from __future__ import annotations

import csv
import hashlib
import os

import pytest

from plumage.functions.csv_text import sql_is_closed, sql_quoted_fields
from plumage.operators.schema import ColumnKind
from plumage.plans import conversion, models
from plumage.sources import arff


def test_quoted_fields(spark):
    """Well-formed lines split as Python's csv module splits them; a quote inside a field is a plain character."""
    lines = ['a,b,c', '"a,1","say ""hi""",c', '', ',,', '"",""""', 'größe,"ñ, ü"', '"' + "x," * 5000 + '"', "," * 2000]
    odd = {'a"b,"c"d': (True, ['a"b', "cd"]), '"open,b': (False, None), '"a""': (False, None)}
    df = spark.createDataFrame([(line,) for line in [*lines, *odd]], "line string")
    got = {r.line: (r.ok, r.f) for r in df.selectExpr(
        "line", f"{sql_is_closed('line')} ok", f"{sql_quoted_fields('line')} f").collect()}
    for line in lines:
        assert got[line] == (True, next(csv.reader([line]), None) or [""])
    for line, (ok, fields) in odd.items():
        assert got[line][0] == ok and (fields is None or got[line][1] == fields)


def _write(folder, **texts):
    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return str(folder)


def test_long_value_sets_stay_on_the_executors(spark):
    lines = spark.createDataFrame([("h", 1, "@relation r"), ("h", 2, "@ATTRIBUTE 'a {b' {x, 'y, z', \"w\"}"),
                                   ("h", 3, "@attribute n numeric"), ("h", 4, "@attribute c {}"), ("h", 5, "@data")],
                                  "file_name string, line_no int, line string")
    short = arff.read_header(lines, most_values=2)
    assert [(a.name, a.kind, a.values) for a in short.attributes] == [
        ("a {b", "nominal", None), ("n", "numeric", ()), ("c", "nominal", ())]
    assert arff.read_header(lines, most_values=4).attribute("a {b").values == ("x", "y, z", "w")
    declared = arff.declared_values(lines.where("line_no <> 2")).unionByName(
        spark.createDataFrame([("a {b", "x", 0)], "name string, value string, code int"))
    data = spark.createDataFrame([("x,1,?",), ("q,2,?",)], "line string")
    with pytest.raises(ValueError, match="undeclared value of a {b: q"):
        arff.require_declared(arff.read_arff(data, short), short, declared)
    arff.require_declared(arff.read_arff(data.limit(1), short), short, declared)


def test_declared_values_leave_their_line_behind(spark):
    lines = spark.createDataFrame([("h", 1, "@attribute id {a,b}")], "file_name string, line_no int, line string")
    declared = arff.declared_values(lines)
    assert sorted(map(tuple, declared.collect())) == [("id", "a", 0), ("id", "b", 1)]
    plan = declared._jdf.queryExecution().optimizedPlan().toString()
    spread = plan[plan.index("Generate posexplode"):].split("\n")
    # Neither the rows that the values are spread to nor the expressions above them hold the line.
    assert "line#" not in plan[:plan.index("Generate posexplode")] + spread[0]


def test_importance_laws(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    rows = {r.attribute: r.importance for r in models.forest_feature_importance(spark, folder).collect()}
    header = arff.read_header(spark.read.parquet(f"{folder}/arff_header_lines.parquet"))
    assert rows.keys() == set(header.names()) - {models.ID, models.LABEL}
    assert min(rows.values()) >= 0 and sum(rows.values()) == pytest.approx(1)


def test_round_trip_changes_nothing(spark, small_dir):
    assert conversion.arff_roundtrip(spark, small_dir).count() == 0


def test_kinds_of_string_columns_print_as_text(spark):
    df = spark.createDataFrame([("007", "007")], "a string, b string")
    line = arff.data_line([ColumnKind(1, "a", "numeric"), ColumnKind(2, "b", "string")])
    assert df.select(line).first()[0] == "7,007"
