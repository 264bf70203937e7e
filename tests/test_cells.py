"""Golden cases for the cell rules, number text, ARFF cells and keyed draws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumage.functions.cells import field_count, lenient_count, split_fields
from plumage.functions.text import arff_cell, arff_unquote, percent_text, plain_number_text


def test_lenient_count(spark):
    cases = {"3": 3, "+3": 3, "-2": -2, " 3": 0, "3 ": 0, "X": 0, "?": 0, "": 0,
             "2.0": 0, "2147483648": 0, "2147483647": 2147483647, None: 0, "007": 7}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.n for r in df.select("c", lenient_count("c").alias("n")).collect()}
    assert got == cases


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", 3), ("a,,c", 3), ("a,b,c,,", 3), ("a,b,", 2), ("a,b", 2), ("a,b,c,d", 4),
    ('a,"b,x",c', 4), ("", 1), (",,", 0), ("a,b,\r", 3), ("a,,,\r", 4)])
def test_field_count(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(
        field_count("line").alias("n"), F.size(split_fields("line")).alias("s")).first()
    assert row.n == fields and row.s == fields


def test_split_keeps_fields_verbatim(spark):
    row = spark.createDataFrame([(" a, b ,,c,,",)], "line string").select(
        split_fields("line").alias("f")).first()
    assert row.f == [" a", " b ", "", "c"]


def test_percent_text_golden(spark):
    df = spark.createDataFrame([(2, 3), (3, 10), (1, 3), (0, 0), (0, 5), (5, 0)], "n long, t long")
    got = [r.p for r in df.select(percent_text("n", "t").alias("p")).collect()]
    assert got == ["66.66667%", "30.000002%", "33.333336%", "0%", "0.0%", "0%"]


def test_percent_text_is_float32_arithmetic(spark):
    # Every share of small totals, plus large totals, against NumPy float32.
    rng = np.random.default_rng(7)
    pairs = [(n, t) for t in range(1, 60) for n in range(0, t + 1)]
    pairs += [(int(rng.integers(0, t)), int(t)) for t in rng.integers(10**6, 10**10, 400)]
    df = spark.createDataFrame(pairs, "n long, t long")
    rows = df.select("n", "t", percent_text("n", "t").alias("p")).collect()
    for r in rows:
        want = np.float32(np.float32(r.n) / np.float32(r.t)) * np.float32(100)
        text = r.p[:-1]
        assert np.float32(float(text)) == want, (r.n, r.t, text)
        if want >= np.float32(0.001):
            assert float(text) == float(np.format_float_positional(want, unique=True)), (r.n, r.t, text)


@pytest.mark.parametrize("value,cell", [
    (None, "?"), ("?", "'?'"), ("", "''"), ("a,b", "'a,b'"), ("O'Hare", "'O\\'Hare'"),
    ("5%", "'5\\%'"), ("x\ny", "'x\\ny'"), ("@data", "'@data'"), ("Québec", "Québec"),
    ("plain", "plain"), ("a b", "'a b'"), ("back\\slash", "'back\\\\slash'")])
def test_arff_cell(spark, value, cell):
    row = spark.createDataFrame([(value,)], "v string").select(arff_cell("v").alias("c")).first()
    assert row.c == cell


def test_arff_cells_round_trip(spark):
    values = ["?", "", "a,b", "O'Hare", "5%", "x\ny", "t\tab", "cr\r", "\\t", "\\\\\\t'", 'q"', "{x}"]
    df = spark.createDataFrame([(v,) for v in values], "v string").withColumn("c", arff_cell("v"))
    back = df.select("v", arff_unquote("c").alias("b")).collect()
    assert all(r.v == r.b for r in back)


def test_plain_number_text(spark):
    df = spark.createDataFrame([(2.0,), (0.25,), (-0.5,), (123456.0,), (1e-4,)], "x double")
    got = [r.t for r in df.select(plain_number_text("x").alias("t")).collect()]
    assert got == ["2", "0.25", "-0.5", "123456", "1.0E-4"]
