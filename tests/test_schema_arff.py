"""Kinds, value sets, the kinds file and ARFF writing and reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plumage.operators import schema
from plumage.sources import arff
from tests.test_shares import HEADER, observations


def test_fixture_kinds(spark):
    kinds = schema.collect_kinds(schema.infer_kinds(observations(spark), columns=HEADER))
    got = {k.name: k.kind for k in kinds}
    assert got == {"ID": "nominal", "STATE_PROVINCE": "nominal", "YEAR": "numeric",
                   "EFFORT_HRS": "numeric", "ELEV": "nominal", "Agelaius_phoeniceus": "nominal",
                   "Carpodacus_mexicanus": "nominal", "Zero_bird": "nominal"}


def test_all_missing_column_is_numeric_and_order_free(spark):
    df = spark.createDataFrame([("?", " 1 "), (None, "2e3"), ("", ".5")], "A string, B string")
    assert [k.kind for k in schema.collect_kinds(schema.infer_kinds(df))] == ["numeric", "numeric"]
    more = df.unionByName(spark.createDataFrame([(" x", "1")], "A string, B string"))
    assert [k.kind for k in schema.collect_kinds(schema.infer_kinds(more.repartition(3)))] == \
        ["nominal", "numeric"]


def test_fixture_arff_header(spark):
    df = observations(spark)
    kinds = schema.collect_kinds(schema.infer_kinds(df, columns=HEADER))
    domains = schema.nominal_domains(df, kinds, HEADER)
    lines = [r.line for r in arff.header_lines(spark, kinds, domains, "observations")
             .orderBy("line_no").collect()]
    assert lines == [
        "@relation observations",
        "@attribute ID {S1,S2,S3,S4,S5}",
        "@attribute STATE_PROVINCE {Maine,'New York',Ohio,Texas}",
        "@attribute YEAR numeric",
        "@attribute EFFORT_HRS numeric",
        "@attribute ELEV {10,20,30,high}",
        "@attribute Agelaius_phoeniceus {0,1,2,X}",
        "@attribute Carpodacus_mexicanus {-1,3,7,X}",
        "@attribute Zero_bird {0}",
        "@data"]


def test_merge_kinds_and_domains(spark):
    def kinds_of(bits):
        return spark.createDataFrame([(i + 1, f"c{i}", "nominal" if b == "1" else "numeric")
                                      for i, b in enumerate(bits)], "pos int, name string, kind string")
    merged = schema.merge_kinds(kinds_of("10110110110"), kinds_of("01000000000"))
    bits = "".join("1" if r.kind == "nominal" else "0" for r in merged.orderBy("pos").collect())
    assert bits == "11110110110"
    with pytest.raises(ValueError):
        schema.merge_kinds(kinds_of("101"), kinds_of("1010"))
    a = spark.createDataFrame([(1, "habitat", v, 0) for v in ["marsh", "Reed bed", "dune", "Shore"]],
                              "pos int, name string, value string, code int")
    b = spark.createDataFrame([(1, "habitat", v, 0) for v in ["31", "12", "7", "204"]],
                              "pos int, name string, value string, code int")
    united = [r.value for r in schema.merge_domains(a, b).orderBy("code").collect()]
    assert united == ["12", "204", "31", "7", "Reed bed", "Shore", "dune", "marsh"]


def test_codes_match_window_ranking(spark):
    # Brute force: codes from the distributed numbering equal a plain dense rank.
    from pyspark.sql import Window
    rows = [(p, f"v{(p * 7 + i * 13) % 97:03d}") for p in range(1, 5) for i in range(200)]
    values = spark.createDataFrame(rows, "pos int, value string").distinct().repartition(7)
    got = {(r.pos, r.value): r.code for r in schema.with_codes(values).collect()}
    want = {(r.pos, r.value): r.c for r in values.select(
        "pos", "value", (F.dense_rank().over(Window.partitionBy("pos").orderBy("value")) - 1).alias("c"))
        .collect()}
    assert got == want


def test_arff_reader_rejects_bad_rows(spark):
    header = arff.parse_header(["@relation r", "@attribute a {x,y}", "@attribute b numeric", "@data"])
    ok = spark.createDataFrame([("x,1",), ("% comment",), ("  ",), ("?,?",)], "line string")
    assert arff.read_arff(ok, header).count() == 2
    for bad in ["z,1", "x,1,2"]:
        with pytest.raises(Exception):
            arff.read_arff(spark.createDataFrame([(bad,)], "line string"), header).collect()


def test_header_parse_keeps_declared_order():
    h = arff.parse_header(["% c", "@relation 'r x'", "@attribute moult {none,partial}",
                           "@attribute habitat {shore,MARSH,dune}",
                           "@attribute 'New Col' {'a b','c\\'d'}", "@attribute n REAL", "@data"])
    assert h.relation == "r x"
    assert h.attribute("habitat").values == ("shore", "MARSH", "dune")
    assert h.attribute("New Col").values == ("a b", "c'd")
    assert not h.attribute("n").nominal


def test_long_and_empty_arff_cells(spark):
    long = "'" + "a, b" * 15_000 + "'"
    rows = spark.createDataFrame([(f"{long},2",), (",a",), ("a,,",), ("7",)], "line string")
    found = [r[0] for r in rows.select(arff.cells("line")).collect()]
    assert found == [[long, "2"], ["", "a"], ["a", "", ""], ["7"]]
    assert rows.where("line = '7'").select(arff.first_cell_id("line")).first()[0] == 7


def test_cell_rules_are_compiled_once_for_all_columns(spark):
    columns = [f"Species_{i}" for i in range(20)] + [f"PLACE_{i}" for i in range(20)]
    table = spark.createDataFrame([("1 ",) * 40, ("?",) * 40, ("x",) * 40], ", ".join(f"{c} string" for c in columns))
    kinds = schema.collect_kinds(schema.infer_kinds(table, columns))
    assert all(k.nominal for k in kinds)
    values = schema.nominal_values(table, kinds)
    assert {(r.pos, r.name, r.value) for r in values.collect()} == {
        (i + 1, c, v) for i, c in enumerate(columns) for v in ("1", "x")}
    for result in (schema.infer_kinds(table, columns), values, schema.approx_domain_sizes(table, kinds),
                   schema.cell_profile(table, columns), schema.apply_kinds(table, kinds)):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") < 10
