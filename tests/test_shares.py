"""Share-of-total: the observation fixture, laws, and plans without Python UDFs."""

from __future__ import annotations

from pyspark.sql import functions as F

from plumage.operators import shares
from plumage.functions.cells import trimmed_group

HEADER = ["ID", "STATE_PROVINCE", "YEAR", "EFFORT_HRS", "ELEV", "Agelaius_phoeniceus",
          "Carpodacus_mexicanus", "Zero_bird"]
# Invented observation rows for the test.
ROWS = [("S1", "Ohio", "2008", "1.5", "10", "1", "3", "0"),
        ("S2", "Ohio", "2009", "?", "20", "0", "X", "0"),
        ("S3", "New York", "2009", "0.25", "high", "2", "7", "0"),
        ("S4", "Texas", "2010", "2", "30", "X", "-1", "0"),
        ("S5", "Maine", "2010", "1", "?", "0", "?", "0")]
MEASURES = ["Agelaius_phoeniceus", "Carpodacus_mexicanus", "Zero_bird"]


def observations(spark):
    return spark.createDataFrame(ROWS, ", ".join(f"{h} string" for h in HEADER))


def test_share_report_lines(spark):
    report = shares.report_lines(shares.relative_counts(
        observations(spark), trimmed_group(F.col("STATE_PROVINCE")), MEASURES))
    lines = [r.line for r in report.orderBy("line_no").collect()]
    assert lines == [
        "Agelaius_phoeniceus,Maine,0.0%", "Agelaius_phoeniceus,New York,66.66667%",
        "Agelaius_phoeniceus,Ohio,33.333336%", "Agelaius_phoeniceus,Texas,0.0%",
        "Carpodacus_mexicanus,Maine,0.0%", "Carpodacus_mexicanus,New York,70.0%",
        "Carpodacus_mexicanus,Ohio,30.000002%",
        "Zero_bird,Maine,0%", "Zero_bird,New York,0%", "Zero_bird,Ohio,0%", "Zero_bird,Texas,0%"]


def test_share_laws_on_data(spark, small_dir):
    from plumage.plans.checklists import species_state_shares
    rows = species_state_shares(spark, small_dir).collect()
    by_measure = {}
    for r in rows:
        by_measure.setdefault(r.measure, []).append(r)
    for m, rs in by_measure.items():
        total = rs[0].total
        assert sum(r.n for r in rs) == total
        if total > 0:
            assert abs(sum(r.pct for r in rs) - 100.0) < 1e-9


def test_unknown_or_repeated_measures(spark):
    import pytest
    df = observations(spark)
    with pytest.raises(ValueError):
        shares.group_counts(df, F.col("STATE_PROVINCE"), ["No_such_bird"])
    once = shares.group_counts(df, F.col("STATE_PROVINCE"), ["Zero_bird", "Zero_bird"]).count()
    assert once == 4


def test_subtotals_keep_null_group_apart(spark):
    df = spark.createDataFrame([("a", None, "2"), ("a", "", "3"), ("b", "x", "1")], "k string, g string, m string")
    out = shares.group_subtotals(shares.group_counts(df, trimmed_group(F.col("g")), ["m"])).collect()
    key = lambda t: (t[0] or "", t[1], t[2])
    got = sorted(((r.grp, r.is_total, r.n) for r in out), key=key)
    assert got == sorted([(None, False, 5), ("x", False, 1), (None, True, 6)], key=key)


def test_plans_have_no_python_udfs(spark, small_dir):
    from plumage.plans import checklists, conversion
    for job in (checklists.species_state_shares, checklists.cell_value_profile,
                checklists.validation_line_counts, conversion.nominal_value_domains):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_latest_revisions_match_brute_force(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/checklist_rows.parquet")
    cols = rows.columns
    rest = [c for c in cols if c not in ("SAMPLING_EVENT_ID", "loaded_at")]
    got = {tuple(r) for r in shares.latest_revisions(rows, "SAMPLING_EVENT_ID", "loaded_at").collect()}
    rank = lambda v: (0, "") if v is None else (1, v)
    best = {}
    for r in rows.collect():
        key = (r["loaded_at"], tuple(rank(r[c]) for c in rest))
        held = best.get(r["SAMPLING_EVENT_ID"])
        if held is None or key > held[0]:
            best[r["SAMPLING_EVENT_ID"]] = (key, tuple(r))
    assert got == {row for _, row in best.values()}
    assert len(got) == rows.select("SAMPLING_EVENT_ID").distinct().count()


def test_narrow_aggregation_matches_one_aggregate_per_column(spark, odd_dir):
    from plumage.functions.cells import has_lower_case, quote_ident, sql_lenient_count, sql_non_numeric
    from plumage.operators import schema
    from plumage.plans.dataset import ChecklistDataset
    ds = ChecklistDataset(spark, odd_dir)
    counts = [F.expr(f"sum(CASE WHEN {c} >= 0 THEN {c} END)").alias(m)
              for m in ds.measures for c in [sql_lenient_count(quote_ident(m))]]
    wide = ds.rows.groupBy(shares.state_group().alias("grp")).agg(*counts).collect()
    expected = {(m, r["grp"]): r[m] for r in wide for m in ds.measures if r[m] is not None}
    found = shares.group_counts(ds.rows, shares.state_group(), ds.measures).collect()
    assert len(found) == len(expected) and {(r.measure, r.grp): r.n for r in found} == expected

    cols = [c for c in ds.rows.columns if c != "loaded_at"]
    flags = ds.rows.agg(*[F.expr(f"bool_or({sql_non_numeric(quote_ident(c))})").alias(c) for c in cols]).first()
    expected = [(i + 1, c, bool(flags[c] or has_lower_case(c))) for i, c in enumerate(cols)]
    kinds = schema.collect_kinds(schema.infer_kinds(ds.rows, columns=cols))
    assert [(k.pos, k.name, k.nominal) for k in kinds] == expected
    empty = schema.collect_kinds(schema.infer_kinds(ds.rows.limit(0), columns=cols))
    assert [k.nominal for k in empty] == [has_lower_case(c) for c in cols]

    lines = ds.wide_from_lines(ds.valid_raw_lines(), keep=("file_name",))
    flags = lines.groupBy("file_name").agg(*[
        F.expr(f"bool_or({sql_non_numeric(quote_ident(c))})").alias(c) for c in ds.header]).collect()
    expected = {(r["file_name"], c): bool(r[c] or has_lower_case(c)) for r in flags for c in ds.header}
    by_file = schema.infer_kinds(lines, columns=ds.header, by="file_name").collect()
    assert len(by_file) == len(expected)
    assert {(r["file_name"], r["name"]): r["kind"] == schema.NOMINAL for r in by_file} == expected
