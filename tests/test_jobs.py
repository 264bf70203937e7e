"""Jobs over the smallest tables against plain Python that works from the raw lines."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from plumage.plans import checklists, conversion, models
from plumage.session import scratch_path
from plumage.sources import arff
from plumage.streaming.jobs import arff_append_stream

CONTROLS = "".join(map(chr, range(0x21)))
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?").fullmatch
LABEL = "Agelaius_phoeniceus"


def _cell(value):
    """An ARFF cell as the format describes it."""
    if value is None:
        return "?"
    if value not in ("", "?") and value[0] != "@" and not re.search(r"[\s,{}'\"\\%]", value):
        return value
    for raw, escaped in (("\\", "\\\\"), ("'", "\\'"), ('"', '\\"'), ("%", "\\%"), ("\t", "\\t"), ("\n", "\\n"),
                         ("\r", "\\r")):
        value = value.replace(raw, escaped)
    return f"'{value}'"


class _Raw:
    """Fields, kinds and value sets of the headerless files, by plain loops."""

    def __init__(self, folder):
        side = {r["file_name"]: r["line"] for r in pq.read_table(f"{folder}/side_files.parquet").to_pylist()}
        self.names = [n.strip(CONTROLS) for n in side["header/checklists.header"].split(",")]
        self.forced = {int(p) for p in side["options/nominal.columns"].split(",")}
        self.measures = list(dict.fromkeys(n.strip(CONTROLS) for n in side["species/report.species"].split(",")))
        self.lines = pq.read_table(f"{folder}/checklist_text.parquet").to_pylist()
        self.rows = []
        for r in self.lines:
            fields = r["line"].rstrip(",").split(",")
            if r["file_name"].startswith("raw/") and len(fields) == len(self.names):
                cells = [f.strip(CONTROLS) for f in fields]
                self.rows.append((r["file_name"], [None if c in ("", "?") else c for c in cells]))
        self.nominal, self.files = [], []
        for i, name in enumerate(self.names):
            held = defaultdict(set)
            for file_name, cells in self.rows:
                if cells[i] is not None:
                    held[cells[i]].add(file_name)
            self.nominal.append(name != name.upper() or not all(map(NUMBER, held)))
            self.files.append(held)

    def values(self, i):
        return sorted(self.files[i], key=str.encode)

    def line(self, cells):
        return ",".join(_cell(c) if c is None or nominal else repr(float(c)).removesuffix(".0")
                        for c, nominal in zip(cells, self.nominal))


@pytest.fixture(scope="module")
def raw(small_dir):
    return _Raw(small_dir)


def test_kinds(spark, small_dir, raw):
    kinds = [(i + 1, n, "nominal" if k else "numeric") for i, (n, k) in enumerate(zip(raw.names, raw.nominal))]
    assert sorted(map(tuple, conversion.kinds_file_roundtrip(spark, small_dir).collect())) == kinds
    assert sorted(map(tuple, conversion.forced_nominal_kinds(spark, small_dir).collect())) == [
        (p, n, "nominal" if p in raw.forced else k, p in raw.forced) for p, n, k in kinds]
    merged = conversion.merge_column_kinds_by_file(spark, small_dir).select("pos", "name", "kind")
    assert sorted(map(tuple, merged.collect())) == kinds


def test_value_sets(spark, small_dir, raw):
    expected = sorted((i + 1, name, value, code, len(raw.files[i][value])) for i, name in enumerate(raw.names)
                      if raw.nominal[i] for code, value in enumerate(raw.values(i)))
    assert sorted(map(tuple, conversion.merge_nominal_domains_by_file(spark, small_dir).collect())) == expected
    assert sorted(map(tuple, conversion.nominal_value_domains(spark, small_dir).collect())) == [
        row[:4] for row in expected]


def test_arff_lines(spark, small_dir, raw):
    header = ["@relation observations", *[
        f"@attribute {_cell(n)} " + ("{" + ",".join(map(_cell, raw.values(i))) + "}" if raw.nominal[i] else "numeric")
        for i, n in enumerate(raw.names)], "@data"]
    assert sorted(map(tuple, conversion.arff_header_from_csv(spark, small_dir).collect())) == [
        (i + 1, line) for i, line in enumerate(header)]
    data = Counter(raw.line(cells) for _, cells in raw.rows)
    assert Counter(r.line for r in conversion.arff_data_from_csv(spark, small_dir).collect()) == data
    whole = conversion.csv_to_arff_conversion(spark, small_dir).collect()
    assert Counter(r.line for r in whole if r.section == "data") == data
    assert [r.line for r in whole if r.section == "header"] == header


def test_wide_table_as_arff_keeps_its_cells(spark, small_dir):
    table = pq.read_table(f"{small_dir}/checklist_rows.parquet").drop(["loaded_at"]).to_pylist()
    lines = conversion.checklist_table_to_arff(spark, small_dir)
    header = arff.parse_header([r.line for r in lines.where("section = 'header'").collect()])
    back = arff.read_arff(lines.where("section = 'data'"), header)
    typed = conversion.apply_column_kinds(spark, small_dir)
    for df in (back, typed):
        assert df.columns == list(table[0]) and df.count() == len(table)
    for name in ("COMMENTS", "COUNTY", "EFFORT_HRS", LABEL):
        cells = [(r[name] or "").strip(CONTROLS) for r in table]
        numeric = header.attribute(name).kind == "numeric"
        expected = Counter(None if c in ("", "?") else float(c) if numeric else c for c in cells)
        assert Counter(r[0] for r in back.select(name).collect()) == expected
        assert Counter(r[0] for r in typed.select(name).collect()) == expected


def test_line_ids(spark, small_dir, raw):
    offsets, expected = Counter(), set()
    for r in sorted(raw.lines, key=lambda r: (r["file_name"], r["line_no"])):
        expected.add((r["file_name"], offsets[r["file_name"]]))
        offsets[r["file_name"]] += len(r["line"].encode()) + 1
    rows = checklists.raw_line_row_ids(spark, small_dir).collect()
    assert {(r.file_name, r.offset) for r in rows} == expected
    assert len({r.row_id for r in rows}) == len(rows) == len(raw.lines) and min(r.row_id for r in rows) >= 0


def test_share_report_from_lines(spark, small_dir, raw):
    state, sums = raw.names.index("STATE_PROVINCE"), Counter()
    for r in raw.lines:
        if r["file_name"].startswith("raw/"):
            fields = r["line"].rstrip(",").split(",")
            for measure in raw.measures:
                i = raw.names.index(measure)
                text = fields[i] if i < len(fields) else ""
                n = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31 else 0
                if n >= 0:
                    group = (fields[state] if state < len(fields) else "").strip(CONTROLS) or None
                    sums[measure, group] += n
    rows = checklists.species_state_share_report(spark, small_dir).collect()
    assert {(r.measure, r.grp): r.n for r in rows} == dict(sums)
    totals = Counter()
    for (measure, _), n in sums.items():
        totals[measure] += n
    for r in rows:
        assert r.total == totals[r.measure]
        assert r.pct == pytest.approx(100 * r.n / r.total if r.total else 0)
        assert float(r.pct_text.removesuffix("%")) == pytest.approx(r.pct, rel=1e-5)


@pytest.fixture(scope="module")
def export(spark, small_dir):
    """Attributes and text cells of the ARFF export."""
    header = arff.read_header(spark.read.parquet(f"{small_dir}/arff_header_lines.parquet"))
    lines = [r["line"] for r in pq.read_table(f"{small_dir}/arff_data_lines.parquet").to_pylist()]
    cells = [re.findall(r"('(?:[^'\\]|\\.)*'|[^,]+)(?:,|$)", line) for line in lines
             if line.strip() and not line.startswith("%")]
    unquote = lambda c: None if c == "?" else re.sub(r"\\(.)", r"\1", c[1:-1]) if c[0] == "'" else c
    return header, [[unquote(c) for c in row] for row in cells]


def test_encoded_export(spark, small_dir, export):
    header, rows = export
    expected = Counter()
    for row in rows:
        for a, cell in zip(header.attributes[1:], row[1:]):
            value = None if cell is None else float(a.values.index(cell) if a.nominal else cell)
            expected[int(row[0]), a.name, value, a.name == LABEL] += 1
    assert Counter(map(tuple, models.encode_nominal_features(spark, small_dir).collect())) == expected


def test_label_classes_and_votes(spark, small_dir, export):
    header, rows = export
    at, values = header.names().index(LABEL), header.attribute(LABEL).values
    counts = Counter(row[at] for row in rows)
    known = len(rows) - counts[None]
    found = {r.class_value: (r.class_index, r.n_rows, r.share) for r in
             models.label_class_counts(spark, small_dir).collect()}
    assert found == {v: (None, n, None) if v is None else (values.index(v), n, pytest.approx(n / known))
                     for v, n in counts.items()}
    draw = lambda i: int(hashlib.md5(f"1000:split:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
    held_out = sum(row[at] is not None and draw(int(row[0])) < 0.2 for row in rows)
    assert sorted(map(tuple, models.votes_per_tree(spark, small_dir).collect())) == [(t, held_out) for t in range(10)]
    trees = models.train_forest_model(spark, small_dir).collect()
    assert [t.tree_id for t in trees] == list(range(10)) and all(t.num_nodes >= 1 for t in trees)


def test_score_and_vote_lines(spark, small_dir):
    votes = defaultdict(list)
    clean = Counter()
    for r in pq.read_table(f"{small_dir}/vote_lines.parquet").to_pylist():
        row_id, pair = r["line"].split()
        prediction, label = map(float, pair.split(","))
        votes[int(row_id)].append((prediction, label))
        clean[int(r["file_name"].rsplit("-", 1)[1]), f"{int(row_id)}\t{prediction!r},{label!r}"] += 1
    found = {r.row_id: r.line.split(",") for r in models.score_lines_text(spark, small_dir).collect()}
    assert found.keys() == votes.keys()
    for row_id, (text_id, mean, label) in found.items():
        assert int(text_id) == row_id and "." in mean
        assert float(mean) == pytest.approx(sum(p for p, _ in votes[row_id]) / len(votes[row_id]))
        assert label == repr(min(label for _, label in votes[row_id]))
    assert Counter(map(tuple, models.normalize_vote_files(spark, small_dir).collect())) == clean


def test_every_streamed_header_accepts_the_lines_so_far(spark):
    """A numeric column turns nominal in the third batch; its earlier numbers must be declared then."""
    base = scratch_path(spark, "arff-values-test")
    spark.createDataFrame([("header/checklists.header", "ID,NOTE")], "file_name string, line string") \
        .write.parquet(f"{base}/in/side_files.parquet")
    # Made-up lines, one batch each.
    for i, line in enumerate(["1,1.50", "2,007", "3,high", "4,1.50", "5,?"]):
        spark.createDataFrame([("raw/a.csv", i + 1, line)], "file_name string, line_no long, line string") \
            .coalesce(1).write.mode("append").parquet(f"{base}/in/checklist_text.parquet")
        # Resuming after every batch must neither lose nor repeat lines.
        rows = arff_append_stream(spark, f"{base}/in", f"{base}/out", f"{base}/checkpoint", 1).collect()
        last = max(r.epoch for r in rows if r.section == "header")
        header = arff.parse_header([r.line for r in sorted(
            (r for r in rows if r.section == "header" and r.epoch == last), key=lambda r: r.line_no)])
        data = spark.createDataFrame([(r.line,) for r in rows if r.section == "data"], "line string")
        assert arff.read_arff(data, header).count() == i + 1
    assert header.attribute("NOTE").values == ("1.5", "1.50", "7", "high")
