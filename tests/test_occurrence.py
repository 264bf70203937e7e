"""Counts of species found together, on rows that the tests build."""

from __future__ import annotations

from itertools import combinations

from plumage.operators.occurrence import cooccurrence


def _found(cell: str | None) -> bool | None:
    if cell is None or cell.strip() in ("", "?") or cell.startswith("-"):
        return None
    return cell == "X" or cell.isdigit() and int(cell) > 0


def test_pairs_are_counted_within_tasks(spark):
    cells = ["X", "3", "0", None, "?", " ", "-1", "some"]
    rows = [tuple(cells[(i * k + i // 7) % 8] for k in (1, 3, 5, 2)) for i in range(300)]
    table = spark.createDataFrame(rows, "b string, a string, `é` string, c string").repartition(5)
    expected = {}
    for x, y in combinations(range(4), 2):
        x, y = sorted((x, y), key=lambda i: "baéc"[i].encode())
        pairs = [(_found(r[x]), _found(r[y])) for r in rows]
        pairs = [p for p in pairs if None not in p]
        expected["baéc"[x], "baéc"[y]] = (len(pairs), sum(p for p, _ in pairs), sum(q for _, q in pairs),
                                          sum(p and q for p, q in pairs))
    result = cooccurrence(table, ["b", "a", "é", "c"])
    assert {(r.species_a, r.species_b): (r.n_checklists, r.n_a, r.n_b, r.n_both) for r in result.collect()} == expected
    # One row per pair of species on each checklist would make the work grow with the square of a checklist's length.
    assert "inline" not in result._jdf.queryExecution().executedPlan().toString()
    nothing = cooccurrence(table.limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in nothing] == [("a", "b", 0, 0, 0, 0, None)]
