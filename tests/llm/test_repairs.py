"""Periodic runs, conversation repair and language identification against brute force or held-out texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from plumage.llm import conversation_repair, jobs, language_codes, periodic_runs

# --- periodic runs -------------------------------------------------------


def _runs_by_brute_force(words, shortest, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > at and end - at + period >= max(shortest, repeats * period):
                found.setdefault((at - period, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force():
    draw, found = random.Random(7), 0
    for _ in range(1500):
        size, kinds = draw.randint(0, 150), draw.choice([1, 2, 3, 30])
        words = [str(draw.randrange(kinds)) for _ in range(size)]
        for _ in range(draw.randint(0, 4) if size else 0):
            start, period = draw.randrange(size), draw.randint(1, 30)
            for i in range(start + period, min(size, start + period * draw.randint(2, 8))):
                words[i] = words[i - period]
        shortest = draw.choice([2, 6, 9, 24, 24])
        runs = periodic_runs.find_runs(words, shortest=shortest)
        assert runs == _runs_by_brute_force(words, shortest, 3)
        found += len(runs)
    assert found > 1000


def test_runs_of_documents(spark):
    # Invented texts: no words, one word repeated, a block repeated after other words, a very long text.
    block = "one two three four five six seven eight nine ten "
    texts = [None, "", " \t", "word", "la " * 30, "and so " + block * 3 + "end", "a b " * 100_000]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, runs array<int>")
    found = periodic_runs.find_periodic_runs(docs)
    rows = {r.doc_id: r for r in periodic_runs.summarize_runs(found).collect()}
    empty = hashlib.sha256().hexdigest()
    assert all(tuple(rows[i])[1:] == (0, None, None, None, None, empty, empty) for i in range(3))
    assert tuple(rows[4])[1:6] == (1, 0, 30, 1, 30000)
    assert tuple(rows[5])[1:6] == (1, 2, 30, 10, 3000)
    assert rows[5].runs_sha256 == hashlib.sha256(b"2,30,10\n").hexdigest()
    assert rows[5].collapsed_sha256 == hashlib.sha256(f"and so {block}end".encode()).hexdigest()
    assert tuple(rows[6])[1:5] == (1, 0, 200_000, 2)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_breaks_ties(spark):
    runs = [(40, 30, 10), (5, 60, 20), (5, 30, 10), (0, 25, 10)]
    df = spark.createDataFrame([(runs,), ([],)], f"runs {periodic_runs.RUN_TYPE}")
    best = [r.best for r in df.select(periodic_runs.strongest(F.col("runs")).alias("best")).collect()]
    assert tuple(best[0]) == (5, 30, 10) and best[1] is None


# --- conversation repair -------------------------------------------------

SOUND = re.compile(r"(s?(ua)+)?").fullmatch


def _repair_by_brute_force(initials, faults):
    """Try every edit of every row with up to two insertions in each gap."""
    inserts = [("", "")] + [("I" * n, roles) for n in (1, 2) for roles in map("".join, itertools.product("ua", repeat=n))]
    best = None
    for added in itertools.product(inserts, repeat=len(initials) + 1):
        if sum(len(a[0]) for a in added) > 2:
            continue
        options = [[("D", "")] if f in "bd" else [("D", ""), ("K", i), ("R", "u"), ("R", "a")]
                   for i, f in zip(initials, faults)]
        for edits in itertools.product(*options):
            chain = [added[0], *itertools.chain(*zip(edits, added[1:]))]
            if SOUND("".join(roles for _, roles in chain)):
                audit = "".join(edit for edit, _ in chain)
                cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e] for e in audit) + 5 * sum(
                    f == "t" and e[0] != "D" for e, f in zip(edits, faults))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_lightest_repair_matches_brute_force():
    draw = random.Random(3)
    for _ in range(250):
        n = draw.randint(0, 4)
        initials = "".join(draw.choice("ssuuaao") for _ in range(n))
        faults = "".join(draw.choice("....tbd") for _ in range(n))
        assert conversation_repair.lightest_repair(initials, faults) == _repair_by_brute_force(initials, faults)


def test_blocks_give_the_repair_of_the_whole(monkeypatch):
    draw = random.Random(4)
    cases = [("".join(draw.choice("suuuaaao") for _ in range(n)), "".join(draw.choice("......tbd") for _ in range(n)))
             for n in (5, 9, 17, 40, 63)]
    whole = [conversation_repair.lightest_repair(*case) for case in cases]
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 3)
    assert [conversation_repair.lightest_repair(*case) for case in cases] == whole


# Invented chat turns with made-up faults.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two. "), (2, 5, "assistant", " \t"),
    (3, None, None, None), (3, 4, "user", "cut off here"),
    (None, 1, "user", "Nobody's."),
]


def test_repaired_conversations(spark):
    rows = spark.createDataFrame([(*c, "x") for c in CHATS],
                                 "conv_id long, turn long, role string, text string, messages string")
    repaired = conversation_repair.repair_conversations(rows)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 9, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.summarize_repairs(repaired, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!")),
        2: (3, 1, 1, 0, 2, 5, "KDRD", digest("user:One.\nassistant:Two. ")),
        3: (0, 1, 0, 1, 1, 4, "DD", digest("")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    assert conversation_repair.summarize_repairs(conversation_repair.repair_conversations(rows.limit(0))).count() == 0


def test_long_conversations_split_over_tasks(spark):
    """A conversation with most of the rows gets the same result in many parts as in one."""
    draw = random.Random(5)
    rows = [(7, draw.choice([None, *range(300)]), draw.choice(["user", "assistant", "system", "tool"]),
             draw.choice(["Yes.", "no", "", *(f"Number {i}." for i in range(60))])) for _ in range(400)]
    rows += [(i, t, "user", "Same.") for i in (6, 8) for t in range(3)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    repaired = conversation_repair.repair_conversations(df, part_rows=25)
    assert repaired.where("conv_id = 7").count() >= 16
    found = list(map(tuple, conversation_repair.summarize_repairs(repaired).collect()))
    assert len(found) == 3

    order = sorted((r for r in rows if r[0] == 7), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
    part = {"turns": [r[1] for r in order], "roles": [r[2] for r in order], "texts": [r[3] for r in order],
            "initials": "".join(conversation_repair._initial(r[2]) for r in order),
            "faults": "".join(conversation_repair._fault(r[3]) for r in order), "conv_id": 7, "part": 0, "whole": True}
    part["faults"] = conversation_repair._repeats_marked(part)
    cost, audit = conversation_repair.lightest_repair(part["initials"], part["faults"])
    expected = list(conversation_repair._summaries(iter([conversation_repair._mend(part, audit)])))[0]
    assert expected["cost"] == cost
    assert tuple(expected[name] for name in conversation_repair._SUMMARY) == next(r for r in found if r[0] == 7)


# --- language identification ---------------------------------------------

def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 6, 12, 40):
        code = language_codes.codewords(n)
        apart = min((a != b).sum() for a, b in itertools.combinations(code, 2))
        assert apart >= (code.shape[1] + 1) // 2 if n <= 6 else apart >= 8


def test_languages_of_odd_texts(spark):
    # Invented words of two languages.
    rows = [(i, f"{a} {b}", lang) for i, (a, b, lang) in enumerate(
        [("kalo mitu", "savo", "xa"), ("Savo kalo", "mitu!", "xa"), ("wurgh strent", "plokt", "xb"),
         ("plokt", "wurgh", "xb"), ("anything", "else", None)])]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_codes.fit_languages(texts)
    asked = [None, "", "12 + 3 = 15", "MITU savo", "strent-plokt", "mitu " * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(asked)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in language_codes.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "xa", "xb", "xa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language_codes.identify_languages(docs, language_codes.fit_languages(texts.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}
    one = language_codes.fit_languages(texts.where("lang = 'xa'"))
    assert one.predict("plokt")[:2] == ("xa", 1.0)


def test_languages_of_held_out_texts(spark, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, total = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert total > 100 and right / total > 0.97
