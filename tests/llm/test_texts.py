"""Operators on whole texts against brute-force versions, on rows that the tests build."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plumage.llm import byte_bpe, ngram_join, packing, quality_votes, rule_ensemble, token_files
from plumage.llm.cutting_stock import whole_patterns
from plumage.llm.range_coding import Coder, scaled_frequencies
from plumage.llm.tables import written
from plumage.llm.text_stats import STATS, with_text_stats

LINE = "one two three four five six seven eight nine ten"
# Invented texts: empty, null, odd spacing, repeats, other scripts and a very long word.
TEXTS = [None, "", " ", "word", "two  words\t", LINE, LINE.upper(), f"{LINE}\n{LINE}\nend", f"{LINE} a b c", "a " * 40,
         "Größe ñandú 日本語 🙂 don't  stop\r\n", "x" * 3000, "# $ % & | < >", f"{LINE} {LINE} tail", LINE * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _stats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_stats_match_brute_force(docs):
    rows = with_text_stats(docs).select("row.doc_id", *STATS[:5]).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: _stats(t) for i, t in enumerate(TEXTS)}


def test_votes_separate_faulty_texts():
    good, symbols, shouting = (0, 0, 1), (-1, 0, 0), (0, -1, 0)
    base, ratios = quality_votes.fit_votes([(good, 900), (symbols, 60), (shouting, 40)])
    odds = {votes: base + sum(r[v] for r, v in zip(ratios, votes)) for votes in (good, symbols, shouting)}
    assert odds[good] > 0 > max(odds[symbols], odds[shouting])
    assert quality_votes.fit_votes([])[1] == []


def test_quality_of_empty_table(docs):
    stats = with_text_stats(docs.limit(0)).select("row.doc_id", *STATS)
    assert quality_votes.score_quality(stats).count() == 0


def test_rule_ensemble_learns_a_threshold(spark):
    rows = [(100, 500, i % 50, 0, 0, 5, 80, 5, 0, int(i % 50 < 20)) for i in range(400)]
    labelled = spark.createDataFrame(rows, [*STATS, "label"])
    model = rule_ensemble.fit_rules(labelled)
    wrong = labelled.where((model.score() >= 0.5).cast("int") != labelled.label).count()
    assert model.rules and wrong <= 8
    assert rule_ensemble.fit_rules(labelled.limit(0)).rules == ()


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (3, 50)])
def test_ngram_groups_match_brute_force(docs, words, percent):
    sets = {}
    for i, text in enumerate(TEXTS):
        found = (text or "").encode().lower().split()
        width = min(words, len(found))
        sets[i] = {tuple(found[k:k + width]) for k in range(len(found) - width + 1)} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    rows = ngram_join.group_similar(docs, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


def _near_copies(names):
    """Two invented texts for each name that share most of their 5-word n-grams."""
    return [(" ".join(f"{name}{k}" for k in range(60)), " ".join(f"{name}{k}" for k in range(58))) for name in names]


def test_links_are_found_behind_many_unwanted_candidates(spark):
    pairs = [text for pair in _near_copies([f"p{i}x" for i in range(64)]) for text in pair]
    cell = F.pmod(F.xxhash64("id"), F.lit(ngram_join.CELLS))
    cells = [r.c for r in spark.range(len(pairs)).select(cell.alias("c")).collect()]
    # Texts without a partner whose ids fall into the cells of the pairs' ids.
    others = [r.id for r in spark.range(1000, 1 << 23).where(cell.isin(cells)).limit(300).collect()]
    assert len(others) == 300
    rows = [(i, f"alone {i}") for i in others] + list(enumerate(pairs))
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in ngram_join.group_similar(table).collect()}
    assert found == {**{i: i for i in others}, **{i: i - i % 2 for i in range(len(pairs))}}


def test_near_copy_of_many_exact_copies_keeps_its_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SPLIT_ABOVE", 20)
    texts = [text for copy, variant in _near_copies([f"g{i}x" for i in range(12)]) for text in [copy] * 24 + [variant]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.group_similar(table).collect()}
    assert found == {i: i - i % 25 for i in range(len(texts))}


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    compared, verify = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "GROUP", 20)
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *a: compared.append(pairs.count()) or verify(pairs, *a))
    # Made-up texts that each change one word of the same 100.
    texts = [" ".join(f"w{k}" if k != i else "changed" for k in range(100)) for i in range(5, 95)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.component_id for r in ngram_join.group_similar(table).collect()}
    assert found == {0} and sum(compared) <= 4 * len(texts)


def test_sketches_rule_out_pairs_without_reading_their_sets(spark, monkeypatch):
    draw = np.random.default_rng(3)
    for sizes in ((5, 7), (900, 1000), (1000, 1100), (3000, 3000)):
        pool = np.unique(draw.integers(-(1 << 63), 1 << 63, 2 * max(sizes), np.int64))
        x, y = (draw.choice(pool, n, replace=False) for n in sizes)
        least = ngram_join.least_difference(ngram_join.set_sketch(x), ngram_join.set_sketch(y))
        assert 0.5 * len(np.setxor1d(x, y)) <= least <= len(np.setxor1d(x, y))
    verified, verify = [], ngram_join._verified
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *a: verified.append(pairs.count()) or verify(pairs, *a))
    # Made-up long texts that share two thirds of their words: too few to link, but many rare n-grams.
    texts = [" ".join(f"s{k // 2}x{k}" if k < 4000 else f"own{i}x{k}" for k in range(6000)) for i in range(6)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in ngram_join.group_similar(table).collect()} == set(range(6))
    assert sum(verified) == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    (a, near_a), (b, _), (c, _) = _near_copies(["a", "b", "c"])
    rows = [(1, a), (1, a), (1, b), (2, near_a), (3, ""), (3, ""), (None, c), (None, near_a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (3, ""), (None, c)], key=str)


@pytest.mark.parametrize("n", [1, 700, 600_000])
def test_token_blocks_round_trip_and_seek(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000).astype("<u4")
    coder = Coder(scaled_frequencies(ids))
    block, reader = coder.encode(ids), Coder.from_table(coder.table())
    assert (reader.decode(block) == ids).all()
    assert (reader.decode(block, n // 2, n // 2 + 9) == ids[n // 2:n // 2 + 9]).all()
    with pytest.raises(ValueError, match="checksum"):
        reader.decode(block[:-5] + bytes([block[-5] ^ 1]) + block[-4:])


def _ids(tokenizers):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]


def test_token_files_round_trip(docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = sorted(token_files.read_token_files(token_files.write_token_files(docs, path)).collect())
    start = 0
    for row, ids in zip(rows, _ids(tokenizers), strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert row.ids == ids.tobytes()
        start += len(ids)


def test_packing_places_every_id_once(docs, tokenizers):
    pieces = written(packing.cut_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json"), sequence=256), "pieces")
    rows = packing.assign_sequences(pieces, sequence=256).collect()
    ids, ends = _ids(tokenizers), Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())
    assert max(ends.values()) <= 256 and sum(ends.values()) == sum(map(len, ids))
    assert len({(r.doc_id, r.start) for r in rows}) == len(rows)


def test_patterns_meet_the_demand_exactly():
    sizes, demand = np.array([3, 5, 16, 40]), np.array([70, 41, 33, 20])
    patterns, counts = whole_patterns(sizes, demand, 64)
    assert (counts @ patterns == demand).all() and (patterns @ sizes <= 64).all()
    assert counts.sum() <= 1.1 * (sizes @ demand) / 64 + 2


def test_byte_pairs_match_tiktoken_and_decode(tokenizers):
    import tiktoken
    codec = byte_bpe.ByteBpe(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks,
                                  special_tokens={})
    texts = [t or "" for t in TEXTS]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == [reference.encode_ordinary(t) for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]
