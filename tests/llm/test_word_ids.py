"""Ids put together from remembered words equal those of the tokenizer over the whole text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from plumage.llm import byte_bpe, word_ids

# Invented texts: marks, digits, accents, control characters and the names of special tokens.
TEXTS = ["", "  \t x y\r\n", "a\x01b c", "\x01", "\x01\x01 x", "<|endoftext|> a<|startoftext|>",
         "it's 'S 12,3 a., b.!? c%, d'. e'., .. é, x1. !", "A.\nb,\tc.", "́. é, ª. ʰ,",
         "Word, word. WORD! word", "long" * 3000]


def test_ids_equal_the_tokenizer(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED_WORDS", 5)
    words = word_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = [words.tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    for _ in range(2):
        assert [ids.tolist() for ids in words.encode(TEXTS)] == expected
    assert [ids.tolist() for text in TEXTS for ids in words.encode([text])] == expected


def test_plain_words_skip_the_full_tokenizer(monkeypatch):
    """Only words that need a normal form or splitting take the slow way; the ids stay those of the whole text."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(word_ids, "GROUP_BYTES", 50)
    words = word_ids.WordEncoder(os.path.join(folder, "word_bpe_49k.json"))
    slow, ids_of = [], words._ids
    monkeypatch.setattr(words, "_ids", lambda text, tokenizer=None: (
        slow.append(text) if tokenizer in (None, words.tokenizer) else None, ids_of(text, tokenizer))[1])
    texts = ["Größe ÀÉÎ Ærøÿ, straße### naïve*** x", "Größe x\nÇa!", None, "", "e\u0301t ΟΔΟΣ İx 12a", "ÞORN " * 40]
    expected = [words.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in words.encode(pa.array(texts))] == expected
    assert {w for text in slow for w in text.split() if w.isalpha() and w.isascii()} == set()
    assert not any("Größe" in text or "naïve" in text for text in slow)


def test_memory_stays_bounded_without_spaces(monkeypatch):
    """Texts in a script without spaces are one long word each; they must not pile up."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(word_ids, "REMEMBERED_BYTES", 200_000)
    words = word_ids.WordEncoder(os.path.join(folder, "word_bpe_49k.json"))
    for i in range(40):
        texts = ["".join(chr(0x4E00 + (i * 97 + j * k) % 5000) for j in range(2000)) for k in range(1, 5)]
        for text, ids in zip(texts, words.encode(texts)):
            assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert sum(map(len, words.known)) + sum(map(len, words.known.values())) < 400_000


def test_very_long_texts_decode():
    """Millions of ids pass through the decoder's limited memory, one text spanning several queries."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    codec = byte_bpe.ByteBpe(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    texts = ["the größe of it 日本 " * 500_000, "", "short"]
    ids = codec.encode(texts)
    assert len(ids[0]) >= 4_000_000
    assert codec.decode(ids) == [text.encode() for text in texts]
