"""Token ids of whole texts by a saved tokenizer, reusing the ids of words already seen.

The tokenizers this serves split at white space, and between letters and
punctuation, before they merge, so a text's ids are the ids of its
space-separated words in a row.  A worker keeps the ids of the words it meets
and starts afresh when they become too many or too long.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000
#: Text without spaces gives words as long as paragraphs, so their characters and ids are counted too.
REMEMBERED_BYTES = 100 << 20
#: About how much text is looked up at once; its words are looked up once each.
GROUP_BYTES = 1 << 20
BATCH_WORDS = 5_000
#: A control character set between words, so that their ids can be told apart.
BORDER = "\x01"
MARKS = string.punctuation
#: Words of letters that Unicode's normal forms leave as they are.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
PROBE = f"The GRÖSSTE Été {BORDER} señor straßen xyzzyq"


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of plain letters need no normal form and no splitting, which take half of the time.
        self.plain_tokenizer = Tokenizer(self.tokenizer.model)
        self.plain_tokenizer.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.border = self._ids(BORDER)
        if len(self.border) != 1:
            raise ValueError(f"{tokenizer_file} has no token of its own for the border character")
        # Holds for tokenizers that lower the case and merge bytes.
        self.has_plain = np.array_equal(self._ids(PROBE), self._ids(PROBE.lower(), self.plain_tokenizer))
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def encode(self, texts: pa.Array | list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens; null is the empty text."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // GROUP_BYTES
        firsts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(texts)]):
            yield from self._encode_group(pc.fill_null(texts.slice(first, end - first), ""))

    def _encode_group(self, texts: pa.Array) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        # This way to Python strings is many times faster than to_pylist.
        found = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        # The ids of the distinct words lie in one array, from which those of every word are copied at once.
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        counts = sizes[word]
        ends = np.cumsum(counts)
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[word] - ends + counts, counts) + np.arange(ends[-1])]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy()) - 1
        return np.split(ids, ends[last_words[:-1]])

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those not met before are encoded together."""
        if len(self.known) > REMEMBERED_WORDS or self.size > REMEMBERED_BYTES:
            self.known, self.size = {"": b""}, 0
        # Letters and the marks behind them never merge: "word," has the ids of "word" and ",".
        parts = {}
        for at, word in enumerate(words):
            if word and word[-1] in MARKS:
                stem = word.rstrip(MARKS)
                if stem.isalpha():
                    parts[at], words[at] = word[len(stem):], stem
        found = list(map(self.known.get, words))
        fresh = {word for word, ids in zip(words, found) if ids is None}
        fresh = fresh.union(parts.values()).difference(self.known)
        plain = list(filter(PLAIN, fresh)) if self.has_plain else []
        fresh = plain + list(fresh.difference(plain))
        encoded = []
        # A tokenizer's result takes far more memory than its ids, so it gets a limited number of words at once.
        for at in range(0, len(plain), BATCH_WORDS):
            encoded += self._encode_words([word.lower() for word in plain[at:at + BATCH_WORDS]], self.plain_tokenizer)
        for at in range(len(plain), len(fresh), BATCH_WORDS):
            encoded += self._encode_words(fresh[at:at + BATCH_WORDS], self.tokenizer)
        self.size += sum(map(len, fresh)) + sum(map(len, encoded))
        self.known.update(zip(fresh, encoded))
        found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        for at, tail in parts.items():
            found[at] += self.known[tail]
        return found

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        # The batch call is the one that skips the offsets of tokens.
        found = (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Encode many words as one text and cut the ids at the borders between them."""
        ids = self._ids(f" {BORDER} ".join(word.replace(BORDER, "") for word in words), tokenizer)
        ends = [*np.flatnonzero(ids == self.border[0]).tolist(), len(ids)]
        data, found, start = ids.tobytes(), [], 0
        for word, end in zip(words, ends):
            found.append(data[4 * start:4 * end] if BORDER not in word else self._ids(word).tobytes())
            start = end + 1
        return found


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(tokenizer_file)


def texts_of(column: pa.Array) -> list[str]:
    """Python texts of an Arrow column, null as the empty text."""
    return [text or "" for text in column.to_pylist()]
