"""Static interleaved range-ANS coding of token ids with numpy.

Many lanes are coded side by side, so each numpy step handles one id per lane.
A state holds at least 31 bits; 32-bit words move between states and stream.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
LOW = np.uint64(1 << 31)
LANES = 1024
CHECKPOINT_ROWS = 256
_HEADER = struct.Struct("<4sIQII")
_MAGIC = b"tok1"


def scaled_frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies of the ids that sum to ``SCALE``, at least 1 for each id that occurs."""
    counts = np.bincount(ids, minlength=1).astype(np.float64)
    present = counts > 0
    if present.sum() > SCALE // 2:
        raise ValueError("too many different ids for one frequency table")
    spare = SCALE - int(present.sum())
    scaled = np.floor(counts * (spare / max(counts.sum(), 1))).astype(np.int64) + present
    scaled[np.argmax(scaled)] += SCALE - scaled.sum()
    return scaled.astype(np.uint32)


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.uint32)
        self._f = self.frequencies.astype(np.uint64)
        self._c = np.concatenate([[0], np.cumsum(self._f)[:-1]]).astype(np.uint64)
        self._slots = None

    def table(self) -> bytes:
        return zlib.compress(self.frequencies.astype("<u4").tobytes())

    @classmethod
    def from_table(cls, data: bytes) -> Coder:
        return cls(np.frombuffer(zlib.decompress(data), "<u4"))

    def encode(self, ids: np.ndarray) -> bytes:
        """A self-contained block: header, checkpoints, words and a CRC-32 of it all."""
        lanes = min(LANES, max(1, len(ids) // CHECKPOINT_ROWS))
        rows = -(-len(ids) // lanes)
        grid = np.full(rows * lanes, np.argmax(self._f), np.int64)
        grid[: len(ids)] = ids
        grid = grid.reshape(rows, lanes)
        state, low32, shift32 = np.full(lanes, LOW), np.uint64(0xFFFFFFFF), np.uint64(32)
        words: list[np.ndarray] = []
        marks: list[tuple[int, int, bytes]] = []
        written = 0
        for row in range(rows - 1, -1, -1):
            f, c = self._f[grid[row]], self._c[grid[row]]
            full = (state >> np.uint64(63 - SCALE_BITS)) >= f
            out = state[full]
            words.append((out & low32).astype("<u4"))
            written += len(out)
            state[full] = out >> shift32
            whole = state // f
            state = (whole << np.uint64(SCALE_BITS)) + (state - whole * f) + c
            if row % CHECKPOINT_ROWS == 0:
                marks.append((row, written, state.astype("<u8").tobytes()))
        body = b"".join(struct.pack("<II", row, written - at) + states for row, at, states in reversed(marks))
        body += b"".join(w.tobytes() for w in reversed(words))
        data = _HEADER.pack(_MAGIC, lanes, len(ids), len(marks), written) + body
        return data + struct.pack("<I", zlib.crc32(data))

    def decode(self, block: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids ``start`` to ``stop`` of a block, entered at the checkpoint before ``start``."""
        if zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
            raise ValueError("damaged token block: checksum differs")
        magic, lanes, n_ids, n_marks, n_words = _HEADER.unpack_from(block)
        if magic != _MAGIC:
            raise ValueError("not a token block")
        stop = n_ids if stop is None else min(stop, n_ids)
        if start >= stop:
            return np.empty(0, "<u4")
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self._f), dtype=np.int64), self.frequencies)
        mark = start // lanes // CHECKPOINT_ROWS
        at = _HEADER.size + mark * (8 + 8 * lanes)
        first_row, position = struct.unpack_from("<II", block, at)
        state = np.frombuffer(block, "<u8", lanes, at + 8).copy()
        words = np.frombuffer(block, "<u4", n_words, _HEADER.size + n_marks * (8 + 8 * lanes)).astype(np.uint64)
        last_row = -(-stop // lanes)
        out = np.empty((last_row - first_row, lanes), "<u4")
        mask, bits, shift32 = np.uint64(SCALE - 1), np.uint64(SCALE_BITS), np.uint64(32)
        for row in range(last_row - first_row):
            slot = state & mask
            ids = self._slots[slot]
            out[row] = ids
            state = self._f[ids] * (state >> bits) + slot - self._c[ids]
            empty = np.flatnonzero(state < LOW)
            state[empty] = (state[empty] << shift32) | words[position:position + len(empty)]
            position += len(empty)
        return out.reshape(-1)[start - first_row * lanes:stop - first_row * lanes]
