"""Words, word hashes and word shingles of many texts at once, as numpy arrays.

A batch of texts is one byte buffer plus offsets, as Arrow stores it. Everything here
works on such buffers, so no Python string is made for a word. White space is the six
ASCII characters (space, tab, line feed, vertical tab, form feed, carriage return) and
only A-Z are lower-cased, so UTF-8 letters pass through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes; one longer text is one slice.
SLICE_BYTES = 2_000_000
# A slice's rows are numbered in the 16 high bits of a shingle key.
SLICE_ROWS = 60_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_FACTORS = [0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
            0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of texts; a null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(starts, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column), row + SLICE_ROWS)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the row it belongs to."""
    solid = np.concatenate([~SPACE[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (border | ~before))
    ends = np.flatnonzero(before & (border | ~solid))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


class SpanHasher:
    """64-bit hashes of byte ranges of a buffer, each in constant time.

    A range's hash is a polynomial over its bytes, read off running sums over the buffer.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        if len(self.up) < size:
            self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def load(self, data: np.ndarray) -> SpanHasher:
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])
        return self

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: row and 48-bit hash, sorted by both.

    A shingle is ``width`` lower-cased words in a row; a text with fewer words has its
    whole word sequence as its only one, and a text without words has none.
    """
    starts, ends, row = find_words(data, offsets)
    if not len(row):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    word = hasher.load(LOWER[data]).hashes(starts, ends)
    counts = np.bincount(row, minlength=len(offsets) - 1)
    full = np.zeros(0, np.int64)
    total = np.zeros(0, np.uint64)
    if len(row) >= width:
        last = len(row) - width + 1
        full = np.flatnonzero(row[:last] == row[width - 1:])
        total = np.zeros(last, np.uint64)
        for k in range(width):
            total += word[k:k + last] * np.uint64(_FACTORS[k % 8] + 2 * (k // 8))
        total = total[full]
    short = np.flatnonzero((counts > 0) & (counts < width))
    first = np.concatenate([[0], np.cumsum(counts)])[short]
    few = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        there = counts[short] > k
        few[there] += word[first[there] + k] * np.uint64(_FACTORS[k % 8] + 2 * (k // 8))
    few += counts[short].astype(np.uint64)
    keys = np.concatenate([row[full], short]).astype(np.uint64) << np.uint64(48)
    keys |= mix(np.concatenate([total, few])) >> np.uint64(16)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
