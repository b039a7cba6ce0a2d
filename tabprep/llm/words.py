"""Words and word shingles of Arrow string columns as 64-bit hashes, without a Python loop over words.

A word is a maximal run of bytes other than space and the five control
characters from tab to carriage return.  Bytes A-Z count as a-z.  Hashes are
fixed by this module, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes hashed at a time, which bounds the working memory (a longer single text is taken alone).
BLOCK_BYTES = 500_000
#: Rows of a batch whose results are held at a time.
BATCH_ROWS = 1000

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BATCH_ROWS."""
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(first, BATCH_ROWS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets that divide them; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``size`` bytes together, or one longer text."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets that divide them by text."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    cut = np.zeros(n + 2, bool)
    cut[bounds + 1] = True  # a word ends where its text ends
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[2:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, n + 1)[:n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts]
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    data, bounds = text_bytes(texts)
    weights = [np.uint64(pow(0xA0761D6478BD642F | 1, k + 1, 1 << 64)) for k in range(width)]
    for first, last in blocks(bounds):
        start = bounds[first]
        words, by_text = word_hashes(data[start:bounds[last]], bounds[first:last + 1] - start)
        shingles = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k, weight in enumerate(weights):
            shingles += words[k:len(words) - width + 1 + k] * weight if len(shingles) else shingles
        shingles = mix(shingles)
        for a, b in zip(by_text[:-1].tolist(), by_text[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a:b - width + 1])
            elif b > a:
                short = sum(int(w) * int(c) for w, c in zip(words[a:b], weights)) + (b - a)
                yield mix(np.array([short % (1 << 64)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
