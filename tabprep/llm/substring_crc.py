"""CRC-32 of any substring from one scan of the text.

The scan stores the remainder of every prefix that ends a word.  CRC-32 is
linear over GF(2), so the remainder before a substring, shifted by the
substring's length, cancels out of the remainder after it.
"""

from __future__ import annotations

import numpy as np

#: The CRC-32 polynomial with its lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320
_ALL = np.uint32(0xFFFFFFFF)
#: Lengths are shifted digit by digit in this base; a scan reads rows of one byte less.
BASE = 64


def _byte_steps() -> np.ndarray:
    """What a byte adds to the remainder when it leaves the register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


_STEPS = _byte_steps()


def append_byte(remainders: np.ndarray, byte) -> np.ndarray:
    """Remainders after one more byte."""
    return _STEPS[(remainders ^ byte) & 255] ^ (remainders >> 8)


def _look_up(tables: np.ndarray, digits, remainders: np.ndarray) -> np.ndarray:
    """Apply the linear map of each digit, one byte of the remainder at a time."""
    flat, at = tables.ravel(), np.asarray(digits, np.int64) * 1024
    out = flat[at + (remainders & 255)]
    for byte in range(1, 4):
        out ^= flat[at + 256 * byte + (remainders >> 8 * byte & 255)]
    return out


def _shift_tables() -> list[np.ndarray]:
    """For each digit of a length: tables (digit, byte of the remainder, value) that append so many zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    unit, places = append_byte(bits, 0), []
    for _ in range(6):
        tables, images = np.zeros((BASE, 4, 256), np.uint32), bits
        by_byte = np.zeros((1, 4, 256), np.uint32)
        for bit in range(32):
            by_byte[0, bit // 8] ^= np.where(np.arange(256) >> bit % 8 & 1, unit[bit], 0).astype(np.uint32)
        for digit in range(BASE):
            for bit in range(32):
                tables[digit, bit // 8] ^= np.where(np.arange(256) >> bit % 8 & 1, images[bit], 0).astype(np.uint32)
            images = _look_up(by_byte, 0, images)
        places.append(tables)
        unit = images
    return places


_SHIFTS = _shift_tables()


def append_zeros(remainders: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Remainders after ``counts`` more zero bytes, each its own number below 2**36."""
    out = _look_up(_SHIFTS[0], counts % BASE, remainders)
    counts = counts // BASE
    for tables in _SHIFTS[1:]:
        far = np.flatnonzero(counts)
        if not len(far):
            break
        out[far] = _look_up(tables, counts[far] % BASE, out[far])
        counts = counts // BASE
    return out


def prefix_remainders(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Remainders of ``data[:end]`` for each end (1 at least) in one scan, starting from a register of zeros.

    Rows of the data are scanned side by side, and what precedes a row is then shifted past it.
    """
    row = BASE - 1
    before = -len(data) % row  # zeros in front change nothing
    columns = np.ascontiguousarray(np.concatenate([np.zeros(before, np.uint8), data]).reshape(-1, row).T)
    inside = np.empty(columns.shape, np.uint32)
    state = np.zeros(columns.shape[1], np.uint32)
    for k, column in enumerate(columns):
        state = inside[k] = append_byte(state, column)
    whole, span = state.copy(), 1
    while span < len(whole):
        whole[span:] ^= append_zeros(whole[:-span], np.full(len(whole) - span, row * span))
        span *= 2
    at, k = np.divmod(ends - 1 + before, row)
    return inside[k, at] ^ append_zeros(np.concatenate([np.zeros(1, np.uint32), whole])[at], k + 1)


def substring_crcs(before: np.ndarray, after: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The usual unsigned CRC-32 of substrings, from the remainders before and after them."""
    return after ^ append_zeros(before ^ _ALL, lengths) ^ _ALL
