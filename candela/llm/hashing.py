"""Rolling hashes over the bytes and words of one text, as numpy arrays.

A span's hash is the polynomial sum(code[i] * BASE**i) modulo 2**64, taken from prefix sums, so the
hash of any span of any length costs the same few operations.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 64, 256, dtype=np.uint64)
WORD_GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 24:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of x over the whole 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def utf8(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def word_spans(data: np.ndarray, gaps: np.ndarray = WORD_GAPS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not gaps."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    turns = np.flatnonzero(np.diff(inside))
    return turns[::2], turns[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word of a text given as UTF-8 bytes."""
    starts, ends = word_spans(data)
    return span_hashes(prefix_sums(BYTE_CODES[data]), starts, ends)


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of `width` codes; none if there are fewer."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    at = np.arange(len(codes) - width + 1)
    return span_hashes(prefix_sums(codes), at, at + width)


def lowest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values, the place of its lowest one (the first of equals).

    Only the upper 32 bits of the values count.
    """
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    n, step = len(values) - width + 1, 1
    while 2 * step <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    return (np.minimum(low[:n], low[width - step:][:n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
