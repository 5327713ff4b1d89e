"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=12)
def _known_powers(base: int) -> np.ndarray:
    return _powers(base, SLICE_BYTES + 1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers_of(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64, from the 0th on; those of a usual slice are kept."""
    return _known_powers(base) if n <= SLICE_BYTES + 1 else _powers(base, n)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of about ``limit`` bytes, at row ends.

    Gives first row, end row, the bytes of the run and the row offsets in them.
    A null has no bytes; a text longer than ``limit`` is a run of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a run of texts, and where each text's words begin."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(~space & (before | cut[:-1]))
    after = np.concatenate((space[1:], [True]))
    ends = np.flatnonzero(~space & (after | cut[1:])) + 1
    powers, inverses = powers_of(_BASE, n), powers_of(_INVERSE, n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and where each text's begin.

    A text with fewer words has one: its whole sequence. A text without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(bounds)
    sums = np.zeros(len(words), np.uint64)
    left = _left(bounds)
    for j in range(size):
        sums[: len(words) - j] += np.where(left[: len(words) - j] > j, words[j:] * factors[j], np.uint64(0))
    short = np.repeat(counts < size, counts)
    keep = _starts(bounds, size)
    sums += np.where(short, left.astype(np.uint64), np.uint64(0))
    return mix(sums[keep]), np.concatenate(([0], np.cumsum(np.where(counts < size, np.minimum(counts, 1), counts - size + 1))))


def shingle_sums(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """The sum of whole ``values`` of its words for every shingle, in the order of :func:`shingle_hashes`."""
    sums = np.concatenate(([0], np.cumsum(values)))
    first = np.flatnonzero(_starts(bounds, size))
    return sums[first + np.minimum(_left(bounds)[first], size)] - sums[first]


def _left(bounds: np.ndarray) -> np.ndarray:
    """How many words each word has from itself to the end of its text."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def _starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether a shingle starts at each word: wherever enough words follow, and at the first word of a shorter text."""
    counts = np.diff(bounds)
    left = _left(bounds)
    return (left >= size) | (np.repeat(counts < size, counts) & (left == np.repeat(counts, counts)))
