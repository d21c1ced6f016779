"""Vectorised hashing of words and byte windows over Arrow batches.

Texts are hashed in slices of a few megabytes: a table maps each byte to a
random 64-bit value, and prefix sums of those values times powers of an odd
multiplier give the hash of any byte range by one subtraction. Arithmetic
wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 1 << 20
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (xor-shift and multiply, twice)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = constants(256, 1)
LOWERED = BYTE_VALUES.copy()
LOWERED[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITESPACE)] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def prefix_sums(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums that ``range_hash`` needs, one longer than ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_MULTIPLIER, len(data)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal content hashes alike at any place."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def byte_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets in them) of consecutive groups of rows with up to
    ``size`` bytes, or one longer row. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and at[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, words before each row): words are runs without
    ASCII white space, compared with A-Z lower-cased; no word spans two rows."""
    space = IS_SPACE[data]
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = ~space[inner]
    closes[inner - 1] = ~space[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return (range_hash(prefix_sums(data, LOWERED), starts, ends),
            np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words. A text
    with fewer words has its whole sequence as one; without words it has none."""
    factors = constants(width, 2)
    for _, data, offsets in byte_slices(texts):
        words, at = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(width):
            runs += words[k:k + n] * factors[k]
        runs = mix(runs)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            if last - first >= width:
                yield np.unique(runs[first:last - width + 1])
            elif last > first:
                short = (words[first:last] * factors[:last - first]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(last - first)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
