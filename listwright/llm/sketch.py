"""Fast similarity sketching of sets.

A sketch has ``size`` coordinates. In round ``i`` every element of the set is
hashed to one coordinate and a value there, and a coordinate keeps its smallest
(round, value). The first ``size`` rounds throw elements at random coordinates;
round ``size + j`` throws all of them at coordinate ``j``, so each coordinate
is filled however small the set. Two sets agree in a coordinate with the
probability of their Jaccard similarity, and the number of agreements is
concentrated like a sum of independent trials. A set of n elements costs about
n + size * log(size) hashes in place of n * size.
"""

from __future__ import annotations

import math

import numpy as np

from listwright.llm.hashing import constants, mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_SHIFT = np.uint64(54)
_VALUE_SHIFT = np.uint64(10)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty set of 64-bit hashes; ``size`` is
    at most 511, as a coordinate holds its round in ten bits."""
    seeds = constants(2 * size, 3)
    out = np.full(size, _EMPTY)
    throws = math.ceil(size * (math.log(size) + 3))
    step = max(1, math.ceil(throws / len(elements)))
    for first in range(0, size, step):
        rounds = np.arange(first, min(size, first + step), dtype=np.uint64)
        values = mix(elements[None, :] ^ seeds[rounds][:, None]) >> _VALUE_SHIFT
        values |= rounds[:, None] << _ROUND_SHIFT
        values = np.sort(values, axis=None)[::-1]
        found = np.full(size, _EMPTY)
        found[(((values & _LOW) * np.uint64(size)) >> _HALF).astype(np.int64)] = values
        np.minimum(out, found, out=out)
        if out.max() != _EMPTY:
            return out
    for j in np.flatnonzero(out == _EMPTY):
        last = np.uint64(size + j)
        out[j] = (mix(elements ^ seeds[last]) >> _VALUE_SHIFT).min() | last << _ROUND_SHIFT
    return out


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of neighbouring coordinates."""
    rows = coordinates.reshape(bands, -1)
    keys = (rows * constants(rows.shape[1], 4)).sum(axis=1, dtype=np.uint64)
    return mix(keys ^ constants(bands, 5))
