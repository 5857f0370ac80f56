"""Vectorised 64-bit hashes of byte ranges, words and word n-grams of many documents at once.

A range hash is a difference of running sums: byte ``b`` at position ``i``
adds ``TABLE[b] * R**i``, and dividing a range's sum by ``R**start`` makes it
independent of where the range lies. All arithmetic wraps at 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

R = 0x9E3779B97F4A7C15
R_INVERSE = pow(R, -1, 2**64)
SEED = 20240229
#: Bytes of text hashed at once; keeps the working arrays of a task near 100 MB.
RUN_BYTES = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(21, int(n).bit_length()))[:n]


def byte_table(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; with ``fold_case`` A-Z share the values of a-z."""
    table = np.random.default_rng(SEED).integers(1, 2**63, 256, np.uint64)
    if fold_case:
        table[65:91] = table[97:123]
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's entropy over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def running_sums(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``out[i]`` is the sum over the first ``i`` bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(R, len(data)), out=out[1:])
    return out


def gram_hashes(data: np.ndarray, width: int, table: np.ndarray) -> np.ndarray:
    """Hash of the ``width`` bytes that start at each position."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    sums = running_sums(data, table)
    return mixed((sums[width:] - sums[:-width]) * powers(R_INVERSE, len(data) - width + 1))


def byte_flags(*codes: int) -> np.ndarray:
    """A table that is true for the given bytes."""
    out = np.zeros(256, bool)
    out[list(codes)] = True
    return out


#: ASCII white space.
SPACES = byte_flags(32, *range(9, 14))


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of all documents: runs of bytes other than ``gaps`` that don't cross ``offsets``."""
    gap = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap & (np.append(True, gap)[:-1] | edge[:-1]))
    ends = np.flatnonzero(~gap & (np.append(gap, True)[1:] | edge[1:])) + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hash of each byte range; ranges are in order and do not overlap. Works through a long text in runs of bounded size."""
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        end = max(first + 1, int(np.searchsorted(ends, base + RUN_BYTES, side="right")))
        sums = running_sums(data[base:ends[end - 1]], table)
        a, b = starts[first:end] - base, ends[first:end] - base
        out[first:end] = mixed((sums[b] - sums[a]) * powers(R_INVERSE, len(sums))[a])
        first = end
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and each document's first word index."""
    starts, ends = word_spans(data, offsets, gaps)
    return span_hashes(data, starts, ends, table), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int, table: np.ndarray) -> list[np.ndarray]:
    """Each document's set of word ``n``-grams as a sorted array of distinct hashes.

    A document of fewer words has one element, its whole word sequence; one
    without words has none.
    """
    words, at = word_hashes(data, offsets, table)
    grams = words.copy()
    for k in range(1, n):
        grams = grams[:-1] * np.uint64(R) + words[k:] if len(grams) > 1 else grams[:0]
    grams = mixed(grams)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            whole = b - a
            for w in words[a:b].tolist():
                whole = (whole * R + w) % 2**64
            out.append(mixed(np.array([whole], np.uint64)))
        else:
            out.append(words[:0])
    return out
