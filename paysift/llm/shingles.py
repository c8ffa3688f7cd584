"""Sets of hashed word shingles, and the regions of a Jaccard space that a set belongs to."""

from __future__ import annotations

from functools import cache
from math import exp

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Random 64-bit value per byte; white space is told apart by ``IS_BLANK``.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, ``size`` of each."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]), dtype=np.uint64) for x in (BASE, inverse))


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word, in order; A-Z count as a-z, and ASCII white space parts words."""
    a = np.frombuffer(text.lower(), np.uint8)
    if not len(a):
        return np.empty(0, np.uint64)
    blank = np.concatenate([[True], IS_BLANK[a], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << (len(a) + 1).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[a] * up[: len(a)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        total = mixed(total) + words[k : len(words) - width + 1 + k]
    return np.unique(mixed(total, width))


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share."""
    return tuple(int(mixed(shingles, k).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2))


def leading(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The smallest hashes of a set, and how many of them any set of ``percent`` similarity or more also has among its own smallest.

    A set of ``n`` shingles misses at most ``n * (100 - percent) / 100`` of them
    in such a partner. Each set shows that many, half as many more and one; what they
    share in excess of the differences is common to both, whatever the partner's size.
    """

    def excess(size: int) -> int:
        return size * (100 - percent) // 200 + 1

    n = len(shingles)
    fewest = -(-n * percent // 100)
    return shingles[: n - fewest + excess(n)], excess(fewest)


def region_keys(shingles: np.ndarray, percent: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """Keys of the regions that hold a set, and how many of them it shares at least with any set of ``percent`` similarity or more.

    Let ``n`` be the size of the smaller of two such sets. They differ in at most
    ``n * (100 - percent) / percent`` shingles. Hash space is cut into more cells
    than that, so the sets agree in at least one cell: a point around which a
    whole ball of the space is that point. Its content names the region. With
    more cells to spare they agree in more of them, so a set that shares fewer
    regions than that with all others together has no partner.

    The number of cells depends on the ring of sizes, each half as wide again as
    the one before; a set close enough below a ring's border to have partners
    beyond it belongs to those rings too. Cells without shingles count only for sets
    with so many of them that agreement elsewhere is not certain.
    """
    n = len(shingles)
    h = np.sort(mixed(shingles, seed + 3))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(h, 4), dtype=np.uint64)])
    ring, low = 0, 1
    while n >= (high := max(low + 1, low * 3 // 2)):
        ring, low = ring + 1, high
    found = [cell_keys(h, sums, ring, low, high, percent, seed)]
    while 100 * n >= percent * high:
        ring, low, high = ring + 1, high, max(high + 1, high * 3 // 2)
        found.append(cell_keys(h, sums, ring, low, high, percent, seed))
    return np.concatenate([keys for keys, _ in found]), min(least for _, least in found)


@cache
def spare_cells(differences: int, smallest: float) -> int:
    """How many cells to add so that sets of ``smallest`` shingles seldom leave more than these empty.

    Unlike texts meet in empty cells, so the fewer sets need them, the fewer
    pairs have to be compared.
    """
    spare = 1 + differences // 25
    while spare < differences and spare < 1.1 * (n := differences + 1 + spare) * exp(-smallest / n):
        spare += 1 + spare // 50
    return spare


def cell_keys(h: np.ndarray, sums: np.ndarray, ring: int, low: int, high: int, percent: int, seed: int) -> tuple[np.ndarray, int]:
    """``region_keys`` in the ring of sizes from ``low`` to below ``high``, for sorted hashes ``h`` with running ``sums``."""
    differences = (high - 1) * (100 - percent) // percent
    spare = spare_cells(differences, low * percent / 100)
    n_cells = differences + 1 + spare
    borders = (np.arange(n_cells, dtype=np.uint64) * np.uint64((1 << 64) // n_cells)).astype(np.uint64)
    at = np.append(np.searchsorted(h, borders), len(h))
    content = sums[at[1:]] - sums[at[:-1]]
    full = at[1:] > at[:-1]
    least = max(1, int(full.sum()) - differences)
    if n_cells - full.sum() > spare:
        full[:] = True
    cells = np.flatnonzero(full)
    return mixed(content[cells] + mixed(cells.astype(np.uint64) * np.uint64(4096) + np.uint64(ring), seed + 5)).astype(np.int64), least
