"""Block keys that two similar sets are sure to share.

Sets x and y with Jaccard similarity of at least t, y the smaller, differ in at most
d = |y| * (1 - t) / t elements.  Deal all possible elements to blocks by hash, and cut
each set into the slices that fall into each block: d differences touch at most d
slices, so a set with more than d filled slices has one that the other set holds
unchanged.  Equal slices have equal keys, which finds every similar pair by equality
alone, without comparing sets.  Slices hold several elements each, so sets that merely
share some common elements rarely share a key.

The number of blocks follows from the sizes that a pair can have.  Sizes are cut into
bands, and a set takes part in every band in which its smaller partners can lie.  Where
a set happens to fill too few slices, it is cut again by another hash, until it fills
enough; the first hash under which either set of a pair does so, both have used.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from msgflow.llm.words import mix

_U = np.uint64
_BAND_GROWTH = 1.2
_MOST_CUTS = 64
#: How much finer the second cut of rare elements is.
_FINER = 16


@lru_cache(maxsize=8)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size band: its first size, the most differences of a pair whose smaller
    set lies in it, and its number of blocks."""
    first, differences, blocks = [1], [], []
    while first[-1] < 1 << 40:
        low = first[-1]
        after = max(low + 1, int(low * _BAND_GROWTH))
        d = (after - 1) * (100 - percent) // percent
        n = d + 1
        while d and n * -math.expm1(-low / n) < d + 1 + math.sqrt(n) / 4 and n < 4 * (d + 1):
            n += max(1, n // 50)
        first.append(after)
        differences.append(d)
        blocks.append(n)
    return np.array(first), np.array(differences), np.array(blocks)


def slice_keys(
    hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of many sets at once, with the set each key belongs to.

    ``hashes`` holds the elements of all sets, ``owner`` the index of each element's set,
    in ascending order, and ``sizes`` the sets' sizes.  Any two different sets whose
    similarity is at least ``percent`` hundredths share a key.

    Elements of the sorted array ``common`` are left out of the first two cuts.  Leaving the
    same elements out of both sets adds no difference, so the guarantee stands.  The second
    cut is so fine that nearly every rare element has a slice of its own: pages made from one
    template, but with more text of their own than similar sets may differ in, share no key.
    Sets with fewer rare elements than that are cut again whole."""
    first, differences, blocks = _bands(percent)
    highest = np.searchsorted(first, sizes, side="right") - 1
    lowest = np.searchsorted(first, np.maximum(1, -(-sizes * percent // 100)), side="right") - 1
    rare = ~_contained(hashes, common) if common is not None and len(common) else None
    keys, owners = [], []
    for step in range(int((highest - lowest).max(initial=0)) + 1):
        band = highest - step
        used = (sizes > 0) & (band >= lowest)
        used &= differences[np.maximum(band, 0)] > 0
        for cut in range(_MOST_CUTS):
            if not used.any():
                break
            only_rare = rare is not None and cut < 2
            n = np.where(used, blocks[np.maximum(band, 0)], 0) * (_FINER if only_rare and cut else 1)
            starts = np.concatenate(([0], np.cumsum(n)))
            chosen = used[owner] & rare if only_rare else used[owner]
            at, element = owner[chosen], mix(hashes[chosen] + _U(cut * 0x632BE59BD9B4E019 % (1 << 64)))
            slot = starts[at] + (((element >> _U(32)) * n[at].astype(_U)) >> _U(32)).astype(np.int64)
            filled = np.bincount(slot, minlength=starts[-1]) > 0
            total = np.zeros(starts[-1], dtype=_U)
            np.add.at(total, slot, mix(element))
            whose = np.repeat(np.arange(len(sizes)), n)
            place = (np.arange(starts[-1]) - starts[whose]).astype(_U)
            salt = mix((band[whose].astype(_U) << _U(40)) + (_U(cut) << _U(32)) + place)
            keys.append(mix(total + salt)[filled])
            owners.append(whose[filled])
            n_filled = np.bincount(whose[filled], minlength=len(sizes))
            used &= n_filled <= differences[np.maximum(band, 0)]
        if used.any():
            raise ValueError(f"no keys for sets of {sizes[used].min()} elements at {percent} %")
    if not keys:
        return np.empty(0, dtype=_U), np.empty(0, dtype=np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _contained(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values the sorted table holds; a small bit map settles most of them."""
    low = _U((1 << 22) - 1)
    seen = np.zeros(1 << 22, dtype=bool)
    seen[table & low] = True
    found = seen[values & low]
    maybe = values[found]
    found[found] = table[np.minimum(np.searchsorted(table, maybe), len(table) - 1)] == maybe
    return found
