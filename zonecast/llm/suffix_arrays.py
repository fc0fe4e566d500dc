"""Suffix arrays of byte buffers and what they say about repeats."""

from __future__ import annotations

import numpy as np

LANE = 128


def suffix_array(buffer: np.ndarray) -> np.ndarray:
    """Places of a buffer in the order of what follows them.

    Larsson-Sadakane refinement: suffixes are sorted by eight bytes, then groups
    that are still equal are sorted by the rank of the suffix behind the part
    already compared, which doubles that part each time. Groups of one are done.
    """
    n = len(buffer)
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
    first = np.ndarray(n, ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(first)
    ranks = np.zeros(n, np.int64)
    places, keys = np.arange(n), first[order]
    h = 8
    while True:
        begins = np.ones(len(keys), bool)
        begins[1:] = keys[1:] != keys[:-1]
        ranks[order[places]] = places[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
        alone = begins.copy()
        alone[:-1] &= begins[1:]
        places = places[~alone]
        if not len(places):
            return order
        suffixes = order[places]
        behind = suffixes + h
        # Past the end of the buffer the shorter suffix comes first.
        second = np.where(behind < n, ranks[np.minimum(behind, n - 1)] + h, n + h - 1 - behind)
        keys = ranks[suffixes] * (n + h) + second
        sorted_ = np.argsort(keys)
        order[places] = suffixes[sorted_]
        keys = keys[sorted_]
        h *= 2


def common_prefixes(buffer: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For every place, the bytes its suffix shares with the one before it in ``order``, ``most`` at most.

    Kasai's rule: moving on by one place loses one shared byte at most, so
    comparing resumes where it stopped. Stretches of the buffer advance side by
    side, each with its own count.
    """
    n = len(buffer)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([buffer, np.zeros(most + 16, np.uint8)])
    eights = np.ndarray(n + most + 8, "<u8", padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    lanes = np.arange(0, n, LANE)
    known = np.zeros(len(lanes), np.int64)
    for step in range(min(LANE, n)):
        if lanes[-1] + step >= n:
            lanes, known = lanes[:-1], known[:-1]
        here = lanes + step
        other = before[here]
        known = np.where(other < n, np.maximum(known - 1, 0), 0)
        going = np.flatnonzero((other < n) & (known < most))
        while len(going):
            differ = eights[here[going] + known[going]] ^ eights[other[going] + known[going]]
            # The lowest set bit marks the first byte that differs.
            same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8)
            known[going] += same
            going = going[(same == 8) & (known[going] < most)]
        # Nothing is shared beyond the end of the buffer.
        known = np.minimum(known, np.maximum(n - np.maximum(here, other), 0))
        shared[here] = np.minimum(known, most)
    return shared


def repeated_starts(buffer: np.ndarray, length: int, starts: np.ndarray, keep_first: bool = False) -> np.ndarray:
    """Which of some places, marked in ``starts``, begin the same ``length`` bytes as another of them.

    With ``keep_first`` only those that begin the same bytes as an earlier one.
    """
    order = suffix_array(buffer)
    group = np.cumsum(common_prefixes(buffer, order, length)[order] < length) - 1
    marked = starts[order]
    members = np.bincount(group[marked], minlength=int(group[-1]) + 1)
    found = np.zeros(len(buffer), bool)
    found[order] = marked & (members[group] > 1)
    if keep_first:
        first = np.full(len(members), len(buffer) - 1)
        np.minimum.at(first, group[marked], order[marked])
        found[first[members > 0]] = False
    return found
