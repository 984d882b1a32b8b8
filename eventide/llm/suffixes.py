"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Suffixes are classified as larger or smaller than their right neighbour.  The
leftmost smaller ones are sorted by the stretches between them and named; the string
of names is sorted by prefix doubling until all names differ; all other
suffixes follow by induction, one pass up and one pass down the buckets of first
symbols.  Each bucket is handled in whole-array steps, so these two passes are linear.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last suffix counts as smaller."""
    step = np.diff(text.astype(np.int32))
    decided = np.append(step != 0, True)
    up = np.append(step > 0, True)
    following = np.where(decided, np.arange(len(text)), len(text))
    following = np.minimum.accumulate(following[::-1])[::-1]
    return up[following]


def _place(order: np.ndarray, free: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Put suffixes, in their order, on the next free places of their buckets."""
    by_symbol = np.argsort(symbols, kind="stable")
    symbols = symbols[by_symbol]
    rank = np.arange(len(symbols)) - np.searchsorted(symbols, symbols)
    order[free[symbols] + step * rank] = suffixes[by_symbol]
    free += step * np.bincount(symbols, minlength=len(free))


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given the leftmost smaller ones in their order."""
    size = np.bincount(text)
    tails = np.cumsum(size)
    heads = tails - size
    order = np.full(len(text), -1, dtype=np.int64)
    seed_symbols = text[seeds]
    seed_ends = np.searchsorted(seed_symbols, np.arange(len(size) + 1))
    for up in (True, False):
        free = heads.copy() if up else tails - 1
        step = 1 if up else -1
        for symbol in np.flatnonzero(size)[::step]:
            at = heads[symbol] if up else tails[symbol] - 1
            while True:
                # What earlier buckets, or the step before, have put into this one.
                done = free[symbol]
                if done == at:
                    break
                found = order[at:done] if up else order[at : done if done >= 0 else None : -1]
                at = done
                _step(text, smaller, order, free, found, up, step)
            if up:
                _step(text, smaller, order, free, seeds[seed_ends[symbol] : seed_ends[symbol + 1]], up, step)
            else:
                # The larger suffixes of this bucket come before its smaller ones and are in place since the first pass.
                larger = order[heads[symbol] : heads[symbol] + larger_counts[symbol]][::-1]
                _step(text, smaller, order, free, larger, up, step)
        if up:
            larger_counts = free - heads
    return order


def _step(text, smaller, order, free, found, up, step) -> None:
    before = found[found > 0] - 1
    before = before[smaller[before] != up]
    if len(before):
        _place(order, free, text[before], before, step)


def _same_stretches(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each stretch equals the one before it in the list."""
    same = np.append(False, lengths[1:] == lengths[:-1])
    active = np.flatnonzero(same)
    depth = 0
    while len(active):
        equal = text[starts[active] + depth] == text[starts[active - 1] + depth]
        same[active[~equal]] = False
        depth += 1
        active = active[equal]
        active = active[lengths[active] > depth]
    return same


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names: each turn names twice as many stretches at once."""
    span = 1
    while True:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        if span >= len(names) or (ranked[1:] != ranked[:-1]).all():
            return order
        after = np.zeros(len(names), dtype=np.int64)
        after[:-span] = names[span:] + 1
        joined = names * (int(names.max()) + 2) + after
        names = np.unique(joined, return_inverse=True)[1].astype(np.int64)
        span *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; ``text`` ends with its only, least symbol 0."""
    text = text.astype(np.int64)
    smaller = _smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        first = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        # The last symbol is leftmost smaller but induced by nobody, so it is put in front.
        found = first[first >= 0]
        found = found[is_leftmost[found]]
        missing = np.setdiff1d(leftmost, found, assume_unique=True)
        by_stretch = np.concatenate([missing, found])
        ends = np.append(leftmost[1:], len(text) - 1)
        length = np.zeros(len(text), dtype=np.int64)
        length[leftmost] = ends - leftmost + 1
        same = _same_stretches(text, by_stretch, length[by_stretch])
        names = np.zeros(len(text), dtype=np.int64)
        names[by_stretch] = np.cumsum(~same) - 1
        leftmost = leftmost[_sorted_names(names[leftmost])]
    order = _induce(text, smaller, leftmost)
    order[0] = len(text) - 1
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Length shared by neighbours of a suffix array, up to ``most``; the first is 0.

    Computed in text order: where the symbols before a suffix and its neighbour
    agree, the length is one less than at the place before, so only the other
    places are compared.
    """
    n = len(text)
    neighbour = np.full(n, -1, dtype=np.int64)
    neighbour[order[1:]] = order[:-1]
    place = np.arange(n)
    follows = (place > 0) & (neighbour > 0)
    follows[follows] = text[place[follows] - 1] == text[neighbour[follows] - 1]
    shared = np.zeros(n, dtype=np.int64)
    active, depth = np.flatnonzero(~follows & (neighbour >= 0)), 0
    while len(active):
        inside = np.maximum(active, neighbour[active]) + depth < n
        active = active[inside]
        active = active[text[active + depth] == text[neighbour[active] + depth]]
        shared[active] += 1
        depth += 1
    origin = np.maximum.accumulate(np.where(follows, 0, place))
    return np.minimum(shared[origin] - (place - origin), most)[order]
