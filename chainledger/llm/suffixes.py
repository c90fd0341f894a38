"""Suffix arrays by induced sorting, a bucket of suffixes at a time."""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """For each suffix whether it is smaller than the next one; the last, a sentinel, counts as smaller."""
    change = np.flatnonzero(text[1:] != text[:-1])
    return np.append(np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1)), True)


def _induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the order of those at `starts`, each smaller than its neighbours.

    A suffix preceded by a larger symbol puts the longer suffix behind all earlier ones of that
    symbol. So one pass up over the buckets of first symbols places the suffixes that are larger
    than their next one, and one pass down places the others.
    """
    def place(suffixes: np.ndarray, kind: bool, symbol: int, buckets: list[list[np.ndarray]]) -> np.ndarray:
        """Put the longer suffixes of this kind into their buckets; return those of this same bucket."""
        longer = suffixes[suffixes > 0] - 1
        longer = longer[smaller[longer] == kind]
        first = text[longer]
        here = longer[first == symbol]
        if len(here) < len(longer):
            longer, first = longer[first != symbol], first[first != symbol]
            order = np.argsort(first, kind="stable")
            longer, first = longer[order], first[order]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part, to in zip(np.split(longer, cuts), first[np.append(0, cuts)]):
                buckets[to].append(part)
        return here

    def sweep(found: list[np.ndarray], kind: bool, symbol: int, buckets: list[list[np.ndarray]]) -> np.ndarray:
        done, part = [np.empty(0, np.int64)], np.concatenate([np.empty(0, np.int64), *found])
        while len(part):
            done.append(part)
            part = place(part, kind, symbol, buckets)
        return np.concatenate(done)

    by_symbol = np.split(starts[np.argsort(text[starts], kind="stable")], np.cumsum(np.bincount(text[starts], minlength=symbols))[:-1])
    up, down = ([[] for _ in range(symbols)] for _ in range(2))
    low, high = [None] * symbols, [None] * symbols
    for c in range(symbols):
        low[c] = sweep(up[c], False, c, up)
        place(by_symbol[c], False, c, up)
    down[0].append(np.array([len(text) - 1]))
    for c in reversed(range(symbols)):
        high[c] = sweep(down[c], True, c, down)[::-1]
        place(low[c][::-1], True, c, down)
    return np.concatenate([x for c in range(symbols) for x in (low[c], high[c])])


def _doubled(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a text of names, by sorting pairs of ranks that cover twice as much each time."""
    rank, reach = names.astype(np.int64), 1
    while True:
        after = np.concatenate([rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)])
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `text` in order. Symbols are small numbers; the last one must be 0 and occur there only.

    The pieces between suffixes that are smaller than both neighbours are sorted first and named
    by rank. The text of these names is at most half as long; its suffixes, in order, are all
    that is needed to induce the rest.
    """
    if len(text) < 2:
        return np.arange(len(text))
    smaller, symbols = _smaller(text), int(text.max()) + 1
    is_start = np.append(False, smaller[1:] & ~smaller[:-1])
    starts = np.flatnonzero(is_start)
    order = _induce(text, smaller, starts, symbols)
    order = order[is_start[order]]
    size = np.zeros(len(text), np.int64)
    size[starts] = np.diff(starts, append=len(text) - 1) + 1
    a, b = order[:-1], order[1:]
    equal = size[a] == size[b]
    left, offset = np.flatnonzero(equal), 0
    while len(left):
        left = left[offset < size[a[left]]]
        differ = text[a[left] + offset] != text[b[left] + offset]
        equal[left[differ]] = False
        left, offset = left[~differ], offset + 1
    name = np.empty(len(text), np.int64)
    name[order] = np.concatenate([[0], np.cumsum(~equal)])
    if equal.any():
        order = starts[_doubled(name[starts])]
    return _induce(text, smaller, order, symbols)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place in `suffixes`, all of them in order, but the first: how many symbols that suffix has in common with the one before.

    They are computed in the order of the text. If a suffix and its neighbour follow the same
    symbol, the suffixes one symbol longer are neighbours too and have one more in common; so
    only the others are compared.
    """
    before = np.empty(len(text), np.int64)
    before[suffixes[1:]], before[suffixes[0]] = suffixes[:-1], -1
    compared = np.append(True, (before[1:] < 1) | (text[:-1] != text[before[1:] - 1]))
    at = np.flatnonzero(compared)
    four = np.append(text, np.zeros(4, text.dtype)).astype(np.uint64)
    for step in (1, 2):  # four symbols of 16 bits in a word
        four = four << np.uint64(16 * step) | np.append(four[step:], np.zeros(step, np.uint64))
    common = np.zeros(len(at), np.int64)
    left = np.flatnonzero(before[at] >= 0)
    a, b = at[left], before[at[left]]
    while len(left):  # the last symbol occurs once, so every comparison ends before the text does
        differ = four[a] ^ four[b]
        equal = differ == 0
        common[left] += np.where(equal, 4, (differ < 1 << 48).astype(np.int64) + (differ < 1 << 32) + (differ < 1 << 16))
        left, a, b = left[equal], a[equal] + 4, b[equal] + 4
    behind = np.arange(len(text)) - np.repeat(at, np.diff(at, append=len(text)))
    return (np.repeat(common, np.diff(at, append=len(text))) - behind)[suffixes[1:]]
