"""Suffix arrays by induced sorting, in array steps.

Suffixes are small (S) if they come before the next suffix and large (L) otherwise; an S
suffix after an L suffix is leftmost small.  Once the leftmost small suffixes are sorted,
one pass over the buckets of first symbols in ascending order puts every L suffix in place,
and one in descending order every S suffix: a suffix is placed when the next one is
scanned.  A bucket's whole content is scanned in one step here, so a pass costs a few array
operations for each symbol of the alphabet.

Leftmost small suffixes are sorted by the same two passes over the substrings between
them; substrings are named by rank, and equal ones are told apart by the names that follow,
taken two, four, eight ... at a time.
"""

from __future__ import annotations

import numpy as np

from .textarrays import hash_spans


def _small(text: np.ndarray) -> np.ndarray:
    """Which suffixes are small.  The end of the text counts as the smallest symbol."""
    step = np.diff(text.astype(np.int32), append=-1)
    change = np.flatnonzero(step)
    return step[change[np.searchsorted(change, np.arange(len(text)))]] > 0


def _deal(waiting: dict, text: np.ndarray, found: np.ndarray) -> None:
    """Put suffixes, in their order, into the buckets of their first symbols."""
    if not len(found):
        return
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols)
    at = 0
    for c in np.flatnonzero(counts).tolist():
        waiting.setdefault(c, []).append(found[order[at:at + counts[c]]])
        at += counts[c]


def _fill(waiting: dict, text: np.ndarray, c: int, kind: np.ndarray) -> np.ndarray:
    """A bucket's suffixes of one kind in the order of scanning, with those that the bucket itself places."""
    parts = waiting.pop(c, [])
    new = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    parts = [new]
    while len(new):
        new = new[new > 0] - 1
        new = new[(text[new] == c) & kind[new]]
        parts.append(new)
    return np.concatenate(parts)


def _before(found: np.ndarray, kind: np.ndarray, text: np.ndarray, c: int) -> np.ndarray:
    """The suffixes one symbol longer that are of the kind and lie in another bucket."""
    found = found[found > 0] - 1
    return found[kind[found] & (text[found] != c)]


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""
    symbols = np.flatnonzero(np.bincount(text)).tolist()
    large, first = ~small, {}
    _deal(first, text, leftmost)
    waiting: dict = {int(text[-1]): [np.array([len(text) - 1])]}
    low = {}
    for c in symbols:
        low[c] = _fill(waiting, text, c, large)
        _deal(waiting, text, _before(np.concatenate([low[c], *first.get(c, [])]), large, text, c))
    waiting, high = {}, {}
    for c in reversed(symbols):
        high[c] = _fill(waiting, text, c, small)
        _deal(waiting, text, _before(np.concatenate((high[c], low[c][::-1])), small, text, c))
    return np.concatenate([part for c in symbols for part in (low[c], high[c][::-1])])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small whole numbers) in order."""
    if len(text) < 2:
        return np.arange(len(text))
    small = _small(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(starts) > 1:
        order = _induce(text, small, starts)
        index = np.full(len(text), -1)
        index[starts] = np.arange(len(starts))
        order = index[order]
        order = order[order >= 0]
        names = hash_spans(text, starts, np.append(starts[1:] + 1, len(text)))
        rank = np.empty(len(starts), np.int64)
        rank[order] = np.cumsum(np.append(True, names[order[1:]] != names[order[:-1]])) - 1
        ahead = 1
        while rank.max() < len(rank) - 1:
            following = np.append(rank[ahead:] + 1, np.zeros(min(ahead, len(rank)), np.int64))[:len(rank)]
            rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
            ahead *= 2
        starts = starts[np.argsort(rank, kind="stable")]
    return _induce(text, small, starts)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length of its common prefix with the suffix before it in ``order``.

    Going one symbol to the right shortens a common prefix by one, unless the symbols to the
    left differ; only there are symbols compared.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    left = np.where((at > 0) & (before > 0), text[at - 1] == text[np.maximum(before - 1, 0)], False)
    compared = np.flatnonzero(~left)
    length = np.zeros(len(text), np.int64)
    active = compared[before[compared] >= 0]
    padded = np.append(text, np.zeros(1, text.dtype))
    while len(active):
        a, b = active + length[active], before[active] + length[active]
        same = (np.maximum(a, b) < len(text)) & (padded[np.minimum(a, len(text))] == padded[np.minimum(b, len(text))])
        active = active[same]
        length[active] += 1
    source = np.zeros(len(text), np.int64)
    source[compared] = compared
    source = np.maximum.accumulate(source)
    return length[source] - (at - source)
