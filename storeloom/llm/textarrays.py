"""Texts as byte arrays: words, fingerprints and rolling windows in numpy.

Executors see a batch of texts as one UTF-8 byte array with offsets, exactly
as Arrow stores it, so finding words and hashing windows takes a few array
operations per batch and no Python loop over words.  A null text counts as an
empty one.  Words are maximal runs of bytes other than the ASCII spaces
``\\x20`` and ``\\x09-\\x0D``, which never occur inside a multi-byte character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n (at least) of the base and of its inverse, kept for the next call."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text, with the end last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slabs(offsets: np.ndarray, size: int = 1 << 20):
    """Row ranges ``(first, last)`` of consecutive texts of about ``size`` bytes together."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it (end last)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[0] = edge[-1] = True
    change = edge.copy()
    change[1:-1] |= word[1:] != word[:-1]
    starts = np.flatnonzero(change[:-1] & word)
    ends = np.flatnonzero(change[1:] & word) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``, equal for equal content anywhere."""
    power, inverse = _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and for each text the number of words before it (end last)."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in slabs(offsets):
        low = offsets[first]
        own = data[low:offsets[last]]
        starts, ends, before = word_spans(own, offsets[first:last + 1] - low)
        parts.append(hash_spans(own, starts, ends))
        counts.append(np.diff(before))
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def window_starts(before: np.ndarray, n: int) -> np.ndarray:
    """First item of every window of ``n`` items that lies within one text."""
    lengths = np.diff(before)
    keep = np.maximum(lengths - n + 1, 0)
    shift = np.repeat(before[:-1] - (np.cumsum(keep) - keep), keep)
    return np.arange(len(shift)) + shift


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int, block: int = 1 << 17) -> np.ndarray:
    """64-bit hash of the ``n`` consecutive items from each start on (``starts`` ascending)."""
    out = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), block):
        own = starts[k:k + block]
        low = own[0]
        out[k:k + block] = hash_spans(hashes[low:own[-1] + n], own - low, own - low + n)
    return out


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    step = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` items lie in at least one span; every span has at least one item."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > reach[:-1])
    step = np.zeros(size + 1, np.int8)  # one byte an item, as joined spans never lie over each other
    if len(starts):
        step[starts[np.append(0, apart + 1)]] = 1
        step[reach[np.append(apart, len(reach) - 1)]] = -1
    return np.cumsum(step[:size], dtype=np.int8).view(bool)


def count_before(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The number of true values before each of the ascending places ``at``, of which the first is 0."""
    return np.cumsum([0] + [np.count_nonzero(mask[i:j]) for i, j in zip(at[:-1].tolist(), at[1:].tolist())])


def text_column(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()) -> pa.Array:
    """A text (or binary) column over bytes and offsets, the reverse of :func:`text_bytes`."""
    return pa.Array.from_buffers(kind, len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> pa.Array:
    """One text per document: its words, given as spans of ``data``, joined by single blanks."""
    lead = np.ones(len(starts), np.int64)
    lead[before[:-1][np.diff(before) > 0]] = 0
    size = ends - starts + lead
    at = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(at[-1]) + np.repeat(starts - lead - at[:-1], size)
    out = data[source] if len(source) else np.zeros(0, np.uint8)
    out[at[:-1][lead == 1]] = 0x20
    return text_column(out, at[before])
