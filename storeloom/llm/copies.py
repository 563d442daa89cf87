"""Removal of repeated byte strings, decided by suffix arrays over shards of the corpus.

Equal strings must meet in one shard, without sending every position of every text there.  Each
window of ``window`` bytes is therefore assigned to the short gram inside it that has the smallest hash; equal windows have the
same gram at the same place.  Neighbouring windows share their gram and form one segment, so a segment is sent once for about forty
windows.  The steps are

1. chunks of documents ask about the gram and content of their segments;
2. an exact copy of an earlier segment needs no sorting: all its windows repeat.  A segment
   whose gram occurs nowhere else has no repetition at all;
3. the remaining segments, one for each content, go to the shard of their gram;
4. a shard sorts all suffixes of its segments, and windows with a common prefix of full length
   form a group, of which only the earliest is no repetition;
5. chunks cut every byte that a repeating window covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import ROWS, answers, bucket_bits, edges, in_chunks, in_order, replies, rows_table, total_bytes
from .suffixes import common_prefixes, suffix_array
from .textarrays import count_before, covered, hash_spans, slabs, text_bytes, text_column, window_starts

GRAM = 20
CHUNK_BYTES = 4 << 20
SLAB_BYTES = 1 << 18  # finding segments takes about 100 bytes for each byte of a slab
NOTHING, COPY, SORT = 0, 1, 2


def segments(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """First window and number of windows of every segment, the place of its gram, and hashes of gram and content."""
    parts = []
    for first, last in slabs(offsets, SLAB_BYTES):
        low = offsets[first]
        own = data[low:offsets[last]]
        starts = window_starts(offsets[first:last + 1] - low, window)
        if not len(starts):
            continue
        at = np.arange(len(own) - GRAM + 1)
        least = hash_spans(own, at, at + GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
        span, size = 1, window - GRAM + 1
        while span * 2 <= size:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < size:
            least = np.minimum(least[:span - size], least[size - span:])
        gram = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (np.diff(starts) != 1))))
        begin, size, gram = starts[new], np.diff(np.append(new, len(starts))), gram[new]
        parts.append((begin + low, size, gram + low, hash_spans(own, gram, gram + GRAM),
                      hash_spans(own, begin, begin + size + window - 1)))
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2


class Chunk:
    """A chunk's documents, its segments, and the first segment of each content, sorted by gram."""

    def __init__(self, texts: pa.Table, window: int):
        self.texts = in_order(texts)
        self.data, self.offsets = text_bytes(self.texts["text"])
        self.first, self.windows, gram, keys, content = segments(self.data, self.offsets, window)
        content += (gram - self.first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.lexsort((np.arange(len(keys)), content, keys))
        new = np.ones(len(order), bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
        self.asked, self.copies = order[new], order[~new]
        self.keys, self.content = keys[self.asked], content[self.asked]
        doc = np.searchsorted(self.offsets, self.first[self.asked], "right") - 1
        ids = self.texts["doc_id"].fill_null(-2 ** 63).to_numpy() if len(self.texts) else np.zeros(0, np.int64)
        self.doc_id, self.place = ids[doc], self.first[self.asked] - self.offsets[doc]


ITEM = np.dtype([("content", "<u8"), ("doc_id", "<i8"), ("place", "<i8")])
SEGMENT = np.dtype([("doc_id", "<i8"), ("place", "<i8"), ("item", "<i4"), ("size", "<i4")])
FOUND = np.dtype([("item", "<i4"), ("first", "<i4"), ("last", "<i4")])


def _repeating(segment: np.ndarray, data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and place of every window that also starts earlier, for segments lying one after the other in ``data``."""
    size = segment["size"].astype(np.int64)
    start = np.cumsum(size + 1) - size - 1
    owner = np.repeat(np.arange(len(size)), size + 1)  # with one separator after each segment
    text = np.zeros(len(owner), np.uint16)
    inside = np.ones(len(owner), bool)
    inside[start + size] = False
    text[inside] = data.astype(np.uint16) + 1
    order = suffix_array(text)
    together = common_prefixes(text, order)[order] >= window
    within = order - start[owner[order]]
    whole = within + window <= size[owner[order]]
    group = np.cumsum(~(together & whole))
    order, within, group = order[whole], within[whole], group[whole]
    own = owner[order]
    rank = np.lexsort((segment["place"][own] + within, segment["doc_id"][own], group))
    later = np.append(False, group[rank[1:]] == group[rank[:-1]])[:len(rank)]
    return own[rank[later]], within[rank[later]]


def remove_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 100) -> DataFrame:
    """Cut every byte covered by a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further left in the same one.
    Returns ``doc_id, kept, n_bytes, n_removed, n_spans`` for every row: ``kept`` holds the
    remaining bytes (binary, as a cut may fall inside a character) and ``n_spans`` counts the
    maximal removed runs.  Strings never reach over the end of a document and are judged on the
    texts as given.  Ids are whole numbers.

    A null or empty text has no bytes.  A null id comes before all others; of rows with
    equal ids and texts one stays whole.  Other columns are ignored, and an empty table
    gives an empty one.
    """
    size = total_bytes(docs, text_col)
    chunks = in_chunks(docs.withColumn(id_col, F.col(id_col).cast("long")), size, id_col, text_col, CHUNK_BYTES)
    bits = bucket_bits(size / 40, 1 << 18)

    def ask(texts: pa.Table) -> pa.Table:
        own = Chunk(texts, window)
        items = np.empty(len(own.keys), ITEM)
        items["content"], items["doc_id"], items["place"] = own.content, own.doc_id, own.place
        cut = edges(own.keys, bits)
        return rows_table([{"bucket": b, "chunk": texts["chunk"][0].as_py(), "keys": own.keys[i:j].tobytes(),
                            "data": items[i:j].tobytes()} for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i])

    def compare(table: pa.Table) -> pa.Table:
        cells = table["keys"].to_pylist()
        keys = np.frombuffer(b"".join(cells), np.uint64)
        items = np.frombuffer(b"".join(table["data"].to_pylist()), ITEM)
        order = np.lexsort((items["place"], items["doc_id"], items["content"], keys))
        key, content = keys[order], items["content"][order]
        new_key = np.append(True, key[1:] != key[:-1])
        new = new_key | np.append(True, content[1:] != content[:-1])
        contents = np.bincount(np.cumsum(new_key) - 1, weights=new)[np.cumsum(new_key) - 1]
        code = np.empty(len(order), np.uint8)
        code[order] = np.where(~new, COPY, np.where(contents > 1, SORT, NOTHING))
        return replies(table, np.array([len(x) // 8 for x in cells]), code)

    def send(texts: pa.Table, codes: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return rows_table([])
        own, chunk = Chunk(texts, window), texts["chunk"][0].as_py()
        code = answers(codes, np.uint8)
        chosen = np.flatnonzero(code == SORT)
        rows = [{"bucket": -1 - chunk % (1 << bits), "chunk": chunk, "keys": None, "data": code.tobytes()}]
        cut = edges(own.keys[chosen], bits + 5)  # sorting takes more memory for each segment than comparing
        for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])):
            if j > i:
                some = chosen[i:j]
                sent = np.empty(len(some), SEGMENT)
                sent["doc_id"], sent["place"], sent["item"] = own.doc_id[some], own.place[some], some
                first = own.first[own.asked[some]]
                sent["size"] = own.windows[own.asked[some]] + window - 1
                rows.append({"bucket": b, "chunk": chunk, "keys": sent.tobytes(), "data": b"".join(
                    own.data[k:k + n].tobytes() for k, n in zip(first.tolist(), sent["size"].tolist()))})
        return rows_table(rows)

    def sort(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # a chunk's codes come back to it
            return table
        cells = table["keys"].to_pylist()
        sent = np.frombuffer(b"".join(cells), SEGMENT)
        own, within = _repeating(sent, np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8), window)
        order = np.lexsort((within, own))
        own, within = own[order], within[order]
        new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (np.diff(within) != 1))[:len(own)])
        found = np.empty(len(new), FOUND)
        found["item"], found["first"] = sent["item"][own[new]], within[new]
        found["last"] = within[np.append(new[1:], len(own))[:len(new)] - 1]
        at = np.searchsorted(own[new], np.concatenate(([0], np.cumsum([len(x) // SEGMENT.itemsize for x in cells]))))
        return rows_table([{"bucket": b, "chunk": c, "keys": None, "data": found[i:j].tobytes()} for b, c, i, j in zip(
            table["bucket"].to_pylist(), table["chunk"].to_pylist(), at[:-1], at[1:])])

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        own = Chunk(texts, window)
        code, some = np.zeros(0, np.uint8), np.zeros(0, FOUND)
        for bucket, data in zip(found["bucket"].to_pylist(), found["data"].to_pylist()):
            if bucket < 0:
                code = np.frombuffer(data, np.uint8)
            else:
                some = np.append(some, np.frombuffer(data, FOUND))
        whole = np.concatenate((own.copies, own.asked[code == COPY]))
        part = own.first[own.asked[some["item"]]]
        gone = covered(len(own.data), np.concatenate((own.first[whole], part + some["first"])),
                       np.concatenate((own.first[whole] + own.windows[whole] - 1, part + some["last"])) + window)
        left = count_before(~gone, own.offsets)
        size = np.diff(own.offsets)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = own.offsets[:-1][size > 0]
        begins[inner] = gone[inner]
        spans = count_before(begins, own.offsets)
        return pa.table({"doc_id": own.texts["doc_id"], "kept": text_column(own.data[~gone], left, pa.large_binary()).cast(pa.binary()),
                         "n_bytes": size, "n_removed": size - np.diff(left), "n_spans": np.diff(spans)})

    codes = chunks.groupBy("chunk").applyInArrow(ask, ROWS).groupBy("bucket").applyInArrow(compare, ROWS)
    sent = chunks.groupBy("chunk").cogroup(codes.groupBy("chunk")).applyInArrow(send, ROWS)
    found = sent.groupBy("bucket").applyInArrow(sort, ROWS)
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
