"""Removal of passages that occur more than once in the corpus, found through fixed blocks.

Every document is cut into non-overlapping reference blocks of half a window.
A passage of ``window`` words holds a whole reference block wherever it stands,
so wherever it stands again, one of its rolling blocks equals that reference
block.  The job therefore

1. indexes the reference blocks and probes the index with every rolling block
   (32 bits beyond the bucket's are enough here, as step 2 is exact);
2. extends hits to whole windows, of which the 64-bit fingerprints are counted;
   neighbouring windows that occur again form the maximal exact repeats;
3. removes every word that such a repeat covers.

Only windows around a hit take part in step 2, so text that occurs once costs
one probe per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .chunks import (ROWS, answers, arrays, bucket_bits, in_chunks, in_order, questions, replies, rows_table,
                     total_bytes)
from .textarrays import covered, joined_words, text_bytes, window_hashes, window_starts, word_hashes, word_spans

REFERENCE, SEVERAL = 1, 2


def _blocks(texts, block: int):
    """Distinct rolling blocks of a chunk, the index of each place's block, and the places."""
    data, offsets = text_bytes(texts)
    hashes, before = word_hashes(data, offsets)
    starts = window_starts(before, block)
    keys, inverse, counts = np.unique(window_hashes(hashes, starts, block), return_inverse=True, return_counts=True)
    return hashes, before, starts, keys, inverse, counts


def _repeated(docs: DataFrame, window: int, size: int):
    block = (window + 1) // 2
    probe_bits = bucket_bits(size / 6)

    def probe(table: pa.Table) -> pa.Table:
        _, before, starts, keys, inverse, counts = _blocks(table["text"], block)
        flags = np.where(counts > 1, SEVERAL, 0).astype(np.uint8)
        first = np.repeat(before[:-1], np.maximum(np.diff(before) - block + 1, 0))
        flags[inverse[(starts - first) % block == 0]] |= REFERENCE
        return rows_table(questions(table["chunk"][0].as_py(), keys, flags, probe_bits, 32))

    def hits(table: pa.Table) -> pa.Table:
        keys, counts = arrays(table["keys"], np.uint32)
        flags, _ = arrays(table["data"], np.uint8)
        _, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        known = np.zeros(len(n), bool)
        known[inverse[flags & REFERENCE > 0]] = True
        several = n > 1
        several[inverse[flags & SEVERAL > 0]] = True
        return replies(table, counts, (known & several)[inverse])

    def extend(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return rows_table([])
        hashes, before, starts, _, inverse, _ = _blocks(in_order(texts)["text"], block)
        hit = np.zeros(len(hashes) + 1, np.int64)
        if len(starts):
            hit[starts + 1] = answers(found, bool)[inverse]
        hit = np.cumsum(hit)
        wide = window_starts(before, window)
        near = hit[wide + window - block + 1] > hit[wide]
        keys, counts = np.unique(window_hashes(hashes, wide[near], window), return_counts=True)
        chunk = texts["chunk"][0].as_py()
        note = {"bucket": -1 - chunk % (1 << probe_bits), "chunk": chunk, "keys": None,
                "data": np.packbits(near).tobytes()}
        return rows_table([note, *questions(chunk, keys, counts > 1, probe_bits)])

    def confirm(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # which windows a chunk has asked about comes back to it
            return table
        keys, counts = arrays(table["keys"], np.uint64)
        several, _ = arrays(table["data"], bool)
        _, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
        again = n > 1
        again[inverse[several]] = True
        return replies(table, counts, again[inverse])

    found = docs.groupBy("chunk").applyInArrow(probe, ROWS).groupBy("bucket").applyInArrow(hits, ROWS)
    asked = docs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(extend, ROWS)
    return asked.groupBy("bucket").applyInArrow(confirm, ROWS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Cut every passage of ``window`` or more words that also stands anywhere else.

    Returns ``doc_id, text, n_words, n_removed`` for every row of ``docs``:
    ``text`` holds the kept words joined by single blanks.  All copies of a
    passage go, also within one document.  Words are compared byte by byte.

    A null or empty text has no words and gives an empty one; texts shorter than
    a window are kept.  Repeated rows are documents of their own, so
    their common passages go; a null id is kept like any other.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty one.
    """
    size = total_bytes(docs, text_col)
    chunks = in_chunks(docs, size, id_col, text_col)
    id_type = chunks.schema["doc_id"].dataType.simpleString()

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = in_order(texts)
        data, offsets = text_bytes(texts["text"])
        hashes, before = word_hashes(data, offsets)
        wide = window_starts(before, window)
        buckets = found["bucket"].to_numpy()
        note = found.filter(pa.array(buckets < 0))["data"]
        near = np.unpackbits(np.frombuffer(note[0].as_py(), np.uint8), count=len(wide)).astype(bool) if len(note) else np.zeros(len(wide), bool)
        asked = wide[near]
        _, inverse = np.unique(window_hashes(hashes, asked, window), return_inverse=True)
        again = asked[answers(found.filter(pa.array(buckets >= 0)), bool)[inverse]] if len(asked) else asked
        gone = covered(len(hashes), again, again + window)
        starts, ends, _ = word_spans(data, offsets)
        left = np.concatenate(([0], np.cumsum(~gone)))
        return pa.table({
            "doc_id": texts["doc_id"],
            "text": joined_words(data, starts[~gone], ends[~gone], left[before]).cast(pa.string()),
            "n_words": np.diff(before),
            "n_removed": np.diff(before) - np.diff(left[before])})

    return chunks.groupBy("chunk").cogroup(_repeated(chunks, window, size).groupBy("chunk")).applyInArrow(
        cut, f"doc_id {id_type}, text string, n_words long, n_removed long")
