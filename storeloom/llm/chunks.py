"""Corpus-wide questions about fingerprints, asked and answered in packed arrays.

Several jobs need to know, for each fingerprint in a document, something that
only the whole corpus can tell: how often it occurs, or whether it occurs
elsewhere.  One row per fingerprint would be far larger than the texts, so

1. documents are dealt into *chunks* of a few MB of text by a hash of their id;
2. a chunk asks with its distinct fingerprints, sorted and cut into *buckets*
   by their leading bits: one row per chunk and bucket, holding binary arrays;
3. a bucket holds every occurrence of its fingerprints and answers each chunk
   with an array in the order asked;
4. the chunk's documents meet the answers in a cogrouped task.

A chunk asks about a fingerprint once, however often it occurs there, so a very
common one reaches its bucket as one entry per chunk.  Both sizes are bounded:
the numbers of chunks and buckets follow the measured bytes of the corpus.
All steps over the same chunks share one shuffle of the documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
ROWS = "bucket int, chunk int, keys binary, data binary"


def total_bytes(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts, a null text counting as none."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def in_chunks(docs: DataFrame, size: int, id_col: str = "doc_id", text: str = "text",
              chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``chunk, doc_id, text`` with chunks of about ``chunk_bytes``, for a corpus of ``size`` bytes."""
    n = max(1, math.ceil(size / chunk_bytes))
    return docs.select(F.pmod(F.xxhash64(id_col, F.octet_length(text)), F.lit(n)).cast("int").alias("chunk"),
                       F.col(id_col).alias("doc_id"), F.col(text).alias("text"))


def bucket_bits(items: float, per_bucket: int = 1 << 20) -> int:
    """Leading bits that cut about ``items`` fingerprints into buckets of ``per_bucket``."""
    return max(0, math.ceil(math.log2(max(1.0, items / per_bucket))))


def in_order(table: pa.Table) -> pa.Table:
    """A chunk's documents in one order, whatever order the shuffle delivered them in."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def edges(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket begins in sorted 64-bit keys, with the end last."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def short(keys: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits after the bucket's bits."""
    return (keys >> np.uint64(32 - bits)).astype(np.uint32)


def questions(chunk: int, keys: np.ndarray, data: np.ndarray, bits: int, width: int = 64) -> list[dict]:
    """Rows that ask every bucket about its share of the sorted keys; ``data`` has one item per key."""
    cut = edges(keys, bits)
    sent = keys if width == 64 else short(keys, bits)
    return [{"bucket": b, "chunk": chunk, "keys": sent[i:j].tobytes(), "data": data[i:j].tobytes()}
            for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i]


def rows_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()),
                                                 ("keys", pa.binary()), ("data", pa.binary())]))


def arrays(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The items of all binary cells in one array, and the number of items of each cell."""
    cells = column.to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(cells), kind), np.array([len(x) // size for x in cells], np.int64)


def replies(table: pa.Table, counts: np.ndarray, answer: np.ndarray) -> pa.Table:
    """A bucket's answers (one item per key, in the order asked) as one row for each asking chunk."""
    at = np.concatenate(([0], np.cumsum(counts)))
    return rows_table([{"bucket": b, "chunk": c, "keys": None, "data": answer[i:j].tobytes()}
                       for b, c, i, j in zip(table["bucket"].to_pylist(), table["chunk"].to_pylist(), at[:-1], at[1:])])


def answers(table: pa.Table, kind) -> np.ndarray:
    """A chunk's answers from all buckets, one item per sorted key that it asked about."""
    return arrays(table.sort_by("bucket")["data"], kind)[0]
