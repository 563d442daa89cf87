"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

The folder written holds two Parquet tables:

* ``codes``: ``id, length``.  Codes are canonical, so lengths alone define them: codes
  are counted up by length, then by id.  No code is longer than ``LONGEST`` bits.
* ``blocks``: one row for some consecutive documents, in ascending order of document
  id over ``(part, block)``.  ``doc_id`` and ``n_tokens`` list its documents, ``bits``
  holds the codes of all their ids, and ``checkpoints`` the bit at which every
  ``STRIDE``-th id begins.

Any block can be read by itself, and within a block all stretches between
checkpoints are decoded side by side, each step looking up the next ``LONGEST``
bits in one table.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .chunks import total_bytes
from .textarrays import slabs, text_bytes

LONGEST = 18
STRIDE = 1024
BLOCK_BYTES = 4 << 20
PART_BYTES = 24 << 20
KEPT_WORDS = 400_000
MARKS = ".,;:!?"
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+").fullmatch
PROBES = ("the", "wherever", "\u00e9t\u00e9", "stra\u00dfe", "ma\u00f1ana", "\u00e5\u00fe\u00ff")


class WordIds(dict):
    """Ids of whole texts from a vocabulary that drops white space; each distinct word is encoded once and kept."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [i for i in range(256) if i not in plain]
        self.letters = {i: chr(i) for i in plain} | {i: chr(256 + k) for k, i in enumerate(rest)}
        self.direct = all(self._word(w) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in PROBES)

    def _word(self, word: str) -> list[int]:
        """Ids of lower-case Latin letters, which need no normalising or splitting: only bytes written as letters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        """Encode a new word.  Marks after a letter are a word of their own to this kind of vocabulary."""
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isascii() and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            found = self._word(word) if self.direct and LETTERS(word) else \
                self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, followed by ``end``; null is an empty text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        last, out = struct.pack("<I", end), []
        for text in texts:
            text = text or ""
            if "<|" not in text:  # names of special ids must keep their case
                text = text.encode().lower().decode()
            for blank in "\t\n\v\f\r":
                text = text.replace(blank, " ")
            out.append(b"".join(map(self.__getitem__, text.split(" "))) + last)
        return out


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code without codes over ``longest`` bits (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    leaves, level, single = counts[used].astype(np.float64), np.zeros(0), []
    for _ in range(longest):
        both = np.concatenate((leaves, level))
        order = np.argsort(both, kind="stable")
        single.append(order < len(leaves))
        both = both[order]
        level = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for own in reversed(single):
        n = int(own[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, from the lengths alone."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    size = lengths[used].astype(np.uint64)
    top = np.uint64(int(size.max())) if len(size) else np.uint64(0)
    span = np.uint64(1) << (top - size)
    codes = np.zeros(len(lengths), np.uint64)
    codes[used] = (np.cumsum(span) - span) >> (top - size)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Codes of ids one after the other, and the checkpoints."""
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    begin = end - size
    word = begin >> 5
    value = codes[ids] << (64 - (begin & 31) - size).astype(np.uint64)
    words = int(end[-1] >> 5) + 2 if len(ids) else 1
    bits = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), words + 1)
    bits += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), words + 1)
    return bits.astype(">u4").tobytes(), begin[::STRIDE].astype("<i8").tobytes()


def reading_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value of the next ``LONGEST`` bits: the id that begins there and its length."""
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    span = 1 << (LONGEST - lengths[used].astype(np.int64))
    room = np.zeros(1 << LONGEST, np.uint32)
    room[:span.sum()] = np.repeat(used, span)
    return room, lengths[room].astype(np.int64)


def unpack(bits: bytes, checkpoints: bytes, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block."""
    words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.uint64(0))
    at = np.frombuffer(checkpoints, "<i8").copy()
    out = np.zeros((len(at), STRIDE), "<u4")
    ids, sizes = table
    low = np.uint64(64 - LONGEST)
    for k in range(min(STRIDE, n)):
        if k == n - (len(at) - 1) * STRIDE:  # the last stretch may be shorter
            at = at[:-1]
        word = at >> 5
        both = (words[word] << np.uint64(32)) | words[word + 1]
        seen = ((both << (at & 31).astype(np.uint64)) >> low).astype(np.int64)
        out[:len(at), k] = ids[seen]
        at += sizes[seen]
    return out.reshape(-1)[:n]


def _tokenizer(path: str | None) -> WordIds:
    return word_ids(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def write_ids(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = 1, id_col: str = "doc_id",
              text_col: str = "text") -> None:
    """Encode every whole text, append ``end`` to each document and write ``folder``, which must not exist.

    ``tokenizer`` is the vocabulary file, by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names on the executors.  Texts are encoded once, into draft
    blocks that each have a code of their own and count their ids.  The sums of
    these counts, one per id, reach the driver, which sets the code lengths for the
    corpus; then the blocks change to that code.

    Documents are written in ascending order of ``id_col``, null ids first; rows with
    equal ids stand in the order of their texts.  A null or empty text has the end
    id alone.  An empty table gives empty files.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spark = docs.sparkSession

    def encode(batches):
        own, part, block = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in slabs(offsets, BLOCK_BYTES):
                some = batch.slice(first, last - first)
                texts = [own.encode(some.column(1).slice(i, j - i).to_pylist(), end)
                         for i, j in slabs(offsets[first:last + 1])]
                n_tokens = [len(x) // 4 for ids in texts for x in ids]
                ids = np.frombuffer(b"".join(x for ids in texts for x in ids), "<u4")
                counts = np.bincount(ids)
                lengths = code_lengths(counts)
                bits, checkpoints = pack(ids, canonical_codes(lengths), lengths)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "doc_id": some.column(0).to_pylist(), "n_tokens": n_tokens,
                    "bits": bits, "checkpoints": checkpoints, "counts": counts.astype("<u4").tobytes()}], draft_schema)
                block += 1

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for cell in batch.column(0):
                own = np.frombuffer(cell.as_py(), "<u4")
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    def recode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                own = code_lengths(np.frombuffer(row.pop("counts"), "<u4"))
                ids = unpack(row["bits"], row["checkpoints"], sum(row["n_tokens"]), reading_table(own))
                row["bits"], row["checkpoints"] = pack(ids, codes, lengths)
                yield pa.RecordBatch.from_pylist([row], schema)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"part int, block int, doc_id array<{id_type}>, n_tokens array<long>, bits binary, checkpoints binary"
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_id", pa.list_(_arrow_type(rows))),
                        ("n_tokens", pa.list_(pa.int64())), ("bits", pa.binary()), ("checkpoints", pa.binary())])
    draft_schema = schema.append(pa.field("counts", pa.binary()))
    parts = max(1, total_bytes(rows) // PART_BYTES)
    draft = reliable_checkpoint(spark, rows.repartitionByRange(parts, "doc_id").sortWithinPartitions(
        "doc_id", "text").mapInArrow(encode, columns + ", counts binary"))

    counts = draft.select("counts").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    dense = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    dense[counts["id"]] = counts["n"]
    lengths = code_lengths(dense)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, length int") \
        .coalesce(1).write.parquet(f"{folder}/codes")
    draft.mapInArrow(recode, columns).write.parquet(f"{folder}/blocks")


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(rows.schema["doc_id"].dataType)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in files of :func:`write_ids`.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    found = spark.read.parquet(f"{folder}/codes").toPandas()
    lengths = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.uint8)
    lengths[found["id"]] = found["length"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = blocks.groupBy("part", "block").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, x) -> a + x)")).alias("n"))
    parts = before.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each file
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("part_start"))
    order = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = before.join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.coalesce(F.sum("n").over(order), F.lit(0))).alias("start"))
    id_type = blocks.schema["doc_id"].dataType.elementType.simpleString()

    def decode(batches):
        table = reading_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, n = batch.column("doc_id")[row].values, batch.column("n_tokens")[row].values.to_numpy()
                ids = unpack(batch.column("bits")[row].as_py(), batch.column("checkpoints")[row].as_py(), int(n.sum()), table)
                at = np.concatenate(([0], np.cumsum(n)))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(at[:-1] + batch.column("start")[row].as_py()), pa.array(n),
                     pa.Array.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(at * 4), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(before, ["part", "block"]).mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")
