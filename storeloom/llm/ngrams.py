"""Language-model scores from a backoff automaton over word pairs.

The model is a weighted automaton.  Its root scores a word by its frequency.  Every word
seen in training is a state: for each word that followed it there is an arc with a
smoothed probability, and for all others a failure arc, which costs the state's backoff
weight and leads to the root.  Smoothing adds ``STRENGTH`` imagined continuations, dealt
by word frequency, to those counted, so the probabilities of each state add up to one:

    arc      (pairs + STRENGTH * root probability) / (state count + STRENGTH)
    failure  STRENGTH / (state count + STRENGTH)

A text is read once from left to right.  The state after a word is that word, or the root
if training never saw it, so a whole chunk of documents is traversed in a few array steps.

The model grows with the corpus and is never held in one place: each chunk of
documents asks for the counts of its own words and pairs and builds from the answers
the part of the automaton that its documents can reach.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import ROWS, bucket_bits, edges, in_chunks, rows_table, total_bytes
from .textarrays import LOWER, mix, text_bytes, word_hashes

STRENGTH = 500.0
FOLDS, HELD_OUT = 7, 2
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
CHUNK_BYTES = 12 << 20


def held_out(ids: list) -> np.ndarray:
    """Which documents take no part in training, by a checksum of their id; a null id counts as an empty text."""
    return np.array([zlib.crc32(("" if i is None else str(i)).encode()) % FOLDS == HELD_OUT for i in ids], bool)


def tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and the number of tokens before each text (end last)."""
    data, offsets = text_bytes(texts)
    hashes, before = word_hashes(LOWER[data], offsets)
    return np.insert(hashes, before[1:], END), before + np.arange(len(before))


def pair_bits(items: float) -> int:
    """Whole bytes of hash that keep the share of colliding pairs near 1e-4 or below at any size of corpus."""
    return min(64, max(40, 8 * math.ceil((math.log2(max(2.0, items)) + 13) / 8)))


def contexts(words: np.ndarray, before: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token (a start at the beginning of a text) and the leading hash bits of both together."""
    last = np.empty_like(words)
    last[1:] = words[:-1]
    last[before[:-1]] = START
    pairs = mix(last * np.uint64(0xD6E8FEB86659FD93) + words)
    return last, pairs >> np.uint64(64 - bits) << np.uint64(64 - bits)


def squeezed(values: np.ndarray) -> bytes:
    """Ascending 64-bit keys or small counts, laid out so that the shuffle's compression finds equal bytes together."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def restored(cell: bytes, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(cell, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _questions(chunk: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    cut = edges(keys, bits)
    return rows_table([{"bucket": b, "chunk": chunk, "keys": squeezed(np.diff(keys[i:j], prepend=np.uint64(0))),
                        "data": squeezed(counts[i:j].astype(np.uint32))}
                       for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i])


def _add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Total count of every key of a bucket, in the order asked, the keys, and the number that each chunk asked for."""
    parts = [np.cumsum(restored(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()]
    keys = np.concatenate(parts)
    counts = np.concatenate([restored(x, np.uint32) for x in table["data"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    sums = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
    total = np.empty(len(keys), np.int64)
    total[order] = sums[np.cumsum(new) - 1]
    return total, sums, [len(x) for x in parts]


def vocabulary(chunks: DataFrame, bits: int) -> tuple[int, int]:
    """Numbers of tokens and of different tokens in training."""

    def ask(table: pa.Table) -> pa.Table:
        words, before = tokens(table["text"])
        keys, counts = np.unique(words[np.repeat(~held_out(table["doc_id"].to_pylist()), np.diff(before))], return_counts=True)
        return _questions(table["chunk"][0].as_py(), keys, counts, bits)

    def total(table: pa.Table) -> pa.Table:
        _, sums, _ = _add_up(table)
        return pa.table({"n": [int(sums.sum())], "v": [len(sums)]})

    found = chunks.groupBy("chunk").applyInArrow(ask, ROWS).groupBy("bucket").applyInArrow(total, "n long, v long")
    n, v = found.agg(F.sum("n"), F.sum("v")).first()
    return n or 0, v or 0


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model of the documents that aren't held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for
    every row.  Scores are base-10 logarithms of probabilities: ``base_score`` by word
    frequencies alone, with one added to every count, ``score`` by the automaton.  Letters A-Z
    are read in lower case, and every text ends in an end token.

    A null or empty text is the end token alone.  Repeated rows are learned and scored
    each; a null id takes part in training.  Other columns are ignored; an empty table
    gives an empty one.
    """
    size = total_bytes(docs, text_col)
    chunks = in_chunks(docs, size, id_col, text_col, CHUNK_BYTES)
    bits, width = bucket_bits(size / 6), pair_bits(size / 6)
    n, v = vocabulary(chunks, max(0, bits - 2))
    id_type = chunks.schema["doc_id"].dataType.simpleString()

    def read(texts: pa.Table):
        words, before = tokens(texts["text"])
        last, pairs = contexts(words, before, width)
        learned = np.repeat(~held_out(texts["doc_id"].to_pylist()), np.diff(before))
        return words, before, last, pairs, learned

    def ask(texts: pa.Table) -> pa.Table:
        words, before, last, pairs, learned = read(texts)
        begun = np.full(len(before) - 1, START)
        keys, inverse = np.unique(np.concatenate((words, pairs, begun)), return_inverse=True)
        counted = np.concatenate((learned, learned, learned[before[:-1]]))
        return _questions(texts["chunk"][0].as_py(), keys, np.bincount(inverse[counted], minlength=len(keys)), bits)

    def add_up(table: pa.Table) -> pa.Table:
        total, _, counts = _add_up(table)
        at = np.concatenate(([0], np.cumsum(counts)))
        return rows_table([{"bucket": b, "chunk": c, "keys": None, "data": squeezed(total[i:j])}
                           for b, c, i, j in zip(table["bucket"].to_pylist(), table["chunk"].to_pylist(), at[:-1], at[1:])])

    def traverse(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, before, last, pairs, _ = read(texts)
        keys = np.unique(np.concatenate((words, pairs, np.full(1, START))))
        counts = np.concatenate([restored(x, np.int64) for x in answers.sort_by("bucket")["data"].to_pylist()])
        count = lambda asked: counts[np.searchsorted(keys, asked)].astype(np.float64)
        own, state, followed = count(words), count(last), count(pairs)
        root = (own + 1) / (n + v + 1)
        failure = STRENGTH / (state + STRENGTH) * root
        arc = (followed + STRENGTH * root) / (state + STRENGTH)
        add = lambda values: np.add.reduceat(values, before[:-1])
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": held_out(texts["doc_id"].to_pylist()), "n_tokens": np.diff(before),
            "n_known": add((own > 0).astype(np.int64)), "train_tokens": np.full(len(before) - 1, n),
            "base_score": add(np.log10(root)), "score": add(np.log10(np.where(followed > 0, arc, failure)))})

    found = chunks.groupBy("chunk").applyInArrow(ask, ROWS).groupBy("bucket").applyInArrow(add_up, ROWS)
    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        traverse, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double")
