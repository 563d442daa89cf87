"""Language of texts, word by word, from frequencies learned on labelled documents.

A known word speaks for each language by the logarithm of its frequency there.  An unknown
word is read through its character sequences: the longest ones that are known, of five down to
one character, the ends of the word included.  So common words decide most texts,
and names, inflections and misspellings still count.

The model is fitted on a bounded number of documents of each language and holds a bounded number of words and
sequences, so it has one size whatever the corpus, and every task gets a copy.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

SAMPLE = 2_000  # labelled documents a language is learned from; repeated rows of one document count once
MOST_LANGUAGES = 200  # those with most documents in the sample
MOST_WORDS, MOST_SEQUENCES = 100_000, 100_000  # entries of the model, the ones most frequent in any language
LONGEST = 5
PRIOR = 1_000  # words' worth of general frequencies mixed into each language's own
UNKNOWN = "und"

GAP = re.compile(r"[\W\d_]+")
SLICE = 1_000_000  # characters of a long text split at a time


def words_of(text: str | None) -> Counter:
    """Lower-cased runs of letters and their numbers; signs such as ``½`` make no word of their own."""
    text, found, start = (text or "").lower(), Counter(), 0
    while start < len(text):
        gap = GAP.search(text, start + SLICE)
        end = gap.end() if gap else len(text)
        found.update(GAP.split(text[start:end]))
        start = end
    for word in [w for w in found if not w or w.isnumeric()]:
        del found[word]
    return found


def sequences(word: str, length: int) -> list[str]:
    """Character sequences of a word with a blank at each end; the blank alone is none."""
    word = f" {word} " if length > 1 else word
    return [word[i:i + length] for i in range(len(word) - length + 1)]


@dataclass
class Frequencies:
    """Log frequencies of entries, one row each, by language."""

    rows: dict[str, int]
    logs: np.ndarray


@dataclass
class Model:
    languages: list[str]
    words: Frequencies
    sequences: Frequencies


def _counted(df: DataFrame, count) -> DataFrame:
    """``lang, entry, n`` summed over the counters that ``count(batch)`` gives by language."""
    def counts(batches):
        for batch in batches:
            rows = [(lang, entry, n) for lang, found in count(batch).items() for entry, n in found.items()]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                pa.array([r[2] for r in rows], pa.int64())], names=["lang", "entry", "n"])

    return df.mapInArrow(counts, "lang string, entry string, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n"))


def _words(batch) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        found.setdefault(lang, Counter()).update(words_of(text))
    return found


def _sequences(batch) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "entry", "n"))):
        counter = found.setdefault(lang, Counter())
        for length in range(1, LONGEST + 1):
            for s in sequences(word, length):
                counter[s] += n
    return found


def _frequencies(counts: DataFrame, languages: dict[str, int], most: int) -> Frequencies:
    """The ``most`` entries with the highest share in any language; ``languages`` gives the sum of ``n`` of each."""
    totals = F.create_map(*[F.lit(x) for pair in languages.items() for x in pair])
    top = counts.filter(F.col("lang").isin(list(languages))).groupBy("entry").agg(
        F.max(F.col("n") / totals[F.col("lang")]).alias("share"), F.collect_list(F.struct("lang", "n")).alias("by_lang"))
    top = top.orderBy(F.desc("share"), "entry").limit(most).collect()
    column = {lang: k for k, lang in enumerate(languages)}
    seen = np.zeros((len(top), len(languages)))
    for k, row in enumerate(top):
        for lang, n in row["by_lang"]:
            seen[k, column[lang]] = n
    sizes = np.array(list(languages.values()), float)
    general = (seen / sizes).mean(axis=1, keepdims=True)  # each language weighs the same, however many documents it has
    logs = np.log((seen + PRIOR * general) / (sizes + PRIOR))
    return Frequencies({row["entry"]: k for k, row in enumerate(top)}, logs)


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit a model on ``sample`` documents of each ``lang``, picked by a hash of ``doc_id`` and ``text``.

    Rows without language or text teach nothing.
    """
    labelled = docs.filter("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("pick"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    last = labelled.select("lang", "pick").distinct().withColumn("place", place).filter(F.col("place") <= sample).groupBy("lang").agg(
        F.max("pick").alias("last"), F.count("*").alias("docs")).orderBy(F.desc("docs"), "lang").limit(MOST_LANGUAGES)
    picked = labelled.join(F.broadcast(last), "lang").filter("pick <= last")  # one row a language is broadcast
    words = reliable_checkpoint(docs.sparkSession, _counted(picked.select("lang", "text"), _words))
    parts = reliable_checkpoint(docs.sparkSession, _counted(words, _sequences))
    sizes = lambda counts: {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    languages = sizes(words)
    if not languages:
        return Model([], Frequencies({}, np.zeros((0, 0))), Frequencies({}, np.zeros((0, 0))))
    return Model(list(languages), _frequencies(words, languages, MOST_WORDS), _frequencies(parts, sizes(parts), MOST_SEQUENCES))


def guesser(model: Model):
    """A function from a text to its language and that language's probability among those of ``model``."""
    words, parts = model.words.rows, model.sequences.rows

    @lru_cache(maxsize=100_000)
    def unseen(word: str) -> list[int]:
        for length in range(min(LONGEST, len(word) + 2), 0, -1):
            known = [parts[s] for s in sequences(word, length) if s in parts]
            if known:
                return known
        return []

    def summed(logs: np.ndarray, rows: list[int], weights: list[float]) -> np.ndarray:
        return np.array(weights, float) @ logs[rows] if rows else np.zeros(len(model.languages))

    def guess(text: str | None) -> tuple[str, float]:
        found = words_of(text)
        if not found or not model.languages:
            return UNKNOWN, 0.0
        known = [w for w in found if w in words]
        rows, weights = [], []
        for word in found:
            if word not in words and (parts_known := unseen(word)):
                rows += parts_known
                weights += [found[word] / len(parts_known)] * len(parts_known)  # together they weigh one word
        total = summed(model.words.logs, [words[w] for w in known], [found[w] for w in known]) + summed(
            model.sequences.logs, rows, weights)
        shares = np.exp(total - total.max())
        best = int(shares.argmax())
        return model.languages[best], float(shares[best] / shares.sum())

    return guess


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 if the text is null or has no letter, or the model is
    empty.  ``score`` is the language's probability, from 0 to 1.  Where languages are equally likely, as for scripts that none of
    them uses, the first in alphabetical order is named.  Repeated rows are judged alike; texts are read whole, memory
    growing with the number of different words; other columns are ignored; an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the model's size limits

    def predict(batches):
        guess = guesser(shared.value)
        for batch in batches:
            found = [guess(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
