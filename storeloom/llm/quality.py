"""Quality rules whose limits follow the corpus: one limit per measure, language and source.

Fixed cutoffs reject whole sources that merely look different.  Here each
(language, source) group sets its own limits from quantiles of its documents, and a
document is rejected only if it stands far outside its group.

Quantiles come from sketches that are tables of counts: a measure falls into
a bucket of a logarithmic scale, and a sketch holds the number of documents in each
bucket.  Sketches merge by addition, in any order and with one result, so a source with
a third of all documents is counted where its rows are.  To a group's own documents come a fixed
number spread like those of its language, and to a language's as many spread like the whole corpus: a small group
is judged mostly by its language, and the larger it is, the more by itself.  A quantile read from a sketch is within 10 % of the exact one.

Everything here is made of SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

# Number of documents that a group borrows from its language's sketch, and a language from the corpus.
BORROWED = 200
# Width of a bucket as a ratio, and the smallest value told apart from zero.
RATIO, SMALLEST = 1.1, 0.001

# Measures, as shares between 0 and 1 or as letters per word, and the least distance
# between a group's upper quantile and its limit.  The distance keeps groups
# in which nearly all documents agree from rejecting the rest.
MEASURES = {
    "symbols": ("n_symbols / word_chars", 0.08),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.5),
    "repeated_words": ("n_repeat_words / n_words", 0.35),
    "word_length": ("word_chars / n_words", 4.0),
}
# A limit lies this many times the distance between median and upper quantile above the latter.
UPPER, SPREADS = 0.75, 6

SPACES = r"' \t\n\u000B\u000C\r'"

# Words, and words in three-word windows that the text holds twice or more.  Windows
# are sorted by hash together with their place, so that equal ones are neighbours.
COUNTS = r"""
transform(array(array_remove(split(text, '[ \t-\r]'), '')), w ->
  transform(array(sort_array(transform(
      if(size(w) < 3, cast(array() as array<int>), sequence(0, size(w) - 3)),
      i -> named_struct('hash', xxhash64(w[i], w[i + 1], w[i + 2]), 'place', i)))), s ->
    transform(array(sort_array(transform(filter(s, (x, i) ->
        coalesce(x.hash = get(s, i - 1).hash, false) or coalesce(x.hash = get(s, i + 1).hash, false)),
        x -> x.place))), p ->
      named_struct('n_words', cast(size(w) as bigint), 'word_chars', cast(char_length(array_join(w, '')) as bigint), 'n_repeat_words', aggregate(
        transform(p, (x, i) -> least(3L, coalesce(get(p, i + 1) - x, 3L))), 0L, (a, x) -> a + x)))[0])[0])[0]
"""
# Lines that hold a word, with and without their repetitions.
LINES = rf"""
transform(array(filter(split(text, '\n'), x -> btrim(x, {SPACES}) != '')), x ->
  named_struct('n_lines', size(x), 'n_dup_lines', cast(size(x) - size(array_distinct(x)) as bigint)))[0]
"""


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, source`` and the counts of every row; a null text counts as an empty one."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col("lang"), F.col("source"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select(
        "doc_id", "lang", "source", F.expr(COUNTS).alias("c"), F.expr(LINES).alias("l"),
        F.expr("cast(size(split(text, '[#*$%&|<>]')) - 1 as bigint)").alias("n_symbols"),
    ).select("doc_id", "lang", "source", "c.n_words", "c.word_chars", "n_symbols", "l.n_dup_lines", "c.n_repeat_words", "l.n_lines")


def limits(counts: DataFrame) -> DataFrame:
    """``lang, source`` and the limit of each measure, for every group of documents in ``counts``."""
    bucket = lambda share: f"cast(floor(ln(greatest({share}, {SMALLEST}) / {SMALLEST}) / ln({RATIO})) as int)"
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(bucket(share)).alias("bucket"))
                         for name, (share, _) in MEASURES.items()])
    sketches = counts.filter("n_words > 0").select("lang", "source", F.explode(measures).alias("m")) \
        .groupBy("lang", "source", "m.measure", "m.bucket").count()
    sketches = reliable_checkpoint(counts.sparkSession, sketches)  # a few counts a group, read several times

    def summed(*keys):
        return sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("count").alias("n"))

    def borrowing(own, keys, wider, shared):
        """Counts of ``own`` plus ``BORROWED`` documents spread as in ``wider``, the sketches by ``shared`` keys."""
        each = Window.partitionBy(*shared, "measure")
        lent = wider.select(*[F.col(k).alias(f"of_{k}") for k in (*shared, "measure")], "bucket",
                            (BORROWED * F.col("n") / F.sum("n").over(each)).alias("n"))
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in (*shared, "measure")]
        lent = own.select(*keys, "measure").distinct().join(lent, same)
        columns = [*keys, "measure", "bucket"]
        return own.select(*columns, "n").union(lent.select(*columns, "n")).groupBy(*columns).agg(F.sum("n").alias("n"))

    group = ["lang", "source"]
    spread = borrowing(summed(*group), group, borrowing(summed("lang"), ["lang"], summed(), []), ["lang"])
    each = Window.partitionBy(*group, "measure")
    spread = spread.select("*", F.sum("n").over(each.orderBy("bucket")).alias("upto"), F.sum("n").over(each).alias("total"))
    at = lambda q: F.lit(SMALLEST) * F.pow(F.lit(RATIO), F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("bucket"))))
    slack = F.create_map(*[F.lit(x) for name, (_, least) in MEASURES.items() for x in (name, least)])
    found = spread.groupBy(*group, "measure").agg(at(0.5).alias("middle"), at(UPPER).alias("upper")).select(*group, "measure", (
        F.col("upper") + F.greatest(SPREADS * (F.col("upper") - F.col("middle")), slack[F.col("measure")])).alias("limit"))
    return found.groupBy(*group).agg(*[F.max(F.when(F.col("measure") == m, F.col("limit"))).alias(m) for m in MEASURES])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` for every row.  ``base_failed`` holds for fewer than 50 words and for texts of which
    more than half of the words stand in repeated three-word windows; other documents
    are kept unless a measure exceeds the limit of their language and source.

    A null text counts as an empty one and fails the base rules.  Null languages and
    sources form groups of their own.  Repeated rows are judged alike and counted
    each; other columns are ignored; an empty table gives an empty one.
    """
    counts = reliable_checkpoint(docs.sparkSession, measured(docs, id_col, text_col))  # read twice, and small
    bounds = limits(counts).withColumnsRenamed({"lang": "own_lang", "source": "own_source"})
    over = " or ".join(f"coalesce({share} > {name}, false)" for name, (share, _) in MEASURES.items())
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counts.join(bounds, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")),
                       "left").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      failed.alias("base_failed"), (~failed & ~F.expr(f"if(n_words = 0, true, {over})")).alias("kept"))
