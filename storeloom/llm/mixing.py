"""Mixing of sources: temperature weights, realised by repeating or leaving out blocks.

Each source has a share of all tokens.  Raising the shares to an exponent between 1 and
0 and normalising them moves the mixture from proportional to even.  The exponent is found by
bisection: the most even one that keeps every source within a repetition limit, or the one
that reaches a given entropy.

A budget of tokens then gives each source a quota.  A source is cut into blocks of
documents, and every pass over it is a new random permutation of its blocks and of the documents
within each.  Passes follow each other until the quota is used.  Only sums over blocks are ordered as a whole,
never a source's documents.  How much of its quota a source has used before a document is the document's position: read in
the order of positions, all sources run out together, and every stretch of the mixture holds them at their weights.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BROADCAST_MAX_ROWS
from ..operators.common import bounded_broadcast
from ..session import reliable_checkpoint

BLOCK_TOKENS = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def temperature_weights(tokens: dict, max_repeats: float | None = None, entropy: float | None = None,
                        budget: float | None = None) -> tuple[dict, float]:
    """Weight of each source and the budget in tokens.

    With ``entropy`` (in bits) the exponent whose mixture has that entropy; otherwise the smallest
    exponent at which no source is repeated more than ``max_repeats`` times.  Without a ``budget``, it is the least
    number of tokens that holds every source at least once.  A target that no mixture between
    the even and the proportional one meets raises a ``ValueError``.
    """
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items() if n > 0} if total else {}
    if not shares:
        return {}, 0.0

    def mixture(exponent: float) -> tuple[dict, float]:
        top = max(shares.values())
        raised = {s: (p / top) ** exponent for s, p in shares.items()}
        whole = math.fsum(raised.values())
        weights = {s: p / whole for s, p in raised.items()}
        return weights, budget or max(tokens[s] / w for s, w in weights.items())

    def bits(exponent: float) -> float:
        return -math.fsum(w * math.log2(w) for w in mixture(exponent)[0].values() if w)

    def fits(exponent: float) -> bool:
        weights, size = mixture(exponent)
        if entropy is not None:
            return bits(exponent) <= entropy + 1e-9
        return max_repeats is None or all(w * size <= max_repeats * tokens[s] * (1 + 1e-9) for s, w in weights.items())

    low, high = 0.0, 1.0  # the smallest exponent that fits lies between
    if entropy is not None and entropy > bits(low) + 1e-9:
        raise ValueError(f"{len(shares)} sources mix to an entropy of at most {bits(low):.3f} bits, not {entropy}")
    if not fits(high):
        raise ValueError(f"even in proportion to their tokens, sources exceed the target: entropy {bits(high):.3f} bits, "
                         f"{mixture(high)[1] / total:.3f} repeats")
    if fits(low):
        return mixture(low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return mixture(high)


def mix_sources(docs: DataFrame, max_repeats: float | None = 2.0, entropy: float | None = None,
                budget: float | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The mixture: one row for every time that a document is read.

    Returns ``doc_id, source, n_tokens, weight, pass, position``.  ``n_tokens`` counts words, and a document without
    any as one; ``weight`` is the source's target share of tokens, ``pass`` the number of the pass over the source, from 0, and
    ``position``, from 0 to 1, the place in the mixture.  Without a ``budget`` every document occurs at least once and
    no source more than ``max_repeats`` times; a smaller budget leaves documents out.  The order
    depends on ``seed``, the ids and the texts alone, so a rerun gives the same mixture.

    Null sources form a source of their own.  Null ids and repeated rows are mixed as rows of their own, of which
    equal ones are interchangeable; very long texts are never split; other columns are ignored; an empty table gives an empty one.
    Sources are names of origins: their token counts, one per source, reach the driver.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.greatest(
        F.lit(1), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))).cast("long").alias("n_tokens"),
        F.xxhash64(id_col, text_col).alias("place"))
    own = reliable_checkpoint(docs.sparkSession, own)
    tokens = {r[0]: r[1] for r in own.groupBy("source").agg(F.sum("n_tokens")).collect()}
    weights, size = temperature_weights(tokens, max_repeats, entropy, budget)
    plan = own.sparkSession.createDataFrame(
        [(s, float(w), int(w * size * (1 + 1e-12)), tokens[s], max(1, tokens[s] // block_tokens)) for s, w in weights.items()],
        f"own_source {own.schema['source'].dataType.simpleString()}, weight double, quota long, total long, blocks long")
    plan = bounded_broadcast(plan, len(weights) <= BROADCAST_MAX_ROWS)
    passes = F.sequence(F.lit(0), F.expr("cast((greatest(quota, 1) - 1) div total as int)"))
    read = own.join(plan, F.col("source").eqNullSafe(F.col("own_source"))).withColumn(
        "block", F.pmod(F.xxhash64("place", F.lit(seed)), "blocks")).withColumn("pass", F.explode(passes))
    shuffled = lambda key: F.xxhash64(key, "pass", F.lit(seed + 1))
    earlier = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = read.groupBy("source", "pass", "block").agg(F.sum("n_tokens").alias("n_tokens")).select(
        F.col("source").alias("s"), F.col("pass").alias("p"), F.col("block").alias("b"),
        earlier(Window.partitionBy("source", "pass").orderBy(shuffled("block"), "block")).alias("before_block"))
    within = Window.partitionBy("source", "pass", "block").orderBy(shuffled("place"), "place", "n_tokens")
    placed = read.withColumn("within_block", earlier(within)).join(
        sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("pass") == F.col("p")) & (F.col("block") == F.col("b")))
    used = F.col("pass") * F.col("total") + F.col("before_block") + F.col("within_block")
    return placed.withColumn("used", used).filter(F.col("used") + F.col("n_tokens") <= F.col("quota")).select(
        "doc_id", "source", "n_tokens", "weight", "pass", (F.col("used") / F.col("quota")).alias("position"))
