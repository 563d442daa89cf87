"""Running totals within groups of any size.

A window over a group puts the whole group in one task.  Here the rows are sorted
across tasks instead: ``spread`` cuts them into ranges, so a group with a
large share of all rows lies in many of them, and ``running`` adds up each range by itself and
then carries the totals of a group's earlier ranges into the later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

RANGE = "_range"

COMBINE = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def spread(df: DataFrame, group, order, ranges: int | None = None) -> DataFrame:
    """``df`` sorted into ranges by ``group`` and ``order``, with the number of each row's range.

    ``group`` holds column names, ``order`` sort expressions such as ``F.col("turn").asc_nulls_last()``.
    Written to the shared checkpoint folder, as later steps must all see the same ranges.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc() for c in group], *order)
    return reliable_checkpoint(df.sparkSession, ranged.withColumn(RANGE, F.spark_partition_id()))


def running(df: DataFrame, group, order, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running totals to the rows of :func:`spread`, called with the same ``group`` and ``order``.

    ``totals`` maps each new column to an aggregate, ``sum`` or ``bit_xor``, and an SQL expression that
    is never null.  A row's total covers its group up to and including the row; rows that are equal in ``order``
    follow each other in any order.  Null values in ``group`` form a group of their own.
    """
    here = Window.partitionBy(RANGE, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    per_range = df.groupBy(RANGE, *group).agg(*[F.expr(f"{how}({value})").alias(name) for name, (how, value) in totals.items()])
    carried = per_range.select(
        *[F.col(c).alias(f"_at_{c}") for c in (RANGE, *group)],
        *[F.expr(f"{how}({name})").over(earlier).alias(f"_before_{name}") for name, (how, _) in totals.items()],
    ).filter(F.col(f"_before_{next(iter(totals))}").isNotNull())
    # only a range's first group can have begun earlier: at most one row a range is broadcast
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in (RANGE, *group)])
    local = df.select("*", *[F.expr(f"{how}({value})").over(here).alias(name) for name, (how, value) in totals.items()])
    return local.join(F.broadcast(carried), same, "left").select(*df.columns, *[
        F.coalesce(COMBINE[how](F.col(name), F.col(f"_before_{name}")), F.col(name)).alias(name)
        for name, (how, _) in totals.items()])
