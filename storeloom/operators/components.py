"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """``node, component``: for every linked node the smallest node it can reach.

    ``links`` has two columns of comparable ids; their order doesn't matter, and
    links with a null end are ignored.  Each round points every larger neighbour of a node at the
    smallest one, then every node and its smaller neighbours at the smallest of
    those; components become stars after a number of rounds that grows with the
    logarithm of their size.  A node's neighbours are never gathered: rounds are
    minima and joins, so a node with very many links is no single task's burden.
    Every round is checkpointed to the shared folder.
    """
    a, b = links.columns
    down = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    down, before = reliable_checkpoint(links.sparkSession, down), None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return down.select("node", F.col("to").alias("component")).union(
                down.select("to", F.col("to"))).distinct()
        before = state
        both = down.union(down.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("m").alias("to")) \
            .filter("node != to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("m"))
        small = large.join(least, "node")
        down = small.select("node", F.col("m").alias("to")).union(small.select("to", "m")).filter("node != to").distinct()
        down = reliable_checkpoint(links.sparkSession, down)
