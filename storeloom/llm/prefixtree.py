"""Prefix tree of conversations: which openings many conversations share, and what sharing them saves.

A node stands for a sequence of first turns; its members are the conversations that start
with it.  Totals over a node's subtree come from parallel tree contraction.  In every round
all leaves are raked into their parents, and in unary chains (nodes with a single child) about every
other node is taken out, its value moving to the edge between its neighbours.  A tree of n nodes thus shrinks to
its root in about log n rounds however deep it is.  Going back through the rounds, each node
that was taken out gets its own total from the node that had been below it.

Sequences are told apart by 128-bit fingerprints that add up turn by turn, so that neither a long conversation
nor an opening that most conversations share has to be gathered in one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import running, spread
from ..session import work_dir

TURN = "struct(xxhash64(role, text, 1) as a, xxhash64(2, text, role) as b)"
ROOT = "struct(0L as a, 0L as b)"
# Members that end at one node are joined to text in blocks of this many neighbouring ids.
BLOCK = 10_000


class Rounds:
    """Tables written to one folder below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root = spark, work_dir(spark, "prefix-tree")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def openings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars`` for every turn: the node reached with it and the one before."""
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", "turn", F.expr(TURN).alias("said"), F.char_length("text").cast("long").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), F.col("said").asc()]
    placed = running(spread(rows, ["conv_id"], order), ["conv_id"], order, {"depth": ("sum", "1L")})
    placed = placed.withColumn("a", F.xxhash64("depth", "said.a")).withColumn("b", F.xxhash64("said.b", "depth"))
    keys = running(placed, ["conv_id"], order, {"upto_a": ("bit_xor", "a"), "upto_b": ("bit_xor", "b")})
    before = F.when(F.col("depth") == 1, F.expr(ROOT)).otherwise(
        F.struct(F.col("upto_a").bitwiseXOR(F.col("a")).alias("a"), F.col("upto_b").bitwiseXOR(F.col("b")).alias("b")))
    return keys.select("conv_id", "depth", F.struct(F.col("upto_a").alias("a"), F.col("upto_b").alias("b")).alias("node"),
                       before.alias("parent"), "chars")


def gather(live: DataFrame, bit: int | None) -> DataFrame:
    """Add up what every node's children send it, then choose the nodes to take out of unary chains.

    ``live`` has ``node, parent, depth, leaves, saved`` (the node's value), ``edge_leaves, edge_saved`` (the value
    on the edge to its parent) and ``kids``, its number of children so far.  Leaves send their values and
    are gone; other nodes stay and send only their name.  A node is chosen if it
    has one child left, its coin shows heads and the child's shows tails, so that no two neighbours are
    chosen.  The coin is a bit of the depth, by which whole chains halve, or a hash where ``bit`` is negative.
    """
    coin = (lambda node, depth: f"pmod(xxhash64({node}, {bit}), 2) = 1") if bit < 0 else (
        lambda node, depth: f"(shiftright({depth}, {bit}) & 1) = 1")
    nothing = "cast(null as struct<node: struct<a: bigint, b: bigint>, depth: bigint, edge_leaves: bigint, edge_saved: bigint>)"
    own = live.filter("kids > 0").selectExpr("node", "parent", "depth", "leaves", "saved", "edge_leaves", "edge_saved",
                                             "0L as kids", f"{nothing} as child")
    sent = live.filter("parent is not null").selectExpr(
        "parent as node", "cast(null as struct<a: bigint, b: bigint>) as parent", "cast(null as bigint) as depth",
        "if(kids = 0, leaves + edge_leaves, 0L) as leaves", "if(kids = 0, saved + edge_saved, 0L) as saved",
        "cast(null as bigint) as edge_leaves", "cast(null as bigint) as edge_saved", "if(kids = 0, 0L, 1L) as kids",
        f"if(kids = 0, {nothing}, struct(node, depth, edge_leaves, edge_saved)) as child")
    nodes = own.unionByName(sent).groupBy("node").agg(
        F.max("parent").alias("parent"), *[F.max(c).alias(c) for c in ("depth", "edge_leaves", "edge_saved")],
        *[F.sum(c).alias(c) for c in ("leaves", "saved", "kids")], F.min("child").alias("child"))
    chosen = f"kids = 1 and parent is not null and {coin('node', 'depth')} and not ({coin('child.node', 'child.depth')})"
    return nodes.withColumn("chosen", F.expr(chosen))


def take_out(nodes: DataFrame) -> DataFrame:
    """The nodes that aren't chosen, those below a chosen one now hanging from its parent."""
    out = nodes.filter("chosen").selectExpr("child.node as node", "parent as above", "leaves + edge_leaves as more_leaves",
                                            "saved + edge_saved as more_saved")
    return nodes.filter("not chosen").join(out, "node", "left").selectExpr(
        "node", "coalesce(above, parent) as parent", "depth", "leaves", "saved", "kids",
        "edge_leaves + coalesce(more_leaves, 0L) as edge_leaves", "edge_saved + coalesce(more_saved, 0L) as edge_saved")


def subtree_totals(rounds: Rounds, nodes: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens``: sums over every node's subtree.

    ``nodes`` has ``node, parent, depth, kids`` and each node's own ``saved``; the root's parent is null.
    """
    live = nodes.selectExpr("node", "parent", "depth", "if(kids = 0, 1L, 0L) as leaves", "saved", "kids",
                            "0L as edge_leaves", "0L as edge_saved")
    bits = max(nodes.agg(F.max("depth")).first()[0] or 0, 1).bit_length()
    done = [live.filter("kids = 0").selectExpr("node", "leaves as n_leaves", "saved as saved_tokens")]
    taken = []
    while True:
        k = len(taken)
        found = rounds.keep(f"round{k}", gather(live, k if k < bits else -k))
        done.append(found.filter("kids = 0").selectExpr("node", "leaves as n_leaves", "saved as saved_tokens"))
        taken.append(found.filter("chosen").selectExpr(
            "node", "child.node as below", "leaves + child.edge_leaves as leaves", "saved + child.edge_saved as saved"))
        if found.filter("kids > 0").isEmpty():
            break
        live = take_out(found)
    # what had been below a node was finished in a later round, so the last round comes first
    known = done.pop()
    for k in reversed(range(len(taken))):
        below = known.withColumnRenamed("node", "below")
        known = known.unionByName(rounds.keep(f"back{k}", taken[k].join(below, "below").selectExpr(
            "node", "leaves + n_leaves as n_leaves", "saved + saved_tokens as saved_tokens"))).unionByName(done.pop())
    return known


def hash_blocks(batches):
    """SHA-256 of each node's blocks, joined by commas; blocks of a node follow each other in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(out)
    if node is not None:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows):
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], node), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def ends(last: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from the ``node`` at which every ``conv_id`` ends; a popular node's ids pass one by one."""
    ids = "array_join(transform(sort_array(collect_list(conv_id)), x -> cast(x as string)), ',')"
    blocks = last.groupBy("node", F.expr(f"conv_id div {BLOCK}").alias("block"), F.expr("conv_id < 0").alias("low")).agg(
        F.expr(ids).alias("ids"), F.min("conv_id").alias("first"))
    return blocks.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(
        hash_blocks, "node struct<a: bigint, b: bigint>, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists in ``conv_id`` those that may have no turns.
    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` and ``ends_sha256``, a digest of the members that end here.
    ``saved_tokens`` sums over the subtree how many characters of last turns need not be stored again.

    Turns follow their numbers, null first; those with one number, repeated rows too, stay separate turns in an order that their
    content fixes.  Null roles and texts count as empty.  Rows without ``conv_id`` are left out, other columns
    are ignored, and texts of any length are reduced to fingerprints where they are read.  No
    conversations give no rows.
    """
    rounds = Rounds(turns.sparkSession)
    paths = rounds.keep("paths", openings(turns))
    listed = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    lengths = listed.filter("conv_id is not null").distinct().join(
        paths.groupBy("conv_id").agg(F.max("depth").alias("length")), "conv_id", "left")
    root = lengths.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").selectExpr(
        f"{ROOT} as node", "cast(null as struct<a: bigint, b: bigint>) as parent", "0L as depth", "0L as chars", "n_convs", "conv_id")
    nodes = paths.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("chars").alias("chars"),
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).unionByName(root)
    nodes = rounds.keep("nodes", nodes)
    kids = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"))
    nodes = rounds.keep("tree", nodes.join(kids, "node", "left").selectExpr(
        "node", "parent", "depth", "conv_id", "n_convs", "coalesce(n, 0L) as kids", "(n_convs - 1) * chars as saved"))
    at_root = lengths.filter("length is null").selectExpr(f"{ROOT} as node", "conv_id")
    last = paths.join(lengths.selectExpr("conv_id", "length as depth"), ["conv_id", "depth"]).select("node", "conv_id")
    above = nodes.selectExpr("node as parent", "conv_id as parent_conv_id")
    return nodes.join(subtree_totals(rounds, nodes), "node").join(ends(last.unionByName(at_root)), "node", "left") \
        .join(above, "parent", "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
