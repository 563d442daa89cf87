"""Near-duplicate vectors through a neighbour graph refined by NN-descent.

Equal vectors with one label are reduced to one representative.  In each round the others get
neighbours from a few new random partitions of the space.  Then the graph improves itself: a
neighbour of a neighbour is likely a neighbour, so the neighbours of every
vector are compared with each other and the best are kept.  A list whose worst entry still reaches
the threshold is *saturated*: more may lie beyond it, so it is enlarged.  Edges that reach
the threshold connect vectors into groups.

An audit of each label measures the graph: it compares some vectors with all others of the label,
and takes more of them until ``ENOUGH`` have links or none is left.  A label is done
once the graph joins all audited links.  One for which further rounds would cost more than
comparing all its vectors is compared block by block instead.

Each vector's links are then counted exactly within its group, block by block, so
pairs are never written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import reliable_checkpoint

TREES, LEAF, CELL = 6, 256, 1 << 14
NEIGHBOURS, ROUNDS, LARGEST_LIST = 8, 8, 2048
MEET, PASSED_ON, PACK = 16, 4, 1024
AUDITED, GROWTH, ENOUGH = 500, 8, 300
BLOCK, TILE = 20_000, 2048
EDGES = "id long, other long, cosine double"


def _unit(column) -> np.ndarray:
    """Vectors scaled to length one, a row each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small components would leave double precision
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _edges(ids: np.ndarray, row: np.ndarray, column: np.ndarray, cosine: np.ndarray) -> pa.Table:
    return pa.table({"id": ids[row], "other": ids[column], "cosine": cosine})


def _joining(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of true entries of ``near``: few, but they join everything that all true entries join."""
    owner = np.full(near.shape[1], -1)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        own = np.flatnonzero(near[i])
        free = owner[own] < 0
        some = own[np.unique(np.where(free, -1 - own, owner[own]), return_index=True)[1]]
        a.append(np.full(len(some), i))
        b.append(some)
        owner[own[free]] = i
    return np.concatenate(a), np.concatenate(b)


def _cells(vectors: DataFrame, largest: int, step: int) -> DataFrame:
    """Every vector once for each random partition of this step, in a cell of about ``CELL`` vectors of its label or fewer.

    Hyperplanes halve a cell at its median until it is small enough.
    """
    trees = range(step * TREES, (step + 1) * TREES)
    levels = int(np.ceil(np.log2(max(1, largest / CELL))))
    if not levels:
        return vectors.withColumn("tree", F.explode(F.array(*map(F.lit, trees)))).withColumn("cell", F.lit(0))

    def project(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"])
            for size in pc.unique(sizes).to_pylist():
                some = batch.filter(pc.equal(sizes, size))
                for tree in trees:
                    sides = _unit(some["vector"]) @ np.random.default_rng([tree, size]).standard_normal((size, levels))
                    yield pa.RecordBatch.from_arrays(
                        [some["id"], pa.array(np.full(len(sides), tree, np.int32)), some["cell"], pa.array(list(sides))],
                        ["id", "tree", "cell", "sides"])

    spark = vectors.sparkSession
    dealt = vectors.select("id", "vector", F.xxhash64("label").alias("cell")).mapInArrow(
        project, "id long, tree int, cell long, sides array<double>")
    dealt = reliable_checkpoint(spark, dealt)
    for k in range(levels):
        side = F.col("sides")[k] + F.hash("id") * F.lit(1e-18)  # parts vectors of one direction too
        cuts = dealt.groupBy("tree", "cell").agg(F.count("*").alias("n"), F.percentile_approx(side, 0.5, 1000).alias("cut"))
        cuts = F.broadcast(cuts.filter(F.col("n") > CELL).drop("n"))  # one row for thousands of vectors
        dealt = reliable_checkpoint(spark, dealt.join(cuts, ["tree", "cell"], "left").select(
            "id", "tree", F.when(F.col("cut").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", side > F.col("cut"))).alias("cell"), "sides"))
    return vectors.join(dealt.select("id", "tree", "cell"), "id")


def _leaf_neighbours(table: pa.Table, threshold: float) -> pa.Table:
    """The nearest neighbours of every vector within small cells of one random partition, and links that join all linked there."""
    table = table.sort_by("id")
    ids, rows = table["id"].to_numpy(), _unit(table["vector"])
    random = np.random.default_rng([table["tree"][0].as_py(), len(ids)])
    parts, out = [np.arange(len(ids))], []
    while parts:
        own = parts.pop()
        if len(own) > LEAF:
            side = rows[own] @ random.standard_normal(rows.shape[1])
            order = np.argsort(side, kind="stable")
            parts += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
        elif len(own) > 1:
            cosine = rows[own] @ rows[own].T
            np.fill_diagonal(cosine, -2)
            k = min(NEIGHBOURS, len(own) - 1)
            best = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            out.append(_edges(ids, np.repeat(own, k), own[best.ravel()], np.take_along_axis(cosine, best, 1).ravel()))
            a, b = _joining(cosine >= threshold)
            out.append(_edges(ids, own[a], own[b], cosine[a, b]))
    return pa.concat_tables(out) if out else _edges(ids, *(np.zeros(0, np.int64),) * 2, np.zeros(0))


def _keep_best(edges: DataFrame, threshold: float, step: int) -> DataFrame:
    """The best neighbours of each vector, and of a saturated list twice as many links as in the step before.

    Links beyond the best are chosen by hash: among them are bridges to vectors further
    away, which the nearest ones alone would push out of the list.
    """
    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "other")
    mixed = Window.partitionBy("id").orderBy(F.col("cosine") < threshold, F.xxhash64("id", "other"))
    return edges.groupBy("id", "other").agg(F.max("cosine").alias("cosine")).select(
        "*", F.row_number().over(best).alias("place"), F.row_number().over(mixed).alias("turn")).filter(
        (F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= threshold) & (F.col("turn") <= min(LARGEST_LIST, NEIGHBOURS << step))).select(
        "id", "other", "cosine")


def _meet(graph: DataFrame, vectors: DataFrame, packs: int, threshold: float, step: int) -> DataFrame:
    """Edges found when the neighbours of each vector, in both directions of the edges, are compared with each other.

    ``MEET`` neighbours of a vector meet in one round, others in the next, so a hub is no
    burden.  Vectors are dealt into ``packs`` tasks' groups by hash.
    """
    both = graph.union(graph.select("other", "id", "cosine"))
    chosen = Window.partitionBy("id").orderBy(F.xxhash64("id", "other", F.lit(step)), "other")
    meeting = both.select("id", "other").distinct().withColumn("turn", F.row_number().over(chosen)).filter(F.col("turn") <= MEET)
    meeting = meeting.select(F.col("id").alias("middle"), F.col("other").alias("id")).join(vectors.select("id", "vector"), "id")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("middle", "ascending"), ("id", "ascending")])
        ids, middle, rows = table["id"].to_numpy(), table["middle"].to_numpy(), _unit(table["vector"])
        cut = np.concatenate(([0], np.flatnonzero(middle[1:] != middle[:-1]) + 1, [len(ids)]))
        a, b, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for i, j in zip(cut[:-1].tolist(), cut[1:].tolist()):
            if j - i > 1:
                cosine = rows[i:j] @ rows[i:j].T
                np.fill_diagonal(cosine, -2)
                k = min(PASSED_ON, j - i - 1)
                least = np.minimum(np.partition(cosine, -k, axis=1)[:, -k], threshold)
                row, column = np.nonzero(cosine >= least[:, None])
                a.append(row + i)
                b.append(column + i)
                found.append(cosine[row, column])
        return _edges(ids, np.concatenate(a), np.concatenate(b), np.concatenate(found))

    pack = F.pmod(F.xxhash64("middle"), F.lit(packs)).alias("pack")
    return meeting.select(pack, "middle", "id", "vector").groupBy("pack").applyInArrow(compare, EDGES)


def _tiles(vectors: DataFrame, group: list[str], columns: list[str]) -> DataFrame:
    """Rows dealt into tasks so that any two of a group meet in exactly one tile of two blocks."""
    sizes = vectors.groupBy(*group).agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return vectors.join(sizes, group).withColumn("own", own.cast("int")).select(
        *group, *columns, "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("with")).select(
        *group, *columns, "own", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))


def _compare(asked: DataFrame, vectors: DataFrame, threshold: float, chosen) -> DataFrame:
    """Links between ``asked`` and all vectors of their label, block by block; ``chosen`` picks them from a table of truth values."""
    blocks = lambda rows, name: rows.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = blocks(asked, "high").join(blocks(vectors, "wide"), "label")
    own = lambda count: F.pmod(F.xxhash64("id", F.lit(1)), F.col(count)).cast("int")
    every = lambda count: F.explode(F.expr(f"sequence(0, {count} - 1)"))
    anew = [F.col(name).alias(name) for name in ("label", "id", "vector")]  # Spark tells the two sides apart by new columns
    asked = asked.join(grid, "label").select(*anew, own("high").alias("a"), every("wide").alias("b"))
    tiles = vectors.join(grid, "label").select("label", "id", "vector", own("wide").alias("b"), every("high").alias("a"))

    def compare(queries: pa.Table, all_rows: pa.Table) -> pa.Table:
        some = queries if queries.num_rows else all_rows
        out = [some.select(["label", "id"]).append_column("other", some["id"])[:0]]
        if not queries.num_rows or not all_rows.num_rows:
            return out[0]
        ids, own, rows = all_rows["id"].to_numpy(), queries["id"].to_numpy(), _unit(all_rows["vector"])
        for k in range(0, len(own), 256):
            near = _unit(queries["vector"].slice(k, 256)) @ rows.T >= threshold
            near &= own[k:k + 256, None] != ids
            a, b = chosen(near)
            out.append(pa.table({"label": queries["label"].take(pa.array(k + a)), "id": own[k + a], "other": ids[b]}))
        return pa.concat_tables(out)

    kind = vectors.schema["label"].dataType.simpleString()
    return asked.groupBy("label", "a", "b").cogroup(tiles.groupBy("label", "a", "b")).applyInArrow(
        compare, f"label {kind}, id long, other long")


def _audit(vectors: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """``label, id, other``: all links of so many vectors of each label, chosen by hash, that ``ENOUGH`` of them have any, or of all."""
    spark, truth, count = vectors.sparkSession, None, AUDITED
    while True:
        asked = vectors.join(sizes, "label").filter(F.pmod(F.xxhash64("id"), F.col("size")) < count).drop("size")
        found = reliable_checkpoint(spark, _compare(asked, vectors.join(sizes.select("label"), "label", "left_semi"), threshold, np.nonzero))
        linked = found.groupBy("label").agg(F.countDistinct("id").alias("linked"))
        rest = sizes.join(linked, "label", "left").filter((F.col("size") > count) & (F.coalesce("linked", F.lit(0)) < ENOUGH))
        rest = reliable_checkpoint(spark, rest.select("label", "size"))
        done = found.join(rest, "label", "left_anti").select("label", "id", "other")
        truth = done if truth is None else truth.union(done)
        if rest.isEmpty():
            return reliable_checkpoint(spark, truth)
        sizes, count = rest, count * GROWTH


def _apart(truth: DataFrame, groups: DataFrame) -> DataFrame:
    """The links of ``truth`` whose ends are in different groups or in none."""
    near = groups.select(F.col("node").alias("id"), F.col("component").alias("near"))
    far = groups.select(F.col("node").alias("other"), F.col("component").alias("far"))
    return truth.join(near, "id", "left").join(far, "other", "left").filter(
        "near is null or far is null or near != far").select("label", "id", "other")


def _search(vectors: DataFrame, sizes: DataFrame, truth: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Groups joined by the neighbour graph, and the links of ``truth`` that it didn't join."""
    spark, step = vectors.sparkSession, 0
    empty = spark.createDataFrame([], EDGES)
    graph, groups = empty, empty.select(F.col("id").alias("node"), F.col("other").alias("component"))
    while True:
        # after the first rounds, one more costs about as much as comparing with one block
        labels = sizes.join(truth, "label", "left_semi").filter(F.col("size") > BLOCK * (step + 1 - ROUNDS))
        labels = reliable_checkpoint(spark, labels)
        total, largest = labels.agg(F.sum("size"), F.max("size")).first()
        if not total:
            return groups, truth
        own = vectors.join(labels.select("label"), "label", "left_semi")
        leaves = reliable_checkpoint(spark, _cells(own, largest, step).groupBy("label", "tree", "cell").applyInArrow(
            lambda table: _leaf_neighbours(table, threshold), EDGES))
        step += 1
        graph = graph.union(leaves)
        found = reliable_checkpoint(spark, _meet(graph, own, 1 + total // PACK, threshold, step))
        links = leaves.union(found).filter(F.col("cosine") >= threshold).select("id", "other")
        groups = components(links.union(groups))
        truth = reliable_checkpoint(spark, _apart(truth, groups))
        if truth.isEmpty():
            return groups, truth
        both = graph.union(graph.select("other", "id", "cosine"))
        graph = reliable_checkpoint(spark, _keep_best(both.union(found), threshold, step))


def link_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of one label with a cosine of at least ``threshold``, in double precision.

    Returns ``vec_id, n_links, component_id, kept`` for every row: the number of other
    vectors linked directly, the smallest id reached over links, itself included, and
    whether that is its own.  Ids are whole numbers, and vectors of one label have one length.

    Where a label has many linked vectors, a sample of them tells that the search is complete, so up to about
    one in a hundred may still lack links; where they are few, all are audited.

    Vectors that are null, empty or zero, or hold null or non-finite components, and
    those without a label or id, link with nothing and are kept.  Repeated rows are linked with each
    other, and different vectors under one id keep their own links.  Other columns are ignored; an empty table gives an empty one.
    """
    spark = rows.sparkSession
    own = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    good = F.expr("id is not null and label is not null and size(vector) > 0 "
                  "and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                  "and exists(vector, x -> x != 0)")
    own = own.withColumn("content", F.when(F.coalesce(good, F.lit(False)), F.xxhash64("vector", "label")))
    usable = own.filter("content is not null")
    same = usable.groupBy(F.col("content").alias("key")).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    # from here on a vector goes by its content, as ids may be shared
    distinct = usable.join(same, (F.col("content") == F.col("key")) & (F.col("id") == F.col("first"))).select(
        F.col("key").alias("id"), "vector", "label", "copies").dropDuplicates(["id"])
    distinct = reliable_checkpoint(spark, distinct)

    sizes = reliable_checkpoint(spark, distinct.groupBy("label").agg(F.count("*").alias("size")))
    groups, missed = _search(distinct, sizes, _audit(distinct, sizes, threshold), threshold)
    if not missed.isEmpty():
        rest = distinct.join(missed, "label", "left_semi")
        groups = components(_compare(rest, rest, threshold, _joining).select("id", "other").union(groups))
    members = distinct.join(groups, F.col("id") == F.col("node")).select("id", "vector", "copies", "component")

    def count(table: pa.Table) -> pa.Table:
        units, ids, copies = _unit(table["vector"]), table["id"].to_numpy(), table["copies"].to_numpy()
        block, low, high = table["own"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        n = np.zeros(len(ids), np.int64)
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        for k in range(0, len(a), 512):
            part = a[k:k + 512]
            near = units[part] @ units[b].T >= threshold
            if low == high:
                near[np.arange(len(part)), k + np.arange(len(part))] = False
            else:
                n[b] += copies[part] @ near
            n[part] += near @ copies[b]
        return pa.table({"id": ids, "n": n})

    tiles = _tiles(members, ["component"], ["id", "vector", "copies"])
    counted = tiles.groupBy("component", "low", "high").applyInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    known = same.join(counted, F.col("key") == F.col("id"), "left").join(groups, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias("c"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component", "first")
    smallest = known.filter("component is not null").groupBy(F.col("component").alias("group")).agg(F.min("first").alias("smallest"))
    known = known.join(smallest, F.col("component") == F.col("group"), "left").select(
        "c", "n_links", F.coalesce("smallest", "first").alias("component_id"))
    return own.join(known, F.col("content") == F.col("c"), "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
