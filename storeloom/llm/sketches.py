"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its word shingles.  Its sketch has ``BINS`` coordinates and is
filled in rounds: each round hashes every shingle into one bin, with a value that
is larger than any value of earlier rounds, and a bin keeps its smallest value.
After ``BINS`` rounds of random bins each further round fills one given bin, so every
coordinate is filled for every non-empty set.  Most documents need two or three
rounds, and two sketches agree in a share of coordinates that concentrates around the
similarity of the sets.

Documents that agree on all coordinates of a band are candidates.  The bands
only say which documents may belong together; full sets decide:

1. equal sets are reduced to one representative;
2. representatives that share a band, directly or through others, form a cluster;
3. the exact links inside each cluster are followed from their full sets.

A cluster larger than a task should hold is cut into blocks, and every pair of blocks
is compared, so no link is lost.  Bands of five coordinates miss a link at
similarity 0.8 with a probability below 1e-4, at 0.85 below 1e-6.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..session import reliable_checkpoint
from .textarrays import LOWER, hash_spans, mix, slabs, text_bytes, window_hashes, window_starts, word_hashes

BAND, BANDS = 5, 24
BINS = BAND * BANDS
TILE_SHINGLES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text one after the other, sorted, and the number before each text (end last).

    A text with fewer words than a shingle has one: all its words.
    """
    hashes, before = word_hashes(LOWER[data], offsets)
    words = np.diff(before)
    starts = window_starts(before, size)
    found = window_hashes(hashes, starts, size)
    at = np.concatenate(([0], np.cumsum(np.maximum(words - size + 1, 0))))
    sets = []
    for k, n in enumerate(words.tolist()):
        if n >= size:
            own = np.sort(found[at[k]:at[k + 1]])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        else:
            own = hashes[before[k]:before[k + 1]]
            sets.append(hash_spans(own, np.zeros(1, np.int64), np.array([n])) if n else own)
    return np.concatenate(sets) if sets else found, np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int64)


def sketch(items: np.ndarray, before: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates per set; sets are given as in :func:`shingle_sets`."""
    sets = len(before) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(sets * bins, empty, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(before))
    for k in range(2 * bins):
        if not len(items):
            break
        h = mix(items + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (h >> np.uint64(33)).astype(np.int64) % bins if k < bins else k - bins
        place = owner * bins + place
        value = np.uint64(k << 32) | (h & np.uint64(0xFFFFFFFF))
        free = out[place] == empty
        np.minimum.at(out, place[free], value[free])
        open_sets = (out.reshape(sets, bins) == empty).any(axis=1)[owner]
        items, owner = items[open_sets], owner[open_sets]
    return out.reshape(sets, bins)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it reaches over links of at least ``percent`` similarity.

    Follows links breadth-first.  One step compares a set with all sets not reached
    yet, by counting how often they occur in the postings of its shingles.
    """
    n = np.array([len(s) for s in sets])
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(items, kind="stable")
    keys, posting = items[order], owner[order]
    label = np.full(len(sets), -1)
    left = compared = len(sets)
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], left, todo = first, left - 1, [first]
        while todo and left:
            own = todo.pop()
            low = np.searchsorted(keys, sets[own], "left")
            size = np.searchsorted(keys, sets[own], "right") - low
            at = np.repeat(low - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            common = np.bincount(posting[at], minlength=len(sets))
            hit = np.flatnonzero((label < 0) & (100 * common >= percent * (n + n[own] - common)) & (common > 0))
            label[hit] = first
            left -= len(hit)
            todo.extend(hit[np.argsort(common[hit], kind="stable")].tolist())
            if left * 2 < compared:  # sets already reached need no comparing
                keep, compared = label[posting] < 0, left
                keys, posting = keys[keep], posting[keep]
    return label


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` / 100 similar (Jaccard).

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``: the
    size of its set, the smallest document id that it reaches over links, itself
    included, and whether that is its own.  Letters A-Z are compared in lower case.

    Null and empty texts and texts without words have no shingles and link with
    nothing; a text shorter than a shingle is one shingle.  Rows that share an id
    count as one document with all their links.  A row with a null id links with nothing and is
    kept, with a null component.  Other columns are ignored; an empty table
    gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def sketches(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slabs(offsets):
                low = offsets[first]
                items, before = shingle_sets(data[low:offsets[last]], offsets[first:last + 1] - low, shingle)
                coordinates = sketch(items, before).reshape(-1)
                starts = np.arange(0, len(coordinates), BAND)
                bands = hash_spans(coordinates, starts, starts + BAND) + (starts // BAND % BANDS).astype(np.uint64)
                n = np.diff(before)
                content = hash_spans(items, before[:-1], before[1:]).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(n), pa.array(content, mask=n == 0),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64)), BANDS).cast(pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "content", "bands"])

    own = reliable_checkpoint(docs.sparkSession, rows.mapInArrow(
        sketches, f"doc_id {id_type}, n_shingles long, content long, bands array<long>"))
    usable = own.filter("doc_id is not null and content is not null")
    sets = usable.groupBy("content").agg(F.min("doc_id").alias("set_id"))
    several = usable.join(sets.select("set_id"), F.col("doc_id") == F.col("set_id"), "left_semi")
    banded = several.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("other")).filter("hub != other")
    cluster = components(banded.join(hubs.select("band", "hub"), "band").select("doc_id", "hub"))
    exact = _exact_links(rows, several.select("doc_id", "n_shingles"), cluster, shingle, percent)
    # rows that share an id tie their sets together
    same_id = usable.join(sets, "content").filter("doc_id != set_id").select("doc_id", "set_id")
    found = components(exact.union(same_id))
    return own.join(found, own["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _exact_links(rows: DataFrame, sizes: DataFrame, cluster: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between documents of each cluster that suffice to connect all that are connected."""
    members = cluster.join(sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), F.col("node") == F.col("doc_id"))
    totals = members.groupBy("component").agg(F.sum("n").alias("total"))
    blocks = F.ceil(F.col("total") / TILE_SHINGLES).cast("int")
    packs = totals.agg(F.sum("total")).first()[0] or 0
    packs = max(1, packs // TILE_SHINGLES)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # a cluster of one block shares its task with others; otherwise one task takes each pair of blocks
    tiles = members.join(totals.select("component", blocks.alias("blocks")), "component").select(
        "node", "component", F.explode(F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("component"), F.lit(packs))))
                                       .otherwise(F.transform(F.expr("sequence(0, blocks - 1)"), lambda other: F.xxhash64(
                                           "component", F.least(own, other), F.greatest(own, other))))).alias("tile"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def follow(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")])
        items, before = shingle_sets(*text_bytes(table["text"]), shingle)
        cluster = table["component"].to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(cluster[1:] != cluster[:-1]) + 1, [len(cluster)]))
        to = np.arange(len(cluster))
        for i, j in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if j - i > 1:
                to[i:j] = i + linked([items[before[k]:before[k + 1]] for k in range(i, j)], percent)
        moved = np.flatnonzero(to != np.arange(len(to)))
        return pa.table({"a": table["node"].take(pa.array(moved)), "b": table["node"].take(pa.array(to[moved]))})

    texts = rows.join(tiles, F.col("doc_id") == F.col("node")).select("tile", "component", "node", "text")
    return texts.groupBy("tile").applyInArrow(follow, f"a {id_type}, b {id_type}")
