"""Near-duplicate documents by circulant MinHash and exact verification.

1. Every whole text becomes its set of distinct five-word shingles.  Two permutations of
   a universe of 2^20 positions give all signature coordinates: the first places each
   shingle, the second, shifted circularly by k places, ranks the positions for
   coordinate k.  Coordinates are combined into bands.
2. Documents with equal sets form a class, and only its least id goes on.
3. Within a band's bucket every class is compared with one leader, so a group of thousands
   of copies costs thousands of comparisons.  The links found are contracted to components,
   and ever more leaders follow until they link little more.  Only then are
   classes of a bucket that are still in different components compared with each other.
   Classes with too many shingles of their own to be near any other take no part.
4. Sketches of the full sets rule out most pairs that are not near, so a group of variants that
   are almost near each other needs few comparisons.  The others are confirmed on the full sets.

A pair at the threshold shares a band with probability 0.9998, and its 1024-bit sketches
pass but for a chance near one in thirty thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsfold.operators.rates import broadcast_if_bounded

from .components import connected_components
from .words import differing_bits, may_be_similar, mix, parity_sketches, shingle_sets, text_chunks

UNIVERSE = 1 << 20
BANDS, ROWS = 16, 3
SKETCH_BITS = 1024
#: Every turn has so many times the leaders of the one before.
LEADERS = 6
MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_SHINGLES = 2_000_000
MAX_BROADCAST_SKETCHES = 30_000


@cache
def _shifted(seed: int = 7) -> np.ndarray:
    """Row p holds the ranks of position p under every shift of the second permutation."""
    ranks = np.random.default_rng(seed).permutation(UNIVERSE).astype(np.int32)
    width = max(BANDS * ROWS, SKETCH_BITS)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: width - 1]]), width)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash coordinates of each set, one row per set; an empty set has the highest ranks."""
    width = _shifted().shape[1]
    out = np.full((len(sets), width), UNIVERSE, dtype=np.int32)
    for i, own in enumerate(sets):
        # The first permutation is the mixed hash, cut to the universe.
        at = (mix(own ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
        for part in range(0, len(at), 512):
            np.minimum(out[i], _shifted()[at[part : part + 512]].min(axis=0), out=out[i])
    return out


def _fingerprints(width: int):
    kind = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sets = shingle_sets(data, bounds, width)
                coordinates = signatures(sets)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + coordinates[:, r : BANDS * ROWS : ROWS].astype(np.uint64) + np.uint64(1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                spread = mix(coordinates[:, :SKETCH_BITS].astype(np.uint64) + np.uint64(99)) & np.uint64(1)
                sketch = np.packbits(spread.astype(np.uint8), axis=1).view(np.int64)
                content = np.array([[s.sum(), np.bitwise_xor.reduce(mix(s))] for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(sets)),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "content": pa.array(content.tolist(), kind),
                        "bands": pa.array(bands.tolist(), kind),
                        "sketch": pa.array(sketch.tolist(), kind),
                    }
                )

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sets = shingle_sets(data, bounds, width)
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                parity = parity_sketches(sets, SKETCH_BITS)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(sets)),
                        "shingles": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets).view(np.int64))),
                        "parity": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * parity.shape[1], pa.array(parity.ravel())),
                    }
                )

    return run


def _with_common(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add ``common``, how many of a class's shingles others have too; without classes where these are too few for a link.

    No similarity exceeds the share of common shingles, so documents that only quote the
    same passage leave here, before they are compared with each other.
    """
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    single = held.groupBy("shingle").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("holders")).where("holders = 1")
    own = single.groupBy("class_id").agg(F.count(F.lit(1)).alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return entries.join(own, "class_id", "left").withColumn("common", common).where(F.col("common") * 100 >= F.col("n_shingles") * percent).drop("own")


def _common_enough(percent: int) -> Column:
    """Whether x and y reach the similarity if all common shingles of the one with fewer are the other's."""
    shared = F.least("x.common", "y.common")
    return shared * 100 >= (F.col("x.n_shingles") + F.col("y.n_shingles") - shared) * percent


def _close_sketches(percent: int) -> Column:
    """Whether the sketches of x and y differ in no more bits than such sets' may."""
    share = percent / 100
    expected = SKETCH_BITS * (1 - share) / 2
    most = int(expected + 4 * (expected * (1 + share) / 2) ** 0.5) + 1
    return differing_bits("sketch", SKETCH_BITS) <= most


def _mixed(entries: DataFrame) -> DataFrame:
    """Entries of the buckets whose classes are still in different components."""
    buckets = entries.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return entries.join(buckets.select("band"), "band", "left_semi")


def _only(frame: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose ``doc_id`` is in ``ids``; a bounded number of ids spares a shuffle of ``frame``."""
    ids = ids.distinct().checkpoint()
    return frame.join(F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, and other columns) whose full shingle sets reach the similarity.

    Sets that are small in all go to every task, so that a document in many pairs isn't sent once for each.
    """
    own = _only(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    total = own.agg(F.sum(F.size("shingles"))).first()[0] or 0
    left = own.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set"))
    right = own.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set"))
    if total <= MAX_BROADCAST_SHINGLES:
        left, right = F.broadcast(left), F.broadcast(right)
    shared = F.size(F.array_intersect("left_set", "right_set")).cast("long")
    union = F.size("left_set") + F.size("right_set") - shared
    return pairs.join(left, "a").join(right, "b").where(shared * 100 >= union * percent).select(*pairs.columns)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` integer, ``text``; other columns are ignored).

    ``n_shingles`` is the size of the text's shingle set, ``component_id`` the least id that
    can be reached over links of at least ``percent`` hundredths Jaccard similarity, and
    ``kept`` is true for that id's own row.  A NULL, empty or blank text has an empty set and
    no link.  A row with a NULL id is linked with nothing: its component is NULL and it is
    kept.  Rows that repeat an id count as one document with all their links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = docs.mapInArrow(
        _fingerprints(width),
        "doc_id long, n_shingles long, content array<long>, bands array<long>, sketch array<long>",
    ).checkpoint()
    filled = prints.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("content", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    copies = filled.join(classes.select("content", "n_shingles", "class_id"), ["content", "n_shingles"]).select("doc_id", "class_id")
    entries = classes.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = entries.join(buckets.select("band"), "band", "left_semi").checkpoint()
    sets = _only(docs, shared.select(F.col("class_id").alias("doc_id"))).mapInArrow(_shingles(width), "doc_id long, shingles array<long>, parity array<long>").checkpoint()
    shared = _with_common(shared, sets, percent).checkpoint()
    grouped = _mixed(shared.withColumn("component", F.col("class_id"))).checkpoint()
    parity = sets.select(F.col("doc_id").alias("class_id"), "parity").dropDuplicates(["class_id"])
    sketches = grouped.select("class_id").distinct().join(classes.select("class_id", "sketch"), "class_id").join(parity, "class_id").checkpoint()
    sketches = broadcast_if_bounded(sketches, MAX_BROADCAST_SKETCHES)
    pair = [F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")]
    components = [F.least("x.component", "y.component").alias("left"), F.greatest("x.component", "y.component").alias("right")]
    apart = (F.col("x.component") != F.col("y.component")) & _common_enough(percent) & may_be_similar(SKETCH_BITS, percent) & _close_sketches(percent)
    links, tried = None, None
    for turn in count():
        # More leaders each time, until few of a round's comparisons find a new link.
        drawn = Window.partitionBy("band").orderBy(F.xxhash64("class_id", F.lit(turn)), "class_id")
        leaders = grouped.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= LEADERS**turn).drop("place")
        x, y = (side.join(sketches, "class_id") for side in (grouped, leaders))
        led = x.alias("x").join(y.alias("y"), "band").where(apart).select(*pair, *components).distinct()
        led = (led if tried is None else led.join(tried, ["a", "b"], "left_anti")).checkpoint()
        found = _confirmed(led, sets, percent).checkpoint()
        tried = led.select("a", "b") if tried is None else tried.unionByName(led.select("a", "b"))
        links = found.select("a", "b") if links is None else links.unionByName(found.select("a", "b"))
        # Only the new links are followed, between the components that they join.
        groups = connected_components(found, "left", "right").toDF("component", "least")
        grouped = _mixed(grouped.join(groups, "component", "left").select(*shared.columns, F.coalesce("least", "component").alias("component"))).checkpoint()
        if found.count() * 10 <= led.count():
            break
    left = grouped.join(sketches, "class_id")
    # The order of a pair is the cheapest test, so only half of them reach the sketches.
    once = F.col("x.class_id") < F.col("y.class_id")
    # Split buckets leave very many small partitions, which end where pairs of several bands become one.
    rest = left.alias("x").join(left.alias("y"), "band").where(once & apart).select(*pair).distinct()
    rest = rest.join(tried, ["a", "b"], "left_anti").checkpoint()
    links = links.unionByName(_confirmed(rest, sets, percent)).unionByName(copies.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(links, "a", "b")
    component = F.coalesce("component", "doc_id")
    return prints.join(groups, prints["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )
