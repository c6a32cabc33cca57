"""Fuzzy removal of repeated lines.

A line is compared by its character 8-shingles, letter case and white space at its ends
apart.  Equal lines are brought together by their hash.  MinHash signatures of the rest are
cut into bands.  Within a band's bucket all lines are compared with a leader, and the links
found are contracted to components by distributed union-find.  Sketches of the full sets rule
out most pairs that are not alike, and never one that is; the others are compared exactly.
Lines that are still in different components then meet ever more leaders, until every line
of the bucket has been one.  Every component keeps one line: the first one, by document and
place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .words import may_be_similar, mix, parity_sketches, text_chunks

SHINGLE, BANDS, ROWS = 8, 8, 3
PERCENT = 80
SKETCH_BITS = 1024
#: Every turn has so many times the leaders of the one before.
LEADERS = 16
MAX_BROADCAST_LINES = 1_000_000
MAX_BROADCAST_BYTES = 64_000_000
PLACES = 10**12  # more than any text has lines
_STEP = np.uint64(0x9E3779B97F4A7C55)


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The shingle that starts at each byte, A-Z as a-z, as a hash; a shorter line is one by itself."""
    low = data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    padded = np.concatenate([low, np.zeros(SHINGLE - 1, np.uint8)]).astype(np.uint64)
    runs = np.zeros(len(data), dtype=np.uint64)
    for i in range(SHINGLE):
        runs = runs * np.uint64(257) + padded[i : i + len(data)]
    short = ends - starts < SHINGLE
    starts, ends = starts[short], ends[short]
    alone = np.zeros(len(starts), dtype=np.uint64)
    for i in range(SHINGLE):
        alone = alone * np.uint64(257) + np.where(starts + i < ends, padded[starts + i], np.uint64(0))
    runs[starts] = alone
    return mix(runs)


def line_signatures(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line of the texts that holds more than white space, its hash and its bands.

    Shingles are runs of bytes, A-Z as a-z.  A line shorter than a shingle is one by itself.
    """
    cuts = np.unique(np.concatenate([bounds, np.flatnonzero(data == 10) + 1]))
    solid = np.flatnonzero(data > 32)
    first, last = np.searchsorted(solid, cuts[:-1]), np.searchsorted(solid, cuts[1:])
    starts, ends = solid[first[first < last]], solid[last[first < last] - 1] + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.int64), np.zeros((0, BANDS), np.int64)
    runs = _runs(data, starts, ends)
    size = np.maximum(ends - starts - SHINGLE + 1, 1)
    begins = np.concatenate([[0], np.cumsum(size)[:-1]])
    at = np.arange(size.sum()) + np.repeat(starts - begins, size)
    own = runs[at]
    # The hash of a line adds up its shingles, each weighed by its place.
    places = mix(np.arange(size.max(), dtype=np.uint64) + np.uint64(3))
    whole = mix(np.add.reduceat(own * places[at - np.repeat(starts, size)], begins) + (ends - starts).astype(np.uint64))
    short = (own >> np.uint64(32)).astype(np.uint32)
    odd = np.random.default_rng(21).integers(1, 2**31, (BANDS, ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    bands = np.zeros((len(starts), BANDS), dtype=np.uint64)
    for b in range(BANDS):
        for r in range(ROWS):
            ranks = short * odd[b, r]
            ranks ^= ranks >> np.uint32(15)
            bands[:, b] = (bands[:, b] + np.minimum.reduceat(ranks, begins) + np.uint64(b + 1)) * _STEP
    return starts, ends, whole.view(np.int64), mix(bands).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column("text")):
            starts, ends, whole, bands = line_signatures(data, bounds)
            text = np.searchsorted(bounds, starts, side="right") - 1
            feeds = np.concatenate([[0], np.cumsum(data == 10)])
            raw = data.tobytes()
            yield pa.record_batch(
                {
                    "row": batch.column("row").slice(row, len(bounds) - 1).take(pa.array(text)),
                    "place": pa.array(feeds[starts] - feeds[bounds[text]]),
                    "line": pa.array(whole),
                    "bands": pa.ListArray.from_arrays(np.arange(len(starts) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel())),
                    "words": pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()).cast(pa.string()),
                }
            )


def _sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingles of each line."""
    runs = _runs(data, bounds[:-1], bounds[1:])
    return [np.unique(runs[a : max(b - SHINGLE + 1, a + 1)]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_chunks(batch.column("words")):
            sets = _sets(data, bounds)
            parity = parity_sketches(sets, SKETCH_BITS)
            yield pa.record_batch(
                {
                    "line": batch.column("line").slice(row, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "parity": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * parity.shape[1], pa.array(parity.ravel())),
                }
            )


def _alike(percent: int):
    """Keep the pairs of lines whose full shingle sets reach the similarity."""

    def sets(lines: pa.Array) -> list[np.ndarray]:
        return [own for _, data, bounds in text_chunks(lines) for own in _sets(data, bounds)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            # The set of a line in many pairs of the batch is made once.
            (a, left), (b, right) = (np.unique(batch.column(side).to_numpy(), return_index=True) for side in "ab")
            left, right = sets(batch.column("left_words").take(pa.array(left))), sets(batch.column("right_words").take(pa.array(right)))
            at, to = np.searchsorted(a, batch.column("a").to_numpy()), np.searchsorted(b, batch.column("b").to_numpy())
            near = np.zeros(batch.num_rows, dtype=bool)
            order = np.argsort(at, kind="stable")
            for pairs in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
                own, others = left[at[pairs[0]]], [right[i] for i in to[pairs]]
                sizes = np.array([len(x) for x in others])
                every = np.concatenate(others)
                same = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
                shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
                near[pairs] = shared * 100 >= (len(own) + sizes - shared) * percent
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _line_groups(entries: DataFrame, words: DataFrame, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of lines linked by the similarity, among those that share a bucket.

    ``entries`` has a row (``line``, ``band``) for each line and bucket, ``words`` the text of each ``line``.
    """
    left, right = (words.select(F.col("line").alias(a), F.col("words").alias(b)) for a, b in (("a", "left_words"), ("b", "right_words")))
    if (words.agg(F.sum(F.octet_length("words") + 16)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        left, right = F.broadcast(left), F.broadcast(right)
    groups = None
    members = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members"))
    largest = members.agg(F.max("members")).first()[0] or 0
    # A line leads once as many leaders are wanted as its place among the bucket's lines, by a hash, says.
    place = F.pmod(F.xxhash64("line", "band"), F.lit(1 << 30)) / (1 << 30) * F.col("members")
    sketches = words.mapInArrow(_sketched, "line long, n_shingles long, parity array<long>")
    left_over = entries.join(members, "band").select("line", "band", place.alias("place"), F.col("line").alias("component")).join(sketches, "line").checkpoint()
    for turn in count():
        wanted = LEADERS**turn
        x, y = left_over.alias("x"), left_over.where(F.col("place") < wanted).alias("y")
        apart = (F.col("x.component") != F.col("y.component")) & ((F.col("x.place") >= wanted) | (F.col("x.line") < F.col("y.line")))
        pairs = x.join(y, "band").where(apart & may_be_similar(SKETCH_BITS, percent)).select(F.greatest("x.line", "y.line").alias("a"), F.least("x.line", "y.line").alias("b")).distinct()
        links = pairs.join(left, "a").join(right, "b").select("a", "b", "left_words", "right_words").mapInArrow(_alike(percent), "a long, b long")
        if groups is not None:
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        groups = connected_components(links, "a", "b").checkpoint()
        if wanted >= largest:
            return groups
        left_over = left_over.where(F.col("place") >= wanted).drop("component").join(groups.withColumnRenamed("node", "line"), "line", "left")
        left_over = left_over.withColumn("component", F.coalesce("component", "line")).checkpoint()


def repeated_lines(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For texts (``row``, an integer in which they are ordered, and ``text``) the places from 0 of lines that occur before.

    One row (``row``, ``removed``) for each text that has any.
    """
    read = rows.select("row", "text").mapInArrow(_lines, "row long, place long, line long, bands array<long>, words string")
    found = read.select("row", "place", "line", "bands").checkpoint()
    # Numbers of fixed width are grouped in place, without a sort; the first place of a line is one of them.
    first = F.col("row").cast("decimal(20,0)") * F.lit(PLACES).cast("decimal(13,0)") + F.col("place")
    lines = found.groupBy("line").agg(F.min(first).alias("first"), *[F.min(F.col("bands")[i]).alias(f"band_{i}") for i in range(BANDS)])
    entries = lines.select("line", F.explode(F.array(*[f"band_{i}" for i in range(BANDS)])).alias("band"))
    buckets = entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = entries.join(buckets.select("band"), "band", "left_semi").checkpoint()
    wanted = entries.select("line").distinct().checkpoint()
    # A bounded number of lines to compare spares a shuffle of all lines' text.
    wanted = F.broadcast(wanted) if wanted.count() <= MAX_BROADCAST_LINES else wanted
    words = read.select("line", "words").join(wanted, "line", "left_semi").groupBy("line").agg(F.first("words").alias("words")).checkpoint()
    groups = _line_groups(entries, words, percent)
    # The first line of each component stays, and the first of each line that has no link.
    grouped = lines.join(groups, lines["line"] == groups["node"], "left").select("line", "first", F.coalesce("component", "line").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("first"))
    kept = kept.select(F.expr(f"first div {PLACES}BD").alias("row"), (F.col("first") % PLACES).cast("long").alias("place"))
    return found.select("row", "place").join(kept, ["row", "place"], "left_anti").groupBy("row").agg(F.collect_list("place").alias("removed"))


def deduplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the text without lines that occur before.

    ``n_lines`` counts the lines of the text, ``n_removed`` those taken out.  "Before" means in
    an earlier row of the table, or above in the same text.  Lines are the same if they are
    equal, or linked through lines of at least ``percent`` hundredths Jaccard similarity; letter
    case A-Z and white space around a line don't count.  Blank lines stay.  A NULL text stays
    NULL and has no lines.
    """
    rows = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    lines = F.split("text", "\n", -1)
    fresh = F.filter(F.transform(lines, lambda x, i: F.when(~F.array_contains("removed", i.cast("long")), x)), lambda x: x.isNotNull())
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(fresh, "\n"))
    return rows.join(repeated_lines(rows, percent), "row", "left").select(
        "doc_id", text.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed")
    )
