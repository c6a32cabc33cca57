"""Hard negatives by the threshold algorithm: rows that score nearly as well as a positive one.

Vectors become whole numbers, so scores are exact.  Rows are cut into blocks of bounded size,
and every anchor visits each block once.  In a block each dimension keeps its rows in order of
value.  An anchor reads all lists at once from the end that its own sign prefers, scores every
row that it meets, and stops when the best score that an unread row could have is below what
it still looks for.  The few rows found per block are ranked together at the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_NUMBERS, ANCHOR_NUMBERS = 1 << 22, 1 << 19
FIRST_DEPTH = 64
EXACT_FLOAT = float(1 << 53)


class SortedBlock:
    """Rows of one block with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[by_id], labels[by_id], vectors[by_id]
        self.length = float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))
        self.vectors, self.whole = vectors.astype(float), vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)

    def found(self, anchor: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each window (least and greatest score) its ``count`` best rows among those that fit.

        Yields (number of the window, ids, scores), best first, ties by lesser id.
        """
        # Products of floats are exact while scores stay below 2^53; others are made of integers.
        exact = self.length * float(np.sqrt((anchor.astype(float) ** 2).sum())) < EXACT_FLOAT
        vectors, weights = (self.vectors, anchor.astype(float)) if exact else (self.whole, anchor)
        dims = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, dtype=np.int64)
        falling = anchor[dims] > 0
        unread, size, depth, step = fits.copy(), len(fits), 0, FIRST_DEPTH
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        best = [(rows, scores)] * len(windows)
        while depth < size:
            until = min(size, depth + step)
            lists = np.concatenate([self.order[dims[falling], size - until : size - depth].ravel(), self.order[dims[~falling], depth:until].ravel()])
            met = np.zeros(size, dtype=bool)
            met[lists] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            score = (vectors[new] @ weights).astype(np.int64)
            for i, (low, high) in enumerate(windows):
                inside = (score >= low) & (score <= high)
                rows, scores = np.concatenate([best[i][0], new[inside]]), np.concatenate([best[i][1], score[inside]])
                top = np.lexsort((rows, -scores))[:count]
                best[i] = rows[top], scores[top]
            last = np.where(falling, self.order[dims, size - until], self.order[dims, until - 1])
            reach = self.vectors[last, dims] * anchor[dims].astype(float)
            threshold = reach.sum() + 1e-12 * np.abs(reach).sum()
            if all(threshold < (found[1][-1] if len(found[1]) == count else low) for found, (low, _) in zip(best, windows, strict=True)):
                break
            depth, step = until, step * 2
        return [(i, self.ids[rows], scores) for i, (rows, scores) in enumerate(best) if len(rows)]


def _search(count: int, same_label: bool) -> Callable:
    """Cogroup function: a block of anchors, each with its windows, against a block of rows."""

    def run(_, anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(rows):
            block = SortedBlock(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            for anchor, label, vector, lows, highs in zip(*(anchors[c] for c in ("anchor_id", "label", "vector", "lows", "highs")), strict=True):
                fits = ((block.labels == label) == same_label) & (block.ids != anchor)
                for window, ids, scores in block.found(np.asarray(vector), fits, list(zip(lows, highs, strict=True)), count):
                    out += [(anchor, highs[window], i, s) for i, s in zip(ids, scores, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "high", "vec_id", "score"])

    return run


def _blocks(numbers: int, size: int) -> int:
    return max(1, -(-numbers // size))


def _best(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool, numbers: tuple[int, int]) -> DataFrame:
    """The ``count`` best rows in each window of each anchor, over all blocks (``place`` from 1)."""
    row_blocks, anchor_blocks = _blocks(numbers[0], BLOCK_NUMBERS), _blocks(numbers[1], ANCHOR_NUMBERS)

    def own(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    key = ["dims", "row_block", "anchor_block"] + (["label"] if same_label else [])
    rows = rows.select([F.col(c).alias(c) for c in rows.columns])  # the anchors are rows of this table too
    rows = rows.withColumn("dims", F.size("vector")).withColumn("row_block", own("vec_id", row_blocks)).withColumn("anchor_block", each(anchor_blocks))
    asked = anchors.withColumn("dims", F.size("vector")).withColumn("anchor_block", own("anchor_id", anchor_blocks)).withColumn("row_block", each(row_blocks))
    found = asked.groupBy(*key).cogroup(rows.groupBy(*key)).applyInPandas(
        _search(count, same_label), "anchor_id long, high long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Usable rows (``vec_id``, ``label``, ``vector``), each component x as floor(scale * x)."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fine = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < float(1 << 62)))
    small = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) < float(1 << 62)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fine)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")).where(small)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least_percent: int = 80
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``) that ``anchors`` selects.

    A row's score is the inner product of its whole-number vector with the anchor's; higher
    comes first, ties go to the lesser id.  An anchor's positives are its first ``positives`` other
    rows of the same label.  For each of them the first ``negatives`` rows of other labels are
    returned that score at most as high, and at least ``least_percent`` percent as high:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector take no part, nor do empty vectors, those with a NULL or
    a number that is not finite, and those too long for 64-bit scores.  Of several rows with one
    id the least counts.  Vectors of different lengths are not compared.  Other columns are ignored.
    """
    rows = whole_vectors(vectors, scale).checkpoint()
    anchor_rows = rows.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    numbers = tuple(f.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0] for f in (rows, anchor_rows))
    everything = [F.array(F.lit(bound)).alias(name) for bound, name in ((-(1 << 63), "lows"), ((1 << 63) - 1, "highs"))]
    found = _best(anchor_rows.select("*", *everything), rows, positives, True, numbers)
    found = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # A positive below zero has no window: its share lies above it.
    low = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = found.where("positive_score >= 0").select("anchor_id", F.struct(low.alias("low"), F.col("positive_score").alias("high")).alias("window"))
    windows = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_set("window")).alias("windows"))
    asked = anchor_rows.join(windows, "anchor_id").select("*", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs")).drop("windows")
    near = _best(asked, rows, negatives, False, numbers)
    return found.join(near, (found["anchor_id"] == near["anchor_id"]) & (found["positive_score"] == near["high"])).select(
        found["anchor_id"], "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
