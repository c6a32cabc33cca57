"""Connected components of a graph held as a DataFrame of links.

Distributed union-find.  Every task first contracts its own share of the links, a bounded
number, to stars around the least node.  When there are several shares, alternating star
contractions join them: every node hangs its larger neighbours, then its smaller ones, on
the smallest node it knows, until only stars are left.  Each round is one grouped minimum
(combined on the map side, so a node with very many links ships one row per task) and one
join, whose skewed partitions Spark splits.  Lineage is cut after each round with
``checkpoint()`` in the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

#: A task contracts about so many links at once; more of them make more tasks.
LINKS_PER_TASK = 1_000_000


def stars_of(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node but the least of its component, and that least node."""
    nodes, ends = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = ends[: len(high)], ends[len(high) :]
    root = np.arange(len(nodes))
    while len(a):
        # The larger of two linked roots hangs on the smaller one; then all paths are shortened.
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [(b.column("high").to_numpy(), b.column("low").to_numpy()) for b in batches if b.num_rows]
    if ends:
        high, low = stars_of(*(np.concatenate(side) for side in zip(*ends)))
        yield pa.record_batch({"high": high, "low": low})


def _hang(links: DataFrame) -> DataFrame:
    """Hang each ``low`` that ``high`` knows, and ``high`` itself, on the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the least of the node and all its neighbours."""
    least = links.groupBy(F.col("low").alias("node")).agg(F.min("low").alias("least")).unionByName(
        links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    ).groupBy("node").agg(F.min("least").alias("least"))
    return links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low")).unionByName(
        least.where("node <> least").select(F.col("node").alias("high"), F.col("least").alias("low"))
    ).distinct()


def connected_components(links: DataFrame, left: str, right: str, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """One row (``node``, ``component``) for every linked node; the component is its least node.

    Nodes are integers.  Rows with a NULL end and links of a node with itself are ignored,
    repeated links count once.
    """
    a, b = F.col(left).cast("long"), F.col(right).cast("long")
    stars, before = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), None
    while True:
        # The job that writes a round also says what it wrote.
        seen = Observation()
        stars = stars.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("hash")).checkpoint()
        state = seen.get
        tasks = -(-state["rows"] // links_per_task)
        if state != before and tasks:
            stars = stars.coalesce(tasks).mapInArrow(_contract, "high long, low long")
            if tasks == 1:
                stars = stars.checkpoint()
        if state == before or tasks <= 1:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        stars, before = _hang(_hang_larger(stars)), state
