"""Approximate nearest neighbours by cross-polytope hashing and exact reranking.

Each table turns a unit vector with a pseudo-rotation, three rounds of random signs and a
fast Hadamard transform, and files it under the nearest signed axis.  A query looks into
the cells of its ``probes`` nearest axes in every table, and the vectors found there are
ranked by their exact distance.

Equal vectors are hashed once and stand for their least ids, so a vector that very many
rows share is no hot cell.  Cells are cut into blocks of rows and of queries by the size of
the input, so that the largest group in a task is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES, PROBES = 8, 10
ROW_BLOCK, QUERY_BLOCK = 50_000, 10_000


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors under the pseudo-rotation of a table, padded to a power of two."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for turn in signs:
        out *= turn
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def _cells(tables: int, probes: int):
    """Adds to each row the cells, ``table * 2^20 + axis``, of its ``probes`` nearest signed axes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors, found = np.stack(batch["vector"].to_numpy()), []
            for table in range(tables):
                turned = rotated(vectors, table)
                axes = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]
                found.append(axes + (table << 20))
            yield batch.assign(cells=list(np.concatenate(found, axis=1)))

    return run


def _nearest(count: int):
    def run(_, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            there = np.stack(rows["vector"].to_numpy())
            lengths, ids = (there**2).sum(axis=1), rows["ids"].to_numpy()
            least = np.array([i[0] for i in ids])
            for a in range(0, len(queries), 256):
                part = queries.iloc[a : a + 256]
                own = np.stack(part["vector"].to_numpy())
                rough = lengths - 2 * own @ there.T
                last = np.partition(rough, min(count, len(there)) - 1, axis=1)[:, min(count, len(there)) - 1]
                slack = 1e-9 * (lengths.max() + (own**2).sum(axis=1))
                for q, vector, far, bound in zip(part["query_id"], own, rough, last + slack, strict=True):
                    near = np.flatnonzero(far <= bound)  # all that are equally near stay until their ids decide
                    score = np.sqrt(((there[near] - vector) ** 2).sum(axis=1))
                    out += [(q, ids[near[i]], score[i]) for i in np.lexsort((least[near], score))[:count]]
        return pd.DataFrame(out, columns=["query_id", "ids", "score"])

    return run


def _searched(queries: DataFrame, rows: DataFrame, count: int, tables: int, probes: int, blocks: tuple[int, int]) -> DataFrame:
    cut = lambda n, key: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) if key is None else F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    filed = rows.mapInPandas(_cells(tables, 1), "vector array<double>, ids array<long>, cells array<long>")
    filed = filed.withColumn("dims", F.size("vector")).withColumn("row_block", cut(blocks[0], "vector")).withColumn("query_block", cut(blocks[1], None))
    asked = queries.mapInPandas(_cells(tables, probes), "query_id long, vector array<double>, cells array<long>")
    asked = asked.withColumn("dims", F.size("vector")).withColumn("query_block", cut(blocks[1], "query_id")).withColumn("row_block", cut(blocks[0], None))
    key = ["cell", "dims", "row_block", "query_block"]
    filed, asked = (x.withColumn("cell", F.explode("cells")).drop("cells") for x in (filed, asked))
    found = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(_nearest(count + 1), "query_id long, ids array<long>, score double")
    found = found.withColumn("vec_id", F.explode("ids")).where("vec_id <> query_id").select("query_id", "vec_id", "score").distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) found for each query (same columns).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance of the
    original vectors in double precision; ties go to the lesser id.  A row with the query's own
    id is no candidate.  Vectors that are NULL, empty or zero, or hold a NULL or a number that is
    not finite, take no part, nor do rows with a NULL id; vectors of another length are no
    candidates.  A query that finds fewer than ``count`` rows is searched again in all cells.
    """

    def usable(frame: DataFrame, name: str) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return frame.select(F.col("vec_id").cast("long").alias(name), vector.alias("vector")).where(F.col(name).isNotNull() & fine)

    order = Window.partitionBy("vector").orderBy("vec_id")
    rows = usable(vectors, "vec_id").withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= count + 1)
    rows = rows.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).checkpoint()
    asked = usable(queries, "query_id").distinct().checkpoint()
    sizes = rows.count(), asked.count()
    blocks = max(1, -(-sizes[0] // ROW_BLOCK)), max(1, -(-sizes[1] // QUERY_BLOCK))
    found = _searched(asked, rows, count, tables, probes, blocks).checkpoint()
    served = found.groupBy("query_id").count().where(F.col("count") >= count)
    rest = asked.join(served, "query_id", "left_anti").checkpoint()
    if rest.isEmpty():
        return found
    return found.join(rest, "query_id", "left_anti").unionByName(_searched(rest, rows, count, 1, 1 << 20, blocks))
