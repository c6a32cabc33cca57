"""Collapse repeated versions of a record.

Raw report tables hold every version a loader fetched: updates, unchanged
re-fetches, exact copies.  These operators keep the current version per key.

Skew: one key (for example all rows whose key is NULL, or a hot SKU) may hold a
large share of a table.  ``keep_latest`` therefore never sends a whole group to
one task to rank it: it pre-aggregates the winning version per key (map-side
partial aggregation makes a hot key one row per map task) and keeps the rows
that match it with a semi join, whose skewed partitions adaptive execution
splits.  ``keep_one`` ranks with ``row_number() == 1``, which Spark turns into a
map-side top-1 before the shuffle, so a hot key ships one row per map task.
``number_rows`` range-partitions on (group, order), so a hot group is spread
over many tasks, and stitches the per-task counts together.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsfold.sinks.target import shared_folder


def _and(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def keep_latest(df: DataFrame, group_cols: Sequence[str], order_exprs: Sequence[Column]) -> DataFrame:
    """Keep every row whose order tuple is the greatest of its group.

    Ties (rows of one batch, exact copies) are all kept.  NULL is the oldest value
    in every position of the order tuple, and NULL keys form one group.
    """
    helpers = [f"_ord{i}" for i in range(len(order_exprs))]
    ranked = df
    for name, expr in zip(helpers, order_exprs):
        ranked = ranked.withColumn(name, expr)
    if len(helpers) == 1:
        best = F.max(helpers[0]).alias("_best0")
        best_cols = ["_best0"]
        winners = ranked.groupBy(*group_cols).agg(best)
    else:
        # struct ordering compares fields left to right with NULL lowest
        winners = ranked.groupBy(*group_cols).agg(F.max(F.struct(*helpers)).alias("_best"))
        best_cols = [f"_best.{h}" for h in helpers]
        winners = winners.select(*group_cols, *[F.col(b).alias(f"_best{i}") for i, b in enumerate(best_cols)])
        best_cols = [f"_best{i}" for i in range(len(helpers))]
    keyed = winners.select(
        *[F.col(g).alias(f"_key{i}") for i, g in enumerate(group_cols)], *best_cols
    )
    cond = [ranked[g].eqNullSafe(keyed[f"_key{i}"]) for i, g in enumerate(group_cols)]
    cond += [ranked[h].eqNullSafe(keyed[b]) for h, b in zip(helpers, best_cols)]
    return ranked.join(keyed, _and(cond), "left_semi").drop(*helpers)


def keep_one(
    df: DataFrame,
    group_cols: Sequence[str],
    newest_first: Sequence[Column],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Keep exactly one row per group: greatest by ``newest_first`` (NULL oldest),
    then least by ``tiebreak_cols`` in order (NULL first, text by code point)."""
    order = [c.desc_nulls_last() for c in newest_first]
    order += [F.col(c).asc_nulls_first() for c in tiebreak_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out_col: str,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... ascending by ``order_cols`` (NULL first).

    Rows are range-partitioned on (group, order) and sorted inside each task, so
    even a group holding a third of the table is split across tasks.  Each task's
    share of a group is counted, the counts of earlier tasks are summed on that
    small table, and the offset is joined back on (group, task).  Counts and rows
    are read from one written copy, since ranges are sampled anew when planned twice.
    """
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + [c.asc_nulls_first() for c in order_cols]
    shared_folder(df.sparkSession)
    ranged = (
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    counts = ranged.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(g).alias(f"_key{i}") for i, g in enumerate(group_cols)],
        F.col("_pid").alias("_opid"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = [ranged[g].eqNullSafe(offsets[f"_key{i}"]) for i, g in enumerate(group_cols)]
    cond.append(ranged["_pid"] == offsets["_opid"])
    joined = ranged.join(offsets, _and(cond), "inner")
    seq = (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long")
    return joined.withColumn(out_col, seq).drop(
        "_mid", "_pid", "_opid", "_first", "_before", *[f"_key{i}" for i in range(len(group_cols))]
    )
