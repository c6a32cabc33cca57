"""Exact per-group quantiles, by the same method at every group size.

The values of all groups are numbered in order over many tasks, so no group is gathered
into one.  Only the few ranks that the quantiles need are then brought together.  A
result lies inside both the interpolated and the order-statistic definitions of the
quantile band [q - tol, q + tol] when the two overlap, and inside the order-statistic
band otherwise.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedup import number_rows


def _at(arr: Column, pos: Column) -> Column:
    return F.element_at(arr, pos.cast("long"))


def _continuous(arr: Column, n: Column, p: float) -> Column:
    p = min(max(p, 0.0), 1.0)
    pos = F.lit(p) * (n - F.lit(1))
    lo = F.floor(pos)
    hi = F.least(lo + F.lit(1), n - F.lit(1))
    v_lo = _at(arr, lo + F.lit(1))
    v_hi = _at(arr, hi + F.lit(1))
    return v_lo + (v_hi - v_lo) * (pos - lo)


def _discrete(arr: Column, n: Column, p: float) -> Column:
    p = min(max(p, 0.0), 1.0)
    rank = F.least(F.greatest(F.ceil(F.lit(p) * n), F.lit(1)), n)
    return _at(arr, rank)


def _banded(arr: Column, n: Column, q: float, tol: float) -> Column:
    """The interpolated quantile, moved into the order-statistic band when it lies outside.

    Where the interpolated and order-statistic bands overlap the result is in both;
    where they do not (tiny groups), it follows the order-statistic definition.
    """
    center = _continuous(arr, n, q)
    d_lo, d_hi = _discrete(arr, n, q - tol), _discrete(arr, n, q + tol)
    lo = F.greatest(_continuous(arr, n, q - tol), d_lo)
    hi = F.least(_continuous(arr, n, q + tol), d_hi)
    both = F.least(F.greatest(center, lo), hi)
    ranks_only = F.least(F.greatest(center, d_lo), d_hi)
    return F.when(lo <= hi, both).otherwise(ranks_only)


def _ranks(n: Column, p: float) -> list[Column]:
    """The ranks that ``_continuous`` and ``_discrete`` read for ``p``."""
    p = min(max(p, 0.0), 1.0)
    low = F.floor(F.lit(p) * (n - F.lit(1)))
    return [low + 1, F.least(low + 2, n), F.least(F.greatest(F.ceil(F.lit(p) * n), F.lit(1)), n)]


def group_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Sequence[float], names: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """One row per group (NULL keys form groups) with a column per requested quantile (double)."""
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
    numbered = number_rows(vals, group_cols, [F.col("_v")], "_rank").checkpoint()
    sizes = numbered.groupBy(*group_cols).agg(F.max("_rank").alias("_n"))
    sizes = sizes.select(*[F.col(g).alias(f"_g_{i}") for i, g in enumerate(group_cols)], "_n")
    on = reduce(lambda a, b: a & b, [numbered[g].eqNullSafe(sizes[f"_g_{i}"]) for i, g in enumerate(group_cols)])
    needed = F.array(*[r.cast("long") for q in quantiles for p in (q - tolerance, q, q + tolerance) for r in _ranks(F.col("_n"), p)])
    few = numbered.join(sizes, on).where(F.array_contains(needed, F.col("_rank")))
    by_rank = few.groupBy(*group_cols, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_by_rank"))
    return by_rank.select(*group_cols, *[_banded(F.col("_by_rank"), F.col("_n"), q, tolerance).alias(n) for q, n in zip(quantiles, names)])
