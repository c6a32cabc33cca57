"""Upsert as a pure DataFrame operation (for sinks that rewrite whole tables or partitions)."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], version: Sequence[str] | None = None
) -> DataFrame:
    """Current rows with every key found in ``updates`` replaced by the update rows, new keys added.

    Keys compare NULL-safe and a key's rows are replaced as a group.  With
    ``version`` columns, an update group older than the stored group (compared as a
    tuple, NULL lowest) is ignored.  Both sides are reduced to one row per key
    before they meet, so a hot key reaches each join as one row per task.
    """
    upd = updates
    if version:
        new_v = updates.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_uv"))
        old_v = current.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_sv"))
        old_v = old_v.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_sv")
        on = reduce(lambda a, b: a & b, [new_v[k].eqNullSafe(old_v[f"_o_{k}"]) for k in keys])
        stale = new_v.join(old_v, on).where(F.col("_uv") < F.col("_sv"))
        stale = stale.select(*[F.col(k).alias(f"_x_{k}") for k in keys])
        on_stale = reduce(lambda a, b: a & b, [updates[k].eqNullSafe(stale[f"_x_{k}"]) for k in keys])
        upd = updates.join(stale, on_stale, "left_anti")
    touched = upd.select(*[F.col(k).alias(f"_t_{k}") for k in keys]).distinct()
    on_touched = reduce(lambda a, b: a & b, [current[k].eqNullSafe(touched[f"_t_{k}"]) for k in keys])
    return current.join(touched, on_touched, "left_anti").unionByName(upd)
