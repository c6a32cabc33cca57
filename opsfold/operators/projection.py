"""Row shaping shared by every feed: tenant tags, audit stamps, column exclusion, source union."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.functions.names import tenant_columns


def tag_tenant(df: DataFrame, name_column: str, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """Add ``brand`` and ``store`` from the source table name (tokens, case kept) or configured constants."""
    brand, store = tenant_columns(config, F.col(name_column))
    return df.withColumn("brand", brand).withColumn("store", store)


def stamp_audit(df: DataFrame, run_id: str = "manual", now: _dt.datetime | None = None) -> DataFrame:
    """Add ``_last_updated`` (load time, or ``now`` for repeatable output) and ``_run_id``."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("_last_updated", stamp).withColumn("_run_id", F.lit(run_id))


def exclude_columns(df: DataFrame, *names: str) -> DataFrame:
    """All columns but the named ones (names absent from ``df`` are ignored)."""
    return df.drop(*names)


def consolidate(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of identically projected sources, by column name, as a balanced tree.

    Nothing is deduplicated across sources.  A balanced tree keeps the plan shallow
    when hundreds of sources are unioned.
    """
    if not frames:
        raise ValueError("no sources to consolidate")
    level = list(frames)
    while len(level) > 1:
        level = [a.unionByName(b) if b is not None else a for a, b in zip(level[::2], level[1::2] + [None] * (len(level) % 2))]
    return level[0]
