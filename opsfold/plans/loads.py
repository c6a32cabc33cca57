"""Feed loads: full overwrite, incremental upsert and the run over every feed."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, LATEST_UPDATE, RUNTIME, SOURCE, FeedSpec
from opsfold.plans.erasure import withhold_erased
from opsfold.plans.schemas import assert_conforming
from opsfold.plans.unify import unify
from opsfold.sinks.target import FeedTarget, ensure_database
from opsfold.sources.drift import consolidate
from opsfold.sources.raw import RawStore, feed_name_filter, normalize_loader_columns, scan_feed


def feed_target(spark: SparkSession, spec: FeedSpec, database: str, table: str | None = None) -> FeedTarget:
    """The catalog target of a feed, laid out as the spec declares."""
    ensure_database(spark, database)
    return FeedTarget(
        spark,
        database,
        table or spec.name,
        spec.partition_column,
        spec.out_name(spec.cluster_by),
        spec.merge_keys,
    )


def scratch_database(spark: SparkSession, prefix: str = "opsfold_run") -> str:
    """A fresh database in the shared folder, for one job's targets."""
    return ensure_database(spark, f"{prefix}_{uuid.uuid4().hex[:10]}")


def full_load(target: FeedTarget, unified: DataFrame) -> FeedTarget:
    """First load or rebuild: overwrite the target with every current row."""
    target.overwrite(unified)
    return target


def load_sources(
    target: FeedTarget,
    spec: FeedSpec,
    sources: Mapping[str, DataFrame],
    config: UnifyConfig = UnifyConfig(),
    rates: DataFrame | None = None,
) -> FeedTarget:
    """Full load of a feed from one table per source (name to rows), whose schemas may have drifted apart.

    Number columns take a type that holds all sources' values; any other difference stops
    the load before anything is written.
    """
    rows = unify(spec, consolidate(spec, sources, config.name_column), config, rates, number_lines=True)
    return full_load(target, withhold_erased(spec, rows, target.database))


def lookback_cutoff(stored: DataFrame, lookback_ms: int) -> int:
    """Newest stored batch runtime less the look-back; 0 when the target holds no runtime."""
    newest = stored.agg(F.max(RUNTIME)).first()[0]
    return 0 if newest is None else int(newest) - int(lookback_ms)


def _version_columns(spec: FeedSpec) -> list[str]:
    cols = [spec.out_name(spec.version_column)]
    if spec.version_then_runtime:
        cols.append(RUNTIME)
    return cols


def drop_stale_groups(updates: DataFrame, stored: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Remove update groups older than the stored group of the same key.

    Both sides are pre-aggregated to one version per key before they meet, so a
    hot key costs one row per task on the shuffle.
    """
    renamed = [F.col(k).alias(f"_s_{k}") for k in keys]
    upd = updates.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_uv"))
    old = stored.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_sv")).select(*renamed, "_sv")
    on = reduce(lambda a, b: a & b, [upd[k].eqNullSafe(old[f"_s_{k}"]) for k in keys])
    stale = upd.join(old, on, "inner").where(F.col("_uv") < F.col("_sv")).select(*keys)
    stale = stale.select(*[F.col(k).alias(f"_x_{k}") for k in keys])
    on2 = reduce(lambda a, b: a & b, [updates[k].eqNullSafe(stale[f"_x_{k}"]) for k in keys])
    return updates.join(stale, on2, "left_anti")


@dataclass
class LoadReport:
    """What an incremental load found and did."""

    feed: str
    source_tables: int = 0
    new_sources: int = 0
    cutoff: int = 0
    rows_read: int = 0
    rows: int = 0


def incremental_load(
    target: FeedTarget,
    spec: FeedSpec,
    raw: DataFrame,
    config: UnifyConfig = UnifyConfig(),
    rates: DataFrame | None = None,
) -> LoadReport:
    """Upsert the rows that changed since the target's newest batch, less the look-back.

    The cutoff and the set of sources already loaded come from the target; a
    source the target has never seen is read in full, and rows without a batch
    runtime are never read.  The filter runs before dedup, so it reaches the
    Parquet scan.  Each touched key's rows are replaced as a group; for feeds
    versioned by business time, a group older than the stored one is ignored.
    Only touched day partitions are rewritten.  A raw table whose schema does not
    conform stops the load before anything is written.
    """
    assert_conforming(spec, raw, name_column=config.name_column)
    known, cutoff = [], 0
    if target.exists():
        stored = target.read()
        cutoff = lookback_cutoff(stored, config.lookback_ms)
        known = [r[0] for r in stored.select(SOURCE).distinct().collect()]
    runtime, name = F.col(RUNTIME), F.col(config.name_column)
    sources = scan_feed(normalize_loader_columns(raw), spec, config.name_column).groupBy(name.alias("name")).agg(
        F.count(F.when(~name.isin(known) | (runtime >= cutoff), runtime)).alias("read")
    ).collect()
    report = LoadReport(spec.name, len(sources), sum(r.name not in known for r in sources), cutoff, sum(r.read for r in sources))
    updates = unify(spec, raw, config, rates, cutoff=cutoff, known_sources=known, number_lines=True)
    updates = withhold_erased(spec, updates, target.database)
    if not target.exists():
        full_load(target, updates)
    elif report.rows_read:
        if spec.dedup == LATEST_UPDATE:
            updates = drop_stale_groups(updates, stored, spec.merge_keys, _version_columns(spec))
        target.replace_groups(updates)
    report.rows = target.read().count()
    return report


# ---------------------------------------------------------------- run every feed
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_tables", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def source_names(store: RawStore, tables: Iterable[str], name_column: str = "source_table") -> DataFrame:
    """Distinct source table names found in the given raw tables (one small column scan each)."""
    frames = [store.read(t).select(F.col(name_column).alias("name")).distinct() for t in tables]
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def unify_all(
    spark: SparkSession,
    store: RawStore,
    raw_tables: Iterable[str],
    database: str,
    config: UnifyConfig = UnifyConfig(),
    feeds: Sequence[str] | None = None,
    rates_table: str | None = "exchange_rates",
    parallel_feeds: int = 4,
) -> DataFrame:
    """Full load of every enabled feed into ``database``; one report row per feed.

    Sources are discovered across all raw tables by each feed's name pattern.  A
    feed with no source, or whose raw table is absent, is reported with zeros and
    skipped; a feed whose schema does not conform stops with an error.  Every feed
    shares one run id.
    """
    available = [t for t in raw_tables]
    names = source_names(store, available, config.name_column)
    chosen = [f for f in (feeds or list(FEEDS)) if config.feed_enabled(f)]
    counts_row = names.select(
        *[F.count_if(feed_name_filter(FEEDS[f], F.col("name"))).alias(f) for f in chosen]
    ).first()
    rates = store.read(rates_table) if rates_table else None

    def load(feed: str) -> tuple[str, int, int]:
        spec = FEEDS[feed]
        n_sources = int(counts_row[feed] or 0)
        if n_sources == 0 or spec.raw_table not in available:
            return (feed, n_sources, 0)
        raw = store.read(spec.raw_table)
        assert_conforming(spec, raw)
        target = feed_target(spark, spec, database)
        rows = unify(spec, raw, config, rates if spec.exchange_rates else None, number_lines=True)
        full_load(target, withhold_erased(spec, rows, database))
        return (feed, n_sources, target.read().count())

    # Feeds are independent: their Spark jobs are submitted from a few driver threads
    # so small feeds do not wait behind large ones.
    with ThreadPoolExecutor(max_workers=max(1, parallel_feeds)) as pool:
        report = list(pool.map(load, chosen))
    return spark.createDataFrame(report, REPORT_SCHEMA)


INCREMENTAL_REPORT = "feed string, source_tables long, new_sources long, cutoff long, rows_read long, rows long"


def incremental_load_all(
    spark: SparkSession,
    store: RawStore,
    database: str,
    config: UnifyConfig = UnifyConfig(),
    feeds: Sequence[str] | None = None,
    rates_table: str = "exchange_rates",
    parallel_feeds: int = 4,
) -> DataFrame:
    """The scheduled run: bring every enabled feed's target in ``database`` up to date.

    The landing folder is listed anew, so a table delivered since the last run joins its
    feed by name and is read in full.  All load state is in the targets, which are named
    after their feeds.  Returns one row per feed: its source tables, those new to the
    target, the cutoff, and the rows read and stored.  A feed without sources is reported
    with zeros; one whose sources do not fit its report stops the run.
    """
    tables = store.tables()
    rates = store.read(rates_table) if rates_table in tables else None

    def load(feed: str) -> LoadReport:
        spec = FEEDS[feed]
        raw = store.read_feed(spec, tables, config.name_column)
        if raw is None or scan_feed(raw, spec, config.name_column).isEmpty():
            return LoadReport(feed)
        return incremental_load(feed_target(spark, spec, database), spec, raw, config, rates if spec.exchange_rates else None)

    chosen = [f for f in (feeds or list(FEEDS)) if config.feed_enabled(f)]
    with ThreadPoolExecutor(max_workers=max(1, parallel_feeds)) as pool:
        return spark.createDataFrame([astuple(r) for r in pool.map(load, chosen)], INCREMENTAL_REPORT)
