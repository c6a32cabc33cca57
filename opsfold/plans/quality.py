"""Data-quality and operations reports over raw report tables and unified targets.

Every function takes DataFrames (raw tables by name, or unified tables) and
returns a DataFrame; the heavy lifting is grouped aggregation with map-side
partial aggregation, so hot keys and hot sources cost one row per task before
the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RAW_TABLES, RUNTIME, SOURCE, FeedSpec
from opsfold.functions.labels import store_country
from opsfold.functions.names import name_token
from opsfold.functions.timestamps import is_bad_timestamp, parse_timestamp
from opsfold.plans.schemas import check_schema, schema_report
from opsfold.functions.names import offset_minutes
from opsfold.sinks.target import FeedTarget
from opsfold.sources.raw import feed_name_filter, normalize_loader_columns

# Raw table name for each feed that has one delivered.
TABLE_FEED = {table: feed for feed, table in RAW_TABLES.items()}

# Business time of a record version, per raw table, for the late-arrival report.
VERSION_TIME_COLUMN = {
    "raw_sale_orders": "Updated",
    "raw_invoices": "InvoiceCreatedDate",
    "raw_shipping_packages": "Created",
    "raw_return_invoices": "ReturnDate",
    "raw_reverse_pickups": "ReversePickupCreated",
    "raw_inventory_snapshots": "Updated",
    "raw_shelf_inventory": None,
    "raw_item_master": "Updated",
    "raw_purchase_orders": "Updated",
    "raw_goods_receipts": "GRNDate",
}

_EPOCH_TEXT = "1970-01-01 00:00:00"  # a text literal, so no time zone is applied on the way in


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _normalized(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: normalize_loader_columns(df) for t, df in raw.items()}


def epoch_millis_of_wall_clock(ts_ntz: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a wall-clock value read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), ts_ntz)


def discover_feed_sources(
    raw: Mapping[str, DataFrame], feeds: Mapping[str, FeedSpec] = FEEDS, config: UnifyConfig = UnifyConfig()
) -> DataFrame:
    """Which delivered source tables each feed would load, with tenant tokens and row counts."""
    name = config.name_column
    per_name = _union(
        [df.groupBy(F.col(name).alias("source_table")).agg(F.count(F.lit(1)).alias("raw_rows")) for df in raw.values()]
    ).groupBy("source_table").agg(F.sum("raw_rows").alias("raw_rows"))
    matches = _union(
        [
            per_name.where(feed_name_filter(spec, F.col("source_table"))).select(F.lit(feed).alias("feed"), "*")
            for feed, spec in feeds.items()
        ]
    )
    return matches.select(
        "feed",
        "source_table",
        name_token(F.col("source_table"), 0).alias("brand"),
        name_token(F.col("source_table"), 1).alias("store"),
        F.col("raw_rows").cast("long").alias("raw_rows"),
    )


def feed_freshness(raw: Mapping[str, DataFrame], config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """Per raw table and source: rows, distinct batches, newest batch and its lag behind the table's newest."""
    frames = []
    for table, df in _normalized(raw).items():
        per_source = df.groupBy(F.col(config.name_column).alias("source_table")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(RUNTIME).alias("batches"),
            F.max(RUNTIME).alias("last_runtime"),
        )
        frames.append(per_source.select(F.lit(table).alias("table"), "*"))
    return freshness_from_counts(_union(frames))


def freshness_from_counts(per_source: DataFrame) -> DataFrame:
    """Add ``lag_ms`` (table newest minus source newest) to per-source freshness counts."""
    newest = per_source.groupBy("table").agg(F.max("last_runtime").alias("_table_newest"))
    return per_source.join(newest, "table").select(
        "table",
        "source_table",
        F.col("rows").cast("long").alias("rows"),
        F.col("batches").cast("long").alias("batches"),
        F.col("last_runtime").cast("long").alias("last_runtime"),
        (F.col("_table_newest") - F.col("last_runtime")).cast("long").alias("lag_ms"),
    )


def version_churn(
    raw: Mapping[str, DataFrame], unified: Mapping[str, DataFrame], config: UnifyConfig = UnifyConfig()
) -> DataFrame:
    """How much each source re-sends: raw rows, exact copies, distinct records, rows kept by the load."""
    frames = []
    for table, df in _normalized(raw).items():
        spec = FEEDS[TABLE_FEED[table]]
        name = config.name_column
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows = whole.groupBy(F.col(name).alias("source_table")).agg(
            F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("_distinct_rows")
        )
        keys = df.select(F.col(name).alias("source_table"), *spec.keys).distinct()
        n_keys = keys.groupBy("source_table").agg(F.count(F.lit(1)).alias("distinct_keys"))
        kept = unified[spec.name].groupBy(F.col(SOURCE).alias("source_table")).agg(
            F.count(F.lit(1)).alias("kept_rows")
        )
        frames.append(
            rows.join(n_keys, "source_table", "left")
            .join(kept, "source_table", "left")
            .select(
                F.lit(table).alias("table"),
                "source_table",
                F.col("raw_rows").cast("long").alias("raw_rows"),
                (F.col("raw_rows") - F.col("_distinct_rows")).cast("long").alias("duplicate_rows"),
                F.col("distinct_keys").cast("long").alias("distinct_keys"),
                F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
            )
        )
    return _union(frames)


def cross_tenant_key_collisions(unified: Mapping[str, DataFrame]) -> DataFrame:
    """Record keys found under two or more source tables after loading."""
    frames = []
    for feed, df in unified.items():
        spec = FEEDS[feed]
        keys = [spec.out_name(k) for k in spec.keys]
        parts = F.array(*[F.col(k).cast("string") for k in keys]).alias("key_parts")
        per_key = (
            df.select(parts, F.col(SOURCE))
            .distinct()
            .groupBy("key_parts")
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list(SOURCE)).alias("source_tables"))
        )
        frames.append(per_key.where(F.col("_n") >= 2).select(F.lit(feed).alias("feed"), "key_parts", "source_tables"))
    return _union(frames)


def late_arriving_rows(raw: Mapping[str, DataFrame], lookback_ms: int, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """Rows whose batch arrived more than ``lookback_ms`` after their business time."""
    frames = []
    for table, df in _normalized(raw).items():
        col = VERSION_TIME_COLUMN.get(table)
        if col is None:
            late = F.lit(False)
        else:
            t_ms = epoch_millis_of_wall_clock(parse_timestamp(col))
            late = F.coalesce((F.col(RUNTIME) - t_ms) > F.lit(lookback_ms), F.lit(False))
        frames.append(
            df.groupBy(F.col(config.name_column).alias("source_table"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
            .select(F.lit(table).alias("table"), "source_table", F.col("rows").cast("long"), F.col("late_rows").cast("long"))
        )
    return _union(frames)


def _blank(c: Column) -> Column:
    return c.isNull() | c.cast("string").rlike(r"^\s*$")


def rejection_reasons(spec: FeedSpec, df: DataFrame) -> Column:
    """Array of the reasons a raw row is set aside (empty when the row is valid)."""
    null_key = reduce(lambda a, b: a | b, [_blank(F.col(k)) for k in spec.keys])
    ts_cols = spec.timestamp_columns
    bad_ts = reduce(lambda a, b: a | b, [is_bad_timestamp(c) for c in ts_cols]) if ts_cols else F.lit(False)
    reasons = [
        F.when(null_key, F.lit("null_key")),
        F.when(bad_ts, F.lit("bad_timestamp")),
        F.when(F.col(RUNTIME).isNull(), F.lit("null_runtime")),
    ]
    return F.filter(F.array(*reasons), lambda x: x.isNotNull())


def quarantine_invalid_rows(
    raw: Mapping[str, DataFrame], quarantine: FeedTarget | None = None, config: UnifyConfig = UnifyConfig()
) -> DataFrame:
    """Rows set aside before loading, counted per table, source and reason.

    With a ``quarantine`` target the rejected rows are written there (whole row as
    JSON, with the table, source and reasons) and the counts are read back from it.
    """
    frames = []
    for table, df in _normalized(raw).items():
        spec = FEEDS[TABLE_FEED[table]]
        flagged = df.select(
            F.lit(table).alias("table"),
            F.col(config.name_column).alias("source_table"),
            rejection_reasons(spec, df).alias("reasons"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
        ).where(F.size("reasons") > 0)
        frames.append(flagged)
    rejected = _union(frames)
    if quarantine is not None:
        quarantine.overwrite(rejected)
        rejected = quarantine.read()
    return (
        rejected.select("table", "source_table", F.explode("reasons").alias("reason"))
        .groupBy("table", "source_table", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rate_coverage_gaps(
    sale_orders: DataFrame, rates: DataFrame, base_currency: str = "USD", config: UnifyConfig = UnifyConfig()
) -> DataFrame:
    """Order days and currencies of unified sale orders that found no usable rate.

    The day is that of the unshifted order time, as the rate join uses it.
    """
    store = F.col("store")
    local = F.timestamp_add("MINUTE", -offset_minutes(config, F.col(SOURCE), store), F.col("order_date"))
    orders = sale_orders.select(
        F.to_date(local).alias("order_day"), F.col("Currency").alias("currency")
    ).groupBy("order_day", "currency").agg(F.count(F.lit(1)).alias("items"))
    usable = (
        rates.where((F.col("from_currency_code") == F.lit(base_currency)) & F.col("value").isNotNull())
        .select(F.col("date").alias("_d"), F.col("to_currency_code").alias("_c"))
        .distinct()
    )
    covered = (F.col("order_day") == F.col("_d")) & (F.col("currency") == F.col("_c"))
    return orders.join(usable, covered, "left_anti").select(
        "order_day", "currency", F.col("items").cast("long").alias("items")
    )


def duplicate_rate_keys(rates: DataFrame) -> DataFrame:
    """Days and target currencies with more than one rate row."""
    return (
        rates.groupBy("date", "to_currency_code")
        .agg(
            F.count(F.lit(1)).alias("rates"),
            F.array_sort(F.collect_set("from_currency_code")).alias("from_currencies"),
        )
        .where(F.col("rates") >= 2)
        .select("date", "to_currency_code", F.col("rates").cast("long"), "from_currencies")
    )


def batch_runtime_timestamps(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loader batch of each raw table, with its runtime as a UTC instant."""
    frames = [
        df.select(
            F.lit(table).alias("table"),
            F.col("_loader_batch_id").alias("batch_id"),
            F.col(RUNTIME).alias("runtime"),
        ).distinct()
        for table, df in _normalized(raw).items()
    ]
    return _union(frames).withColumn("runtime_at", F.timestamp_millis(F.col("runtime")))


def store_country_labels(raw: Mapping[str, DataFrame], config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """Store tokens and sale-order currencies with the country each label names."""
    frames = [df.select(name_token(F.col(config.name_column), 1).alias("label")) for df in raw.values()]
    if "raw_sale_orders" in raw:
        frames.append(raw["raw_sale_orders"].select(F.col("Currency").alias("label")))
    labels = _union(frames).distinct()
    return labels.select("label", store_country(F.col("label")).alias("store_name"))


def lookback_cutoffs(unified: Mapping[str, DataFrame], lookback_ms: int) -> DataFrame:
    """Each feed target's newest batch runtime and incremental cutoff (0 when it holds none)."""
    frames = [
        df.agg(F.max(RUNTIME).alias("max_runtime")).select(F.lit(feed).alias("feed"), "max_runtime")
        for feed, df in unified.items()
    ]
    return _union(frames).select(
        "feed",
        F.col("max_runtime").cast("long").alias("max_runtime"),
        F.coalesce(F.col("max_runtime") - F.lit(lookback_ms), F.lit(0)).cast("long").alias("cutoff"),
    )


def order_item_status_transitions(raw_sale_orders: DataFrame, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """How order items move between statuses across successive loader batches.

    One status per (item, batch): the least non-NULL status of the batch.  The
    per-batch aggregate runs first, so the window that walks an item's batches
    sees one row per batch even for a hot (e.g. NULL) key.
    """
    df = normalize_loader_columns(raw_sale_orders)
    keys = [config.name_column, "SaleOrderItemCode", "DisplayOrderCode"]
    per_batch = (
        df.where(F.col(RUNTIME).isNotNull() & F.col("SaleOrderItemStatus").isNotNull())
        .groupBy(*keys, RUNTIME)
        .agg(F.min("SaleOrderItemStatus").alias("status"))
    )
    w = Window.partitionBy(*keys).orderBy(RUNTIME)
    steps = per_batch.select("status", F.lag("status").over(w).alias("prev"))
    return (
        steps.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("status")))
        .groupBy(F.col("prev").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def schema_checks(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per raw table: columns missing, unexpected or of another type, and the loader prefix found."""
    return schema_report(spark, [check_schema(FEEDS[TABLE_FEED[t]], df, t) for t, df in raw.items()])
