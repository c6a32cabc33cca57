"""Orders that are packed late, watched while orders and parcels stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, FeedSpec
from opsfold.functions.names import offset_minutes, tenant_columns
from opsfold.functions.timestamps import shift_timestamp
from opsfold.sinks.target import FeedTarget
from opsfold.sources.raw import scan_feed

ORDER = ["brand", "store", "order_code"]
TIMES = ["ordered_at", "packed_at"]


def _events(spec: FeedSpec, stream: DataFrame, text: str, event: str, config: UnifyConfig) -> DataFrame:
    """One row per report row that names an order, with the time of its event on the common clock."""
    name = F.col(config.name_column)
    brand, store = tenant_columns(config, name)
    at = shift_timestamp(text, offset_minutes(config, name, store))
    times = [(at if t == event else F.lit(None).cast("timestamp_ntz")).alias(t) for t in TIMES]
    rows = scan_feed(stream, spec, config.name_column).where(F.col("SaleOrderCode").isNotNull())
    return rows.select(brand.alias("brand"), store.alias("store"), F.col("SaleOrderCode").alias("order_code"), *times)


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ORDER).agg(*[F.min(t).alias(t) for t in TIMES])


def late_orders(progress: DataFrame, hours: int = 48) -> DataFrame:
    """Orders packed more than ``hours`` after they were placed, or still not packed by then.

    An order that isn't packed is judged by its store's own clock, the newest order there,
    so a store whose reports are behind raises no false alert.
    """
    placed = progress.where(F.col("ordered_at").isNotNull())
    newest = placed.groupBy(F.col("brand").alias("_brand"), F.col("store").alias("_store")).agg(F.max("ordered_at").alias("_newest"))
    known = placed.join(newest, F.col("brand").eqNullSafe(F.col("_brand")) & F.col("store").eqNullSafe(F.col("_store")))
    due = F.timestamp_add("HOUR", F.lit(hours), F.col("ordered_at"))
    return known.where(F.coalesce("packed_at", "_newest") > due).select(*ORDER, *TIMES)


def watch_packing(
    orders: DataFrame,
    parcels: DataFrame,
    progress: FeedTarget,
    alerts: FeedTarget,
    checkpoint: str,
    config: UnifyConfig = UnifyConfig(),
    hours: int = 48,
) -> None:
    """Keep ``alerts`` at the late orders of all sale-order and parcel reports that have arrived.

    ``progress`` holds each order's earliest order and packing time and is the stream's only
    state.  A micro-batch merges its own minima into the orders that it names, and only their
    days are written again.  Minima do not depend on order or repetition: rows may arrive in
    any order, a parcel reported late withdraws an alert, and a micro-batch that is replayed
    after a restart changes nothing.  Runs until the files present at start are consumed.
    """
    events = _events(FEEDS["sale_orders"], orders, "OrderDateasdd_mm_yyyyhh_MM_ss", "ordered_at", config).unionByName(
        _events(FEEDS["shipping_packages"], parcels, "Created", "packed_at", config)
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        changed = _earliest(batch)
        if progress.exists():
            progress.finish_switch()
            named = changed.select(*[F.col(c).alias(f"_{c}") for c in ORDER])
            stored = progress.read()
            same = [stored[c].eqNullSafe(named[f"_{c}"]) for c in ORDER]
            changed = _earliest(changed.unionByName(stored.join(named, same, "left_semi")))
        progress.replace_groups(changed)
        alerts.overwrite(late_orders(progress.read(), hours))

    events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
