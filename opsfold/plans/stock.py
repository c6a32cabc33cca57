"""Stock over time: what it was worth at each month end, every move in and out, and its age."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RUNTIME, SOURCE
from opsfold.functions.names import tenant_columns
from opsfold.functions.timestamps import from_epoch_millis, parse_timestamp
from opsfold.plans.reports import current_rows
from opsfold.plans.unify import _typed_raw
from opsfold.sources.raw import normalize_loader_columns, scan_feed


def _month_number(instant: Column) -> Column:
    """Months since year 0, so that months can be counted and put in sequence."""
    return F.year(instant) * 12 + F.month(instant) - 1


def versions_by_month(df: DataFrame, keys: Sequence[str], version: Column, month: Column) -> DataFrame:
    """The greatest ``version`` known per key at the end of each month, as intervals of months.

    Returns the keys, ``version``, ``since`` and ``until`` (exclusive, NULL for the newest).  One row
    per key and month with new rows is all that is sorted, however many rows a key has.
    """
    monthly = df.groupBy(*keys, month.alias("since")).agg(F.max(version).alias("version"))
    order = Window.partitionBy(*keys).orderBy("since")
    known = F.max("version").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(*keys, "since", known.alias("version"), F.lead("since").over(order).alias("until"))


def month_end_stock_valuation(raw: DataFrame, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """Stock known at the end of each month, valued at cost, per tenant and facility.

    A snapshot counts from the month its batch arrived until a newer one does, by business
    time and then by batch, so a late batch changes no earlier month.  The raw table is
    deduplicated once for all months.  Months run from the first batch's to the last one's.
    """
    spec = FEEDS["inventory"]
    rows = _typed_raw(spec, scan_feed(normalize_loader_columns(raw), spec, config.name_column), config.name_column)
    rows = rows.where(F.col(RUNTIME).isNotNull()).withColumn("_version", F.struct(parse_timestamp("Updated").alias("at"), F.col(RUNTIME).alias("batch")))
    month = _month_number(F.to_utc_timestamp(from_epoch_millis(RUNTIME), F.current_timezone()))
    last = rows.agg(F.max(month).alias("last"))

    keys = [SOURCE, *spec.keys]
    known = versions_by_month(rows, keys, F.col("_version"), month).crossJoin(F.broadcast(last))  # one row
    known = known.select([F.col(k).alias(f"_k_{k}") for k in keys] + ["version", "since", F.coalesce(F.col("until") - 1, "last").alias("through")])
    same = [rows[k].eqNullSafe(known[f"_k_{k}"]) for k in keys]
    same += [F.col("_version.at").eqNullSafe(F.col("version.at")), F.col("_version.batch") == F.col("version.batch")]
    current = rows.distinct().join(known, reduce(Column.__and__, same))

    brand, store = tenant_columns(config, F.col(SOURCE))
    units = F.coalesce("Inventory", F.lit(0))
    return (
        current.select("*", F.explode(F.sequence("since", "through")).alias("month_no"))
        .groupBy("month_no", brand.alias("brand"), store.alias("store"), F.col("Facility").alias("facility"))
        .agg(
            F.count_distinct("ItemSkuCode").alias("skus"),
            F.sum(units).cast("long").alias("units"),
            F.coalesce(F.sum(F.col("Inventory") * F.col("CostPrice")), F.lit(0)).cast("decimal(38,4)").alias("stock_value"),
            F.sum(F.when(F.col("CostPrice").isNull(), units).otherwise(0)).cast("long").alias("unpriced_units"),
        )
        .select(F.format_string("%04d-%02d", F.floor(F.col("month_no") / 12), F.col("month_no") % 12 + 1).alias("month"), "brand", "store", "facility", "skus", "units", "stock_value", "unpriced_units")
    )


def running_total(df: DataFrame, keys: Sequence[str], block: Column, order: str, amount: Column) -> DataFrame:
    """``df`` with ``total``: the sum of ``amount`` over a key's rows up to and including each one.

    ``block`` cuts a key's rows into runs that follow each other in ``order``.  Each run is summed
    on its own and starts from the total of the runs before it, so one key's rows are spread
    over as many tasks as it has runs.
    """
    df = df.withColumn("_block", block)
    blocks = df.groupBy(*keys, "_block").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn("_inside", F.sum(amount).over(inside)).join(carried, [*keys, "_block"])
    return summed.withColumn("total", F.col("_carried") + F.col("_inside")).drop("_block", "_carried", "_inside")


def stock_movement_ledger(putaways: DataFrame, invoices: DataFrame, gatepasses: DataFrame) -> DataFrame:
    """Units put away, sold and moved out per facility, SKU and day, with the running balance.

    Takes unified rows; exact copies count once and cancelled invoices not at all.  Rows without
    a facility, SKU or time are left out.
    """
    keys = ["brand", "store", "facility", "sku"]
    kinds = ["put_away", "sold", "moved_out"]

    def moves(rows: DataFrame, kind: str, sku: str, time: str, quantity: str) -> DataFrame:
        amounts = [(F.coalesce(quantity, F.lit(0)) if k == kind else F.lit(0)).cast("long").alias(k) for k in kinds]
        day = F.to_date(time).alias("day")
        return current_rows(rows).select("brand", "store", F.col("Facility").alias("facility"), F.col(sku).alias("sku"), day, *amounts)

    sold = invoices.where(~F.coalesce("InvoiceCancelled", F.lit(False)))
    every = moves(putaways, "put_away", "ItemTypeskuCode", "Created", "PutawayQuantity")
    every = every.unionByName(moves(sold, "sold", "SKUCode", "InvoiceCreatedDate", "Quantity"))
    every = every.unionByName(moves(gatepasses, "moved_out", "ItemSkuCode", "GatepassCreatedAt", "Quantity"))
    daily = every.dropna(subset=["facility", "sku", "day"]).groupBy(*keys, "day").agg(*[F.sum(k).alias(k) for k in kinds])
    change = F.col("put_away") - F.col("sold") - F.col("moved_out")
    return running_total(daily, keys, F.trunc("day", "month"), "day", change).withColumnRenamed("total", "balance")


def stock_ageing(inventory: DataFrame, putaways: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Current stock per tenant and SKU, split by the day on which its units were put away.

    The oldest units leave first, so the stock consists of the newest putaways; units that no
    putaway explains have no day.  Ages run to the day of the newest inventory batch.  Putaways
    are summed by day before they are put in order, so a hot SKU sorts one row per day.
    """
    keys = ["brand", "store", "sku"]
    held = (
        current_rows(inventory)
        .where("ItemSkuCode is not null")
        .groupBy("brand", "store", F.col("ItemSkuCode").alias("sku"))
        .agg(F.sum(F.coalesce("Inventory", F.lit(0))).alias("held"))
        .where("held > 0")
    )
    daily = (
        current_rows(putaways)
        .where("Created is not null and PutawayQuantity >= 1")
        .groupBy("brand", "store", F.col("ItemTypeskuCode").alias("sku"), F.to_date("Created").alias("put_away_on"))
        .agg(F.sum("PutawayQuantity").alias("came"))
    )
    newer = Window.partitionBy(*keys).orderBy(F.desc("put_away_on")).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("newer", F.coalesce(F.sum("came").over(newer), F.lit(0)))
    dated = daily.join(held, keys).select(*keys, "put_away_on", F.least("came", F.col("held") - F.col("newer")).alias("units"))
    explained = daily.groupBy(*keys).agg(F.sum("came").alias("explained"))
    rest = held.join(explained, keys, "left").select(*keys, F.lit(None).cast("date").alias("put_away_on"), (F.col("held") - F.coalesce("explained", F.lit(0))).alias("units"))
    newest = normalize_loader_columns(raw_inventory).agg(F.max(RUNTIME).alias("newest"))
    today = F.to_date(F.to_utc_timestamp(from_epoch_millis("newest"), F.current_timezone()))
    return (
        dated.unionByName(rest)
        .where("units > 0")
        .crossJoin(F.broadcast(newest))  # one row
        .select(*keys, "put_away_on", F.col("units").cast("long").alias("units"), F.date_diff(today, "put_away_on").cast("long").alias("age_days"))
    )
