"""Business reports over unified feeds: order value, reconciliation, returns, stock, procurement.

Inputs are unified tables (the output of :func:`opsfold.plans.unify.unify` or a
loaded target).  All are grouped aggregations and equi-joins; where a side is
aggregated before a join, it is so that a hot SKU or vendor reaches the join as
one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsfold.feeds import FEEDS, RUNTIME, SOURCE
from opsfold.functions.timestamps import parse_timestamp, read_time
from opsfold.operators.dedup import keep_one
from opsfold.operators.quantiles import group_quantiles
from opsfold.sources.raw import normalize_loader_columns

AUDIT = ("_last_updated", "_run_id")


def current_rows(unified: DataFrame) -> DataFrame:
    """Distinct rows of a unified table, ignoring the audit columns."""
    return unified.drop(*AUDIT).distinct()


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def daily_order_value_by_currency(sale_orders: DataFrame) -> DataFrame:
    """Order items and selling value per tenant, local order day and currency."""
    return sale_orders.groupBy(
        "brand", "store", F.to_date("order_date").alias("order_day"), F.col("Currency").alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("SellingPrice").cast("decimal(28,4)").alias("selling_value"),
        F.count_if(
            F.col("exchange_currency_code").isNull() | (F.col("exchange_currency_code") != F.lit("USD"))
        ).alias("rate_days_missing"),
    )


def order_value_in_base_currency(sale_orders: DataFrame, base_currency: str = "USD") -> DataFrame:
    """Selling value per tenant and month converted to the base currency with each row's attached rate.

    A rate row reads "one unit of the base currency is ``value`` units of the order
    currency", so the base amount is the selling price divided by the rate.  Rows
    without a base-currency rate are counted, not converted.  Attach rates that have a
    value other than zero, so that a currency at par differs from a missing rate.
    """
    converted = F.col("exchange_currency_code") == F.lit(base_currency)
    amount = F.when(converted, F.col("SellingPrice").cast("double") / F.col("exchange_currency_rate").cast("double"))
    return sale_orders.groupBy("brand", "store", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(amount).alias("selling_value_base"),
        F.count_if(~F.coalesce(converted, F.lit(False))).alias("unconverted_items"),
    )


def monthly_tax_by_state(sale_orders: DataFrame) -> DataFrame:
    """Order items and GST components per tenant, month and shipping state."""
    return sale_orders.groupBy(
        "brand",
        "store",
        F.date_format("order_date", "yyyy-MM").alias("month"),
        _trimmed(F.col("ShippingAddressState")).alias("state"),
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("CGST").cast("decimal(28,4)").alias("cgst"),
        F.sum("SGST").cast("decimal(28,4)").alias("sgst"),
        F.sum("IGST").cast("decimal(28,4)").alias("igst"),
    )


def order_invoice_reconciliation(sale_orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Order items against invoiced quantity per tenant, order and SKU; mismatches only."""
    ordered = sale_orders.groupBy(
        "brand", "store", F.col("DisplayOrderCode").alias("order_code"), F.col("ItemSKUCode").alias("sku")
    ).agg(F.count(F.lit(1)).alias("ordered_items"))
    invoiced = (
        invoices.where(~F.coalesce(F.col("InvoiceCancelled"), F.lit(False)))
        .groupBy(
            F.col("brand").alias("i_brand"),
            F.col("store").alias("i_store"),
            F.col("OrderNo").alias("i_order"),
            F.col("SKUCode").alias("i_sku"),
        )
        .agg(F.sum(_zero(F.col("Quantity"))).alias("invoiced_qty"))
    )
    on = (
        (F.col("brand") == F.col("i_brand"))
        & (F.col("store") == F.col("i_store"))
        & (F.col("order_code") == F.col("i_order"))
        & (F.col("sku") == F.col("i_sku"))
    )
    both = ordered.join(invoiced, on, "full_outer")
    status = (
        F.when(F.col("invoiced_qty").isNull(), F.lit("not_invoiced"))
        .when(F.col("ordered_items").isNull(), F.lit("invoice_only"))
        .otherwise(F.lit("quantity_mismatch"))
    )
    return both.select(
        F.coalesce("brand", "i_brand").alias("brand"),
        F.coalesce("store", "i_store").alias("store"),
        F.when(F.col("ordered_items").isNotNull(), F.col("order_code")).otherwise(F.col("i_order")).alias("order_code"),
        F.when(F.col("ordered_items").isNotNull(), F.col("sku")).otherwise(F.col("i_sku")).alias("sku"),
        _zero(F.col("ordered_items")).cast("long").alias("ordered_items"),
        _zero(F.col("invoiced_qty")).cast("long").alias("invoiced_qty"),
        status.alias("status"),
    ).where(F.col("ordered_items") != F.col("invoiced_qty"))


def return_rate_by_sku(sale_orders: DataFrame, return_invoices: DataFrame) -> DataFrame:
    """Items sold against quantity returned for every SKU across tenants."""
    sold = (
        sale_orders.where(F.col("ItemSKUCode").isNotNull())
        .groupBy(F.col("ItemSKUCode").alias("sku"))
        .agg(F.count(F.lit(1)).alias("sold_items"))
    )
    returned = (
        current_rows(return_invoices)
        .where(F.col("ItemSKUCode").isNotNull())
        .groupBy(F.col("ItemSKUCode").alias("sku"))
        .agg(F.sum(_zero(F.col("Quantity"))).alias("returned_qty"))
    )
    both = sold.join(returned, "sku", "full_outer")
    return both.select(
        "sku",
        _zero(F.col("sold_items")).cast("long").alias("sold_items"),
        _zero(F.col("returned_qty")).cast("long").alias("returned_qty"),
        F.when(_zero(F.col("sold_items")) == 0, F.lit(None).cast("double"))
        .otherwise(_zero(F.col("returned_qty")).cast("double") / F.col("sold_items").cast("double"))
        .alias("return_rate"),
    )


def inventory_position_by_sku(inventory: DataFrame) -> DataFrame:
    """Stock per SKU across facilities: on hand, blocked, bad and sellable units."""
    rows = current_rows(inventory)
    agg = rows.groupBy(F.col("ItemSkuCode").alias("sku")).agg(
        F.count_distinct("Facility").alias("facilities"),
        F.sum(_zero(F.col("Inventory"))).alias("on_hand"),
        F.sum(_zero(F.col("InventoryBlocked"))).alias("blocked"),
        F.sum(_zero(F.col("BadInventory"))).alias("bad"),
    )
    return agg.select(
        "sku",
        F.col("facilities").cast("long"),
        F.col("on_hand").cast("long"),
        F.col("blocked").cast("long"),
        F.col("bad").cast("long"),
        (F.col("on_hand") - F.col("blocked") - F.col("bad")).cast("long").alias("sellable"),
    )


def shelf_snapshot_discrepancy(shelf_inventory: DataFrame, inventory: DataFrame) -> DataFrame:
    """Facility and SKU pairs where shelf stock and the inventory snapshot disagree."""
    shelf = (
        shelf_inventory.where(F.col("Facility").isNotNull() & F.col("ItemTypeSKUCode").isNotNull())
        .groupBy(F.col("Facility").alias("facility"), F.col("ItemTypeSKUCode").alias("sku"))
        .agg(F.sum(_zero(F.col("Quantity"))).alias("shelf_qty"))
    )
    snap = (
        current_rows(inventory)
        .where(F.col("Facility").isNotNull() & F.col("ItemSkuCode").isNotNull())
        .groupBy(F.col("Facility").alias("facility"), F.col("ItemSkuCode").alias("sku"))
        .agg(F.sum(_zero(F.col("Inventory"))).alias("snapshot_qty"))
    )
    both = shelf.join(snap, ["facility", "sku"], "full_outer")
    return both.select(
        "facility",
        "sku",
        _zero(F.col("shelf_qty")).cast("long").alias("shelf_qty"),
        _zero(F.col("snapshot_qty")).cast("long").alias("snapshot_qty"),
    ).where(F.col("shelf_qty") != F.col("snapshot_qty"))


def current_purchase_lines(raw_purchase_orders: DataFrame, name_column: str = "source_table") -> DataFrame:
    """The current raw purchase line per (source, PO, SKU): newest by parsed Updated, then by
    runtime, ties broken by the other columns."""
    po = normalize_loader_columns(raw_purchase_orders)
    keys = [name_column, "POCode", "ItemSkuCode"]
    rest = [c for c in FEEDS["purchase_orders"].raw_names if c not in keys] + ["_loader_user_id", "_loader_batch_id"]
    return keep_one(po, keys, [parse_timestamp("Updated"), F.col(RUNTIME)], rest)


def po_receipt_fill_rate(raw_purchase_orders: DataFrame, goods_receipts: DataFrame, name_column: str = "source_table") -> DataFrame:
    """Ordered against received quantity per current purchase-order line, across tenants."""
    lines = current_purchase_lines(raw_purchase_orders, name_column)
    ordered = (
        lines.where(F.col("POCode").isNotNull() & F.col("ItemSkuCode").isNotNull())
        .groupBy(F.col("POCode").alias("po_code"), F.col("ItemSkuCode").alias("sku"))
        .agg(F.sum("OrderQuantity").alias("ordered"))
    )
    received = (
        current_rows(goods_receipts)
        .groupBy(F.col("POCode").alias("po_code"), F.col("ItemSkuCode").alias("sku"))
        .agg(F.sum(_zero(F.col("QuantityReceived"))).alias("received"))
    )
    both = ordered.join(received, ["po_code", "sku"], "left")
    return both.select(
        "po_code",
        "sku",
        F.col("ordered").cast("long").alias("ordered"),
        _zero(F.col("received")).cast("long").alias("received"),
        F.when(F.col("ordered").isNull() | (F.col("ordered") == 0), F.lit(None).cast("double"))
        .otherwise(_zero(F.col("received")).cast("double") / F.col("ordered").cast("double"))
        .alias("fill_ratio"),
    )


def vendor_rejection_rates(goods_receipts: DataFrame) -> DataFrame:
    """Received and rejected quantity per vendor, with the rejected share."""
    agg = current_rows(goods_receipts).groupBy(F.col("VendorCode").alias("vendor_code")).agg(
        F.sum(_zero(F.col("QuantityReceived"))).alias("received"),
        F.sum(_zero(F.col("QuantityRejected"))).alias("rejected"),
    )
    total = F.col("received") + F.col("rejected")
    return agg.select(
        "vendor_code",
        F.col("received").cast("long"),
        F.col("rejected").cast("long"),
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("rejected").cast("double") / total.cast("double")).alias("rejection_rate"),
    )


def unknown_sku_references(item_master: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """SKU codes referenced by other feeds that the item master does not describe.

    References are counted per (feed, sku) first, so a hot SKU meets the anti join
    as one row.
    """
    known = (
        item_master.select(F.col("ProductCode").alias("_known"))
        .unionByName(item_master.where(F.col("ComponentProductCode").isNotNull()).select(F.col("ComponentProductCode").alias("_known")))
        .distinct()
    )
    counted = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.where(F.col(col).isNotNull()).groupBy(F.lit(feed).alias("feed"), F.col(col).alias("sku")).agg(F.count(F.lit(1)).alias("rows"))
            for feed, (df, col) in references.items()
        ],
    )
    return counted.join(known, F.col("sku") == F.col("_known"), "left_anti").select(
        "feed", "sku", F.col("rows").cast("long")
    )


def shipment_status_by_provider(shipping_packages: DataFrame) -> DataFrame:
    """Packages and cash-on-delivery value per tenant, carrier and status."""
    cod = F.when(F.col("CashOnDelivery") == F.lit(True), _zero(F.col("CollectableAmount"))).otherwise(F.lit(0))
    return current_rows(shipping_packages).groupBy(
        "brand", "store", F.col("ShippingProvider").alias("provider"), F.col("Status").alias("status")
    ).agg(
        F.count_distinct("ShippingPackageNo").cast("long").alias("packages"),
        F.sum(cod).cast("decimal(28,4)").alias("cod_value"),
    )


def return_reasons_by_tenant(reverse_pickups: DataFrame) -> DataFrame:
    """Return reasons per tenant ranked by pickups (ties share the lower rank)."""
    reason = F.nullif(_trimmed(F.col("ReturnReason")), F.lit(""))
    counts = current_rows(reverse_pickups).groupBy("brand", "store", reason.alias("reason")).agg(
        F.count_distinct("ReversePickupNo").cast("long").alias("pickups")
    )
    w = Window.partitionBy("brand", "store").orderBy(F.col("pickups").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def order_fulfilment_funnel(
    sale_orders: DataFrame, invoices: DataFrame, shipping_packages: DataFrame, return_invoices: DataFrame
) -> DataFrame:
    """Per tenant: current orders, and how many were invoiced, packed and returned."""
    tenant = ["brand", "store"]
    orders = sale_orders.select(*tenant, F.col("DisplayOrderCode").alias("order")).distinct()
    invoiced = invoices.select(*tenant, F.col("OrderNo").alias("order")).distinct().withColumn("_inv", F.lit(1))
    returned = return_invoices.select(*tenant, F.col("DisplayOrderCode").alias("order")).distinct().withColumn("_ret", F.lit(1))
    order_codes = sale_orders.where(F.col("DisplayOrderCode").isNotNull()).select(
        *tenant, F.col("DisplayOrderCode").alias("order"), "SaleOrderCode"
    ).distinct()
    packs = shipping_packages.select(*tenant, "SaleOrderCode").distinct()
    packed = order_codes.join(packs, [*tenant, "SaleOrderCode"], "left_semi").select(*tenant, "order").distinct().withColumn("_pack", F.lit(1))
    flagged = (
        orders.join(invoiced, [*tenant, "order"], "left")
        .join(packed, [*tenant, "order"], "left")
        .join(returned, [*tenant, "order"], "left")
    )
    return flagged.groupBy(*tenant).agg(
        F.count("order").alias("orders"),
        F.count("_inv").alias("invoiced"),
        F.count("_pack").alias("packed"),
        F.count("_ret").alias("returned"),
    )


def order_to_package_lag_pairs(sale_orders: DataFrame, shipping_packages: DataFrame) -> DataFrame:
    """Hours from order to package creation for every (order, package) pair of a tenant."""
    orders = sale_orders.select("brand", "store", "SaleOrderCode", "order_date").distinct()
    packs = shipping_packages.select(
        F.col("brand").alias("p_brand"),
        F.col("store").alias("p_store"),
        F.col("SaleOrderCode").alias("p_code"),
        "ShippingPackageNo",
        "Created",
    ).distinct()
    on = (F.col("brand") == F.col("p_brand")) & (F.col("store") == F.col("p_store")) & (F.col("SaleOrderCode") == F.col("p_code"))
    lag = F.timestamp_diff("SECOND", F.col("order_date"), F.col("Created")).cast("double") / F.lit(3600.0)
    return orders.join(packs, on, "inner").select("brand", "store", lag.alias("lag_hours")).where(F.col("lag_hours").isNotNull())


def order_to_package_lag_quantiles(sale_orders: DataFrame, shipping_packages: DataFrame) -> DataFrame:
    """Median and 90th-percentile order-to-package hours per tenant, within one percentile rank."""
    pairs = order_to_package_lag_pairs(sale_orders, shipping_packages)
    return group_quantiles(pairs, ["brand", "store"], "lag_hours", [0.5, 0.9], ["p50_hours", "p90_hours"])


def approx_distinct_skus_by_tenant_month(sale_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct SKUs sold per tenant and month (HyperLogLog++)."""
    return sale_orders.groupBy("brand", "store", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("ItemSKUCode", rsd).cast("double").alias("skus")
    )


def approx_selling_price_quantiles(sale_orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile selling price per tenant and currency, within one percentile rank."""
    priced = sale_orders.select("brand", "store", F.col("Currency").alias("currency"), "SellingPrice")
    return group_quantiles(
        priced, ["brand", "store", "currency"], "SellingPrice", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def top_skus(sale_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs on at least ``min_share`` of order items, with their item counts.

    Counts are exact: a grouped count with map-side partial aggregation is as
    cheap as a sketch here and makes the hot SKU one row per task.  The per-SKU
    counts are checkpointed, so the total comes from them, not a second pass.
    """
    from opsfold.sinks.target import shared_folder

    shared_folder(sale_orders.sparkSession)
    counts = (
        sale_orders.groupBy(F.col("ItemSKUCode").alias("sku")).agg(F.count(F.lit(1)).alias("items")).checkpoint()
    )
    total = counts.agg(F.sum("items")).first()[0] or 0
    return counts.where(F.col("sku").isNotNull() & (F.col("items") >= F.lit(total * min_share))).select(
        "sku", F.col("items").cast("double").alias("items")
    )


def add_calendar_interval_to_orders(sale_orders: DataFrame, months: int = 1) -> DataFrame:
    """Each order item's local order time plus a number of calendar months."""
    return sale_orders.select(
        SOURCE,
        "SaleOrderItemCode",
        "DisplayOrderCode",
        "order_date",
        F.timestamp_add("MONTH", F.lit(months), F.col("order_date")).alias("due_date"),
    )


def carrier_transit_times(sale_orders: DataFrame) -> DataFrame:
    """Hours from dispatch to delivery per tenant and carrier, and how many times could not be read.

    The median is exact.  It keeps a count per distinct number of seconds, which stays small
    however many parcels a carrier has.
    """
    sent, came = F.col("sent.time"), F.col("came.time")
    seconds = F.timestamp_diff("SECOND", sent, came)
    rows = sale_orders.select("brand", "store", F.col("Shippingprovider").alias("provider"), read_time("DispatchDate").alias("sent"), read_time("DeliveryTime").alias("came"))
    return rows.groupBy("brand", "store", "provider").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(came >= sent).alias("delivered"),
        F.count_if(came < sent).alias("reversed"),
        F.count_if(F.col("sent.unreadable") | F.col("came.unreadable")).alias("unreadable"),
        (F.percentile(F.when(came >= sent, seconds), 0.5) / 3600).alias("median_hours"),
    )


def trace_returned_items(
    sale_orders: DataFrame, courier_returns: DataFrame, reverse_pickups: DataFrame, putaways: DataFrame, return_invoices: DataFrame
) -> DataFrame:
    """Every order item that came back, with flags for how, and whether it was restocked and credited.

    All evidence is reduced to distinct keys before it is joined, so repeated returns, putaways
    and credits add no rows.  Text matches exactly, within one brand and store.
    """
    tenant = ["brand", "store"]

    def keyed(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.select(*tenant, *[F.col(old).alias(new) for new, old in columns.items()])

    courier = keyed(courier_returns, order_code="SaleOrderNo", item_code="SaleOrderItem", putaway="PutawayNo")
    pickups = keyed(reverse_pickups, item_code="SaleOrderItemCode", putaway="PutawayCode")
    shelved = keyed(putaways, putaway="PutawayCode", sku="ItemTypeskuCode").distinct()
    evidence = {
        "by_courier": courier.drop("putaway"),
        "by_pickup": pickups.drop("putaway"),
        "courier_restocked": courier.join(shelved, [*tenant, "putaway"]).drop("putaway"),
        "pickup_restocked": pickups.join(shelved, [*tenant, "putaway"]).drop("putaway"),
        "credited": keyed(return_invoices, order_code="DisplayOrderCode", sku="ItemSKUCode"),
    }
    items = sale_orders.select(SOURCE, *tenant, F.col("DisplayOrderCode").alias("order_code"), F.col("SaleOrderItemCode").alias("item_code"), F.col("ItemSKUCode").alias("sku"))
    for flag, keys in evidence.items():
        items = items.join(keys.distinct().withColumn(flag, F.lit(True)), keys.columns, "left").fillna(False, [flag])
        if flag == "by_pickup":
            items = items.where("by_courier or by_pickup")
    restocked = (F.col("courier_restocked") | F.col("pickup_restocked")).alias("restocked")
    return items.select(SOURCE, "order_code", "item_code", "sku", "by_courier", "by_pickup", restocked, "credited")
