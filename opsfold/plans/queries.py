"""Ready-to-run jobs over a landing folder of raw report tables.

Each function takes ``(spark, raw_dir)``: ``raw_dir`` holds one Parquet dataset
per raw table (``raw_sale_orders``, ``raw_invoices``, ..., ``exchange_rates``,
``nested_orders``).  Loads write their targets into a fresh database in the
cluster's shared folder and return what was written; reports return a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RAW_TABLES, RUNTIME, SOURCE, FeedSpec, literal_spec
from opsfold.operators import nested
from opsfold.plans import history, quality, reports, stock
from opsfold.plans.loads import feed_target, full_load, scratch_database, unify_all
from opsfold.plans.schemas import assert_conforming
from opsfold.plans.unify import unify
from opsfold.sinks.target import FeedTarget
from opsfold.sources.raw import RawStore

CONFIG = UnifyConfig()


def _store(spark: SparkSession, raw_dir: str) -> RawStore:
    return RawStore(spark, raw_dir)


def _raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    store = _store(spark, raw_dir)
    return {t: store.read(t) for t in RAW_TABLES.values()}


def unified_feed(spark: SparkSession, raw_dir: str, feed: str, spec: FeedSpec | None = None) -> DataFrame:
    """Lazily unified rows of one feed, read from its raw table (no target written)."""
    spec = spec or FEEDS[feed]
    store = _store(spark, raw_dir)
    rates = store.read("exchange_rates") if spec.exchange_rates else None
    return unify(spec, store.read(spec.raw_table), CONFIG, rates)


def load_feed(spark: SparkSession, spec: FeedSpec, raw: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Full load of one feed into a fresh target; returns the stored rows."""
    assert_conforming(spec, raw)
    target = feed_target(spark, spec, scratch_database(spark))
    full_load(target, unify(spec, raw, CONFIG, rates, number_lines=True))
    return target.read()


def _load(spark: SparkSession, raw_dir: str, feed: str, spec: FeedSpec | None = None) -> DataFrame:
    spec = spec or FEEDS[feed]
    store = _store(spark, raw_dir)
    rates = store.read("exchange_rates") if spec.exchange_rates else None
    return load_feed(spark, spec, store.read(spec.raw_table), rates)


# ------------------------------------------------------------------ full loads
def unify_sale_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current order items of every store, with local order time and that day's exchange rate."""
    return _load(spark, raw_dir, "sale_orders")


def unify_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current invoice lines of every store, split lines numbered by ``_seq_id``."""
    return _load(spark, raw_dir, "invoices")


def unify_shipping_packages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current parcels of every store."""
    return _load(spark, raw_dir, "shipping_packages")


def unify_return_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current credited lines of every store; an empty return date becomes NULL."""
    return _load(spark, raw_dir, "return_invoices")


def unify_reverse_pickups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current return collections of every store."""
    return _load(spark, raw_dir, "reverse_pickups")


def unify_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current stock per facility and SKU, newest by business update time."""
    return _load(spark, raw_dir, "inventory")


def unify_shelf_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current stock per SKU and shelf, one row per key (unpartitioned target)."""
    return _load(spark, raw_dir, "shelf_inventory")


def unify_item_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current product and bundle-component catalogue."""
    return _load(spark, raw_dir, "item_master")


def unify_purchase_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current purchase line per SKU (the declared key), newest by business update time."""
    return _load(spark, raw_dir, "purchase_orders")


def unify_goods_receipts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current received and rejected quantities per receipt line."""
    return _load(spark, raw_dir, "goods_receipts")


def unify_courier_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current order items brought back by couriers."""
    return _load(spark, raw_dir, "courier_returns")


def unify_putaways(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current moves of stock onto shelves."""
    return _load(spark, raw_dir, "putaways")


def unify_gatepasses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current moves of stock out of warehouses."""
    return _load(spark, raw_dir, "gatepasses")


def unify_vendor_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current price and lead time of every vendor's products."""
    return _load(spark, raw_dir, "vendor_items")


# ---------------------------------------------------------- alternative-grain loads
def literal_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Invoices numbered across every batch before old batches are dropped."""
    return _load(spark, raw_dir, "invoices", literal_spec("invoices"))


def literal_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventory kept per SKU whatever the facility, newest by business update time only."""
    return _load(spark, raw_dir, "inventory", literal_spec("inventory"))


def literal_reverse_pickups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reverse pickups deduplicated with the creation text as part of the key."""
    return _load(spark, raw_dir, "reverse_pickups", literal_spec("reverse_pickups"))


# ----------------------------------------------------------- runs and discovery
def unify_all_feeds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full load of every enabled feed, reporting sources found and rows written per feed."""
    database = scratch_database(spark)
    return unify_all(spark, _store(spark, raw_dir), list(RAW_TABLES.values()), database, CONFIG)


def discover_feed_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.discover_feed_sources(_raw_tables(spark, raw_dir), FEEDS, CONFIG)


def check_source_schemas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.schema_checks(spark, _raw_tables(spark, raw_dir))


def _unified_raw_feeds(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {feed: unified_feed(spark, raw_dir, feed) for feed in RAW_TABLES}


def lookback_cutoffs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.lookback_cutoffs(_unified_raw_feeds(spark, raw_dir), CONFIG.lookback_ms)


def feed_freshness_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.feed_freshness(_raw_tables(spark, raw_dir), CONFIG)


def version_churn_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.version_churn(_raw_tables(spark, raw_dir), _unified_raw_feeds(spark, raw_dir), CONFIG)


def cross_tenant_key_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.cross_tenant_key_collisions(_unified_raw_feeds(spark, raw_dir))


def late_arriving_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.late_arriving_rows(_raw_tables(spark, raw_dir), CONFIG.lookback_ms, CONFIG)


def quarantine_invalid_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts of rejected raw rows by reason; the rows themselves go to a quarantine table."""
    database = scratch_database(spark)
    target = FeedTarget(spark, database, "quarantine", None, "source_table", ("table", "source_table"))
    return quality.quarantine_invalid_rows(_raw_tables(spark, raw_dir), target, CONFIG)


def rate_coverage_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    rates = _store(spark, raw_dir).read("exchange_rates")
    return quality.rate_coverage_gaps(unified_feed(spark, raw_dir, "sale_orders"), rates, "USD", CONFIG)


def duplicate_rate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_rate_keys(_store(spark, raw_dir).read("exchange_rates"))


def batch_runtime_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.batch_runtime_timestamps(_raw_tables(spark, raw_dir))


def store_country_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.store_country_labels(_raw_tables(spark, raw_dir), CONFIG)


def order_item_status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.order_item_status_transitions(_store(spark, raw_dir).read("raw_sale_orders"), CONFIG)


# ------------------------------------------------------------------- reports
def add_calendar_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.add_calendar_interval_to_orders(unified_feed(spark, raw_dir, "sale_orders"), 1)


def daily_order_value_by_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_order_value_by_currency(unified_feed(spark, raw_dir, "sale_orders"))


def order_value_in_base_currency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly selling value per tenant in the base currency, from each order day's rate."""
    store = _store(spark, raw_dir)
    known = store.read("exchange_rates").where("value <> 0")  # so that an attached rate is one to convert at
    orders = unify(FEEDS["sale_orders"], store.read("raw_sale_orders"), CONFIG, known)
    return reports.order_value_in_base_currency(orders, CONFIG.base_currency)


def monthly_tax_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_tax_by_state(unified_feed(spark, raw_dir, "sale_orders"))


def order_invoice_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_invoice_reconciliation(
        unified_feed(spark, raw_dir, "sale_orders"), unified_feed(spark, raw_dir, "invoices")
    )


def return_rate_by_sku(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.return_rate_by_sku(
        unified_feed(spark, raw_dir, "sale_orders"), unified_feed(spark, raw_dir, "return_invoices")
    )


def inventory_position_by_sku(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.inventory_position_by_sku(unified_feed(spark, raw_dir, "inventory"))


def shelf_snapshot_discrepancy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.shelf_snapshot_discrepancy(
        unified_feed(spark, raw_dir, "shelf_inventory"), unified_feed(spark, raw_dir, "inventory")
    )


def po_receipt_fill_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.po_receipt_fill_rate(
        _store(spark, raw_dir).read("raw_purchase_orders"), unified_feed(spark, raw_dir, "goods_receipts")
    )


def vendor_rejection_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.vendor_rejection_rates(unified_feed(spark, raw_dir, "goods_receipts"))


def unknown_sku_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    refs = {
        "sale_orders": (unified_feed(spark, raw_dir, "sale_orders"), "ItemSKUCode"),
        "invoices": (unified_feed(spark, raw_dir, "invoices"), "SKUCode"),
        "inventory": (unified_feed(spark, raw_dir, "inventory"), "ItemSkuCode"),
        "purchase_orders": (unified_feed(spark, raw_dir, "purchase_orders"), "ItemSkuCode"),
    }
    return reports.unknown_sku_references(unified_feed(spark, raw_dir, "item_master"), refs)


def shipment_status_by_provider(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.shipment_status_by_provider(unified_feed(spark, raw_dir, "shipping_packages"))


def return_reasons_by_tenant(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.return_reasons_by_tenant(unified_feed(spark, raw_dir, "reverse_pickups"))


def order_fulfilment_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_fulfilment_funnel(
        unified_feed(spark, raw_dir, "sale_orders"),
        unified_feed(spark, raw_dir, "invoices"),
        unified_feed(spark, raw_dir, "shipping_packages"),
        unified_feed(spark, raw_dir, "return_invoices"),
    )


def order_to_package_lag_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_to_package_lag_quantiles(
        unified_feed(spark, raw_dir, "sale_orders"), unified_feed(spark, raw_dir, "shipping_packages")
    )


def approx_distinct_skus_by_tenant_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_distinct_skus_by_tenant_month(unified_feed(spark, raw_dir, "sale_orders"))


def approx_selling_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_selling_price_quantiles(unified_feed(spark, raw_dir, "sale_orders"))


def approx_top_skus(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_skus(unified_feed(spark, raw_dir, "sale_orders"), 0.01)


def carrier_transit_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long each carrier takes from dispatch to delivery."""
    return reports.carrier_transit_times(unified_feed(spark, raw_dir, "sale_orders"))


def trace_returned_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What became of every order item that came back."""
    feeds = ["sale_orders", "courier_returns", "reverse_pickups", "putaways", "return_invoices"]
    return reports.trace_returned_items(*[unified_feed(spark, raw_dir, f) for f in feeds])


def month_end_stock_valuation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock as it was known at each month end, valued at cost."""
    return stock.month_end_stock_valuation(_store(spark, raw_dir).read("raw_inventory_snapshots"), CONFIG)


def item_master_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of every catalogue record, with the period in which it was valid."""
    return history.item_master_history(_store(spark, raw_dir).read("raw_item_master"), CONFIG)


def stock_movement_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily moves of stock per facility and SKU, with a running balance."""
    return stock.stock_movement_ledger(*[unified_feed(spark, raw_dir, f) for f in ("putaways", "invoices", "gatepasses")])


def stock_ageing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long the current stock has been lying."""
    raw = _store(spark, raw_dir).read("raw_inventory_snapshots")
    return stock.stock_ageing(unified_feed(spark, raw_dir, "inventory"), unified_feed(spark, raw_dir, "putaways"), raw)


# ------------------------------------------------------------------ nested data
ORDER_ITEM_JSON = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField(
            "taxes",
            T.ArrayType(T.StructType([T.StructField("code", T.StringType()), T.StructField("amount", T.StringType())])),
        ),
    ]
)


def unnest_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = _store(spark, raw_dir).read("nested_orders").select("order_id", "created_at", "items")
    flat = nested.unnest_array(orders, "items", "item_pos", "item")
    return flat.select("order_id", "created_at", "item_pos", F.col("item.sku").alias("sku"))


def unnest_item_taxes(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = _store(spark, raw_dir).read("nested_orders").select("order_id", "items")
    items = nested.unnest_array(orders, "items", "item_pos", "item")
    taxes = nested.unnest_nested(items, "item", "taxes", "tax_pos", "tax")
    return taxes.select(
        "order_id",
        "item_pos",
        F.col("item.sku").alias("sku"),
        "tax_pos",
        F.col("tax.code").alias("code"),
        F.col("tax.amount").cast("decimal(18,4)").alias("amount"),
    )


def flatten_order_items_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = _store(spark, raw_dir).read("nested_orders").select("order_id", "items_json")
    flat = nested.flatten_json(orders, "items_json", ORDER_ITEM_JSON, "item_pos", "item")
    return flat.select("order_id", "item_pos", F.col("item.sku").alias("sku"))


def flatten_item_taxes_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = _store(spark, raw_dir).read("nested_orders").select("order_id", "items_json")
    items = nested.flatten_json(orders, "items_json", ORDER_ITEM_JSON, "item_pos", "item")
    tax = ORDER_ITEM_JSON["taxes"].dataType.elementType
    taxes = nested.flatten_json_nested(items, "item", "taxes", tax, "tax_pos", "tax")
    return taxes.select(
        "order_id",
        "item_pos",
        F.col("item.sku").alias("sku"),
        "tax_pos",
        F.col("tax.code").alias("code"),
        F.col("tax.amount").cast("decimal(18,4)").alias("amount"),
    )


def flatten_json_without_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every value in the orders' item lists with its path, whatever fields they hold."""
    return nested.flatten_json_values(_store(spark, raw_dir).read("nested_orders"), "items_json", ["order_id"])


# ------------------------------------------------------------------ streaming
def stream_feed_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-source freshness maintained by a stream over the raw report files; the figures once drained."""
    import uuid

    from opsfold.sinks.target import shared_folder
    from opsfold.streaming import jobs

    streams = {t: jobs.raw_table_stream(spark, _store(spark, raw_dir).path(t)) for t in RAW_TABLES.values()}
    database = scratch_database(spark)
    counts = FeedTarget(spark, database, "freshness_counts", None, "source_table", ("table", "source_table", "runtime"))
    result = FeedTarget(spark, database, "feed_freshness", None, "table", ("table", "source_table"))
    checkpoint = f"{shared_folder(spark)}/streams/{database}/freshness_{uuid.uuid4().hex[:8]}"
    jobs.stream_feed_freshness(streams, counts, result, checkpoint, CONFIG)
    return result.read()


def stream_late_packing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders not packed within 48 hours, kept current by a stream over order and parcel reports."""
    from opsfold.sinks.target import shared_folder
    from opsfold.streaming import jobs, packing

    orders, parcels = (jobs.raw_table_stream(spark, _store(spark, raw_dir).path(t)) for t in ("raw_sale_orders", "raw_shipping_packages"))
    database = scratch_database(spark)
    progress = FeedTarget(spark, database, "order_progress", "ordered_at", "order_code", packing.ORDER)
    alerts = FeedTarget(spark, database, "late_orders", None, "order_code", packing.ORDER)
    packing.watch_packing(orders, parcels, progress, alerts, f"{shared_folder(spark)}/streams/{database}/packing", CONFIG)
    return alerts.read()


# ------------------------------------------------------------------ planning models
def return_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance that each current order item is returned, from a model fit on 80% of items."""
    from opsfold.plans import models

    scored, _auc = models.return_risk(
        unified_feed(spark, raw_dir, "sale_orders"), unified_feed(spark, raw_dir, "return_invoices")
    )
    return scored


def sku_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Next month's order items per SKU and facility from the unified order history."""
    from opsfold.plans import models

    return models.sku_demand_forecast(unified_feed(spark, raw_dir, "sale_orders"))


def stock_reorder_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Facility and SKU pairs whose sellable stock will not last until open purchases arrive."""
    from opsfold.plans import models

    every_line = FEEDS["purchase_orders"].with_(keys=("POCode", "ItemSkuCode"))  # one SKU can be on several open orders
    return models.stock_reorder_alerts(
        unified_feed(spark, raw_dir, "inventory"),
        unified_feed(spark, raw_dir, "purchase_orders", every_line),
        unified_feed(spark, raw_dir, "sale_orders"),
    )
