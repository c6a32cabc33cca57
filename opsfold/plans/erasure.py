"""Erasing the personal data of customers who ask for it, in the targets and in all later loads.

A request names a phone number.  The orders that ever held it are noted, by their codes
alone, in the table ``erased_orders`` beside the targets; then names, addresses, phones and
e-mails leave the stored rows of these orders.  Loads consult the same table, so batches
that are read again bring nothing back.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, SOURCE, FeedSpec
from opsfold.functions.names import tenant_columns
from opsfold.operators.rates import broadcast_if_bounded
from opsfold.sinks.target import MAX_BROADCAST_KEYS, FeedTarget
from opsfold.sources.raw import scan_feed

LEDGER = "erased_orders"
PHONES = ("NotificationMobile", "ShippingAddressPhone", "BillingAddressPhone")
PERSONAL = ("NotificationEmail", "CustomerName", *PHONES) + tuple(
    f"{use}Address{part}" for use in ("Shipping", "Billing") for part in ("Name", "Line1", "Line2")
)
#: The column of each feed with customers' data that names the order, and the order's code that it holds.
ORDER_COLUMNS = {
    "sale_orders": ("DisplayOrderCode", "order_code"),
    "invoices": ("OrderNo", "order_code"),
    "return_invoices": ("DisplayOrderCode", "order_code"),
    "shipping_packages": ("SaleOrderCode", "sale_order_code"),
}
TENANT = ["brand", "store"]


def _bare(phone: Column) -> Column:
    return F.regexp_replace(phone, r"^\s+|\s+$", "")


def _matching(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on columns that both sides name alike, NULLs being equal; the right side's are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}" if c in columns else c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in columns])
    return left.join(renamed, same, how).drop(*[f"_r_{c}" for c in columns])


def orders_with_phones(raw_orders: DataFrame, phones: DataFrame, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """The codes of every order that held one of the numbers (column ``phone``) in any version of its rows.

    An order is named by ``brand``, ``store`` and ``order_code``, with one row for each of its
    ``sale_order_code``.  An item without an order code stands for itself, by ``source`` and
    ``item_code``.  White space around a number doesn't matter; NULL matches nothing.
    """
    raw = scan_feed(raw_orders, FEEDS["sale_orders"], config.name_column)
    name = F.col(config.name_column)
    brand, store = tenant_columns(config, name)
    rows = raw.select(
        brand.alias("brand"), store.alias("store"), F.col("DisplayOrderCode").alias("order_code"), F.col("SaleOrderCode").alias("sale_order_code"),
        name.alias("source"), F.col("SaleOrderItemCode").alias("item_code"), F.array(*[_bare(F.col(c)) for c in PHONES]).alias("phones"),
    )
    asked = phones.select(_bare(F.col("phone")).alias("phone")).distinct()
    held = rows.withColumn("phone", F.explode(F.array_distinct("phones"))).join(asked, "phone", "left_semi")
    orders = held.where("order_code is not null").select(*TENANT, "order_code").distinct()
    codes = _matching(rows, orders, [*TENANT, "order_code"], "left_semi").select(
        *TENANT, "order_code", "sale_order_code", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("item_code")
    )
    alone = held.where("order_code is null").select(*TENANT, "order_code", F.lit(None).cast("string").alias("sale_order_code"), "source", "item_code")
    return codes.unionByName(alone).distinct()


def _marked(spec: FeedSpec, rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Unified rows with ``_erased``: whether they belong to one of the orders."""
    column, code = ORDER_COLUMNS[spec.name]
    codes = erased.where(F.col("source").isNull() & F.col(code).isNotNull()).select(*TENANT, F.col(code).alias(column)).distinct()
    marked = _matching(rows, codes.withColumn("_by_code", F.lit(True)), [*TENANT, column], "left")
    found = F.col("_by_code").isNotNull()
    if spec.name == "sale_orders":
        items = erased.where(F.col("source").isNotNull()).select(F.col("source").alias(SOURCE), F.col("item_code").alias("SaleOrderItemCode")).distinct()
        marked = _matching(marked, items.withColumn("_by_item", F.lit(True)), [SOURCE, "SaleOrderItemCode"], "left")
        found = found | (F.col(column).isNull() & F.col("_by_item").isNotNull())
    return marked.select(*rows.columns, found.alias("_erased"))


def _blanked(spec: FeedSpec, rows: DataFrame, erased: DataFrame) -> DataFrame:
    return _marked(spec, rows, erased).select(*[F.when(~F.col("_erased"), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])


def withhold_erased(spec: FeedSpec, rows: DataFrame, database: str) -> DataFrame:
    """Unified rows as they may be stored in ``database``: without the personal data that was erased there."""
    spark = rows.sparkSession
    if spec.name not in ORDER_COLUMNS or not spark.catalog.tableExists(f"{database}.{LEDGER}"):
        return rows
    return _blanked(spec, rows, spark.table(f"`{database}`.`{LEDGER}`"))


def erase_customers(
    targets: Mapping[str, FeedTarget], raw_orders: DataFrame, phones: DataFrame, config: UnifyConfig = UnifyConfig()
) -> DataFrame:
    """Erase the customers with these phone numbers from the feeds' ``targets``, which share a database.

    Returns the stored rows concerned, counted per ``feed``, ``brand``, ``store`` and
    ``order_code``.  Rows of other orders stay as they are.  The orders are noted before any
    target changes, so a run that failed is completed by running it again.  Folders of
    earlier content still hold the data until they are removed.
    """
    (database,) = {t.database for t in targets.values()}
    erased = orders_with_phones(raw_orders, phones, config).checkpoint()
    erased.write.mode("append").format("parquet").saveAsTable(f"`{database}`.`{LEDGER}`")
    counts = []
    for feed, (column, code) in ORDER_COLUMNS.items():
        if feed not in targets or not targets[feed].exists():
            continue
        spec, target = FEEDS[feed], targets[feed]
        target.finish_switch()
        concerned = _marked(spec, target.read(), erased).where("_erased")
        # An upsert replaces all rows of a key, so those of other orders are written again unchanged.
        keys = broadcast_if_bounded(concerned.select(*spec.merge_keys).distinct().checkpoint(), MAX_BROADCAST_KEYS)
        groups = _matching(target.read(), keys, list(spec.merge_keys), "left_semi")
        target.replace_groups(_blanked(spec, groups, erased))
        rows = _marked(spec, target.read(), erased).where("_erased").groupBy(*TENANT, column).agg(F.count(F.lit(1)).alias("rows"))
        if code == "order_code":
            rows = rows.withColumnRenamed(column, code)
        else:
            orders = erased.where(F.col(code).isNotNull() & F.col("order_code").isNotNull()).select(*TENANT, F.col(code).alias(column), "order_code").distinct()
            rows = _matching(rows, orders, [*TENANT, column], "inner").groupBy(*TENANT, "order_code").agg(F.sum("rows").alias("rows"))
        counts.append(rows.select(F.lit(feed).alias("feed"), *TENANT, "order_code", "rows"))
    return reduce(DataFrame.unionByName, counts)
