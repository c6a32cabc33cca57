"""Planning models: held-out quality of the return model, and brute-force checks of forecast and alerts."""

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from opsfold.plans import models
from opsfold.plans import queries as q


def test_return_model_is_scored_in_a_session_that_observed_a_query(spark):
    seen = Observation()
    assert spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).count() == 3 and seen.get == {"rows": 3}
    rows = spark.range(200).select(
        F.lit("B").alias("brand"), F.lit("IN").alias("store"), F.lit("t").alias("_source_table"), F.col("id").cast("string").alias("SaleOrderItemCode"),
        F.col("id").cast("string").alias("DisplayOrderCode"), (F.col("id") % 5).cast("string").alias("ItemSKUCode"),
        *[(F.col("id") % 7).alias(c) for c in models.NUMERIC + models.FLAGS], *[F.lit("x").alias(c) for c in models.CATEGORICAL if c != "store"],
    )
    scored, auc = models.return_risk(rows, rows.where("ItemSKUCode = '1'"), max_iter=3)
    assert scored.count() == 200 and 0 <= auc <= 1


def test_return_model_scores_every_item_and_beats_chance_on_holdout(spark, sf001):
    so = q.unified_feed(spark, sf001, "sale_orders")
    ri = q.unified_feed(spark, sf001, "return_invoices")
    scored, auc = models.return_risk(so, ri)
    assert scored.count() == so.count()
    probs = scored.agg(F.min("return_probability"), F.max("return_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert auc >= 0.5


def test_forecast_matches_weighted_mean_by_hand(spark):
    rows = [
        ("S1", "F1", dt.datetime(2024, 3, 5)), ("S1", "F1", dt.datetime(2024, 3, 9)), ("S1", "F1", dt.datetime(2024, 2, 1)),
        ("S1", "F1", dt.datetime(2024, 1, 1)), ("S2", "F1", dt.datetime(2023, 12, 1)), ("S2", None, dt.datetime(2024, 3, 1)),
    ]
    so = spark.createDataFrame(rows, "ItemSKUCode string, Facility string, order_date timestamp_ntz")
    got = {(r.sku, r.facility): (r.forecast_items, r.forecast_month) for r in models.sku_demand_forecast(so).collect()}
    assert got[("S1", "F1")] == ((3 * 2 + 2 * 1 + 1) / 6, dt.date(2024, 4, 1))
    assert got[("S2", "F1")][0] == 0.0
    assert got[("S2", None)][0] == 0.5


def test_reorder_alert_when_demand_outruns_stock(spark):
    inv = spark.createDataFrame(
        [("F1", "S1", 10, 0, 0, "a", "b"), ("F1", "S2", 100, 0, 0, "a", "b")],
        "Facility string, ItemSkuCode string, Inventory long, InventoryBlocked long, BadInventory long, _last_updated string, _run_id string",
    )
    po = spark.createDataFrame([("F1", "S1", "CREATED", 50, "2024-03-20 00:00:00")],
                               "Facility string, ItemSkuCode string, PurchaseOrderStatus string, PendingQuantity long, DeliveryDate string")
    so = spark.createDataFrame([("F1", "S1", dt.datetime(2024, 3, 10))] * 40 + [("F1", "S2", dt.datetime(2024, 3, 10))],
                               "Facility string, ItemSKUCode string, order_date timestamp_ntz")
    got = {r.sku: r for r in models.stock_reorder_alerts(inv, po, so).collect()}
    assert got["S1"].days_until_arrival == 10 and got["S1"].reorder
    assert not got["S2"].reorder
