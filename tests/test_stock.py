"""Stock over time on small made-up tables with hand-worked results."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsfold.feeds import FEEDS
from opsfold.functions.timestamps import read_time
from opsfold.operators.nested import flatten_json_values
from opsfold.operators.rates import attach_exchange_rate
from opsfold.plans.reports import order_value_in_base_currency, trace_returned_items
from opsfold.plans.stock import month_end_stock_valuation, running_total


def test_running_total_spreads_one_key_over_tasks(spark):
    days = [(("hot" if i % 3 else "cold"), dt.date(2020, 1, 1) + dt.timedelta(days=i), i % 7 - 3) for i in range(1500)]
    df = spark.createDataFrame(days, "sku string, day date, change long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = running_total(df, ["sku"], F.trunc("day", "month"), "day", F.col("change")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plain = df.withColumn("total", F.sum("change").over(Window.partitionBy("sku").orderBy("day"))).collect()
    assert sorted((r.sku, r.day, r.total) for r in got) == sorted((r.sku, r.day, r.total) for r in plain)
    assert len({r.task for r in got if r.sku == "hot"}) >= 4


def test_late_batch_changes_no_earlier_month(spark):
    spec, schema = FEEDS["inventory"], FEEDS["inventory"].raw_schema()
    instant = lambda month, day: int(dt.datetime(2024, month, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [("2024-01-05 00:00:00", instant(1, 6), 10, "2.5"), ("2024-01-02 00:00:00", instant(2, 3), 99, "2.5"), ("2024-03-01 00:00:00", instant(4, 1), 4, None)]
    values = [{"source_table": "A_US_x_InventorySnapshot", "Facility": "F", "ItemSkuCode": "S", "Updated": u, "_loader_batch_runtime": r, "Inventory": n,
               "CostPrice": c and Decimal(c)} for u, r, n, c in rows]
    raw = spark.createDataFrame([tuple(v.get(f.name) for f in schema) for v in values] * 2, schema)
    got = {r.month: (r.skus, r.units, r.stock_value, r.unpriced_units) for r in month_end_stock_valuation(raw).collect()}
    assert got == {m: (1, 10, Decimal(25), 0) for m in ("2024-01", "2024-02", "2024-03")} | {"2024-04": (1, 4, Decimal(0), 4)}


def test_times_in_several_formats(spark):
    texts = {" 2024-02-29 10:00:00\t": (dt.datetime(2024, 2, 29, 10), False), "29/02/2024 10:05": (dt.datetime(2024, 2, 29, 10, 5), False), "  ": (None, False),
             None: (None, False), "30/02/2024 10:05": (None, True), "02/29/2024 10:05": (None, True), "2024-02-29": (None, True), "1/2/2024 10:05": (None, True)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", read_time("t").alias("r")).collect()
    assert {r.t: (r.r.time, r.r.unreadable) for r in rows} == texts


def test_json_of_any_depth(spark):
    text = '{"a": [1, [true, null, {"b c": "x\\"y", "d": []}]], "e": {}, "f": 1.50}'
    df = spark.createDataFrame([(1, text), (2, None), (3, "[]"), (4, '"top"')], "id long, j string")
    got = {(r.id, r.path): r.value for r in flatten_json_values(df, "j", ["id"]).collect()}
    assert float(got.pop((1, "f"))) == 1.5
    assert got == {(1, "a[0]"): "1", (1, "a[1][0]"): "true", (1, "a[1][1]"): None, (1, "a[1][2].b c"): 'x"y', (4, ""): "top"}
    with pytest.raises(Exception, match="(?i)json"):
        flatten_json_values(spark.createDataFrame([(1, "[1,")], "id long, j string"), "j", ["id"]).collect()


def test_currency_at_par_is_converted(spark):
    orders = spark.createDataFrame([("BMD", 10), ("SGD", 20), ("USD", 30)], "Currency string, SellingPrice long")
    rates = spark.createDataFrame([(dt.date(2024, 1, 1), "USD", c, Decimal(1)) for c in ("BMD", "USD")], "date date, from_currency_code string, to_currency_code string, value decimal(18,9)")
    rated = attach_exchange_rate(orders, rates, F.lit(dt.date(2024, 1, 1)), "Currency")
    rated = rated.select("*", F.lit("b").alias("brand"), F.lit("s").alias("store"), F.lit(dt.datetime(2024, 1, 1)).alias("order_date"))
    (row,) = order_value_in_base_currency(rated).collect()
    assert (row["items"], row.selling_value_base, row.unconverted_items) == (3, 40.0, 1)


def test_repeated_returns_and_credits_add_no_rows(spark):
    frame = lambda rows, columns: spark.createDataFrame([("b", "s", *r) for r in rows], "brand string, store string, " + ", ".join(f"{c} string" for c in columns.split()))
    orders = frame([("t", "O1", "I1", "S1"), ("t", "O1", "I2", "S2"), ("t", "O2", "I3", "S3"), ("t", None, "I4", None)], "_source_table DisplayOrderCode SaleOrderItemCode ItemSKUCode")
    courier = frame([("O1", "I1", "P1")] * 3 + [("O1", "I1", "P2"), ("O9", "I3", None), (None, "I4", "P1")], "SaleOrderNo SaleOrderItem PutawayNo")
    pickups = frame([("I1", None), ("I2", "P3"), ("I2", "P3")], "SaleOrderItemCode PutawayCode")
    putaways = frame([("P2", "S1"), ("P2", "S1"), ("P3", "S1"), (None, "S2")], "PutawayCode ItemTypeskuCode")
    credits = frame([("O1", "S2")] * 4, "DisplayOrderCode ItemSKUCode")
    got = sorted(tuple(r)[2:] for r in trace_returned_items(orders, courier, pickups, putaways, credits).collect())
    assert got == [("I1", "S1", True, True, True, False), ("I2", "S2", False, True, False, True)]
