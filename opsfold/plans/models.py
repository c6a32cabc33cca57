"""Planning models over unified feeds: return risk, demand forecast and reorder alerts.

All three run as Spark jobs: the return-risk model is a distributed logistic
regression (Spark ML) over order-item features; the forecast and the alerts are
grouped aggregations relative to the newest month or day in the data.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsfold.functions.timestamps import parse_timestamp

CATEGORICAL = ["ChannelName", "PaymentInstrument", "Currency", "store", "ShippingMethod", "Category"]
NUMERIC = ["SellingPrice", "Discount", "ShippingCharges", "TaxValue"]
FLAGS = ["COD", "GiftWrap", "OnHold"]
ITEM_KEY = ["brand", "store", "DisplayOrderCode", "ItemSKUCode"]


def return_labels(sale_orders: DataFrame, return_invoices: DataFrame) -> DataFrame:
    """Order items with ``returned`` = 1 when a credited line of the same tenant, order and SKU exists."""
    returned = return_invoices.select(*ITEM_KEY).distinct().withColumn("returned", F.lit(1.0))
    return sale_orders.join(returned, ITEM_KEY, "left").withColumn("returned", F.coalesce("returned", F.lit(0.0)))


def _features(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC:
        out = out.withColumn(f"_n_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in FLAGS:
        out = out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(f"_c_{c}", F.coalesce(F.col(c).cast("string"), F.lit("(none)")))
    return out


def holdout_flag(df: DataFrame, share_in_100: int = 20) -> F.Column:
    """Deterministic hold-out: a stable hash of the item's identity, so reruns split alike."""
    ident = F.xxhash64(F.col("_source_table"), F.col("SaleOrderItemCode"), F.col("DisplayOrderCode"))
    return F.pmod(ident, F.lit(100)) < F.lit(share_in_100)


def return_risk(sale_orders: DataFrame, return_invoices: DataFrame, max_iter: int = 50) -> tuple[DataFrame, float]:
    """Fit a logistic regression on 80% of current items and score every item.

    Returns the scored items and the area under the ROC curve on the held-out 20%.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from opsfold.sinks.target import shared_folder

    folder = f"{shared_folder(sale_orders.sparkSession)}/models/return_risk-{uuid.uuid4().hex}"
    # fitting makes several passes (indexers, optimiser); they read this checkpoint, not the feeds
    data = _features(return_labels(sale_orders, return_invoices)).withColumn("holdout", holdout_flag(sale_orders)).checkpoint()
    indexers = [StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL], outputCols=[f"_o_{c}" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"_n_{c}" for c in NUMERIC] + [f"_f_{c}" for c in FLAGS] + [f"_o_{c}" for c in CATEGORICAL],
        outputCol="features",
    )
    model_stage = LogisticRegression(featuresCol="features", labelCol="returned", maxIter=max_iter, regParam=0.01)
    model = Pipeline(stages=[*indexers, encoder, assembler, model_stage]).fit(data.where(~F.col("holdout")))
    # A fitted regression holds its training summary and by it the session, which tasks can't be sent
    # once the session has observed a query.  A saved model holds only the coefficients.
    model.stages[-1].save(folder)
    scored = PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(folder)]).transform(data)
    held = scored.where(F.col("holdout"))
    auc = BinaryClassificationEvaluator(labelCol="returned", rawPredictionCol="rawPrediction").evaluate(held)
    result = scored.select(
        "brand",
        "store",
        "_source_table",
        "SaleOrderItemCode",
        "DisplayOrderCode",
        "ItemSKUCode",
        vector_to_array("probability")[1].alias("return_probability"),
        F.col("returned").cast("int").alias("returned"),
        "holdout",
    )
    return result, float(auc)


def _month_start(c: F.Column) -> F.Column:
    return F.trunc(c, "month")


def sku_demand_forecast(sale_orders: DataFrame) -> DataFrame:
    """Next month's order items per SKU and facility: a 3-2-1 weighted mean of the last three months.

    Months are counted back from the newest order month in the data; a month
    without orders counts as 0.
    """
    from opsfold.sinks.target import shared_folder

    shared_folder(sale_orders.sparkSession)
    monthly = (
        sale_orders.where(F.col("order_date").isNotNull())
        .groupBy(
            F.col("ItemSKUCode").alias("sku"), F.col("Facility").alias("facility"), _month_start(F.col("order_date")).alias("month")
        )
        .agg(F.count(F.lit(1)).alias("items"))
        .checkpoint()
    )
    last = monthly.agg(F.max("month")).first()[0] or _dt.date(1970, 1, 1)  # no orders: an empty forecast
    m1, m2, m3 = last, _add_months(last, -1), _add_months(last, -2)
    in_month = lambda m: F.sum(F.when(F.col("month") == F.lit(m), F.col("items")).otherwise(F.lit(0)))
    counts = monthly.groupBy("sku", "facility").agg(
        in_month(m1).alias("items_last_month"),
        in_month(m2).alias("items_month_before"),
        in_month(m3).alias("items_two_months_before"),
        F.sum("items").alias("items_all_time"),
    )
    forecast = (
        F.lit(3.0) * F.col("items_last_month") + F.lit(2.0) * F.col("items_month_before") + F.col("items_two_months_before")
    ) / F.lit(6.0)
    return counts.select(
        "sku",
        "facility",
        F.lit(_add_months(last, 1)).alias("forecast_month"),
        F.col("items_last_month").cast("long"),
        F.col("items_month_before").cast("long"),
        F.col("items_two_months_before").cast("long"),
        F.col("items_all_time").cast("long"),
        forecast.alias("forecast_items"),
    )


def _add_months(d: _dt.date, n: int) -> _dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return _dt.date(d.year + y, m + 1, 1)


OPEN_PO_STATUSES = ("CREATED", "APPROVED", "PARTIAL")


def stock_reorder_alerts(
    inventory: DataFrame,
    purchase_orders: DataFrame,
    sale_orders: DataFrame,
    demand_days: int = 30,
    default_lead_days: int = 14,
) -> DataFrame:
    """Facility and SKU pairs whose sellable stock will not cover demand until open purchases arrive.

    Demand is the daily rate of order items over the last ``demand_days`` days of
    orders; arrival is the earliest parseable delivery date of an open purchase
    line, else ``default_lead_days`` after the newest order day.
    """
    from opsfold.sinks.target import shared_folder

    shared_folder(sale_orders.sparkSession)
    daily = (
        sale_orders.groupBy(
            F.col("Facility").alias("facility"), F.col("ItemSKUCode").alias("sku"), F.to_date("order_date").alias("day")
        )
        .agg(F.count(F.lit(1)).alias("items"))
        .checkpoint()
    )
    newest = daily.agg(F.max("day")).first()[0]
    if newest is None:
        newest = _dt.date(1970, 1, 1)
    since = newest - _dt.timedelta(days=demand_days - 1)
    demand = (
        daily.where(F.col("day") >= F.lit(since))
        .groupBy("facility", "sku")
        .agg((F.sum("items") / F.lit(float(demand_days))).alias("daily_demand"))
    )
    stock = (
        inventory.drop("_last_updated", "_run_id").distinct()
        .groupBy(F.col("Facility").alias("facility"), F.col("ItemSkuCode").alias("sku"))
        .agg(
            F.sum(
                F.coalesce("Inventory", F.lit(0)) - F.coalesce("InventoryBlocked", F.lit(0)) - F.coalesce("BadInventory", F.lit(0))
            ).alias("sellable")
        )
    )
    open_po = (
        purchase_orders.where(F.col("PurchaseOrderStatus").isin(list(OPEN_PO_STATUSES)))
        .groupBy(F.col("Facility").alias("facility"), F.col("ItemSkuCode").alias("sku"))
        .agg(
            F.sum(F.coalesce("PendingQuantity", F.lit(0))).alias("open_po_qty"),
            F.min(F.to_date(parse_timestamp("DeliveryDate"))).alias("next_delivery"),
        )
    )
    days_until = F.greatest(
        F.coalesce(F.datediff(F.col("next_delivery"), F.lit(newest)), F.lit(default_lead_days)), F.lit(0)
    )
    joined = stock.join(demand, ["facility", "sku"], "full_outer").join(open_po, ["facility", "sku"], "left")
    need = F.coalesce(F.col("daily_demand"), F.lit(0.0)) * days_until
    return joined.where(F.col("facility").isNotNull() & F.col("sku").isNotNull()).select(
        "facility",
        "sku",
        F.coalesce("sellable", F.lit(0)).cast("long").alias("sellable"),
        F.coalesce("daily_demand", F.lit(0.0)).alias("daily_demand"),
        F.coalesce("open_po_qty", F.lit(0)).cast("long").alias("open_po_qty"),
        days_until.cast("int").alias("days_until_arrival"),
        need.alias("demand_until_arrival"),
        (F.coalesce("sellable", F.lit(0)) < need).alias("reorder"),
    )
