"""Late orders: reports in any order and restarts give the same alerts."""

import uuid

from opsfold.plans.loads import scratch_database
from opsfold.sinks.target import FeedTarget, shared_folder
from opsfold.streaming import raw_table_stream
from opsfold.streaming.packing import ORDER, watch_packing

ORDERS = "source_table string, SaleOrderCode string, OrderDateasdd_mm_yyyyhh_MM_ss string"
PARCELS = "source_table string, SaleOrderCode string, Created string"


def test_alerts_come_and_go_with_the_reports(spark):
    shop, place = "Acme_UK_main", f"{shared_folder(spark)}/packing-{uuid.uuid4().hex[:8]}"
    database = scratch_database(spark)
    progress = FeedTarget(spark, database, "progress", "ordered_at", "order_code", ORDER)
    alerts = FeedTarget(spark, database, "alerts", None, "order_code", ORDER)

    def deliver(orders, parcels):
        spark.createDataFrame([(f"{shop}_SaleOrders", *r) for r in orders], ORDERS).coalesce(1).write.mode("append").parquet(f"{place}/orders")
        spark.createDataFrame([(f"{shop}_ShippingPackage", *r) for r in parcels], PARCELS).coalesce(1).write.mode("append").parquet(f"{place}/parcels")
        # Every call is a restart from the same checkpoint.
        watch_packing(raw_table_stream(spark, f"{place}/orders"), raw_table_stream(spark, f"{place}/parcels"), progress, alerts, f"{place}/state")
        return sorted(r.order_code for r in alerts.read().collect())

    first = [("A", "2024-03-01 10:00:00"), ("B", "2024-03-01 10:00:00"), ("C", "2024-03-01 10:00:00"), (None, "2024-03-01 10:00:00"), ("D", "")]
    assert deliver(first, [("A", "2024-03-03 10:00:00"), ("B", "2024-03-03 10:00:01"), ("E", "2024-03-09 10:00:00")]) == ["B"]
    # A younger order makes C overdue; E was packed before its order was reported.
    assert deliver([("F", "2024-03-03 10:00:01"), ("E", "2024-03-02 10:00:00"), ("A", "2024-03-01 10:00:00")], []) == ["B", "C", "E"]
    # Parcels that were packed in time but reported late withdraw their alerts.
    assert deliver([], [("C", "2024-03-02 00:00:00"), ("B", "2024-03-03 09:00:00"), ("B", "2024-03-08 09:00:00")]) == ["E"]
    assert deliver([], []) == ["E"]
    assert progress.read().count() == 6
