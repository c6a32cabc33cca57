"""Erased customers leave the stored rows of their orders, and later loads don't bring them back."""

from opsfold import FEEDS
from opsfold.plans.erasure import PERSONAL, erase_customers
from opsfold.plans.loads import feed_target, incremental_load, scratch_database


def raw_rows(spark, feed, rows):
    """Raw rows with the given values; all other columns are NULL."""
    schema = FEEDS[feed].raw_schema()
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_erased_data_stays_away(spark):
    # Customers, numbers and orders are made up for the test.
    def order(item, code, phone, runtime=1, **more):
        return {"source_table": "Acme_UK_main_SaleOrders", "SaleOrderItemCode": item, "DisplayOrderCode": code, "SaleOrderCode": code and f"S{code}",
                "NotificationMobile": phone, "ShippingAddressName": "Ann", "ShippingAddressCity": "Leeds", "_loader_batch_runtime": runtime, **more}

    def parcel(number, code):
        return {"source_table": "Acme_UK_main_ShippingPackage", "ShippingPackageNo": number, "SaleOrderCode": code, "ShippingAddressName": "Ann", "_loader_batch_runtime": 1}

    raw = {
        # Order 1 held the number in an old version only; items 4 and 5 have no order code.
        "sale_orders": [order("1", "1", " 0177 "), order("1", "1", "0100", 2), order("2", "1", None), order("3", "2", "0100"), order("4", None, "0177"), order("5", None, None)],
        # Both orders' parcels share a number, so they are one group of the upsert.
        "shipping_packages": [parcel("P", "S1"), parcel("P", "S2"), parcel("Q", None)],
    }
    raw = {feed: raw_rows(spark, feed, rows) for feed, rows in raw.items()}
    database = scratch_database(spark)
    targets = {feed: feed_target(spark, FEEDS[feed], database) for feed in raw}
    for feed, target in targets.items():
        incremental_load(target, FEEDS[feed], raw[feed])
    before = {feed: target.read().count() for feed, target in targets.items()}

    report = erase_customers(targets, raw["sale_orders"], spark.createDataFrame([("0177",), (None,), ("0199",)], "phone string"))
    assert {(r.feed, r.order_code, r.rows) for r in report.collect()} == {("sale_orders", "1", 2), ("sale_orders", None, 1), ("shipping_packages", "1", 1)}
    for _ in range(2):
        items = {r.SaleOrderItemCode: r for r in targets["sale_orders"].read().collect()}
        assert [items[i].ShippingAddressName for i in "12345"] == [None, None, "Ann", None, "Ann"]
        assert all(items[i][c] is None for i in "124" for c in PERSONAL if c in items[i]) and items["1"].ShippingAddressCity == "Leeds"
        assert items["3"].NotificationMobile == "0100"
        parcels = {r.SaleOrderCode: r.ShippingAddressName for r in targets["shipping_packages"].read().collect()}
        assert parcels == {"S1": None, "S2": "Ann", None: "Ann"}
        assert before == {feed: target.read().count() for feed, target in targets.items()}
        for feed, target in targets.items():
            incremental_load(target, FEEDS[feed], raw[feed])
