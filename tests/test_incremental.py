"""Incremental loads: two runs equal one full load, failures lose nothing, new tables join their feed."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RUNTIME
from opsfold.plans import queries as q
from opsfold.plans.loads import feed_target, incremental_load, incremental_load_all, scratch_database
from opsfold.plans.schemas import SchemaMismatch
from opsfold.plans.unify import unify
from opsfold.sinks.target import SWITCHING, FeedTarget, shared_folder
from opsfold.sources.raw import RawStore, normalize_loader_columns
from tests.support import rows_of_spark

IGNORE = ("_last_updated", "_run_id")
MIDSUMMER_MS = 1_719_792_000_000


def _same(a, b):
    cols = [c for c in a.columns if c not in IGNORE]
    assert a.columns == b.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)


@pytest.mark.parametrize(
    "feed, folder",
    [(f, "sf0.01") for f in sorted(set(FEEDS) - {"vendors"})]
    + [(f, "odd") for f in ("sale_orders", "invoices", "inventory", "purchase_orders", "shelf_inventory")],
)
def test_incremental_equals_full_load(spark, feed, folder):
    from tests.conftest import data_root

    spec, store = FEEDS[feed], RawStore(spark, os.path.join(data_root(), folder))
    raw, rates = normalize_loader_columns(store.read(spec.raw_table)), store.read("exchange_rates")
    target = feed_target(spark, spec, scratch_database(spark))
    first = incremental_load(target, spec, raw.where(F.col(RUNTIME) < MIDSUMMER_MS), rates=rates)
    second = incremental_load(target, spec, raw, rates=rates)
    assert 0 < first.rows <= second.rows and second.cutoff < MIDSUMMER_MS
    _same(target.read(), unify(spec, raw.where(F.col(RUNTIME).isNotNull()), rates=rates, number_lines=True))


def test_new_source_is_read_in_full(spark, sf001):
    spec = FEEDS["shipping_packages"]
    raw = RawStore(spark, sf001).read(spec.raw_table)
    target = feed_target(spark, spec, scratch_database(spark))
    incremental_load(target, spec, raw.where(~F.col("source_table").startswith("Ardent_")))
    assert incremental_load(target, spec, raw).new_sources == 1
    _same(target.read(), q.unify_shipping_packages(spark, sf001))


def _receipts(spark, folder, name, code, runtime, tagged=False):
    """Writes a delivered table with one receipt line (made up for the test)."""
    spec = FEEDS["goods_receipts"]
    schema = spec.raw_schema()
    values = {"source_table": name, "GRNCode": code, "ItemSkuCode": "S", "QuantityReceived": 3, "loader_batch_runtime": runtime}
    df = spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)
    table = spec.raw_table if tagged else name
    (df if tagged else df.drop("source_table")).write.parquet(f"{folder}/{table}.parquet")


def test_table_delivered_between_runs_joins_its_feed(spark):
    folder, database = f"{shared_folder(spark)}/landing-{uuid.uuid4().hex}", scratch_database(spark)
    day = 86_400_000
    _receipts(spark, folder, "Acme_US_main_GRN", "A", 400 * day, tagged=True)
    _receipts(spark, folder, "Acme_IN_main_GRN", "B", 400 * day)
    run = lambda name: {r.feed: tuple(r)[1:] for r in incremental_load_all(spark, RawStore(spark, folder), database, UnifyConfig(run_id=name)).collect()}
    assert run("one")["goods_receipts"] == (2, 2, 0, 2, 2)
    _receipts(spark, folder, "New_CA_shop_GRN", "C", 5 * day)  # far behind the look-back
    second = run("two")
    assert second["goods_receipts"] == (3, 1, 370 * day, 3, 3)
    assert second["invoices"] == (0, 0, 0, 0, 0) and len(second) == len(FEEDS)
    stored = feed_target(spark, FEEDS["goods_receipts"], database).read()
    assert {(r.brand, r.store, r.GRNCode, r._run_id) for r in stored.collect()} == {("Acme", "US", "A", "two"), ("Acme", "IN", "B", "two"), ("New", "CA", "C", "two")}


def _target(spark, partitioned):
    target = FeedTarget(spark, scratch_database(spark), "t", "ts" if partitioned else None, "k", ("k",))
    target.overwrite(spark.createDataFrame([("A", 1, dt.datetime(2024, 1, 1)), ("B", 1, None)], "k string, v long, ts timestamp_ntz"))
    return target


def test_upsert_of_few_keys_does_not_shuffle_stored_rows_to_find_them(spark, monkeypatch):
    target, plans = _target(spark, True), []
    replace_days = FeedTarget._replace_days

    def planned(self, content, touched):
        plans.append(content._jdf.queryExecution().executedPlan().toString())
        return replace_days(self, content, touched)

    monkeypatch.setattr(FeedTarget, "_replace_days", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        target.replace_groups(spark.createDataFrame([("A", 2, dt.datetime(2024, 1, 1)), (None, 3, None)], "k string, v long, ts timestamp_ntz"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert {(r.k, r.v) for r in target.read().collect()} == {("A", 2), ("B", 1), (None, 3)}


@pytest.mark.parametrize("partitioned", [True, False])
def test_failed_write_loses_nothing(spark, partitioned):
    target = _target(spark, partitioned)
    rows = lambda: sorted((r.k, r.v) for r in target.read().collect())
    new = spark.createDataFrame([("A", 2, dt.datetime(2024, 1, 2)), ("B", 2, dt.datetime(2024, 1, 2)), ("C", 2, None)], "k string, v long, ts timestamp_ntz")
    broken = new.withColumn("v", F.when(F.col("k") == "C", F.raise_error("disk full").cast("long")).otherwise(F.col("v")))
    for write in (target.overwrite, target.replace_groups):
        with pytest.raises(PySparkException):
            write(broken)
        assert rows() == [("A", 1), ("B", 1)]
    target.replace_groups(new)
    assert rows() == [("A", 2), ("B", 2), ("C", 2)]


def test_interrupted_switch_is_finished_by_the_next_load(spark, monkeypatch):
    target = _target(spark, True)
    finish = FeedTarget.finish_switch

    def interrupted(self):
        noted = dict(tuple(r) for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if SWITCHING in noted:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (_partition_day = '2024-01-01')")
            raise RuntimeError("driver lost")

    monkeypatch.setattr(FeedTarget, "finish_switch", interrupted)
    with pytest.raises(RuntimeError):
        target.replace_groups(spark.createDataFrame([("A", 2, dt.datetime(2024, 1, 2))], "k string, v long, ts timestamp_ntz"))
    monkeypatch.setattr(FeedTarget, "finish_switch", finish)
    target.replace_groups(spark.createDataFrame([("C", 1, dt.datetime(2024, 1, 3))], "k string, v long, ts timestamp_ntz"))
    assert sorted((r.k, r.v) for r in target.read().collect()) == [("A", 2), ("B", 1), ("C", 1)]


def test_stream_freshness_equals_batch(spark, sf001):
    got = q.stream_feed_freshness(spark, sf001)
    want = q.feed_freshness_by_source(spark, sf001)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_incremental_load_stops_at_a_wrong_type(spark, sf001):
    spec = FEEDS["shelf_inventory"]
    raw = spark.read.parquet(f"{sf001}/{spec.raw_table}.parquet")
    target = feed_target(spark, spec, scratch_database(spark))
    with pytest.raises(SchemaMismatch):
        incremental_load(target, spec, raw.withColumn("Quantity", raw["Quantity"].cast("string")))
    assert not target.exists()
