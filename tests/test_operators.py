"""Hand-worked cases for the operators, on small rows built here (including NULL keys and ties)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS
from opsfold.functions import add_calendar_interval, from_epoch_millis, parse_timestamp, store_country
from opsfold.functions.names import name_token
from opsfold.operators.dedup import keep_latest, keep_one, number_rows
from opsfold.operators.nested import flatten_json, unnest_array
from opsfold.operators.rates import attach_exchange_rate
from opsfold.plans.loads import lookback_cutoff
from opsfold.functions.names import offset_minutes
from opsfold.plans.unify import lookback_filter
from opsfold.sinks.target import FeedTarget, ensure_database


def test_latest_batch_keeps_ties_and_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 1, 5), ("a", 2, 6), ("a", 2, 7), (None, 1, 1), (None, 3, 2), (None, 3, 2), ("b", None, 9)],
        "k string, rt long, q long",
    )
    got = sorted((r.k or "", r.q) for r in keep_latest(df, ["k"], [F.col("rt")]).collect())
    assert got == sorted([("a", 6), ("a", 7), ("", 2), ("", 2), ("b", 9)])


def test_latest_update_orders_business_time_then_runtime(spark):
    df = spark.createDataFrame(
        [("k", "2024-01-05 00:00:00", 1), ("k", "2024-01-03 00:00:00", 2), ("k", "2024-01-05 00:00:00", 3)],
        "k string, Updated string, rt long",
    )
    both = keep_latest(df, ["k"], [parse_timestamp("Updated"), F.col("rt")])
    assert [r.rt for r in both.collect()] == [3]
    only_time = keep_latest(df, ["k"], [parse_timestamp("Updated")])
    assert sorted(r.rt for r in only_time.collect()) == [1, 3]


def test_one_row_breaks_ties_by_other_columns(spark):
    df = spark.createDataFrame([("k", 1, 5), ("k", 2, 7), ("k", 2, 6)], "k string, rt long, q long")
    assert [r.q for r in keep_one(df, ["k"], [F.col("rt")], ["q"]).collect()] == [6]


def test_number_rows_matches_row_number_on_a_hot_group(spark):
    rows = [("hot" if i % 3 else None, i % 7, i) for i in range(3000)] + [("cold", 1, 1), ("cold", 1, 1)]
    df = spark.createDataFrame(rows, "g string, a long, b long").repartition(6)
    got = number_rows(df, ["g"], [F.col("a"), F.col("b")], "seq")
    w = Window.partitionBy("g").orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    want = df.withColumn("seq", F.row_number().over(w).cast("long"))
    key = lambda r: (r.g or "", r.a, r.b, r.seq)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_sequence_counts_only_kept_rows(spark):
    spec = FEEDS["invoices"]
    from opsfold.plans.unify import _sequence, dedup, _typed_raw

    base = {n: None for n in spec.raw_names}
    rows = []
    for rt, tax in [(1, 1), (1, 2), (2, 1), (2, 2)]:
        r = dict(base, OrderNo="O1", SKUCode="S1", InvoiceTax=Decimal(tax))
        rows.append(("Acme_US_x_Invoice", *[r[n] for n in spec.raw_names], "u", rt, rt))
    df = spark.createDataFrame(rows, spec.raw_schema())
    typed = _typed_raw(spec, df, "source_table")
    kept = _sequence(spec, dedup(spec, typed))
    assert sorted((r._loader_batch_runtime, r._seq_id) for r in kept.collect()) == [(2, 1), (2, 2)]
    literal = dedup(spec, _sequence(spec, typed))
    assert sorted(r._seq_id for r in literal.collect()) == [3, 4]


def test_cutoff_boundary_and_empty_target(spark):
    target = spark.createDataFrame([(3_000_000_000,)], "_loader_batch_runtime long")
    cutoff = lookback_cutoff(target, 2_592_000_000)
    assert cutoff == 408_000_000
    raw = spark.createDataFrame([("s", 407_999_999), ("s", 408_000_000), ("s", None)], "_source_table string, _loader_batch_runtime long")
    assert [r[1] for r in lookback_filter(raw, cutoff, ["s"]).collect()] == [408_000_000]
    empty = spark.createDataFrame([], "_loader_batch_runtime long")
    assert lookback_cutoff(empty, 2_592_000_000) == 0


def test_rate_uses_unshifted_day_and_independent_fallbacks(spark):
    rates = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "USD", "INR", Decimal("82")), (dt.date(2024, 1, 2), "USD", "INR", Decimal("83")),
         (dt.date(2024, 1, 2), "USD", "AED", None)],
        "date date, from_currency_code string, to_currency_code string, value decimal(18,9)",
    )
    orders = spark.createDataFrame(
        [("2024-01-02 03:00:00", "INR"), ("2024-01-02 03:00:00", "EUR"), ("2024-01-02 03:00:00", "AED"), (None, None)],
        "t string, Currency string",
    )
    out = attach_exchange_rate(orders, rates, F.to_date(parse_timestamp("t")), "Currency")
    got = {(r.Currency, r.exchange_currency_rate, r.exchange_currency_code) for r in out.collect()}
    assert got == {("INR", Decimal("83"), "USD"), ("EUR", Decimal("1"), "EUR"), ("AED", Decimal("1"), "USD"), (None, Decimal("1"), None)}


def test_shift_by_store_and_half_hour(spark):
    cfg = UnifyConfig()
    df = spark.createDataFrame([("Acme_IN_x_GRN", "2024-01-01 00:00:00"), ("Acme_us_x_GRN", "2024-01-02 03:00:00"), ("Zen_UK_x_GRN", "2024-01-01 00:00:00")], "n string, t string")
    store = name_token(F.col("n"), 1)
    shifted = df.select(F.timestamp_add("MINUTE", offset_minutes(cfg, F.col("n"), store), parse_timestamp("t")).alias("s"))
    assert [r.s for r in shifted.collect()] == [dt.datetime(2024, 1, 1, 5, 30), dt.datetime(2024, 1, 1, 20, 0), dt.datetime(2024, 1, 1)]


def test_blank_and_malformed_timestamps_are_null(spark):
    df = spark.createDataFrame([("",), (None,), (" ",), ("2024-02-30 00:00:00",), ("2024-02-03 01:02:03",)], "t string")
    assert [r.p for r in df.select(parse_timestamp("t").alias("p")).collect()] == [None, None, None, None, dt.datetime(2024, 2, 3, 1, 2, 3)]


def test_month_end_epoch_and_country_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31),)], "t timestamp_ntz")
    assert df.select(add_calendar_interval(F.col("t"), 1, "month")).first()[0] == dt.datetime(2024, 2, 29)
    ms = spark.createDataFrame([(1_700_000_000_000,)], "m long").select(F.date_format(from_epoch_millis("m"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert ms == "2023-11-14 22:13:20"
    labels = spark.createDataFrame([("INR",), ("UK",), ("uk",), ("GBP",), (None,)], "l string")
    assert [r[0] for r in labels.select(store_country("l")).collect()] == ["India", "United Kingdom", "uk", "GBP", None]


def test_native_arrays_keep_empty_parents_json_drops_them(spark):
    df = spark.createDataFrame(
        [(1, [{"sku": "a"}, {"sku": "b"}], '[{"sku": "a"}, {"sku": "b"}]'), (2, [], "[]"), (3, None, None)],
        "id long, items array<struct<sku:string>>, j string",
    )
    assert unnest_array(df.drop("j"), "items", "pos", "item").count() == 4
    from pyspark.sql import types as T

    elem = T.StructType([T.StructField("sku", T.StringType())])
    assert flatten_json(df.drop("items"), "j", elem, "pos", "item").count() == 2


def test_malformed_json_list_is_an_error(spark):
    from pyspark.sql import types as T

    # made up for the test: text that is not a JSON array
    df = spark.createDataFrame([(1, "not json")], "id long, j string")
    elem = T.StructType([T.StructField("sku", T.StringType())])
    with pytest.raises(Exception):
        flatten_json(df, "j", elem, "pos", "item").collect()


def test_upsert_replaces_groups_and_drops_emptied_partitions(spark):
    db = ensure_database(spark, "opsfold_upsert_test")
    target = FeedTarget(spark, db, "t", "ts", "k", ("k",))
    day = lambda d: dt.datetime(2024, 1, d)
    target.overwrite(spark.createDataFrame([("A", 1, day(1)), ("B", 1, day(2))], "k string, v long, ts timestamp_ntz"))
    target.replace_groups(spark.createDataFrame([("A", 2, day(3)), ("C", 1, day(2))], "k string, v long, ts timestamp_ntz"))
    assert sorted((r.k, r.v, r.ts.day) for r in target.read().collect()) == [("A", 2, 3), ("B", 1, 2), ("C", 1, 2)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {target.name}").collect())
    assert parts == ["_partition_day=2024-01-02", "_partition_day=2024-01-03"]


def test_merge_upsert_groups_null_keys_and_stale_updates(spark):
    from opsfold.operators.upsert import merge_upsert

    cur = spark.createDataFrame([("A", None, 1, 5), ("B", None, 1, 5), ("P1", None, 1, 5)], "k string, c string, v long, ver long")
    upd = spark.createDataFrame([("B", None, 2, 6), ("C", None, 1, 6), ("P1", None, 9, 3)], "k string, c string, v long, ver long")
    got = sorted((r.k, r.v) for r in merge_upsert(cur, upd, ["k", "c"], ["ver"]).collect())
    assert got == [("A", 1), ("B", 2), ("C", 1), ("P1", 1)]
    plain = sorted((r.k, r.v) for r in merge_upsert(cur, upd, ["k", "c"]).collect())
    assert plain == [("A", 1), ("B", 2), ("C", 1), ("P1", 9)]


def test_consolidate_unions_by_name(spark):
    from opsfold.operators.projection import consolidate, exclude_columns, stamp_audit, tag_tenant

    frames = [spark.createDataFrame([(i, f"Acme_US_t{i}_GRN")], "v long, source_table string") for i in range(5)]
    union = consolidate(frames)
    assert sorted(r.v for r in union.collect()) == [0, 1, 2, 3, 4]
    tagged = exclude_columns(stamp_audit(tag_tenant(union, "source_table"), "r1"), "v")
    assert set(tagged.columns) == {"source_table", "brand", "store", "_last_updated", "_run_id"}


def test_config_table_offsets_constant_tenant_and_disabled_feeds(spark, sf001):
    from opsfold import FEEDS, unify
    from opsfold.plans.loads import scratch_database, unify_all
    from opsfold.sources import RawStore

    store = RawStore(spark, sf001)
    raw = store.read("raw_goods_receipts")
    name = raw.select("source_table").where(F.col("source_table").like("%\\_US\\_%")).first()[0]
    base = UnifyConfig()
    shifted = UnifyConfig(table_offsets_hours={name.upper(): 1.0}, brand_position=None, default_brand="House")
    a = unify(FEEDS["goods_receipts"], raw, base).where(F.col("_source_table") == name)
    b = unify(FEEDS["goods_receipts"], raw, shifted).where(F.col("_source_table") == name)
    pairs = a.select("GRNCode", "ItemSkuCode", "_loader_batch_runtime", F.col("GRNDate").alias("a")).join(
        b.select("GRNCode", "ItemSkuCode", "_loader_batch_runtime", F.col("GRNDate").alias("b"), "brand"),
        ["GRNCode", "ItemSkuCode", "_loader_batch_runtime"],
    ).where(F.col("a").isNotNull()).collect()
    assert pairs and all(r.b - r.a == dt.timedelta(hours=8) for r in pairs)  # US -7 replaced by +1
    assert {r.brand for r in pairs} == {"House"}

    report = unify_all(
        spark, store, ["raw_goods_receipts"],
        scratch_database(spark), UnifyConfig(disabled_feeds=frozenset({"goods_receipts"})), feeds=["goods_receipts", "vendors"],
    )
    assert {r.feed: (r.source_tables, r.rows) for r in report.collect()} == {"vendors": (0, 0)}


def test_conversion_off_keeps_both_fallbacks(spark, sf001):
    from opsfold import FEEDS, unify
    from opsfold.sources import RawStore

    store = RawStore(spark, sf001)
    off = unify(FEEDS["sale_orders"], store.read("raw_sale_orders"), UnifyConfig(currency_conversion=False), store.read("exchange_rates"))
    bad = off.where((F.col("exchange_currency_rate") != 1) | ~F.col("exchange_currency_code").eqNullSafe(F.col("Currency")))
    assert bad.count() == 0


def test_number_rows_does_not_depend_on_shuffle_reuse(spark):
    df = spark.range(120_000).selectExpr("id % 3 AS g", "id % 50000 AS a", "uuid() AS extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = number_rows(df, ["g"], [F.col("a")], "seq")
        row = got.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("d"), F.max("seq").alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert [(r.n, r.d, r.m) for r in row] == [(40_000, 40_000, 40_000)] * 3


def test_json_text_that_is_no_list_is_an_error(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import types as T

    from opsfold.operators.nested import flatten_json

    element = T.StructType([T.StructField("sku", T.StringType())])
    for text in ('{"sku":"a"}', ""):
        with pytest.raises(PySparkException):
            flatten_json(spark.createDataFrame([(text,)], "t string"), "t", element, "pos", "item").collect()


def test_shared_folder_is_never_made_up_on_a_cluster():
    from types import SimpleNamespace as Made

    from opsfold.sinks.target import shared_folder

    context = Made(getConf=lambda: {}, getCheckpointDir=lambda: None, master="spark://head:7077")
    with pytest.raises(ValueError):
        shared_folder(Made(sparkContext=context))


def test_different_rates_for_one_day_fail(spark):
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([("EUR",), ("INR",)], "Currency string")
    schema = "date date, from_currency_code string, to_currency_code string, value double"
    copies = spark.createDataFrame([(day, "USD", "EUR", 0.9), (day, "USD", "EUR", 0.9), (day, "GBP", "EUR", 1.2)], schema)
    got = attach_exchange_rate(orders, copies, F.lit(day), "Currency").collect()
    assert sorted((r.Currency, float(r.exchange_currency_rate)) for r in got) == [("EUR", 0.9), ("INR", 1.0)]
    differing = copies.unionByName(spark.createDataFrame([(day, "USD", "EUR", 0.8)], schema))
    with pytest.raises(Exception, match="more than one exchange rate for EUR on 2024-01-01"):
        attach_exchange_rate(orders, differing, F.lit(day), "Currency").collect()
