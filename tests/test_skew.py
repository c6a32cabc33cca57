"""A key holding a third of the rows: dedup stays exact and the semi join's hot partition is split."""

from collections import defaultdict

from pyspark.sql import functions as F

from opsfold.operators.dedup import keep_latest
from opsfold.sinks.target import FeedTarget, ensure_database

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_key_dedup_is_exact_and_split(spark):
    rows = []
    for i in range(30_000):
        hot = i % 3 == 0  # every third row has the NULL key, all from one batch
        rows.append(("S", None if hot else f"k{i % 5000}", 3 if hot else i % 7, i))
    df = spark.createDataFrame(rows, "src string, k string, rt long, v long").repartition(16)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        out = keep_latest(df, ["src", "k"], [F.col("rt")])
        got = sorted((r.k or "", r.v) for r in out.collect())
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    best = defaultdict(int)
    for _, k, rt, _ in rows:
        best[k] = max(best[k], rt)
    want = sorted((k or "", v) for _, k, rt, v in rows if rt == best[k])
    assert got == want
    assert "SortMergeJoin" in plan and "skew=true" in plan


def test_upsert_with_a_hot_stored_key_replaces_exactly(spark):
    import datetime as dt

    from opsfold.operators.upsert import merge_upsert
    from opsfold.sinks.target import FeedTarget, ensure_database

    day = dt.datetime(2024, 1, 1)
    stored_rows = [("S", None if i % 3 == 0 else f"k{i}", i, day + dt.timedelta(days=i % 5)) for i in range(9_000)]
    update_rows = [("S", None, -1, day + dt.timedelta(days=9)), ("S", "k1", -2, day), ("S", "new", -3, day)]
    schema = "src string, k string, v long, ts timestamp_ntz"
    stored = spark.createDataFrame(stored_rows, schema)
    updates = spark.createDataFrame(update_rows, schema)
    db = ensure_database(spark, "opsfold_skew_upsert")
    target = FeedTarget(spark, db, "t", "ts", "k", ("src", "k"))
    target.overwrite(stored)
    target.replace_groups(updates)
    got = sorted((r.k or "", r.v) for r in target.read().collect())
    want = sorted((r.k or "", r.v) for r in merge_upsert(stored, updates, ["src", "k"]).collect())
    assert got == want
    assert ("", -1) in got and sum(1 for k, _ in got if k == "") == 1


def test_hot_key_is_written_by_several_tasks(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, "hot").otherwise(F.col("id").cast("string")).alias("sku"), F.col("id").alias("line"))
    target = FeedTarget(spark, ensure_database(spark, "hot_key"), "lines", None, "sku", ("sku",))
    target.overwrite(rows)
    written = target.read().select("*", F.input_file_name().alias("file"))
    assert written.select("line").distinct().count() == 40_000
    shares = [r["count"] for r in written.where("sku = 'hot'").groupBy("file").count().collect()]
    assert len(shares) >= 5 and max(shares) < 10_000
