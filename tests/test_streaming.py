"""The streaming upsert resumes from its checkpoint: files landed after a stop are merged once, nothing is lost."""

import os
import uuid

from pyspark.sql import functions as F

from opsfold import FEEDS, unify
from opsfold.plans.loads import feed_target, scratch_database
from opsfold.sinks.target import FeedTarget, shared_folder
from opsfold.sources import RawStore
from opsfold.streaming import raw_table_stream, stream_upsert_feed
from tests.support import rows_of_spark


def test_restart_resumes_without_loss_or_duplication(spark, sf001):
    raw = RawStore(spark, sf001).read("raw_inventory_snapshots")
    split = raw.agg(F.percentile_approx("_loader_batch_runtime", 0.5)).first()[0]
    landing = os.path.join(shared_folder(spark), f"landing-{uuid.uuid4().hex[:8]}")
    early = raw.where(F.col("_loader_batch_runtime") <= split)
    late = raw.where((F.col("_loader_batch_runtime") > split) | F.col("_loader_batch_runtime").isNull())
    spec = FEEDS["inventory"]
    target = feed_target(spark, spec, scratch_database(spark), "inventory_restart")
    checkpoint = os.path.join(shared_folder(spark), f"ckpt-{uuid.uuid4().hex[:8]}")

    early.repartition(3, "_loader_batch_runtime").write.parquet(os.path.join(landing, "part=1"))
    stream_upsert_feed(raw_table_stream(spark, landing, 1), spec, target, checkpoint)
    # the stream stopped; more files land, and the same query restarts from its checkpoint
    late.repartition(3, "_loader_batch_runtime").write.parquet(os.path.join(landing, "part=2"))
    stream_upsert_feed(raw_table_stream(spark, landing, 1), spec, target, checkpoint)
    # a third start with nothing new changes nothing
    stream_upsert_feed(raw_table_stream(spark, landing, 1), spec, target, checkpoint)

    want = unify(spec, raw)
    cols = [c for c in want.columns if c not in ("_last_updated", "_run_id")]
    assert rows_of_spark(target.read(), cols) == rows_of_spark(want, cols)


def test_micro_batches_are_merged_without_broadcasts(spark, sf001, monkeypatch):
    plans = []

    def noting(method):
        def run(self, updates):
            plans.append(updates._jdf.queryExecution().executedPlan().toString())
            return method(self, updates)

        return run

    for name in ("overwrite", "replace_groups"):
        monkeypatch.setattr(FeedTarget, name, noting(getattr(FeedTarget, name)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spec = FEEDS["inventory"]
    raw = RawStore(spark, sf001).read("raw_inventory_snapshots")
    landing = os.path.join(shared_folder(spark), f"landing-{uuid.uuid4().hex[:8]}")
    target = feed_target(spark, spec, scratch_database(spark), "inventory_joins")
    for _ in range(2):
        raw.coalesce(1).write.mode("append").parquet(landing)
        stream_upsert_feed(raw_table_stream(spark, landing), spec, target, f"{landing}-checkpoint")
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
