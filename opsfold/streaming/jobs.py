"""Streaming loads: keep a feed target current from arriving report files, and keep
per-source freshness figures current while raw files stream in."""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import LATEST_UPDATE, RUNTIME, FeedSpec
from opsfold.plans.erasure import withhold_erased
from opsfold.plans.loads import _version_columns, drop_stale_groups
from opsfold.plans.quality import freshness_from_counts
from opsfold.plans.schemas import assert_conforming
from opsfold.plans.unify import unify
from opsfold.sinks.target import FeedTarget
from opsfold.sources.raw import normalize_loader_columns

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def raw_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet report files at ``path``, a folder that files arrive in or a single file.

    The schema is taken from the files already there, so later files must share it.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def stream_upsert_feed(
    stream: DataFrame,
    spec: FeedSpec,
    target: FeedTarget,
    checkpoint: str,
    config: UnifyConfig = UnifyConfig(),
) -> None:
    """Deduplicate each micro-batch as the feed's load does and upsert it into ``target``.

    A key's stored rows are replaced only by a group that is not older (business
    time then runtime, for feeds versioned by business time), so micro-batches may
    arrive in any order and a replayed micro-batch changes nothing.  One loader
    batch must not be split across files of different micro-batches.  Runs until
    the files present at start are consumed.  A stream whose schema does not conform
    to the report is refused before it starts.

    Joins of micro-batches are planned without broadcasts, as a table of versions and keys
    is estimated by its compressed files and would pass through the driver in every one.
    """
    assert_conforming(spec, stream, name_column=config.name_column)

    def merge(batch: DataFrame, _epoch: int) -> None:
        updates = withhold_erased(spec, unify(spec, batch, config, number_lines=True), target.database)
        if not target.exists():
            target.overwrite(updates)
            return
        version = _version_columns(spec) if spec.dedup == LATEST_UPDATE else [RUNTIME]
        updates = drop_stale_groups(updates, target.read(), spec.merge_keys, version)
        target.replace_groups(updates)

    spark = target.spark
    threshold = spark.conf.get(BROADCAST_THRESHOLD)
    spark.conf.set(BROADCAST_THRESHOLD, "-1")
    try:
        query = (
            stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(BROADCAST_THRESHOLD, threshold)


def stream_feed_freshness(
    streams: Mapping[str, DataFrame],
    counts: FeedTarget,
    result: FeedTarget,
    checkpoint: str,
    config: UnifyConfig = UnifyConfig(),
) -> None:
    """Maintain rows, batches, newest batch and lag per raw table and source.

    A streaming aggregation keeps row counts per (table, source, batch runtime) in
    checkpointed state; each micro-batch upserts the changed counts into ``counts``
    and rewrites the per-source figures into ``result``.
    """
    frames = [
        normalize_loader_columns(df).select(
            F.lit(table).alias("table"),
            F.col(config.name_column).alias("source_table"),
            F.col(RUNTIME).alias("runtime"),
        )
        for table, df in streams.items()
    ]
    per_batch = reduce(lambda a, b: a.unionByName(b), frames).groupBy("table", "source_table", "runtime").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def publish(changed: DataFrame, _epoch: int) -> None:
        if counts.exists():
            counts.replace_groups(changed)
        else:
            counts.overwrite(changed)
        per_source = counts.read().groupBy("table", "source_table").agg(
            F.sum("rows").alias("rows"),
            F.count("runtime").alias("batches"),
            F.max("runtime").alias("last_runtime"),
        )
        result.overwrite(freshness_from_counts(per_source))

    query = (
        per_batch.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
