"""From raw documents to a deduplicated, decontaminated, mixed and sharded corpus.

Every stage is a function of (spark, docs, folder): it works on what the stage before it
kept, and ``folder`` holds further tables such as the benchmark.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.llm.decontamination import MAX_BROADCAST_IDS, benchmark_leaks
from opsfold.llm.language import accepted, identify, train_language_model
from opsfold.llm.mixing import mix_sources, n_words
from opsfold.llm.near_duplicates import near_duplicates
from opsfold.llm.queries import SHARDS
from opsfold.llm.sharding import assign_shards
from opsfold.operators.rates import broadcast_if_bounded
from opsfold.sinks.target import shared_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones show, and those without a letter."""
    model = train_language_model(docs.select("text", F.col("lang").alias("language")))
    if not model.languages:
        return docs
    return docs.where(accepted(identify(model, F.col("text"))))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a key of each row that stays the same for all uses of the result."""
    return docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose ``_row`` is not in ``dropped``; a bounded number of these spares a shuffle of all texts."""
    return keyed.join(broadcast_if_bounded(dropped.checkpoint(), MAX_BROADCAST_IDS), "_row", "left_anti")


def _all_but_least(rows: DataFrame, group: str) -> DataFrame:
    """The ``_row`` of all rows of each group but the one with the least id, of equal ids the first."""
    place = F.struct("doc_id", "_row")
    least = rows.groupBy(group).agg(F.min(place).alias("_least"))
    return rows.join(least, group).where(place > F.col("_least")).select("_row")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group.

    Rows that repeat an id are copies only if their texts are near duplicates or both blank.
    Documents without an id stay.
    """
    keyed = with_row_keys(docs)
    own = keyed.where("doc_id is not null")
    groups = near_duplicates(own.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").checkpoint()
    # Only the ids of groups of several rows are looked up, so the texts need no sort by id.
    several = groups.where("_row <> component_id")
    several = several.unionByName(several.select(F.col("component_id").alias("_row"), "component_id").distinct())
    blank = own.where(n_words(F.col("text")) == 0).select("doc_id", "_row")
    repeats = [(own.select("doc_id", "_row").join(several, "_row").checkpoint(), "component_id"), (blank, "doc_id")]
    dropped = reduce(DataFrame.unionByName, [_all_but_least(rows, group) for rows, group in repeats])
    return without_rows(keyed, dropped).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, each row by its own text."""
    keyed = with_row_keys(docs)
    leaks = benchmark_leaks(keyed.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without_rows(keyed, leaks.select(F.col("doc_id").alias("_row")).distinct()).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come close to their target shares.

    A document appears as often as the mix takes it, rounded to whole copies by a hash of
    its id and text, so that the expected number of words is the mix's.
    """
    keyed = with_row_keys(docs)
    taken = mix_sources(keyed, keep=("_row",)).where("taken > 0").select("_row", (F.col("taken") / F.col("size")).alias("_copies"))
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit(41)), F.lit(1_000_000)) / 1_000_000
    mixed = keyed.join(taken, "_row").withColumn("_copies", F.floor(F.col("_copies") + part).cast("int")).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared folder and read again."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{place}")
        docs = spark.read.parquet(f"{base}/{place}")
    return docs
