"""The operators applied to the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.sinks.target import shared_folder

from .archives import read_archives, record_figures, write_archives
from .decontamination import benchmark_leaks
from .language import identify, train_language_model
from .lines import deduplicate_lines
from .mixing import mix_sources
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .pages import extract_pages
from .personal_data import KINDS, personal_data, train_tagger
from .phrases import collocations
from .scoring import score_texts
from .sharding import assign_shards

SHARDS = [f"shard-{i:05d}" for i in range(64)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Whether a document belongs to fold 2 of ``folds``, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 2, F.lit(False))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that occur before, in this form or nearly so."""
    return deduplicate_lines(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _fold(4).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")).select("text", F.col("lang").alias("language")))
    found = docs.select("doc_id", "held_out", identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.cross_entropy")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it stays."""
    return near_duplicates(_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors, 10)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~_fold(7)).alias("train"))
    return score_texts(docs, "train").select("doc_id", _fold(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, whole, with its shard."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of all personal data in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), train_tagger(docs)).alias("found")).select("doc_id", "found.*")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(kind) for kind in KINDS], F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much the mix of sources takes of every document."""
    return mix_sources(_table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is found in web archives written from the whole table."""
    archives = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    pages = _table(spark, folder, "pages")
    write_archives(pages.select(F.col("page_id").cast("long").alias("id"), "url", F.col("html").alias("payload")), archives)
    return record_figures(read_archives(spark, archives)).withColumnRenamed("id", "page_id")
