"""Phrases whose words occur together more often than their parts suggest.

Set-oriented mining: every occurrence of a frequent phrase is a row of a written relation,
sorted by text and position.  Merging the relation of a length with that of single words on
the same text and the next position gives the occurrences one word longer; these are grouped
and counted, and only those of frequent groups are extended further.  The relations are
bucketed by text, so the merges move no rows between tasks, and no phrase or word is ever
gathered in one place.

Positions count the marks between pieces too, so words of different pieces never adjoin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsfold.operators.rates import broadcast_if_bounded
from opsfold.plans.loads import scratch_database

PIECE_MARKS = "[.,;:!?\n\x0b\x0c\r]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 1_000_000
# Off, Spark merges relations bucketed by text on text and position as they lie.
SHUFFLE_BY_WHOLE_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def _placed_words(text: Column) -> Column:
    """Every word of a text with its position; a line feed stands for the end of a piece."""
    spaced = F.regexp_replace(F.replace(text, F.lit("\t"), F.lit(" ")), PIECE_MARKS, " \n ")
    return F.posexplode(F.array_remove(F.split(spaced, " "), "")).alias("pos", "word")


def _scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words at the cut that binds it least (``a``, ``l``, ``r``, ``score``)."""
    length = F.size("words")
    cuts = phrases.where(length > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumn("left", F.expr("slice(words, 1, cut)")).withColumn("right", F.expr("slice(words, cut + 1, size(words) - cut)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("words").alias(side), F.col("a").alias(name)), side)
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(least).select("lang", "phrase", "words", "a", "least.*").drop("cut")


def _absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer one holds and nearly always accompanies."""
    parts = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )
    inner = phrases.where(F.size("words") > 2).select(F.explode(parts).alias("words"), F.col("a").alias("longer"))
    inner = inner.groupBy("words").agg(F.max("longer").alias("longer"))
    holds = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * percent
    return phrases.join(inner, "words").where(holds).select("words")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language of ``docs`` (``text``, ``lang``).

    A-Z count as a-z; words end at spaces and tabs, pieces at ``. , ; : ! ?`` and line ends, and
    phrases lie within a piece.  A phrase must occur ``least`` times (``a``).  Its score is
    ``floor(2000000 * a / (l + r))`` at the cut into two parts, of ``l`` and ``r`` occurrences,
    where that is lowest (of equal cuts the first).  A phrase is left out if a longer one holds
    it and occurs at least ``absorbed_percent`` percent as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``, best first; ties go to the greater ``a``, then to the lesser phrase.  A NULL
    text has no words, a NULL language is ``und``, repeated rows count as often as they occur,
    and other columns are ignored.  Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    whole_key = spark.conf.get(SHUFFLE_BY_WHOLE_KEY)
    spark.conf.set(SHUFFLE_BY_WHOLE_KEY, "false")
    try:
        return _mined(docs, least, longest, best, absorbed_percent)
    finally:
        spark.conf.set(SHUFFLE_BY_WHOLE_KEY, whole_key)


def _mined(docs: DataFrame, least: int, longest: int, best: int, absorbed_percent: int) -> DataFrame:
    spark = docs.sparkSession
    database = scratch_database(spark, "phrases")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(frame: DataFrame, name: str, sorted_by_place: bool = False) -> DataFrame:
        writer = frame.write.format("parquet")
        if sorted_by_place:
            writer = writer.bucketBy(buckets, "text_no").sortBy("text_no", "pos")
        writer.saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    forms = texts.select("lang", _placed_words(F.col("text"))).where(F.col("word") != "\n").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    forms = stored(forms.withColumn("phrase", F.translate("word", UPPER, LOWER)), "forms")
    words = forms.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    words = stored(words.withColumn("id", F.monotonically_increasing_id()).withColumn("words", F.array("id")), "words")

    codes = broadcast_if_bounded(forms.join(words, ["lang", "phrase"]).select("lang", "word", "id"), BROADCAST_ROWS)
    placed = texts.withColumn("text_no", F.monotonically_increasing_id()).repartition(buckets, "text_no").sortWithinPartitions("text_no")
    placed = placed.select("text_no", "lang", _placed_words(F.col("text"))).join(codes, ["lang", "word"])
    single = stored(placed.select("text_no", "pos", "id"), "places_1", sorted_by_place=True)

    following = single.select("text_no", "pos", F.col("id").alias("last"))
    phrases, places = [words.select("id", "lang", "phrase", "words", "a")], single
    for length in range(2, longest + 1):
        # ``pos`` is the position of a phrase's last word.
        ahead = places.select("text_no", (F.col("pos") + 1).alias("pos"), F.col("id").alias("first"))
        longer = ahead.join(following.hint("merge"), ["text_no", "pos"])
        if length < longest:
            longer = stored(longer, f"places_{length}", sorted_by_place=True)
        counted = longer.groupBy("first", "last").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)
        start = phrases[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"), F.col("words").alias("before"))
        end = words.select(F.col("id").alias("last"), F.col("phrase").alias("end"))
        grown = counted.join(start, "first").join(end, "last").select(
            F.monotonically_increasing_id().alias("id"), "lang", F.concat_ws(" ", "start", "end").alias("phrase"),
            F.concat("before", F.array("last")).alias("words"), "a", "first", "last",
        )
        grown = stored(grown, f"phrases_{length}")
        phrases.append(grown.select("id", "lang", "phrase", "words", "a"))
        places = longer.join(broadcast_if_bounded(grown.select("first", "last", "id"), BROADCAST_ROWS), ["first", "last"])

    every = reduce(DataFrame.unionByName, phrases).drop("id")
    several = every.where(F.size("words") > 1)
    kept = _scored(every).join(_absorbed(several, absorbed_percent), "words", "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = forms.groupBy("lang").agg(F.sum("n").alias("n"))
    result = ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint()
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return result
