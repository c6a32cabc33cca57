"""Benchmark items in training documents, also with other numbers, names and units.

Texts are reduced to templates: capitalised words inside a sentence, digits and units of
measure become typed slots, all else is lower-cased without punctuation.  Every window of
successive template words is hashed and joined with the benchmark's windows.  The matches
of one document that continue each other form an occurrence.  An occurrence is a leak if
it covers enough of the item and fills the slots consistently: wherever the item repeats
a value, the document repeats one too.

All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsfold.operators.rates import broadcast_if_bounded

WINDOW = 8
MIN_COVERED = 0.5
MAX_BROADCAST_WINDOWS = 1_000_000
MAX_BROADCAST_IDS = 1_000_000

#: Marks before a slot's value, by type.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
#: White space and punctuation between words.
BETWEEN = r"[\s\p{Punct}\u0080-\u00BF\u2000-\u206F\u3000-\u303F]+"
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal ms s sec min h hr hrs mph kmh kph usd eur gbp inr "
    "meters metres miles inches feet grams kilograms pounds ounces liters litres gallons seconds minutes hours days weeks "
    "months years dollars euros cents rupees percent degrees"
).split()


def template_words(text: Column, values: bool = False) -> Column:
    """The words of a text with slots for names, numbers and units; ``values`` keeps what fills a slot."""
    kept = "$1" if values else ""
    # A name of several words, or a number with marks in it, is one slot; its first part tells it from others.
    # The repeated groups are possessive: a greedy one takes stack for every repetition, so a long run of names would overflow it.
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Lu}(?<=[^.!?:\s]\s\p{Lu})\p{Ll}+)(?: \p{Lu}\p{Ll}++)*+", NAME + kept)
    marked = F.regexp_replace(F.lower(marked), "([0-9]+)(?:[.,][0-9]++)*+", NUMBER + kept)
    # A unit stands right after a number, with or without a space.
    marked = F.regexp_replace(marked, rf"({NUMBER}[0-9]* ?)({'|'.join(UNITS)})(?!\p{{L}})", f"$1 {UNIT}{kept and '$2'}")
    return F.array_remove(F.split(marked, BETWEEN), "")


def _windows(words: Column, width: int) -> Column:
    """Hashes of every ``width`` successive words."""
    last = F.size(words) - F.lit(width - 1)
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))).otherwise(
        F.array().cast("array<long>")
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_covered: float = MIN_COVERED) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``covered``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  ``covered`` is the share of the item's windows in the best
    occurrence.  An item of fewer than ``window`` words is looked for as a whole.  NULL and
    empty texts hold nothing and leak nothing.  Rows that repeat an id count as one, with
    the best occurrence of any; rows with a NULL id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = benchmark.where("item_id is not null").select("item_id", template_words(F.col("text")).alias("words"), template_words(F.col("text"), True).alias("item_values"))
    items = items.where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(window))).distinct().checkpoint()
    widths = sorted(r["width"] for r in items.select("width").distinct().collect())  # at most ``window`` values
    if not widths:
        return docs.limit(0).select("doc_id", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("covered"))

    def hashed(frame: DataFrame, words: str, width: int, *keep: str) -> DataFrame:
        return frame.select(*keep, F.lit(width).alias("width"), F.posexplode(_windows(F.col(words), width)).alias("at", "hash"))

    wanted = None
    for width in widths:
        own = hashed(items.where(F.col("width") == width), "words", width, "item_id", F.size("words").alias("n_words"))
        wanted = own if wanted is None else wanted.unionByName(own)
    wanted = wanted.withColumnRenamed("at", "item_at").checkpoint()
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    worded = docs.select("doc_id", template_words(F.col("text")).alias("words"))
    every = F.concat(*[F.transform(_windows(F.col("words"), w), lambda h, i, w=w: F.struct(F.lit(w).alias("width"), i.alias("at"), h.alias("hash"))) for w in widths]) if len(widths) > 1 else None
    found = hashed(worded, "words", widths[0], "doc_id") if every is None else worded.select("doc_id", F.explode(every).alias("w")).select("doc_id", "w.*")
    found = found.join(wanted, ["width", "hash"]).select("doc_id", "item_id", "width", "n_words", "at", "item_at").distinct()
    shift = F.col("at") - F.col("item_at")
    occurrences = found.groupBy("doc_id", "item_id", "width", "n_words", shift.alias("shift")).agg(F.collect_set("item_at").alias("matched"))
    covered = F.size("matched") / (F.col("n_words") - F.col("width") + 1)
    occurrences = occurrences.withColumn("covered", covered).where(F.col("covered") >= min_covered).checkpoint()

    # What fills the slots, in the few documents with an occurrence.  A bounded number of ids spares a shuffle of all texts.
    own = docs.join(broadcast_if_bounded(occurrences.select("doc_id").distinct(), MAX_BROADCAST_IDS), "doc_id", "left_semi").select("doc_id", template_words(F.col("text"), True).alias("doc_values"))
    slots = occurrences.join(own, "doc_id").join(items.select("item_id", "width", "item_values"), ["item_id", "width"]).select(
        "doc_id", "item_id", "covered",
        F.filter(
            F.transform("item_values", lambda v, i: F.struct(i.alias("at"), v.alias("item"), F.get("doc_values", (i + F.col("shift")).cast("int")).alias("doc"))),
            lambda p: F.substring(p["item"], 1, 1).isin(NAME, NUMBER, UNIT) & F.exists("matched", lambda m: (m <= p["at"]) & (p["at"] < m + F.col("width"))),
        ).alias("slots"),
    )
    pairs = F.array_distinct(F.transform("slots", lambda p: F.struct(p["item"], p["doc"])))
    return slots.where(F.size(pairs) == F.size(F.array_distinct("slots.item"))).groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))
