"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

Every source gets a target share of all tokens by its weight, at most ``max_epochs`` times
what it has; what a source cannot take is shared out again.  The mix is a row of slots.  Slot i
lies at the i-th van der Corput point of [0, 1), and the source whose stretch of the cumulative
shares holds that point fills it, so that every part of the mix is close to the targets.  A
source's slots, ranked, take its blocks in turn: its documents in shuffled order, cut into equal
blocks of about ``block`` words.  Its last slot takes only the words still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 2_000
GROUP_ROWS = 10_000
CELLS = 1024


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_start(frame: DataFrame, keys: list[str], group: str, order: list[str], amount: str, out: str) -> DataFrame:
    """Add the sum of ``amount`` over all earlier rows with the same ``keys``.

    Rows are ordered by ``group`` and then ``order``.  Only the rows of a group meet in a
    task; the groups' totals, one row each, are summed apart.
    """
    totals = frame.groupBy(*keys, group).agg(F.sum(amount).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *[F.col(k).alias(f"k_{k}") for k in [*keys, group]], F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy(*keys, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = frame.withColumn(out, F.sum(amount).over(within) - F.col(amount))
    same = F.lit(True)
    for k in [*keys, group]:
        same = same & own[k].eqNullSafe(totals[f"k_{k}"])
    return own.join(totals, same).withColumn(out, F.col(out) + F.col("before")).drop("before", *[f"k_{k}" for k in [*keys, group]])


def share_out(sizes: list[int], weights: list[float], max_epochs: float) -> list[float]:
    """Split the sum of ``sizes`` by weight; no part exceeds ``max_epochs`` times its size."""
    targets, open_, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}, float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] > max_epochs * sizes[i] * total}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_epochs * sizes[i])
            left -= targets[i]
        open_ -= full
    return targets


def mix_schedule(spark: SparkSession, slots: dict[int, int]) -> DataFrame:
    """The order in which sources fill the mix: ``slot`` from 0, ``place`` and its ``rank`` from 0 among the source's slots.

    ``slots`` says how many each source (an integer place) gets.  The points are spread so evenly
    that a source meets at most a few slots too many or too few; the former are left out, the
    latter follow at the end.
    """
    total, edge, stretches = sum(slots.values()), 0, []
    for place, own in sorted(slots.items()):
        stretches.append((place, own, edge / max(total, 1), (edge + own) / max(total, 1)))
        edge += own
    # Cells of the unit interval find a point's source without comparing it with every source.
    plan = spark.createDataFrame(stretches, "place int, own long, low double, high double").where("own > 0")
    cell = lambda x: F.floor(x * CELLS)
    plan = F.broadcast(plan.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))))
    digits = max(1, (total - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), digits, "0")), 2, 10).cast("double") / float(1 << digits)
    points = spark.range(total).select(F.col("id").alias("slot"), (F.col("id") / GROUP_ROWS).cast("long").alias("stretch"), point.alias("point"), F.lit(1).alias("one"))
    held = points.withColumn("cell", cell(F.col("point"))).join(plan, "cell").where("low <= point and point < high")
    ranked = running_start(held.select("slot", "stretch", "place", "own", "one"), ["place"], "stretch", ["slot"], "one", "rank").select("slot", "place", "rank", "own")
    met = ranked.groupBy("place").agg(F.count(F.lit(1)).alias("met"))
    short = plan.select("place", "own").distinct().join(met, "place", "left").withColumn("met", F.coalesce("met", F.lit(0))).where("met < own")
    late = short.select(F.lit(total).cast("long").alias("slot"), "place", F.explode(F.expr("sequence(met, own - 1)")).alias("rank"))
    return ranked.where("rank < own").select("slot", "place", "rank").unionByName(late.withColumn("slot", F.col("slot") + F.col("rank")))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3, block: int = BLOCK, seed: int = 17, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``): what the mix takes of it.

    Sources in code-point order, NULL last, have the weights of ``cycle`` in turn.  ``size``
    counts the row's words, ``source_size`` and ``target`` those of its source and the mix's
    share of it, ``taken`` the words that the mix takes, repeats counted.  NULL and empty
    texts have size 0 and nothing is taken.  No row is taken more than ``max_epochs`` times.
    The order depends on ids, texts and ``seed`` alone, so another run gives the same mix;
    equal rows may change places with each other.  Columns named in ``keep`` are carried along.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("shuffle"), *keep).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")).collect()  # one row per source
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["source_size"] for r in sources]
    targets = share_out(sizes, [cycle[i % len(cycle)] for i in range(len(sources))], max_epochs)
    total = sum(sizes)
    if not total:
        return sized.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"), *keep)
    spark = docs.sparkSession
    plan = []
    for i, (r, target) in enumerate(zip(sources, targets, strict=True)):
        size = max(r["source_size"], 1)
        blocks, (passes, rest) = max(1, round(size / block)), divmod(round(target), size)
        plan.append((i, r["source"], r["source_size"], target, blocks, passes * blocks - (-rest * blocks // size), -(-r["n"] // GROUP_ROWS)))
    plan = spark.createDataFrame(plan, "place int, name string, source_size long, target double, blocks long, slots long, groups long")
    uses = mix_schedule(spark, {r["place"]: r["slots"] for r in plan.collect()}).join(F.broadcast(plan), "place")
    uses = uses.withColumn("block", F.expr("rank % blocks")).withColumn("from", F.expr("block * source_size div blocks"))
    left = F.round("target").cast("long") - F.expr("rank div blocks") * F.col("source_size")
    uses = uses.groupBy("place", "block", "from", F.least(F.expr("(block + 1) * source_size div blocks"), left).alias("to")).agg(F.count(F.lit(1)).alias("times"))
    plan = F.broadcast(plan)

    # The documents of each source in shuffled order, cut into the same blocks.
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod("shuffle", F.col("groups")))
    placed = running_start(placed, ["place"], "part", ["shuffle", "doc_id", "size"], "size", "start").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    first, last = (F.expr(f"(({x} + 1) * blocks - 1) div source_size") for x in ("start", "(start + size - 1)"))
    pieces = placed.where("size > 0").select("row", "place", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    inside = F.greatest(F.least(F.col("start") + F.col("size"), F.col("to")) - F.greatest("start", "from"), F.lit(0))
    words = pieces.join(uses, ["place", "block"]).groupBy("row").agg(F.sum(inside * F.col("times")).alias("words"))
    taken = F.coalesce("words", F.lit(0)).cast("long").alias("taken")
    return placed.join(words, "row", "left").select("doc_id", "size", "source_size", "target", taken, *keep)
