"""Properties of the dedup operators and the unify pipeline on generated rows, against brute force."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsfold.operators.dedup import keep_latest, number_rows

KEYS = st.sampled_from(["a", "b", " a", None])
RUNTIMES = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
ROWS = st.lists(st.tuples(st.sampled_from(["S1", "S2"]), KEYS, RUNTIMES, st.integers(0, 3)), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "src string, k string, rt long, v long"


def brute_latest(rows):
    best = defaultdict(lambda: None)
    for src, k, rt, _ in rows:
        cur = best[(src, k)]
        if rt is not None and (cur is None or rt > cur):
            best[(src, k)] = rt
    return sorted(((s, k or "~", rt, v) for s, k, rt, v in rows if rt == best[(s, k)]), key=repr)


@SETTINGS
@given(ROWS, st.integers(1, 4))
def test_keep_latest_matches_brute_force_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = keep_latest(df, ["src", "k"], [F.col("rt")]).collect()
    assert sorted(((r.src, r.k or "~", r.rt, r.v) for r in got), key=repr) == brute_latest(rows)


@SETTINGS
@given(ROWS)
def test_sources_never_affect_each_other(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    together = keep_latest(df, ["src", "k"], [F.col("rt")])
    apart = None
    for src in ("S1", "S2"):
        part = keep_latest(df.where(F.col("src") == src), ["src", "k"], [F.col("rt")])
        apart = part if apart is None else apart.unionByName(part)
    key = lambda r: repr((r.src, r.k, r.rt, r.v))
    assert sorted(map(key, together.collect())) == sorted(map(key, apart.collect()))


@SETTINGS
@given(ROWS, st.integers(1, 5))
def test_numbering_is_a_dense_sequence_in_order(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = number_rows(df, ["src", "k"], [F.col("rt"), F.col("v")], "seq").collect()
    groups = defaultdict(list)
    for r in got:
        groups[(r.src, r.k)].append(r)
    for members in groups.values():
        members.sort(key=lambda r: r.seq)
        assert [r.seq for r in members] == list(range(1, len(members) + 1))
        order = [(r.rt is not None, r.rt or 0, r.v is not None, r.v or 0) for r in members]
        assert order == sorted(order)
