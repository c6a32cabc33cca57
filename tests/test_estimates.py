"""Estimates stay inside their stated error bounds, checked against exact values from reference SQL."""

import pytest

from opsfold.plans import queries as q
from opsfold.plans.reference_sql import UNIFIED
from tests.support import duckdb_for

SO = UNIFIED["sale_orders"]


def _key(*parts):
    return tuple("~" if p is None else p for p in parts)


def test_distinct_sku_estimates_within_five_percent(spark, sf001):
    con = duckdb_for(sf001)
    exact = {
        _key(b, s, m): n
        for b, s, m, n in con.sql(
            f"SELECT brand, store, strftime(order_date, '%Y-%m'), count(DISTINCT ItemSKUCode) FROM ({SO}) GROUP BY ALL"
        ).fetchall()
    }
    got = {_key(r.brand, r.store, r.month): r.skus for r in q.approx_distinct_skus_by_tenant_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _exact_quantile(values, qv, continuous):
    """Exact quantile: linear interpolation between order statistics, or the smallest value
    with at least a share ``qv`` of the values at or below it."""
    values = sorted(values)
    n = len(values)
    qv = min(max(qv, 0.0), 1.0)
    if continuous:
        pos = qv * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)
    rank = max(1, -(-qv * n // 1))
    return values[int(min(rank, n)) - 1]


def _band(values, qv, continuous):
    return _exact_quantile(values, qv - 0.01, continuous), _exact_quantile(values, qv + 0.01, continuous)


def _assert_in_band(value, values, qv):
    """Always inside the order-statistic band; also inside the interpolated band where the two overlap."""
    d_lo, d_hi = _band(values, qv, False)
    c_lo, c_hi = _band(values, qv, True)
    assert d_lo - 1e-9 <= value <= d_hi + 1e-9, ("order statistic", d_lo, value, d_hi, len(values))
    if max(d_lo, c_lo) <= min(d_hi, c_hi):
        assert c_lo - 1e-9 <= value <= c_hi + 1e-9, ("interpolated", c_lo, value, c_hi, len(values))


def test_price_quantiles_within_one_percentile(spark, sf001):
    con = duckdb_for(sf001)
    rows = con.sql(f"SELECT brand, store, Currency, CAST(SellingPrice AS DOUBLE) FROM ({SO}) WHERE SellingPrice IS NOT NULL").fetchall()
    groups = {}
    for b, s, c, v in rows:
        groups.setdefault(_key(b, s, c), []).append(v)
    got = {_key(r.brand, r.store, r.currency): r for r in q.approx_selling_price_quantiles(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        for name, qv in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            _assert_in_band(getattr(got[k], name), values, qv)


def test_top_skus_cover_the_one_percent_set(spark, sf001):
    con = duckdb_for(sf001)
    n = con.sql(f"SELECT count(*) FROM ({SO})").fetchall()[0][0]
    counts = dict(con.sql(f"SELECT ItemSKUCode, count(*) FROM ({SO}) WHERE ItemSKUCode IS NOT NULL GROUP BY 1").fetchall())
    got = {r.sku: r.items for r in q.approx_top_skus(spark, sf001).collect()}
    must = {s for s, c in counts.items() if c >= 0.01 * n}
    never = {s for s, c in counts.items() if c < 0.009 * n}
    assert must <= got.keys() and not (got.keys() & never)
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def test_lag_quantiles_per_tenant(spark, sf001):
    from opsfold.plans import reports

    pairs = reports.order_to_package_lag_pairs(
        q.unified_feed(spark, sf001, "sale_orders"), q.unified_feed(spark, sf001, "shipping_packages")
    ).collect()
    groups = {}
    for r in pairs:
        groups.setdefault((r.brand, r.store), []).append(r.lag_hours)
    got = {(r.brand, r.store): r for r in q.order_to_package_lag_quantiles(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        for name, qv in (("p50_hours", 0.5), ("p90_hours", 0.9)):
            _assert_in_band(getattr(got[k], name), values, qv)


def test_groups_of_all_sizes_stay_in_band(spark):
    from opsfold.operators.quantiles import group_quantiles

    rows = [("big", float(i % 997)) for i in range(20_000)] + [("small", float(i)) for i in range(7)] + [(None, 1.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in group_quantiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()}
    for g in ("big", "small", None):
        values = [v for k, v in rows if k == g and v is not None]
        _assert_in_band(got[g].p50, values, 0.5)
        _assert_in_band(got[g].p90, values, 0.9)
