"""Plan checks: the cutoff reaches the Parquet scan, rates are broadcast, no Python runs in a load,
one-row dedup limits per task before the shuffle."""

import os

import pytest

from opsfold import FEEDS, unify
from opsfold.plans.reference_sql import UNIFIED
from opsfold.sources import RawStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_cutoff_is_pushed_into_the_scan(spark, sf001):
    raw = RawStore(spark, sf001).read("raw_invoices")
    df = unify(FEEDS["invoices"], raw, cutoff=1_720_000_000_000, known_sources=["Acme_US_main_Invoice"])
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(source_table), Or(GreaterThanOrEqual(_loader_batch_runtime,1720000000000)" in plan


def test_exchange_rates_are_broadcast(spark, sf001):
    store = RawStore(spark, sf001)
    df = unify(FEEDS["sale_orders"], store.read("raw_sale_orders"), rates=store.read("exchange_rates"))
    assert "BroadcastExchange" in _plan(df)


@pytest.mark.parametrize("feed", sorted(UNIFIED))
def test_loads_run_without_python(spark, sf001, feed):
    store = RawStore(spark, sf001)
    spec = FEEDS[feed]
    df = unify(spec, store.read(spec.raw_table), rates=store.read("exchange_rates") if spec.exchange_rates else None)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_one_row_dedup_limits_before_the_shuffle(spark, sf001):
    raw = RawStore(spark, sf001).read("raw_shelf_inventory")
    plan = unify(FEEDS["shelf_inventory"], raw)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
