"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_VIEWS = [
    "raw_sale_orders", "raw_invoices", "raw_shipping_packages", "raw_return_invoices", "raw_reverse_pickups",
    "raw_inventory_snapshots", "raw_shelf_inventory", "raw_item_master", "raw_purchase_orders",
    "raw_goods_receipts", "raw_courier_returns", "raw_putaways", "raw_gatepasses", "raw_vendor_items",
    "exchange_rates", "nested_orders",
]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Decimal(repr(round(v, 9))).normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(canon(x) for x in v.tolist())
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.collect())


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rel.fetchall())


def assert_same_rows(spark_df, con, sql, ignore=("_last_updated",)):
    columns = [c for c in spark_df.columns if c not in ignore]
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duckdb(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
