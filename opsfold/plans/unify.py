"""The unify pipeline shared by every feed.

For one feed:

1. keep rows of the tables whose name matches the feed's pattern;
2. on incremental runs, keep rows at or after the cutoff (and all rows of sources
   the target does not hold yet) -- before ranking, so the filter reaches the scan;
3. collapse versions per source table and key (:mod:`opsfold.operators.dedup`);
4. number split invoice lines;
5. attach the order day's exchange rate (sale orders);
6. project: tenant from the table name, business columns in report order with
   timestamps parsed and shifted to the common clock, loader and audit columns.

Everything is one lazy plan over one scan of the raw table: a window or
aggregate keyed by (source table, record key) does the per-source dedup, so no
per-source sub-plans are unioned and the plan does not grow with the number of
sources.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.config import UnifyConfig
from opsfold.feeds import (
    LATEST_BATCH,
    LATEST_UPDATE,
    LOADER_COLUMNS,
    ONE_ROW,
    RUNTIME,
    SOURCE,
    TYPE_CODES,
    FeedSpec,
)
from opsfold.functions.names import offset_minutes, tenant_columns
from opsfold.functions.timestamps import parse_timestamp, shift_minutes
from opsfold.operators.dedup import keep_latest, keep_one, number_rows
from opsfold.operators.rates import attach_exchange_rate
from opsfold.sources.raw import normalize_loader_columns, scan_feed


def lookback_filter(df: DataFrame, cutoff: int, known_sources: Iterable[str] | None = None) -> DataFrame:
    """Incremental read: rows with runtime >= cutoff (inclusive), and the older rows of a source
    not in ``known_sources``; a NULL runtime never passes."""
    cond = F.col(RUNTIME) >= F.lit(cutoff)
    if known_sources is not None:
        cond = cond | (~F.col(SOURCE).isin(list(known_sources)) & F.col(RUNTIME).isNotNull())
    return df.where(cond)


def _typed_raw(spec: FeedSpec, df: DataFrame, name_column: str) -> DataFrame:
    """Select the columns the feed needs, name column first; missing loader columns are NULL.

    A number column keeps its type, which may be wider than the report's.
    """
    numbers = {f.name.lower() for f in df.schema if isinstance(f.dataType, T.NumericType)}
    cols = [F.col(name_column).alias(SOURCE)]
    for n, code in spec.columns:
        as_is = code in ("", "t") or (code in ("d", "l") and n.lower() in numbers)
        cols.append(F.col(n).alias(n) if as_is else F.col(n).cast(TYPE_CODES[code]).alias(n))
    present = {c.lower() for c in df.columns}
    for n in LOADER_COLUMNS:
        cols.append(F.col(n) if n.lower() in present else F.lit(None).cast("string" if n == "_loader_user_id" else "long").alias(n))
    return df.select(*cols)


def dedup(spec: FeedSpec, df: DataFrame) -> DataFrame:
    """Collapse versions per source table and record key, by the feed's rule."""
    group = [SOURCE, *spec.dedup_extra_raw_keys, *spec.keys]
    if spec.dedup == LATEST_BATCH:
        return keep_latest(df, group, [F.col(RUNTIME)])
    if spec.dedup == LATEST_UPDATE:
        order = [parse_timestamp(spec.version_column)]
        if spec.version_then_runtime:
            order.append(F.col(RUNTIME))
        return keep_latest(df, group, order)
    if spec.dedup == ONE_ROW:
        rest = [n for n in spec.raw_names if n not in spec.keys] + ["_loader_user_id", "_loader_batch_id"]
        return keep_one(df, group, [F.col(RUNTIME)], rest)
    raise ValueError(f"unknown dedup rule {spec.dedup!r}")


def _sequence(spec: FeedSpec, df: DataFrame) -> DataFrame:
    listed = list(spec.sequence_order)
    rest = [n for n in spec.raw_names if n not in listed] + ["_loader_user_id", "_loader_batch_id"]
    order = [F.col(RUNTIME)] + [F.col(c) for c in listed + rest]
    return number_rows(df, [SOURCE, *spec.keys], order, "_seq_id")


def unify(
    spec: FeedSpec,
    raw: DataFrame,
    config: UnifyConfig = UnifyConfig(),
    rates: DataFrame | None = None,
    cutoff: int | None = None,
    known_sources: Iterable[str] | None = None,
    now: _dt.datetime | None = None,
    number_lines: bool = False,
) -> DataFrame:
    """Unified rows of one feed from a raw table (or a union of raw tables).

    ``rates`` enables the exchange-rate columns for feeds that carry them (the
    columns are present either way).  ``cutoff``/``known_sources`` make it an
    incremental read.  ``now`` pins ``_last_updated`` for repeatable output.
    ``number_lines`` adds ``_seq_id`` to feeds that number their lines, as loads do: it
    sorts and writes the kept rows at once, while everything else is only planned.
    """
    name_col = config.name_column
    df = normalize_loader_columns(raw)
    df = scan_feed(df, spec, name_col)
    df = _typed_raw(spec, df, name_col)
    if cutoff is not None:
        df = lookback_filter(df, cutoff, known_sources)
    number_lines = number_lines and bool(spec.sequence_order)
    if number_lines and spec.sequence_before_dedup:
        df = _sequence(spec, df)
    df = dedup(spec, df)
    if number_lines and not spec.sequence_before_dedup:
        df = _sequence(spec, df)
    if spec.exchange_rates:
        day = F.to_date(parse_timestamp(spec.rate_time_column))
        use = rates if config.currency_conversion else None
        df = attach_exchange_rate(
            df, use, day, spec.currency_column, config.base_currency, config.max_broadcast_rate_rows
        )
    return project(spec, df, config, now, number_lines)


def project(
    spec: FeedSpec, df: DataFrame, config: UnifyConfig, now: _dt.datetime | None = None, numbered: bool = False
) -> DataFrame:
    """Output columns in feed order: tenant, business columns, rates, loader, audit, sequence, source."""
    name = F.col(SOURCE)
    brand, store = tenant_columns(config, name)
    minutes = offset_minutes(config, name, store)
    out = [brand.alias("brand"), store.alias("store")]
    for n, _code in spec.columns:
        if n in spec.shifted:
            expr = shift_minutes(parse_timestamp(n), minutes)
        else:
            expr = F.col(n)
        out.append(expr.alias(spec.out_name(n)))
        for const, after in spec.constants_after.items():
            if after == n:
                out.append(F.lit(getattr(config, const)).alias(const))
    if spec.exchange_rates:
        out += [F.col("exchange_currency_rate"), F.col("exchange_currency_code")]
    out += [F.col(c) for c in LOADER_COLUMNS]
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    out += [stamp.alias("_last_updated"), F.lit(config.run_id).alias("_run_id")]
    if numbered:
        out.append(F.col("_seq_id"))
    out.append(name.alias(SOURCE))
    return df.select(*out)
