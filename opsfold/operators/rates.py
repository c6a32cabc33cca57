"""Attach the day's exchange rate to order rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,9)"


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the join is
    left to the planner (sort-merge, or a runtime broadcast if it turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_exchange_rate(
    df: DataFrame,
    rates: DataFrame | None,
    day: Column,
    currency: str,
    base_currency: str | None = "USD",
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``exchange_currency_rate`` and ``exchange_currency_code``.

    Left join on ``day`` = rates.date and the row's currency = to_currency_code
    (restricted to ``base_currency`` as from_currency_code, so a day and currency
    match at most one rate).  The rate falls back to 1 and the code to the row's
    own currency, independently.  With ``rates=None`` both fallbacks apply and no
    join is planned.  Amounts are not converted.  Copies of a rate count once;
    different rates for one day and currency fail the query instead of multiplying rows.
    """
    if rates is None:
        return df.withColumn("exchange_currency_rate", F.lit(1).cast(RATE_TYPE)).withColumn(
            "exchange_currency_code", F.col(currency)
        )
    r = rates
    if base_currency is not None:
        r = r.where(F.col("from_currency_code") == F.lit(base_currency))
    rate = F.struct(F.col("from_currency_code").alias("code"), F.col("value").cast(RATE_TYPE).alias("value"))
    r = r.groupBy(F.col("date").alias("_rate_date"), F.col("to_currency_code").alias("_rate_to")).agg(
        F.min(rate).alias("_least"), F.max(rate).alias("_most")
    )
    several = F.raise_error(F.format_string("more than one exchange rate for %s on %s", "_rate_to", F.col("_rate_date").cast("string")))
    only = F.when(F.col("_least").eqNullSafe(F.col("_most")), F.col("_least")).otherwise(several)
    r = r.select("_rate_date", "_rate_to", only.alias("_rate")).select(
        "_rate_date", "_rate_to", F.col("_rate.code").alias("_rate_from"), F.col("_rate.value").alias("_rate_value")
    )
    r = broadcast_if_bounded(r, max_broadcast_rows)
    joined = df.withColumn("_rate_day", day).join(
        r, (F.col("_rate_day") == F.col("_rate_date")) & (F.col(currency) == F.col("_rate_to")), "left"
    )
    return (
        joined.withColumn("exchange_currency_rate", F.coalesce(F.col("_rate_value"), F.lit(1).cast(RATE_TYPE)))
        .withColumn("exchange_currency_code", F.coalesce(F.col("_rate_from"), F.col(currency)))
        .drop("_rate_day", "_rate_date", "_rate_to", "_rate_from", "_rate_value")
    )
