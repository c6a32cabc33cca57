"""Tenant tokens and clock offsets taken from source table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig


def name_token(name: Column | str, position: int, sep: str = "_") -> Column:
    """Zero-based token of a table name split on ``sep``; NULL when the name is too short.

    Case is kept: ``Acme_US_main_GRN`` gives ``Acme`` at 0 and ``US`` at 1.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.try_element_at(F.split(c, sep, -1), F.lit(position + 1))


def tenant_columns(config: UnifyConfig, name: Column) -> tuple[Column, Column]:
    """``brand`` and ``store`` from the source table name, or the configured constants."""
    brand = name_token(name, config.brand_position) if config.brand_position is not None else F.lit(config.default_brand)
    store = name_token(name, config.store_position) if config.store_position is not None else F.lit(config.default_store)
    return brand, store


def offset_minutes(config: UnifyConfig, name: Column, store: Column) -> Column:
    """Minutes to add to a source's local clock: per table name, else per store token, else 0."""
    if not config.timezone_conversion:
        return F.lit(0)
    expr: Column = F.lit(0)
    if config.store_offsets_hours:
        pairs = []
        for k, hours in config.store_offsets_hours.items():
            pairs += [F.lit(k.upper()), F.lit(int(round(hours * 60)))]
        expr = F.coalesce(F.try_element_at(F.create_map(*pairs), F.upper(store)), F.lit(0))
    for table, hours in config.table_offsets_hours.items():
        expr = F.when(F.lower(name) == F.lit(table.lower()), F.lit(int(round(hours * 60)))).otherwise(expr)
    return expr
