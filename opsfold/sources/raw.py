"""Raw report tables.

A loader delivers one table per report type, brand and store.  Here a raw table
is any DataFrame with a name column (``source_table`` by default) that says which
delivered table each row came from: either a landing table that already unions
many sources, or per-source tables that :meth:`RawStore.read_sources` tags and
unions.  A feed's sources are the names that match its ``LIKE`` pattern, so a
newly delivered table joins its feed on the next run with no configuration.
"""

from __future__ import annotations

import re
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.feeds import LOADER_COLUMNS, FeedSpec
from opsfold.sources.drift import consolidate


def feed_name_filter(spec: FeedSpec, name: Column) -> Column:
    """True when a table name belongs to the feed (lower-cased ``LIKE`` match)."""
    lowered = F.lower(name)
    cond = lowered.like(spec.pattern)
    if spec.not_pattern:
        cond = cond & ~lowered.like(spec.not_pattern)
    return cond


def is_feed_name(spec: FeedSpec, name: str) -> bool:
    """:func:`feed_name_filter` for one name."""

    def like(pattern: str) -> bool:
        return re.fullmatch(".*".join(map(re.escape, pattern.split("%"))), name.lower()) is not None

    return like(spec.pattern) and not (spec.not_pattern and like(spec.not_pattern))


def scan_feed(raw: DataFrame, spec: FeedSpec, name_column: str = "source_table") -> DataFrame:
    """Rows of the tables that belong to the feed (its name pattern, less its exclusion pattern)."""
    return raw.where(feed_name_filter(spec, F.col(name_column)))


def normalize_loader_columns(df: DataFrame) -> DataFrame:
    """Give the three loader columns their underscored names.

    Loaders write them with or without the leading underscore; names compare
    case-insensitively, as Spark resolves columns.
    """
    present = {c.lower(): c for c in df.columns}
    out = df
    for name in LOADER_COLUMNS:
        if name.lower() in present:
            continue
        bare = name.lstrip("_").lower()
        if bare in present:
            out = out.withColumnRenamed(present[bare], name)
    return out


class RawStore:
    """Raw tables stored as Parquet datasets under one root folder.

    ``layout`` maps a table name to its path; the default ``{root}/{table}.parquet``
    fits a landing zone with one dataset per report type.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{table}.parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root, table=table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def tables(self) -> list[str]:
        """Names of the datasets that lie in the landing folder now."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(self.path("*"))
        found = hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(hadoop) or []
        before, after = self.layout.rsplit("/", 1)[-1].split("{table}")
        names = (status.getPath().getName() for status in found)
        return sorted(name[len(before) : len(name) - len(after)] for name in names)

    def read_feed(self, spec: FeedSpec, tables: Iterable[str], name_column: str = "source_table") -> DataFrame | None:
        """Raw rows of a feed from the given tables, or None if it has none.

        They are the feed's landing table, which tags its rows with their source, and every
        table whose own name belongs to the feed.
        """
        tables = list(tables)
        sources = {name: self.read(name) for name in tables if is_feed_name(spec, name)}
        landed = [self.read(spec.raw_table)] if spec.raw_table in tables else []
        if sources:
            delivered = consolidate(spec, sources, name_column)
            return normalize_loader_columns(landed[0]).unionByName(delivered) if landed else delivered
        return landed[0] if landed else None
