"""Unified targets: partitioned, clustered Parquet tables in a catalog database."""

from opsfold.sinks.target import FeedTarget, shared_folder

__all__ = ["FeedTarget", "shared_folder"]
