"""Where raw report tables come from, and which of them belong to a feed."""

from opsfold.sources.raw import (
    RawStore,
    feed_name_filter,
    normalize_loader_columns,
    scan_feed,
)

__all__ = ["RawStore", "feed_name_filter", "normalize_loader_columns", "scan_feed"]
