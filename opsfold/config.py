"""Run settings shared by every feed load.

All knobs a team sets once per deployment live in one frozen dataclass, so a
load is a pure function of (settings, raw tables, exchange rates).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from types import MappingProxyType
from typing import Mapping

# Fixed hour offsets applied to local report clocks, keyed by the store token of
# the source table name (matched case-insensitively). Stores not listed get 0.
DEFAULT_STORE_OFFSETS_HOURS: Mapping[str, float] = MappingProxyType(
    {"US": -7.0, "IN": 5.5, "CA": -5.0, "AE": 4.0}
)

# Thirty days in epoch milliseconds: how far behind the newest stored batch an
# incremental load re-reads, so late re-fetches are merged again.
DEFAULT_LOOKBACK_MS = 2_592_000_000


@dataclass(frozen=True)
class UnifyConfig:
    """Settings for feed loads.

    brand_position / store_position: zero-based tokens of the source table name
    (split on ``_``) that give the tenant; ``None`` uses the default constant.
    store_offsets_hours / table_offsets_hours: hour shifts for timestamp columns;
    a table-name entry (case-insensitive) wins over a store entry.
    """

    run_id: str = "manual"
    brand_position: int | None = 0
    store_position: int | None = 1
    default_brand: str = ""
    default_store: str = ""
    timezone_conversion: bool = True
    store_offsets_hours: Mapping[str, float] = field(default_factory=lambda: DEFAULT_STORE_OFFSETS_HOURS)
    table_offsets_hours: Mapping[str, float] = field(default_factory=dict)
    currency_conversion: bool = True
    base_currency: str | None = "USD"
    max_broadcast_rate_rows: int = 1_000_000
    lookback_ms: int = DEFAULT_LOOKBACK_MS
    platform: str = "oms"
    disabled_feeds: frozenset[str] = frozenset()
    name_column: str = "source_table"

    def with_(self, **changes) -> "UnifyConfig":
        return replace(self, **changes)

    def feed_enabled(self, feed: str) -> bool:
        return feed not in self.disabled_feeds
