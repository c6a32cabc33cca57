"""Column expressions: pure, JVM-side building blocks used by the operators."""

from opsfold.functions.labels import store_country
from opsfold.functions.names import name_token
from opsfold.functions.timestamps import (
    TS_FORMAT,
    add_calendar_interval,
    from_epoch_millis,
    is_bad_timestamp,
    parse_timestamp,
    shift_minutes,
    shift_timestamp,
)

__all__ = [
    "TS_FORMAT",
    "add_calendar_interval",
    "from_epoch_millis",
    "is_bad_timestamp",
    "name_token",
    "parse_timestamp",
    "shift_minutes",
    "shift_timestamp",
    "store_country",
]
