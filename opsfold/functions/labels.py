"""Map marketplace, store and currency labels to a country name."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive labels and the country each one stands for.
COUNTRY_BY_LABEL = {
    "Amazon.com": "United States",
    "USD": "United States",
    "US": "United States",
    "Amazon.ca": "Canada",
    "CAD": "Canada",
    "Amazon.co.uk": "United Kingdom",
    "UK": "United Kingdom",
    "Amazon.co.mx": "Mexico",
    "INR": "India",
}


def store_country(col: Column | str) -> Column:
    """Country for a known label; any other label (and NULL) passes through unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(COUNTRY_BY_LABEL.items())])
    return F.coalesce(F.try_element_at(mapping, c), c)
