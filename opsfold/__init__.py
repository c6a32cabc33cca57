"""opsfold: unify per-tenant commerce operations reports into one current table per report type.

Raw order, invoice, shipping, return, inventory and procurement reports arrive
as many overlapping tables, one per brand and store, each holding every version
a loader fetched.  opsfold finds a feed's tables by name, tags rows with their
tenant, keeps the current version of each record, shifts local clocks to a
common one, attaches exchange rates, flattens nested data and loads partitioned
targets by full overwrite or incremental upsert -- all as Spark DataFrame plans.
"""

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RAW_TABLES, FeedSpec, literal_spec
from opsfold.plans.unify import unify

__all__ = ["FEEDS", "RAW_TABLES", "FeedSpec", "UnifyConfig", "literal_spec", "unify"]
