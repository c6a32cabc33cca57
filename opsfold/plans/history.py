"""History of catalogue records: every version with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsfold.config import UnifyConfig
from opsfold.feeds import FEEDS, RUNTIME, SOURCE
from opsfold.functions.names import offset_minutes, tenant_columns
from opsfold.functions.timestamps import shift_timestamp
from opsfold.operators.dedup import keep_one
from opsfold.plans.unify import _typed_raw
from opsfold.sources.raw import normalize_loader_columns, scan_feed


def item_master_history(raw: DataFrame, config: UnifyConfig = UnifyConfig()) -> DataFrame:
    """One row per change of a catalogue record, numbered from 1, valid until the next one.

    A record's versions follow each other by its own update time, whenever they arrived, so a
    late batch takes its place among the earlier ones.  Of rows with one update time the newest
    batch counts.  A version that changes nothing but the update time is no change.
    """
    spec = FEEDS["item_master"]
    rows = _typed_raw(spec, scan_feed(normalize_loader_columns(raw), spec, config.name_column), config.name_column)
    record = [SOURCE, *spec.keys]
    content = [n for n in spec.raw_names if n != spec.version_column]
    others = [n for n in content if n not in spec.keys] + ["_loader_user_id", "_loader_batch_id"]
    versions = keep_one(rows, [*record, spec.version_column], [F.col(RUNTIME)], others)

    order = Window.partitionBy(*record).orderBy(F.col(spec.version_column).asc_nulls_first())
    versions = versions.withColumn("_content", F.struct(*content))
    changes = versions.withColumn("_before", F.lag("_content").over(order)).where(~F.col("_content").eqNullSafe(F.col("_before")))
    brand, store = tenant_columns(config, F.col(SOURCE))
    since = shift_timestamp(spec.version_column, offset_minutes(config, F.col(SOURCE), store))
    return changes.select(
        brand.alias("brand"), store.alias("store"), *[F.col(n).alias(spec.out_name(n)) for n in content],
        F.row_number().over(order).cast("long").alias("version"), since.alias("valid_from"), F.lead(since).over(order).alias("valid_to"), SOURCE,
    )
