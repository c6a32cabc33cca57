"""Unified feed targets.

A target is a Parquet table in a catalog database, partitioned by the day of the
feed's partition timestamp (a derived ``_partition_day`` column) and clustered
inside each file by the feed's cluster column, so row-group statistics prune
lookups by that column.

New content is always written beside the old, in a folder of its own, and the
table is pointed at it once it is complete: a write that fails leaves every
stored row where it was.  An unpartitioned table changes its location in one
step.  An upsert of a partitioned table moves only the day partitions that hold
an update or a replaced row; the table notes the folder before they move, so the
next load finishes a switch that was interrupted.  Loads are single-writer.
Folders of earlier content stay behind for readers that still use them; remove
them when none does.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsfold.operators.rates import broadcast_if_bounded

PARTITION_COL = "_partition_day"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value
SWITCHING = "opsfold.switching"  # table property: folder of an upsert whose partitions are being switched

#: Up to so many keys go to every task, which spares a shuffle of all stored rows.
MAX_BROADCAST_KEYS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for tables that jobs write: ``spark.checkpoint.dir``.

    Read from the session.  When it names none, a local run gets a fresh folder,
    registered as the checkpoint folder; on a cluster, where a folder of one machine
    would scatter tables over the workers' disks, that is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    made = tempfile.mkdtemp(prefix="opsfold-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create the target database (under the shared folder unless a location is given)."""
    if not spark.catalog.databaseExists(database):
        where = location or f"{shared_folder(spark)}/warehouse/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")
    return database


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


class FeedTarget:
    """One unified table: ``database.table``, partitioned by day of ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        partition_by: str | None,
        cluster_by: str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.database = database
        self.table = table
        self.name = f"`{database}`.`{table}`"
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self.keys = tuple(keys)

    # -- reading -------------------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{self.table}")

    def read(self) -> DataFrame:
        """The stored rows, in the feed's column order (layout column removed)."""
        df = self.spark.table(self.name)
        return df.drop(PARTITION_COL) if self.partition_by else df

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    # -- layout ----------------------------------------------------------------------
    def _with_partition(self, df: DataFrame) -> DataFrame:
        if not self.partition_by:
            return df
        return df.withColumn(PARTITION_COL, F.to_date(F.col(self.partition_by)))

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition on (day, cluster column, keys) and sort inside each task.

        Tasks get contiguous, balanced ranges, so each writes few day folders and
        files are ordered by the cluster column; the keys split a hot cluster value,
        and a hash of the whole row splits a hot key.
        """
        order = ([PARTITION_COL] if self.partition_by else []) + [self.cluster_by]
        order += [k for k in self.keys if k not in order]
        exprs = [F.col(c).asc_nulls_first() for c in order]
        # An explicit task count keeps adaptive execution from folding the layout
        # shuffle into a single writer task; size it with spark.sql.shuffle.partitions.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(tasks, *exprs, F.xxhash64(*df.columns)).sortWithinPartitions(*exprs)

    # -- writing ---------------------------------------------------------------------
    def _new_folder(self) -> str:
        location = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        return f"{location}/{self.table}-{uuid.uuid4().hex[:12]}"

    def overwrite(self, df: DataFrame) -> None:
        """Full load: replace the whole table with ``df``."""
        new = f"`{self.database}`.`{self.table}__{uuid.uuid4().hex[:12]}`"
        writer = self._clustered(self._with_partition(df)).write.format("parquet").option("path", self._new_folder())
        if self.partition_by:
            writer = writer.partitionBy(PARTITION_COL)
        writer.saveAsTable(new)
        old = None
        if self.exists():
            old = f"`{self.database}`.`{self.table}__{uuid.uuid4().hex[:12]}`"
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {old}")
        self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.name}")
        if old:
            self.spark.sql(f"DROP TABLE {old}")

    def _stage(self, df: DataFrame) -> str:
        """Write ``df`` as a staging table in the target's database; returns its name."""
        staging = f"`{self.database}`.`{self.table}__staging_{uuid.uuid4().hex[:12]}`"
        df.write.format("parquet").mode("overwrite").saveAsTable(staging)
        return staging

    def replace_groups(self, updates: DataFrame) -> dict:
        """Upsert: replace every stored row whose key occurs in ``updates`` by the update rows.

        Keys compare NULL-safe; a key's rows are replaced as a group.  Only the day
        partitions holding an update row or a replaced row are rewritten, and a
        partition left without rows is dropped.  Returns counts for reporting.
        """
        if not self.exists():
            self.overwrite(updates)
            return {"partitions_rewritten": None, "partitions_dropped": 0}
        self.finish_switch()
        stored = self._stored()
        # The update plan (an incremental dedup) is evaluated once, into a staging table;
        # the touched-day list, the layout sample and the rewrite all read that copy.
        staged = self._stage(self._with_partition(updates))
        try:
            incoming = self.spark.table(staged)
            touched_keys = incoming.select(*[F.col(k).alias(f"_u_{k}") for k in self.keys]).distinct()
            touched_keys = broadcast_if_bounded(touched_keys, MAX_BROADCAST_KEYS)
            same_key = _null_safe_keys(stored, touched_keys, self.keys, "_u_")
            survivors = stored.join(touched_keys, same_key, "left_anti")
            content = survivors.unionByName(incoming.select(*stored.columns))
            if not self.partition_by:
                folder = self._new_folder()
                self._clustered(content).write.parquet(folder)
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
                return {"partitions_rewritten": 0, "partitions_dropped": 0}
            replaced = stored.join(touched_keys, same_key, "left_semi")
            days = incoming.select(PARTITION_COL).unionByName(replaced.select(PARTITION_COL)).distinct()
            return self._replace_days(content, [r[0] for r in days.collect()])
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staged}")

    def _replace_days(self, content: DataFrame, touched: list) -> dict:
        """Write the touched days of ``content`` to a new folder and switch their partitions to it."""
        if not touched:
            return {"partitions_rewritten": 0, "partitions_dropped": 0}
        in_touched = F.col(PARTITION_COL).isin([d for d in touched if d is not None])
        if any(d is None for d in touched):
            in_touched = in_touched | F.col(PARTITION_COL).isNull()
        folder = self._new_folder()
        content = content.where(in_touched)
        self._clustered(content).write.partitionBy(PARTITION_COL).parquet(f"{folder}/rows")
        written = self.spark.read.schema(content.schema).parquet(f"{folder}/rows").select(PARTITION_COL).distinct()
        kept = {r[0] for r in written.collect()}
        plan = self.spark.createDataFrame([(d, d in kept) for d in touched], "day date, kept boolean")
        plan.coalesce(1).write.parquet(f"{folder}/days")
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{SWITCHING}' = '{folder}')")
        self.finish_switch()
        return {"partitions_rewritten": len(kept), "partitions_dropped": len(touched) - len(kept)}

    def finish_switch(self) -> None:
        """Point the partitions of a complete upsert at their new folder, if one is noted.

        Can be repeated: a switch that was interrupted is simply done again.
        """
        noted = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        folder = noted.get(SWITCHING)
        if not folder:
            return
        days = self.spark.read.parquet(f"{folder}/days").collect()
        named = {r.day: f"PARTITION ({PARTITION_COL} = {'NULL' if r.day is None else repr(r.day.isoformat())})" for r in days}
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(named.values())}")
        places = [
            f"{named[r.day]} LOCATION '{folder}/rows/{PARTITION_COL}={r.day.isoformat() if r.day else NULL_FOLDER}'" for r in days if r.kept
        ]
        if places:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(places)}")
        self.spark.sql(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ('{SWITCHING}')")
