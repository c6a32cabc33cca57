"""Sources with drifted schemas: number types widen, everything else stops the load."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.feeds import FEEDS
from opsfold.plans.loads import feed_target, load_sources, scratch_database
from opsfold.sources.drift import SourceMismatch, widest

SPEC = FEEDS["inventory"]


def source(spark, stock, **changes):
    schema = SPEC.raw_schema()
    values = {"Facility": "F", "ItemSkuCode": "007", "Inventory": stock, "MRP": Decimal("1.5"), "_loader_batch_runtime": 1, "Updated": "2024-01-01 00:00:00"}
    df = spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema).drop("source_table")
    for name, kind in changes.items():
        df = df.withColumn(name, F.col(name).cast(kind))
    return df


def test_widest():
    whole, money = T.LongType(), T.DecimalType(18, 4)
    assert widest(whole, T.DecimalType(24, 2)) == T.DecimalType(24, 2)
    assert widest(money, T.DecimalType(24, 6)) == T.DecimalType(24, 6)
    assert widest(T.IntegerType(), whole) == whole
    assert widest(whole, money) == T.DecimalType(23, 4)
    assert widest(T.DecimalType(38, 0), money) is None and widest(whole, T.StringType()) is None


def test_number_types_widen_and_columns_match_by_name(spark):
    wide = source(spark, 5, Inventory="decimal(24,2)", MRP="decimal(24,6)")
    odd = source(spark, 7)
    odd = odd.select(*[F.col(c).alias(c.lower()) for c in reversed(odd.columns)], F.lit("x").alias("Region"))
    target = feed_target(spark, SPEC, scratch_database(spark))
    load_sources(target, SPEC, {"A_US_x_InventorySnapshot": wide, "A_IN_x_InventorySnapshot": odd, "A_UK_x_InventorySnapshot": source(spark, 9)})
    stored = target.read()
    assert stored.schema["Inventory"].dataType == T.DecimalType(24, 2) and stored.schema["MRP"].dataType == T.DecimalType(24, 6)
    assert sorted((r.store, r.Inventory, r.ItemSkuCode) for r in stored.collect()) == [("IN", 7, "007"), ("UK", 9, "007"), ("US", 5, "007")]


@pytest.mark.parametrize("broken", [lambda df: df.drop("Facility"), lambda df: df.withColumn("Inventory", F.lit("007"))])
def test_other_differences_stop_the_load(spark, broken):
    target = feed_target(spark, SPEC, scratch_database(spark))
    with pytest.raises(SourceMismatch, match="B_US_x_InventorySnapshot .*(Facility|Inventory)"):
        load_sources(target, SPEC, {"A_US_x_InventorySnapshot": source(spark, 1), "B_US_x_InventorySnapshot": broken(source(spark, 2))})
    assert not target.exists()
