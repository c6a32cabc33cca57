"""Check raw tables against their report's expected columns and types before loading.

Only schemas are read (Parquet footers), never rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from opsfold.feeds import LOADER_COLUMNS, FeedSpec


@dataclass(frozen=True)
class SchemaCheck:
    table: str
    missing_columns: list[str]
    extra_columns: list[str]
    mistyped_columns: list[str]
    loader_prefix: str

    @property
    def conforms(self) -> bool:
        return not self.missing_columns and not self.mistyped_columns


class SchemaMismatch(ValueError):
    pass


def check_schema(spec: FeedSpec, df: DataFrame, table: str | None = None, name_column: str = "source_table") -> SchemaCheck:
    """Compare a raw table's schema with the feed's report schema.

    Names compare case-insensitively.  Loader columns may carry a leading
    underscore or not; ``loader_prefix`` reports which form was found.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    underscored = sum(1 for n in LOADER_COLUMNS if n.lower() in actual)
    bare = sum(1 for n in LOADER_COLUMNS if n.lstrip("_").lower() in actual)
    prefix = "_" if underscored >= bare else ""
    expected: dict[str, tuple[str, T.DataType]] = {}
    for f in spec.with_(loader_prefix=prefix).raw_schema().fields:
        name = name_column if f.name == "source_table" else f.name
        expected[name.lower()] = (name, f.dataType)
    missing = sorted(name for key, (name, _) in expected.items() if key not in actual)
    extra = sorted(f.name for key, f in actual.items() if key not in expected)
    mistyped = sorted(
        actual[key].name for key, (_, dtype) in expected.items() if key in actual and actual[key].dataType != dtype
    )
    return SchemaCheck(table or spec.raw_table, missing, extra, mistyped, prefix)


def assert_conforming(spec: FeedSpec, df: DataFrame, table: str | None = None, name_column: str = "source_table") -> None:
    """Stop a feed load whose raw table lacks a column or carries a wrong type."""
    check = check_schema(spec, df, table, name_column)
    if not check.conforms:
        raise SchemaMismatch(
            f"{check.table}: missing {check.missing_columns}, mistyped {check.mistyped_columns}"
        )


CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("extra_columns", T.ArrayType(T.StringType())),
        T.StructField("mistyped_columns", T.ArrayType(T.StringType())),
        T.StructField("loader_prefix", T.StringType()),
    ]
)


def schema_report(spark: SparkSession, checks: list[SchemaCheck]) -> DataFrame:
    rows = [(c.table, c.missing_columns, c.extra_columns, c.mistyped_columns, c.loader_prefix) for c in checks]
    return spark.createDataFrame(rows, CHECK_SCHEMA)
