"""Flatten nested order data: native arrays, or the same lists held as JSON text.

Native arrays keep a parent that has no elements (one row with NULL position),
as a lateral left join would.  JSON lists drop such parents, as a lateral inner
join would; pass ``outer=True`` to keep them.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.sinks.target import shared_folder


def unnest_array(df: DataFrame, column: str, pos_col: str, elem_col: str, outer: bool = True) -> DataFrame:
    """One row per element of ``column`` with its 1-based position."""
    fn = F.posexplode_outer if outer else F.posexplode
    exploded = df.select("*", fn(F.col(column)).alias("_pos", elem_col)).drop(column)
    return exploded.withColumn(pos_col, (F.col("_pos") + 1).cast("int")).drop("_pos")


def unnest_nested(
    df: DataFrame, parent_elem: str, child_field: str, pos_col: str, elem_col: str, outer: bool = True
) -> DataFrame:
    """Unnest an array field of an element that is already unnested; can be chained."""
    staged = df.withColumn("_child", F.col(parent_elem).getField(child_field))
    return unnest_array(staged, "_child", pos_col, elem_col, outer)


def _list_of(text: F.Column, element: T.DataType) -> F.Column:
    parsed = F.from_json(text, T.ArrayType(element), {"mode": "FAILFAST"})
    problem = F.concat(F.lit("not a JSON array: "), F.substring(text, 1, 100))
    return F.when(text.isNull() | text.rlike(r"^\s*\["), parsed).otherwise(F.raise_error(problem))


def parse_json_array(column: str, element: T.DataType) -> F.Column:
    """Parse JSON text into an array; text that is not a JSON array raises."""
    return _list_of(F.col(column), element)


def flatten_json(
    df: DataFrame, column: str, element: T.DataType, pos_col: str, elem_col: str, outer: bool = False
) -> DataFrame:
    """Parse a JSON array held as text and flatten it to one row per element."""
    staged = df.withColumn("_parsed", parse_json_array(column, element)).drop(column)
    return unnest_array(staged, "_parsed", pos_col, elem_col, outer)


def flatten_json_nested(
    df: DataFrame,
    parent_elem: str,
    child_field: str,
    element: T.DataType,
    pos_col: str,
    elem_col: str,
    outer: bool = False,
) -> DataFrame:
    """Flatten a field of an already flattened JSON element.

    The field may be a parsed array or JSON text of its own; text is parsed first.
    """
    child = F.col(parent_elem).getField(child_field)
    field_type = df.select(child.alias("_c")).schema["_c"].dataType
    if isinstance(field_type, T.StringType):
        child = _list_of(child, element)
    staged = df.withColumn("_child", child)
    return unnest_array(staged, "_child", pos_col, elem_col, outer)


def flatten_json_values(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """One row per string, number, boolean or null in JSON text of any structure, with its path.

    Returns ``keys``, ``path`` (as in ``[0].taxes[1].amount``) and ``value`` as text, NULL for a JSON null.
    Values are unpacked level by level until none is nested, so no field has to be declared.
    NULL text and empty lists and objects give no row; text that is not JSON raises an error.
    """
    shared_folder(df.sparkSession)
    level = df.where(F.col(column).isNotNull()).select(*keys, F.lit("").alias("path"), F.parse_json(column).alias("value"))
    leaves = []
    while True:
        level = level.withColumn("nested", F.schema_of_variant("value").rlike("^(ARRAY|OBJECT)<")).checkpoint()
        text = F.when(~F.is_variant_null("value"), F.variant_get("value", "$", "string"))
        leaves.append(level.where(~F.col("nested")).select(*keys, "path", text.alias("value")))
        inner = level.where("nested")
        if inner.isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        parts = df.sparkSession.tvf.variant_explode(F.col("value").outer())
        inner = inner.lateralJoin(parts.toDF("pos", "key", "part"))
        field = F.concat(F.when(F.col("path") == "", "").otherwise("."), "key")
        step = F.coalesce(field, F.concat(F.lit("["), F.col("pos").cast("string"), F.lit("]")))
        level = inner.select(*keys, F.concat("path", step).alias("path"), F.col("part").alias("value"))
