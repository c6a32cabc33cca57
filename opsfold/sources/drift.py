"""Union of source tables whose schemas have drifted apart.

Columns are matched by name, whatever their case or place, and extra ones are left out.
Number types may differ: the union takes the narrowest type that holds every value of all
of them.  Anything else that differs from the report stops the load, before a union could
turn text into numbers or fill a missing column with NULLs.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsfold.feeds import LOADER_COLUMNS, LOADER_TYPES, TYPE_CODES, FeedSpec

INTEGER_DIGITS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}
MOST_DIGITS = 38


class SourceMismatch(ValueError):
    """A source table cannot join its feed."""


def _digits(kind: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the point of an exact number type."""
    if isinstance(kind, T.DecimalType):
        return kind.precision - kind.scale, kind.scale
    return (INTEGER_DIGITS[kind], 0) if kind in INTEGER_DIGITS else None


def widest(one: T.DataType, other: T.DataType) -> T.DataType | None:
    """The narrowest type that holds every value of both, or None if there is none."""
    if one == other:
        return one
    a, b = _digits(one), _digits(other)
    if a is None or b is None:
        return None
    if one in INTEGER_DIGITS and other in INTEGER_DIGITS:
        return max(one, other, key=INTEGER_DIGITS.get)
    whole, fraction = max(a[0], b[0]), max(a[1], b[1])
    return T.DecimalType(whole + fraction, fraction) if whole + fraction <= MOST_DIGITS else None


def consolidate(spec: FeedSpec, sources: Mapping[str, DataFrame], name_column: str = "source_table") -> DataFrame:
    """Rows of all ``sources`` (table name to rows) of a feed, each tagged with its table's name.

    A source that lacks a column, or holds something else than the report does (such as text in
    a number column), raises :class:`SourceMismatch` with the source and the column.
    """
    wanted = [(name, TYPE_CODES[code]) for name, code in spec.columns] + list(zip(LOADER_COLUMNS, LOADER_TYPES))
    fields = {source: {f.name.lower(): f for f in df.schema} for source, df in sources.items()}
    kinds: dict[str, T.DataType] = {}
    found: dict[tuple[str, str], str] = {}
    for name, expected in wanted:
        for source, present in fields.items():
            field = present.get(name.lower()) or (present.get(name.lstrip("_").lower()) if name in LOADER_COLUMNS else None)
            if field is None:
                raise SourceMismatch(f"{source} has no column {name}")
            if widest(field.dataType, expected) is None:
                raise SourceMismatch(f"{source} holds {field.dataType.simpleString()} in {name}, not {expected.simpleString()}")
            kind = widest(kinds.get(name, field.dataType), field.dataType)
            if kind is None:
                raise SourceMismatch(f"{source} holds {field.dataType.simpleString()} in {name}, which has no common type with the other sources")
            kinds[name], found[source, name] = kind, field.name
    frames = [
        df.select(F.lit(source).alias(name_column), *[F.col(f"`{found[source, name]}`").cast(kinds[name]).alias(name) for name, _ in wanted])
        for source, df in sources.items()
    ]
    while len(frames) > 1:  # a balanced union keeps the plan shallow
        frames = [reduce(DataFrame.union, frames[i : i + 2]) for i in range(0, len(frames), 2)]
    return frames[0]
