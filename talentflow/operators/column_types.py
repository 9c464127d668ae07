"""Column types found from all values of text columns.

Each value fits a narrowest type: BIGINT, DOUBLE or STRING, each of which can also
hold what fits the one before. A column's type is the widest that any of its values
needs, so it is a plain maximum: partial results of files and tasks can be merged in
any order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ("bigint", "double", "string")
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _narrowest(value: Column) -> Column:
    """The position in TYPES of the narrowest type for a text; NULL for NULL."""
    return (F.when(value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(), 0)
            .when(value.rlike(DECIMAL_NUMBER), 1).when(value.isNotNull(), 2))


def column_types(table: DataFrame) -> dict[str, tuple[str, int]]:
    """For each text column its type and how many values it has, in one pass over the table.

    NULLs don't matter. A column without values is STRING.
    """
    names = table.columns
    quoted = [F.col(f"`{c}`") for c in names]
    row = table.agg(*[F.max(_narrowest(c)) for c in quoted], *[F.count(c) for c in quoted]).first()
    return {name: (TYPES[row[i]] if row[i] is not None else "string", row[len(names) + i]) for i, name in enumerate(names)}


def typed(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The table with each text column cast to its type. A value that doesn't fit is an error."""
    return table.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in table.columns])
