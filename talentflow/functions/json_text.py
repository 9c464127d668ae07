"""Encoding of nested values as flat, text-only columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Encode every array column as JSON array text; other columns stay.

    An empty list becomes ``[]`` and a NULL list stays NULL.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level ``parent<sep>child`` columns.

    Arrays are kept as they are (not exploded).
    """
    def walk(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                yield from walk(prefix + [field.name], field.dataType)
        else:
            yield prefix

    cols = []
    for field in df.schema.fields:
        for path in walk([field.name], field.dataType):
            ref = F.col(".".join(f"`{p}`" for p in path))
            cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)
