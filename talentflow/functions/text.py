"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that spreadsheet-style loaders treat as a missing value.
MISSING_MARKERS = ("", "N/A", "NA", "n/a", "NULL", "null", "NaN", "None")


def missing_markers_to_null(df: DataFrame, markers: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Replace string values equal to a missing marker with NULL, in every string column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            c = F.col(field.name)
            cols.append(F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Read empty text as NULL in every string column."""
    return missing_markers_to_null(df, ("",))
