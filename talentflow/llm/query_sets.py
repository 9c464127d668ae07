"""Stated sets of queries, brought to all rows in parts of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_parts(queries: DataFrame, n_bytes: Column, most: int) -> Iterator[pa.Table]:
    """The rows of ``queries`` in tables of about ``most`` bytes, one after the other.

    ``n_bytes`` is a row's size; a row is never cut. Equal rows stay together.
    """
    total = queries.agg(F.sum(n_bytes.cast("long"))).first()[0]
    parts = max(1, ceil((total or 0) / most))
    for part in range(parts):
        yield queries.where(F.pmod(F.xxhash64(*queries.columns), F.lit(parts)) == part).toArrow()
