"""Small DataFrame helpers shared by operators and plans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name (UNION ALL)."""
    return reduce(DataFrame.unionByName, parts)
