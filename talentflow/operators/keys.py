"""Join keys that come from different sources.

CSV exports carry ids as text while JSON exports carry numbers.  Spark would
cast implicitly and, under ANSI mode, fail on the first id that is not a
number.  Aligning the right side's key type to the left side's first makes
the comparison explicit and total: text keys compare as text, and a text id
that is not a number never matches a numeric one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``right`` with each key column cast to the type of the same column in ``left``."""
    for key in keys:
        left_type = left.schema[key].dataType
        if right.schema[key].dataType == left_type:
            continue
        if isinstance(left_type, T.StringType):
            right = right.withColumn(key, F.col(key).cast("string"))
        else:
            right = right.withColumn(key, F.col(key).try_cast(left_type))
    return right
