"""Previous row within an ordered group, without one task per group.

A window ``lag`` partitioned by the group key sends each whole group to one
task.  Status events are keyed by application and one replayed application
may hold a large share of all events, so a plain window cannot scale.

Here each group is cut into ordered chunks (for events: event day and the
hour of arrival).  ``lag`` runs per (group, chunk), which spreads a hot
group over many tasks.  The first row of each chunk takes the last row of
the preceding chunk instead; each chunk's last row is marked by ``lead`` in
the same window, and a small window over those chunk summaries finds the
preceding one.
The result equals a ``lag`` over the whole ordered group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  chunk: Sequence[Column], carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry`` and ``has_prev``.

    ``order`` columns must be non-NULL and give a total order within a group;
    ``chunk`` expressions must be non-NULL and non-decreasing along that
    order (they are computed from the order columns).
    """
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    base = df.select("*", *[c.alias(n) for c, n in zip(chunk, chunk_names)])
    key = [*group, *chunk_names]

    in_chunk = Window.partitionBy(*key).orderBy(*order)
    local = (base.withColumn("_pos", F.row_number().over(in_chunk))
             .withColumn("_is_last", F.lead(F.lit(True)).over(in_chunk).isNull()))
    for c in carry:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(in_chunk))

    # One row per chunk (its last row), then the previous chunk's last row
    # by a window over chunk summaries, which are small even for a hot group.
    last = local.filter(F.col("_is_last")).select(
        *key, F.struct(*[F.col(c).alias(f"_c_{c}") for c in carry]).alias("_last"))
    across = Window.partitionBy(*group).orderBy(*chunk_names)
    boundary = last.select(*key, F.lag("_last").over(across).alias("_prev_last"))

    joined = local.join(boundary, key, "left")
    first_in_chunk = F.col("_pos") == 1
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(first_in_chunk, F.col(f"_prev_last._c_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn("has_prev", ~first_in_chunk | F.col("_prev_last").isNotNull())
    drop = ["_pos", "_is_last", "_prev_last", *chunk_names, *[f"_lag_{c}" for c in carry]]
    return out.drop(*drop)
