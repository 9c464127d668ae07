"""Every version of a table's rows through numbered correction batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def version_history(original: DataFrame, batches: DataFrame, key: str, batch_col: str, columns: Sequence[str]) -> DataFrame:
    """Each distinct row with the batch that brought it and the batch that replaced it.

    ``valid_from`` is NULL for rows of ``original``, ``valid_to`` for rows that
    are still there.  A correction equal to the stored row starts no version.
    Within a batch, rows of one key must be copies.  A NULL key matches
    nothing: such rows are added and stay.  A key has at most one row per
    batch, so the windows stay small even for a key that is corrected often.
    """
    columns = list(columns)
    row = F.struct(*columns)
    first_rows = original.select(F.col(key).alias("_key"), row.alias("row")).distinct()
    sent = batches.select(F.col(key).alias("_key"), F.col(batch_col).alias("batch"), row.alias("row")).distinct()
    in_order = Window.partitionBy("_key").orderBy("batch")
    starts = (sent.filter(F.col("_key").isNotNull())
              .withColumn("before", F.lag("row").over(in_order))
              .filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("row")))
              .select("_key", "row", "batch", F.lead("batch").over(in_order).alias("valid_to"),
                      F.col("before").isNull().alias("is_first")))
    unkeyed = (sent.filter(F.col("_key").isNull()).groupBy("_key", "row").agg(F.min("batch").alias("batch"))
               .select("_key", "row", "batch", F.lit(None).cast(sent.schema["batch"].dataType).alias("valid_to"),
                       F.lit(True).alias("is_first")))
    first = starts.filter("is_first").select("_key", F.col("row").alias("new_row"), "batch", "valid_to")
    replaced = F.when(F.col("row").eqNullSafe(F.col("new_row")), F.col("valid_to")).otherwise(F.col("batch"))
    kept = first_rows.join(first, "_key", "left").select(
        "row", F.lit(None).cast(sent.schema["batch"].dataType).alias("valid_from"), replaced.alias("valid_to"))
    stored = first_rows.select(F.col("_key").alias("_stored_key"), F.col("row").alias("stored_row"))
    repeats = (F.col("is_first") & F.col("_key").eqNullSafe(F.col("_stored_key")) & F.col("row").eqNullSafe(F.col("stored_row")))
    brought = starts.unionByName(unkeyed).join(stored, repeats, "left_anti").select(
        "row", F.col("batch").alias("valid_from"), "valid_to")
    return kept.unionByName(brought).select("row.*", "valid_from", "valid_to")


def as_of_batch(history: DataFrame, batch: int) -> DataFrame:
    """The distinct rows as they were after ``batch``."""
    there = F.col("valid_from").isNull() | (F.col("valid_from") <= batch)
    return history.filter(there & (F.col("valid_to").isNull() | (F.col("valid_to") > batch))).drop("valid_from", "valid_to")
