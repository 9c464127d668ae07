"""Upsert (merge by key) for Parquet tables, expressed as joins.

Semantics follow SQL MERGE with "update all when matched, insert all when
not matched": every target row whose key equals a source row's key is
replaced by that source row (repeated target rows each), unmatched source
rows are inserted, other target rows stay, nothing is deleted.  Keys
compare with plain equality, so a NULL key never matches.  Two different
source rows matching one target row is an error.

A merged table is partitioned by a hash bucket of its key.  A merge reads and
rewrites only the buckets that hold keys of the source; files of other buckets
stay as they are.  The new buckets are staged beside the target and then
replace the old ones.  A failure before that leaves the target untouched; a
failure during it leaves the new buckets staged, and the next upsert on the
target puts them in place before doing anything else.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.session import checkpoint_root
from talentflow.sources.lake import table_exists, write_overwrite

# A new table gets a key bucket for so many rows.  A merge rewrites whole buckets,
# so that a few corrections to a large table leave most of it alone.
ROWS_PER_BUCKET, MOST_BUCKETS = 1_000_000, 10_000
BUCKET_COLUMN = r"merge_bucket_of_(\d+)_by_(.+)"


class UpsertError(ValueError):
    """The upsert was rejected and the target left as it was."""


def _validate(keys: Sequence[str], source: DataFrame, target: DataFrame | None) -> None:
    if not keys:
        raise UpsertError("upsert needs at least one key column")
    for name, df in (("source", source), ("target", target)):
        if df is None:
            continue
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise UpsertError(f"{name} lacks key columns {missing}")
    if target is not None:
        missing = [c for c in target.columns if c not in source.columns]
        if missing:
            raise UpsertError(f"source lacks target columns {missing}")


def _non_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def ambiguous_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that two different source rows share and that some target row carries."""
    distinct_source = source.distinct()
    shared = (distinct_source.filter(_non_null(keys)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("source_rows")).filter(F.col("source_rows") > 1))
    return shared.join(target.select(*keys).filter(_non_null(keys)).distinct(), list(keys), "left_semi")


def merge_frames(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The merged rows of ``source`` into ``target`` (no ambiguity check)."""
    _validate(keys, source, target)
    keys = list(keys)
    cols = target.columns
    source = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in cols])
    source_keys = source.select(*keys).filter(_non_null(keys)).distinct()
    target_keys = target.select(*keys).filter(_non_null(keys))
    kept = target.join(source_keys, keys, "left_anti")
    replaced = target_keys.join(source, keys, "inner").select(*cols)
    inserted = source.join(target_keys.distinct(), keys, "left_anti")
    return kept.unionByName(replaced).unionByName(inserted)


def _bucket_column(table: DataFrame) -> str | None:
    """The column that ``table`` is bucketed by; it names the number of buckets and the keys."""
    return next((c for c in table.columns if re.fullmatch(BUCKET_COLUMN, c)), None)


def _with_bucket(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    buckets = int(re.fullmatch(BUCKET_COLUMN, column)[1])
    return rows.withColumn(column, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def _without_bucket(table: DataFrame) -> DataFrame:
    column = _bucket_column(table)
    return table.drop(column) if column else table


def _write_buckets(rows: DataFrame, path: str, keys: Sequence[str], column: str) -> None:
    """Replace the table at ``path``; a large bucket is shared by several tasks."""
    bucketed = _with_bucket(rows, keys, column)
    write_overwrite(bucketed.hint("rebalance", F.col(column)), path, partition_by=(column,))
    if not table_exists(rows.sparkSession, path):
        # Without rows there are no buckets; one empty file keeps the columns.
        write_overwrite(rows, path)


def _put_in_place(spark: SparkSession, staging: str, path: str) -> None:
    """Replace the buckets of ``path`` that are staged, or all of a table bucketed otherwise.

    Doing it again changes nothing.
    """
    staged = spark.read.parquet(staging)
    column = _bucket_column(staged)
    if column is None:
        write_overwrite(staged, path)
        return
    same = table_exists(spark, path) and column in spark.read.parquet(path).columns
    (staged.write.mode("overwrite").partitionBy(column)
     .option("partitionOverwriteMode", "dynamic" if same else "static").parquet(path))


def _fs_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its commit marker exists)."""
    fs, marker = _fs_path(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def _delete_staging(spark: SparkSession, path: str) -> None:
    """Delete what this merge staged, its commit marker first: half a staging folder must not count."""
    for part in (f"{path}/_SUCCESS", path):
        fs, jvm_path = _fs_path(spark, part)
        fs.delete(jvm_path, True)


def staging_path(path: str) -> str:
    """Where changed buckets are staged before they replace those of the target."""
    return f"{path.rstrip('/')}__merge_staging"


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an upserted table, without the column it is bucketed by."""
    return _without_bucket(spark.read.parquet(path))


def upsert_table(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
                 buckets: int | None = None) -> DataFrame:
    """Merge ``source`` into the Parquet table at ``path``; create it if missing.

    Raises :class:`UpsertError` (target unchanged) for an empty key list, a
    missing column or an ambiguous match.  A merge evaluates the source once.
    ``buckets`` overrides the number of key buckets, which otherwise follows from
    the size of the table.  A table that isn't bucketed by ``keys`` yet is
    rewritten whole, once.  If an earlier run stopped while putting merged buckets
    in place, that is completed first, so a lost driver never turns into lost
    rows.  Assumes a single writer.
    """
    keys, staging = list(keys), staging_path(path)
    if _committed(spark, staging):
        _put_in_place(spark, staging, path)
    column = lambda rows: f"merge_bucket_of_{buckets or min(MOST_BUCKETS, 1 + rows.count() // ROWS_PER_BUCKET)}_by_{'_'.join(keys)}"
    if not table_exists(spark, path):
        _validate(keys, source, None)
        _write_buckets(source, path, keys, column(source))
        return read_upserted(spark, path)
    stored = spark.read.parquet(path)
    target = _without_bucket(stored)
    _validate(keys, source, target)
    checkpoint_root(spark)
    source = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns]).checkpoint()
    present = _bucket_column(stored)
    if present and re.fullmatch(BUCKET_COLUMN, present)[2] == "_".join(keys):
        bucket = present
        touched = [r[0] for r in _with_bucket(source, keys, bucket).select(bucket).distinct().collect()]
        if not touched:
            return target
        target = stored.filter(F.col(bucket).isin(touched)).drop(bucket)
    else:
        bucket = column(target)
    if ambiguous_matches(target, source, keys).limit(1).count() > 0:
        raise UpsertError(f"two different source rows match one target row on keys {keys}")
    _write_buckets(merge_frames(target, source, keys), staging, keys, bucket)
    try:
        _put_in_place(spark, staging, path)
    except Exception as exc:
        raise UpsertError(f"replacing merged buckets of {path} failed; "
                          f"they remain at {staging} and the next upsert puts them in place") from exc
    _delete_staging(spark, staging)
    return read_upserted(spark, path)


def latest_per_key(batches: DataFrame, keys: Sequence[str], order_col: str,
                   columns: Sequence[str]) -> DataFrame:
    """Collapse numbered batches to the row of the latest batch per key.

    Applying batches one after another in ``order_col`` order leaves, for
    every key, the values of the last batch that carried it; this computes
    that directly with a grouped ``max_by`` (partially aggregated, so a hot
    key is combined map-side).  Rows equal in (keys, order_col) must be
    copies.  NULL keys never match, so their rows pass through unchanged.
    """
    keys = list(keys)
    valued = batches.filter(_non_null(keys))
    latest = (valued.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order_col)).alias("_row"))
              .select("_row.*"))
    nulls = (batches.filter(~_non_null(keys)).select(order_col, *columns).distinct()
             .select(*columns))
    return latest.unionByName(nulls)
