"""Lake tables: Parquet datasets addressed by path, in layers.

``<root>/bronze/<name>``, ``<root>/silver/<name>``, ``<root>/gold/<name>``
and ``<root>/quality/<name>``.  Overwrite makes reruns idempotent; append
adds rows and creates the table on first use.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "quality")
# Long texts take far less room than with Spark's default; the lowest level costs little time.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    max_records_per_file: int | None = None) -> None:
    """Replace the table at ``path`` with ``df``.

    ``df`` must not be read from ``path`` itself: Spark deletes the old files
    before the plan reads them.  Upserts go through a staging copy for that.
    """
    writer = df.write.mode("overwrite").options(**COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, creating it if missing."""
    df.write.mode("append").options(**COMPRESSION).parquet(path)


def read_path(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table is stored at ``path``; only a missing path means False."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


class Lake:
    """Layered table locations under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root}/{layer}/{name}"

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` replacing the table, then return a scan of what was written."""
        path = self.path(layer, name)
        write_overwrite(df, path, partition_by)
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        path = self.path(layer, name)
        write_append(df, path)
        return self.read(layer, name)

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        return read_path(self.spark, self.path(layer, name), schema)

    def exists(self, layer: str, name: str) -> bool:
        return table_exists(self.spark, self.path(layer, name))

    def table_names(self, layer: str) -> list[str]:
        """Names of the Parquet tables stored in one layer (a metadata listing)."""
        jvm = self.spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}")
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        return sorted(n for n in names if not n.startswith(("_", ".")) and self.exists(layer, n))

    def inventory(self) -> DataFrame | None:
        """(layer, table_name, row_count) for every table in the lake; None when empty."""
        parts = [self.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
                 for layer in LAYERS for name in self.table_names(layer)]
        if not parts:
            return None
        return reduce(DataFrame.unionByName, parts)


def run_concurrently(actions: Sequence, max_parallel: int = 4) -> list:
    """Run independent actions (table writes) as concurrent Spark jobs.

    Spark schedules jobs submitted from several threads side by side, so
    small writes fill idle cores instead of queueing; large writes simply
    share the cluster.  Results come back in order; the first failure is
    raised after all actions finish.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
