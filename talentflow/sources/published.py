"""Tables that change together, each change in one step.

New contents are first written to folders of their own. Publishing them appends
one small file to the record of publications, which says where each part of each
table lies. Until then readers see what was there before; a run that fails earlier
changes nothing. The record also names the runs that have finished, so that a
repeated run can be recognised.

Replaced folders stay where they are: readers may still be using them.
:meth:`PublishedTables.replaced` lists them for removal.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.sources.lake import table_exists, write_append

RECORD = "number long, run string, table_name string, part string, folder string"
WHOLE = "all"


class PublishedTables:
    """Tables under one root folder. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def record(self) -> DataFrame:
        """Every publication so far: its number, the run, and the folder of each part it wrote."""
        path = f"{self.root}/publications"
        if table_exists(self.spark, path):
            return self.spark.read.schema(RECORD).parquet(path)
        return self.spark.createDataFrame([], RECORD)

    def finished(self, run: str) -> bool:
        return not self.record().where(F.col("run") == run).isEmpty()

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each part of a table."""
        latest = self.record().where(F.col("table_name") == name).groupBy("part").agg(F.max_by("folder", "number").alias("folder"))
        return {r.part: r.folder for r in latest.collect()}

    def read(self, name: str, parts: set[str] | None = None) -> DataFrame | None:
        """A table, or only some of its parts; None if there is nothing to read."""
        folders = [folder for part, folder in sorted(self.parts(name).items()) if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, df: DataFrame, name: str) -> str:
        """Writes rows to a new folder, which isn't part of the table until it is published."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def write_parts(self, df: DataFrame, name: str, column: str) -> dict[tuple[str, str], str]:
        """Writes rows to a folder for each value of ``column``, as :meth:`publish` takes them.

        The values become folder names, so they may hold only letters, digits, ``_`` and ``-``.
        """
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        (df.withColumn("stored_part", F.col(column)).hint("rebalance", F.col("stored_part"))
         .write.partitionBy("stored_part").parquet(folder))
        if not table_exists(self.spark, folder):
            # Without rows there are no folders; an empty file keeps the columns.
            return {(name, "none"): self.write(df, name)}
        parts = [r[0] for r in self.spark.read.parquet(folder).select(column).distinct().collect()]
        return {(name, part): f"{folder}/stored_part={part}" for part in parts}

    def publish(self, run: str, folders: Mapping[tuple[str, str], str]) -> None:
        """Makes the folders the contents of (table, part), all at once, and records the run as finished."""
        number = (self.record().agg(F.max("number")).first()[0] or 0) + 1
        rows = [(number, run, name, part, folder) for (name, part), folder in folders.items()] or [(number, run, None, None, None)]
        write_append(self.spark.createDataFrame(rows, RECORD).coalesce(1), f"{self.root}/publications")

    def replaced(self) -> DataFrame:
        """(table_name, part, folder) of contents that later publications have replaced."""
        record = self.record().where(F.col("table_name").isNotNull())
        latest = record.groupBy("table_name", "part").agg(F.max("number").alias("latest"))
        return record.join(latest, ["table_name", "part"]).where("number < latest").select("table_name", "part", "folder")

