"""The recruiting tables as an applicant-tracking system exports them.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The five source tables of the pipeline, in landing order.
RAW_TABLES = ("jobs", "candidates", "education", "applications", "workflow_events")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one recruiting table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Recruiting:
    """Lazy handles on every recruiting table of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def jobs(self) -> DataFrame:
        return self.table("jobs")

    @property
    def candidates(self) -> DataFrame:
        return self.table("candidates")

    @property
    def education(self) -> DataFrame:
        return self.table("education")

    @property
    def applications(self) -> DataFrame:
        return self.table("applications")

    @property
    def events(self) -> DataFrame:
        return self.table("workflow_events")

    @property
    def updates(self) -> DataFrame:
        return self.table("application_updates")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("event_feed_lines")
