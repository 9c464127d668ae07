"""The hiring-questions report over the five loaded tables.

Spreadsheet-style loaders read common missing markers (``N/A``, ``NULL``,
``NaN``...) as NULL; the report does the same before answering: row counts
per table, open jobs, the top five departments by applications and the
candidates with more than three applications.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.text import missing_markers_to_null
from talentflow.operators import analytics
from talentflow.operators.frames import union_all


def sql_analysis_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(metric, label, value) rows answering the three hiring questions."""
    loaded = {name: missing_markers_to_null(df) for name, df in tables.items()}
    counts = analytics.table_row_counts(loaded).select(
        F.lit("row_count").alias("metric"), F.col("table_name").alias("label"),
        F.col("row_count").alias("value"))
    open_jobs = analytics.open_jobs_count(loaded["jobs"]).select(
        F.lit("open_jobs").alias("metric"), F.lit(None).cast("string").alias("label"),
        F.col("open_jobs").alias("value"))
    top = analytics.top_departments(loaded["applications"], loaded["jobs"]).select(
        F.lit("top_department").alias("metric"), F.col("department").alias("label"),
        F.col("total_apps").alias("value"))
    frequent = analytics.frequent_applicants(loaded["applications"], loaded["candidates"]).select(
        F.lit("frequent_applicant").alias("metric"), F.col("candidate_id").alias("label"),
        F.col("apps").alias("value"))
    return union_all([counts, open_jobs, top, frequent])
