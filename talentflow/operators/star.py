"""Star schema: three dimensions and two facts with natural keys.

Dimensions and facts are projections of silver (bronze for candidates), so
they keep every row; the date dimension is the only one that aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date


def dim_job(jobs: DataFrame) -> DataFrame:
    """job_id, title, department and the cleaned posted_date of every job row."""
    return jobs.select("job_id", "title", "department",
                       clean_date(jobs, "posted_date").alias("posted_date"))


def dim_candidate(candidates: DataFrame) -> DataFrame:
    """Six columns of the bronze candidates; skills keeps its list type."""
    return candidates.select("candidate_id", "first_name", "last_name", "email", "phone", "skills")


def fact_applications(applications: DataFrame) -> DataFrame:
    return applications.select("application_id", "job_id", "candidate_id",
                               clean_date(applications, "apply_date").alias("apply_date"))


def fact_workflow_events(events: DataFrame) -> DataFrame:
    return events.select("application_id", "old_status", "new_status",
                         clean_date(events, "event_timestamp").alias("event_timestamp"))


def date_key(date_col) -> F.Column:
    """Integer yyyyMMdd key of a DATE."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def dim_date(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct cleaned dates seen in applications and events, with their key.

    Not a full calendar: posting dates and unseen days are absent.  One row
    with both columns NULL stands for the NULL date when any exists.  Each
    side is deduplicated before the union, so partial aggregation shrinks
    the input to the number of distinct days before any shuffle.
    """
    apply_days = applications.select(clean_date(applications, "apply_date").alias("date_value")).distinct()
    event_days = events.select(clean_date(events, "event_timestamp").alias("date_value")).distinct()
    days = apply_days.unionByName(event_days).distinct()
    return days.select("date_value", date_key(F.col("date_value")).alias("date_key"))
