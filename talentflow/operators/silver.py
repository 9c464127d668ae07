"""Silver tables: bronze rows with raw date text turned into DATE columns.

No row is filtered, trimmed or deduplicated; every other column is kept as
given.  The cleaned date column moves to the last position.  All three are
narrow projections over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date, strict_date_iso, with_clean_date

# The raw date column of each table that has a silver version.
SILVER_DATE_COLUMNS = {
    "jobs": "posted_date",
    "applications": "apply_date",
    "workflow_events": "event_timestamp",
}


def silver_jobs(jobs: DataFrame) -> DataFrame:
    return with_clean_date(jobs, "posted_date")


def silver_applications(applications: DataFrame) -> DataFrame:
    return with_clean_date(applications, "apply_date")


def silver_events(events: DataFrame) -> DataFrame:
    return with_clean_date(events, "event_timestamp")


SILVER_BUILDERS = {
    "jobs": silver_jobs,
    "applications": silver_applications,
    "workflow_events": silver_events,
}


def lenient_event_dates(events: DataFrame) -> DataFrame:
    """event_id, the raw event_timestamp text and its lenient DATE as event_date."""
    return events.select("event_id", "event_timestamp",
                         clean_date(events, "event_timestamp").alias("event_date"))


def strict_apply_dates(applications: DataFrame) -> DataFrame:
    """application_id, the raw apply_date text and its strict ISO text."""
    return applications.select("application_id", "apply_date",
                               strict_date_iso("apply_date").alias("apply_date_iso"))
