"""The version of a job posting that was in force when an application was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date
from talentflow.operators.keys import align_key_types

VERSION = ("title", "department", "status")


def _daily_versions(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per posting its latest version of each day, and its first version of all."""
    versions = jobs.where("job_id IS NOT NULL AND updated_at IS NOT NULL").select("job_id", "updated_at", F.struct(*VERSION).alias("version"))
    # Of versions with equal times the smallest stands for all.
    once = versions.groupBy("job_id", "updated_at").agg(F.min("version").alias("version"))
    whole = F.struct("updated_at", "version")
    daily = once.groupBy("job_id", F.to_date("updated_at").alias("day")).agg(F.max_by(whole, "updated_at").alias("latest"))
    return daily, once.groupBy("job_id").agg(F.min_by(whole, "updated_at").alias("first"))


def job_version_at_application(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every application row with the title, department and status its posting had, and version_at, that version's time.

    A posting's versions are its rows in ``jobs``, dated by updated_at. In force is
    the latest one up to the end of the day of applying, or the first one if all are
    later. The four columns are NULL for unknown postings and unreadable dates.

    Versions are looked up once for each posting and day, of which there are few
    however many people apply, so a popular posting doesn't slow the search.
    """
    rows = applications.select("application_id", "job_id", "candidate_id", clean_date(applications, "apply_date").alias("apply_date"))
    daily, first = (align_key_types(rows, df, ["job_id"]) for df in _daily_versions(jobs))
    asked = rows.where("job_id IS NOT NULL AND apply_date IS NOT NULL").select("job_id", F.col("apply_date").alias("day")).distinct()
    so_far = Window.partitionBy("job_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = (asked.withColumn("latest", F.lit(None).cast(daily.schema["latest"].dataType)).withColumn("asked", F.lit(True))
            .unionByName(daily.withColumn("asked", F.lit(False))))
    found = (both.withColumn("latest", F.last("latest", ignorenulls=True).over(so_far)).where("asked")
             .join(first, "job_id").select("job_id", F.col("day").alias("apply_date"), F.coalesce("latest", "first").alias("found")))
    return (rows.join(found, ["job_id", "apply_date"], "left")
            .select("application_id", "job_id", "candidate_id", "apply_date", *[f"found.version.{c}" for c in VERSION],
                    F.col("found.updated_at").alias("version_at")))
