"""Hiring questions and reports over applications, jobs and candidates.

Joins between applications and a dimension multiply rows (pairs), exactly
as a SQL inner join does.  Wherever only counts are needed, the large side
is aggregated per join key first and the small aggregates are joined: the
result is the same pair count, but a hot job or candidate (the evergreen
posting, a serial applicant) is collapsed by map-side partial aggregation
instead of landing in one join task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentflow.operators.frames import union_all
from talentflow.operators.keys import align_key_types

OPEN = "Open"

# Precision (log2 of the register count) of the HLL sketches used for
# estimated distinct counts: about 0.8% relative standard error, and exact
# for small groups.
HLL_LG_CONFIG_K = 14


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count (all rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(parts)


def open_jobs_count(jobs: DataFrame, open_status: str = OPEN) -> DataFrame:
    """One row: the job rows whose status is exactly ``Open``."""
    return (jobs.filter(F.col("status") == open_status)
            .agg(F.count(F.lit(1)).alias("open_jobs")))


def open_jobs_by_department(jobs: DataFrame, open_status: str = OPEN) -> DataFrame:
    return (jobs.filter(F.col("status") == open_status)
            .groupBy("department").agg(F.count(F.lit(1)).alias("open_jobs")))


def department_application_counts(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pairs of applications and jobs with equal job_id, per department.

    total_apps counts pairs with a non-NULL application_id.  Unknown and
    NULL job ids drop out; department text is grouped as given.
    """
    per_job = (applications.filter(F.col("job_id").isNotNull())
               .groupBy("job_id").agg(F.count("application_id").alias("apps")))
    jobs_k = jobs.select("job_id", "department").filter(F.col("job_id").isNotNull())
    return (per_job.join(align_key_types(per_job, jobs_k, ["job_id"]), "job_id")
            .groupBy("department").agg(F.sum("apps").alias("total_apps")))


def top_departments(applications: DataFrame, jobs: DataFrame, k: int = 5) -> DataFrame:
    """The k departments with most applications; ties by name, NULL last.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject),
    so no global sort happens.
    """
    counts = department_application_counts(applications, jobs)
    top = counts.orderBy(F.col("total_apps").desc(), F.col("department").asc_nulls_last()).limit(k)
    order = Window.orderBy(F.col("total_apps").desc(), F.col("department").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "department", "total_apps")


def frequent_applicants(applications: DataFrame, candidates: DataFrame, min_apps: int = 3) -> DataFrame:
    """Candidates with more than ``min_apps`` application/candidate pairs with a job_id.

    Pairs multiply: a candidate listed twice doubles its count.  Distinct
    jobs are not required.  Names come from the smallest (first_name,
    last_name) pair among the candidate's rows, NULL first.
    """
    apps = (applications.filter(F.col("candidate_id").isNotNull())
            .groupBy("candidate_id").agg(F.count("job_id").alias("with_job")))
    copies = (candidates.filter(F.col("candidate_id").isNotNull())
              .groupBy("candidate_id").agg(F.count(F.lit(1)).alias("copies")))
    frequent = (apps.join(align_key_types(apps, copies, ["candidate_id"]), "candidate_id")
                .select("candidate_id", (F.col("with_job") * F.col("copies")).alias("apps"))
                .filter(F.col("apps") > min_apps))
    # Names are picked only for the frequent candidates: the struct minimum
    # is a sort-based aggregate, so it should not run over every candidate.
    names = (candidates.join(align_key_types(candidates, frequent.select("candidate_id"), ["candidate_id"]),
                             "candidate_id", "left_semi")
             .groupBy("candidate_id").agg(F.min(F.struct("first_name", "last_name")).alias("name")))
    return frequent.join(align_key_types(frequent, names, ["candidate_id"]), "candidate_id").select(
        "candidate_id", F.col("name.first_name").alias("first_name"),
        F.col("name.last_name").alias("last_name"), "apps")


def applications_unknown_job(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Application rows whose job_id is NULL or names no job row.

    A left-anti join: the job side is a key-only projection that the planner
    broadcasts when its measured size allows, else adaptive execution splits
    the skewed job keys of the applications side.
    """
    known = jobs.select("job_id").filter(F.col("job_id").isNotNull()).distinct()
    orphans = applications.join(align_key_types(applications, known, ["job_id"]), "job_id", "left_anti")
    return orphans.select(
        "application_id", "job_id", "candidate_id", "apply_date",
        F.when(F.col("job_id").isNull(), F.lit("missing_job_id"))
         .otherwise(F.lit("unknown_job_id")).alias("reason"))


def candidate_application_summary(per_application: DataFrame) -> DataFrame:
    """Per candidate: applications, distinct jobs, hires, first and last apply date."""
    return (per_application.filter(F.col("candidate_id").isNotNull())
            .groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.countDistinct("job_id").alias("distinct_jobs"),
                 F.count("hire_date").alias("hires"),
                 F.min("apply_date").alias("first_apply"),
                 F.max("apply_date").alias("last_apply")))


def duplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Candidate ids listed more than once, with how their copies differ.

    Repeated ids are found with a partial aggregate first; the distinct
    counts then run only over the rows of those ids.
    """
    repeated = (candidates.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1))
    rows = candidates.join(repeated.select("candidate_id"), "candidate_id", "left_semi")
    whole_row = F.struct(*[F.col(c) for c in candidates.columns])
    stats = (rows.groupBy("candidate_id")
             .agg(F.countDistinct(whole_row).alias("distinct_rows"),
                  (F.countDistinct("email")
                   + F.max(F.when(F.col("email").isNull(), 1).otherwise(0))).alias("distinct_emails")))
    return (repeated.join(stats, "candidate_id")
            .select("candidate_id", "row_count", "distinct_rows",
                    F.col("distinct_emails").cast("long").alias("distinct_emails")))


def _sketch(col: str) -> F.Column:
    return F.hll_sketch_agg(F.col(col), HLL_LG_CONFIG_K)


def approx_applicants_per_job(applications: DataFrame) -> DataFrame:
    """Per job_id seen in applications: exact rows and estimated distinct applicants."""
    return (applications.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.hll_sketch_estimate(_sketch("candidate_id")).cast("double").alias("distinct_applicants")))


def approx_distinct_candidates_per_department(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per department: exact pair count and estimated distinct candidates.

    One mergeable HLL sketch per job is built from the applications (map-side
    partial aggregation), joined to the job table and unioned per
    department, so no candidate id is shuffled by department.
    """
    per_job = (applications.filter(F.col("job_id").isNotNull())
               .groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("rows"), _sketch("candidate_id").alias("sketch")))
    jobs_k = jobs.select("job_id", "department").filter(F.col("job_id").isNotNull())
    return (per_job.join(align_key_types(per_job, jobs_k, ["job_id"]), "job_id")
            .groupBy("department")
            .agg(F.sum("rows").alias("pairs"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_candidates")))


def job_status_history(jobs: DataFrame, open_status: str = OPEN) -> DataFrame:
    """Per job_id: versions exported, distinct statuses, first and last update, current status.

    The export repeats a posting with another status or update time; the
    current status is that of the latest ``updated_at`` (ties: the greatest
    status text).  A grouped aggregate, so a posting with many versions is
    combined map-side.
    """
    latest = F.max(F.struct("updated_at", "status"))
    return (jobs.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.countDistinct("status").alias("distinct_statuses"),
                 F.min("updated_at").alias("first_updated"),
                 F.max("updated_at").alias("last_updated"),
                 latest.alias("latest"))
            .select("job_id", "versions", "distinct_statuses", "first_updated", "last_updated",
                    F.col("latest.status").alias("current_status"),
                    F.coalesce(F.col("latest.status") == open_status, F.lit(False)).alias("open_now")))
