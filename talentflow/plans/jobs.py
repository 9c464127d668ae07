"""Runnable jobs over a folder of recruiting tables.

Each job takes a session and the folder that holds the Parquet tables
(``jobs``, ``candidates``, ``education``, ``applications``,
``workflow_events``, ``application_updates``, ``event_feed_lines``) and
returns a DataFrame.  Jobs that store tables write them under a fresh
folder inside the session's shared checkpoint folder and return what they
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentflow.functions.json_text import arrays_to_json, flatten_structs as flatten_nested
from talentflow.operators import (analytics, education, events as event_ops, funnel, hiring, history, identities, job_versions,
                                  model, quality, silver, star, survival, upsert)
from talentflow.operators.components import saved
from talentflow.plans import erasure, landing, load_checks, pipeline, refresh
from talentflow.plans.reports import sql_analysis_report as answer_hiring_questions
from talentflow.session import new_work_dir
from talentflow.sources.feed import feed_events, parse_feed, parse_feed_lines, scan_json_lines
from talentflow.sources.lake import Lake, read_path, write_append, write_overwrite
from talentflow.sources.published import WHOLE, PublishedTables
from talentflow.sources.tables import RAW_TABLES, Recruiting, table_path

MERGE_COLUMNS = ("application_id", "job_id", "candidate_id", "apply_date", "source")


def _lake(spark: SparkSession, label: str) -> Lake:
    return Lake(spark, new_work_dir(spark, label))


def _silver(data: Recruiting) -> dict[str, DataFrame]:
    return {"jobs": silver.silver_jobs(data.jobs),
            "applications": silver.silver_applications(data.applications),
            "workflow_events": silver.silver_events(data.events)}


# --- cleaning ---------------------------------------------------------------

def normalize_date_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Each status event's raw date text beside its lenient DATE (time of day ignored)."""
    return silver.lenient_event_dates(Recruiting(spark, folder).events)


def normalize_date_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's raw apply date beside its ISO text under the exact-format rule."""
    return silver.strict_apply_dates(Recruiting(spark, folder).applications)


def skills_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with the skills list encoded as JSON array text, for text-only stores."""
    cands = Recruiting(spark, folder).candidates
    return arrays_to_json(cands.select("candidate_id", "first_name", "last_name", "email", "phone", "skills"))


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates as a flat text-friendly table: nested profile fields become
    ``profile.<field>`` columns and list columns JSON text."""
    return flatten_nested(arrays_to_json(Recruiting(spark, folder).candidates))


def silver_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Job postings with posted_date as a DATE; every row and other column kept."""
    return silver.silver_jobs(Recruiting(spark, folder).jobs)


def silver_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with apply_date as a DATE; every row and other column kept."""
    return silver.silver_applications(Recruiting(spark, folder).applications)


def silver_workflow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Status events with event_timestamp as a DATE; every row and other column kept."""
    return silver.silver_events(Recruiting(spark, folder).events)


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three silver tables and report rows and unreadable dates per table."""
    data = Recruiting(spark, folder)
    bronze = {"jobs": data.jobs, "applications": data.applications, "workflow_events": data.events}
    return pipeline.build_silver(_lake(spark, "silver"), bronze)


# --- star schema ------------------------------------------------------------

def dim_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job dimension: identity, title, department and cleaned posting date per job row."""
    return star.dim_job(Recruiting(spark, folder).jobs)


def dim_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate dimension: identity, names, contacts and the skills list per candidate row."""
    return star.dim_candidate(Recruiting(spark, folder).candidates)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the days seen in applications and events, keyed yyyyMMdd."""
    data = Recruiting(spark, folder)
    return star.dim_date(data.applications, data.events)


def fact_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Application fact: job, candidate and cleaned apply date per application row."""
    return star.fact_applications(Recruiting(spark, folder).applications)


def fact_workflow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Workflow fact: old and new status and cleaned date per status event."""
    return star.fact_workflow_events(Recruiting(spark, folder).events)


def metric_time_to_hire(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold time-to-hire table built from the fact tables and read it back."""
    data = Recruiting(spark, folder)
    metric = pipeline.metric_time_to_hire(star.fact_applications(data.applications),
                                          star.fact_workflow_events(data.events))
    return _lake(spark, "gold").overwrite(metric, "gold", "metric_time_to_hire")


def build_gold_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, then the star schema and gold time-to-hire table; report their row counts."""
    data = Recruiting(spark, folder)
    lake = _lake(spark, "gold-star")
    pipeline.build_silver(lake, {"jobs": data.jobs, "applications": data.applications,
                                 "workflow_events": data.events})
    return pipeline.build_gold_star(lake, pipeline.read_silver(lake), data.candidates)


def daily_applications_and_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Applications and first hires per day of the date dimension."""
    data = Recruiting(spark, folder)
    apps = star.fact_applications(data.applications)
    per_day = apps.groupBy(F.col("apply_date").alias("date_value")).agg(F.count(F.lit(1)).alias("applications"))
    hires = (hiring.first_hire_date(data.events)
             .groupBy(F.col("hire_date").alias("date_value")).agg(F.count(F.lit(1)).alias("hires")))
    days = star.dim_date(data.applications, data.events).filter(F.col("date_value").isNotNull())
    return (days.join(per_day, "date_value", "left").join(hires, "date_value", "left")
            .select("date_key", "date_value",
                    F.coalesce("applications", F.lit(0)).alias("applications"),
                    F.coalesce("hires", F.lit(0)).alias("hires")))


# --- time to hire -----------------------------------------------------------

def _per_application(data: Recruiting) -> DataFrame:
    return hiring.time_to_hire_per_application(data.applications, data.events)


def first_hire_date(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest hire date per application from the status events."""
    return hiring.first_hire_date(Recruiting(spark, folder).events)


def time_to_hire_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """Days from applying to the first hire for every application row."""
    return _per_application(Recruiting(spark, folder))


def time_to_hire_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days to hire per job_id, unhired applications excluded from the mean."""
    return hiring.time_to_hire_per_job(_per_application(Recruiting(spark, folder)))


def time_to_hire_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Mean days to hire per department over applications (not over job means)."""
    data = Recruiting(spark, folder)
    return hiring.time_to_hire_per_department(_per_application(data), data.jobs)


def time_to_hire_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-application, per-job and per-department time-to-hire tables."""
    return pipeline.time_to_hire_metrics(_lake(spark, "metrics"), _silver(Recruiting(spark, folder)))


def time_to_hire_by_apply_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly apply cohorts: applications, hires and mean days to hire."""
    return hiring.time_to_hire_by_apply_month(_per_application(Recruiting(spark, folder)))


def hires_by_department_month(spark: SparkSession, folder: str) -> DataFrame:
    """First hires per department and month of hire, with mean days to hire."""
    data = Recruiting(spark, folder)
    return hiring.hires_by_department_month(_per_application(data), data.jobs)


def approx_time_to_hire_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of days to hire per department."""
    data = Recruiting(spark, folder)
    return hiring.time_to_hire_quantiles(_per_application(data), data.jobs)


# --- hiring questions -------------------------------------------------------

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the five source tables."""
    data = Recruiting(spark, folder)
    return analytics.table_row_counts({name: data.table(name) for name in RAW_TABLES})


def open_jobs_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of job rows whose status is exactly Open."""
    return analytics.open_jobs_count(Recruiting(spark, folder).jobs)


def open_jobs_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Open job rows per department."""
    return analytics.open_jobs_by_department(Recruiting(spark, folder).jobs)


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    """The five departments drawing the most applications."""
    data = Recruiting(spark, folder)
    return analytics.top_departments(data.applications, data.jobs)


def department_application_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per department for every department."""
    data = Recruiting(spark, folder)
    return analytics.department_application_counts(data.applications, data.jobs)


def frequent_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates with more than three applications that name a job."""
    data = Recruiting(spark, folder)
    return analytics.frequent_applicants(data.applications, data.candidates)


def sql_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, open jobs, top departments and frequent applicants in one report."""
    data = Recruiting(spark, folder)
    return answer_hiring_questions({name: data.table(name) for name in RAW_TABLES})


def job_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per job posting: versions, statuses, first and last update, current status."""
    return analytics.job_status_history(Recruiting(spark, folder).jobs)


def applications_unknown_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose job_id is missing or names no job posting."""
    data = Recruiting(spark, folder)
    return analytics.applications_unknown_job(data.applications, data.jobs)


def candidate_application_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate: applications, distinct jobs, hires, first and last apply date."""
    return analytics.candidate_application_summary(_per_application(Recruiting(spark, folder)))


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate ids listed more than once, with how their copies differ."""
    return analytics.duplicate_candidates(Recruiting(spark, folder).candidates)


def approx_applicants_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job_id: application rows and estimated distinct applicants."""
    return analytics.approx_applicants_per_job(Recruiting(spark, folder).applications)


def approx_distinct_candidates_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: application/job pairs and estimated distinct candidates."""
    data = Recruiting(spark, folder)
    return analytics.approx_distinct_candidates_per_department(data.applications, data.jobs)


def link_candidate_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate ids that belong to one person, by shared email address."""
    return identities.link_candidate_identities(Recruiting(spark, folder).candidates)


def hiring_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that reach each hiring stage: overall, per department, per department and channel."""
    data = Recruiting(spark, folder)
    return funnel.hiring_funnel(data.applications, data.jobs, data.events)


# --- event log --------------------------------------------------------------

def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each (old, new) status change occurs, and in how many applications."""
    return event_ops.status_transition_counts(Recruiting(spark, folder).events)


def current_status_per_application(spark: SparkSession, folder: str) -> DataFrame:
    """The latest dated status of each application."""
    return event_ops.current_status_per_application(Recruiting(spark, folder).events)


def month_end_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per status at the end of every month."""
    return funnel.month_end_status_counts(Recruiting(spark, folder).events)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events naming no loaded application, per application id."""
    data = Recruiting(spark, folder)
    return event_ops.orphan_events(data.events, data.applications)


def dedup_events_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver events with redelivered copies removed and read them back."""
    deduped = event_ops.dedup_events(Recruiting(spark, folder).events)
    return _lake(spark, "dedup").overwrite(deduped, "silver", "workflow_events_dedup")


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: events, late and undated events, and the worst lateness."""
    return event_ops.late_event_report(Recruiting(spark, folder).events)


def status_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose consecutive events do not chain (old status differs from the previous new status)."""
    return event_ops.status_chain_breaks(Recruiting(spark, folder).events)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per status: count, mean and longest days before the next status change."""
    return event_ops.stage_durations(Recruiting(spark, folder).events)


def events_partitioned_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver events partitioned by event date and report rows per stored partition."""
    lake = _lake(spark, "events-by-date")
    path = lake.path("silver", "workflow_events_by_date")
    write_events_by_date(silver.silver_events(Recruiting(spark, folder).events), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


# Tasks that share the events of one day when they are stored by date.
DAY_PARTS = 2


def write_events_by_date(silver_events: DataFrame, path: str) -> None:
    """Store silver events partitioned by event date (NULL dates in one partition).

    Each day is dealt to ``DAY_PARTS`` tasks by event id, and the days are spread
    over as many tasks as a shuffle has.  A day so has at most that many files,
    and neither a busy day nor many quiet ones wait for a single writer.
    """
    by_day = silver_events.withColumnRenamed("event_timestamp", "event_date")
    tasks = int(silver_events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("event_id"), F.lit(DAY_PARTS))
    write_overwrite(by_day.repartition(tasks, "event_date", part), path, partition_by=("event_date",))


def events_between(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Stored events of a date range; only the partitions of those days are read."""
    return spark.read.parquet(path).filter(F.col("event_date").between(F.lit(first_day).cast("date"),
                                                                       F.lit(last_day).cast("date")))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows whose dates can't be read, and count them per raw value."""
    data = Recruiting(spark, folder)
    rows = event_ops.rows_with_unreadable_dates({
        "jobs": (data.jobs, "posted_date"),
        "applications": (data.applications, "apply_date"),
        "workflow_events": (data.events, "event_timestamp"),
    })
    stored = _lake(spark, "date-quarantine").overwrite(rows, "quality", "unparseable_dates")
    return event_ops.count_unreadable_dates(stored)


# --- quality ----------------------------------------------------------------

def check_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: is application_id unique in silver applications."""
    return quality.check_uniqueness(silver.silver_applications(Recruiting(spark, folder).applications))


def duplicate_application_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the uniqueness issue table (repeated ids with their row counts)."""
    dups = quality.duplicate_keys(Recruiting(spark, folder).applications)
    return _lake(spark, "quality").overwrite(dups, "quality", "duplicate_application_ids")


def candidate_profile_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows and ids per profile issue (contacts, names, skills)."""
    return quality.candidate_profile_issues(Recruiting(spark, folder).candidates)


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: the latest event date (informational)."""
    return quality.check_freshness(Recruiting(spark, folder).events)


def check_status_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: hire events dated before their application."""
    data = Recruiting(spark, folder)
    return quality.check_status_sequence(data.applications, data.events)


def hired_before_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Write the status-order issue table (hire event and application pairs out of order)."""
    data = Recruiting(spark, folder)
    issues = quality.hired_before_applied(data.applications, data.events)
    return _lake(spark, "quality").overwrite(issues, "quality", "hired_before_applied")


def _stored_silver(lake: Lake, data: Recruiting) -> tuple[DataFrame, DataFrame]:
    """Silver applications and events, written first so that no check cleans dates again."""
    return (lake.overwrite(silver.silver_applications(data.applications), "silver", "applications"),
            lake.overwrite(silver.silver_events(data.events), "silver", "workflow_events"))


def quality_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four checks in order and store summary, issues, history and JSON report."""
    lake = _lake(spark, "quality")
    return pipeline.quality_run(lake, *_stored_silver(lake, Recruiting(spark, folder)))


def quality_export(spark: SparkSession, folder: str) -> DataFrame:
    """The expectation-suite rows of a quality run, also written as one JSON document."""
    lake = _lake(spark, "quality")
    summary = pipeline.quality_run(lake, *_stored_silver(lake, Recruiting(spark, folder)))
    return quality.expectation_rows(summary)


def daily_volume_check(spark: SparkSession, folder: str, tolerance: float = 0.20) -> DataFrame:
    """The volume check replayed per load day against the mean of all earlier days.

    The window runs over the per-day counts (one row per day), not rows.
    """
    apps = Recruiting(spark, folder).applications
    per_day = apps.groupBy(F.to_date("loaded_at").alias("load_date")).agg(F.count(F.lit(1)).alias("row_count"))
    earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    with_base = per_day.withColumn("baseline", F.avg("row_count").over(earlier))
    n, m = F.col("row_count"), F.col("baseline")
    status = (F.when(m.isNull(), F.lit("INFO"))
              .when((n < m * (1 - tolerance)) | (n > m * (1 + tolerance)), F.lit("WARN"))
              .otherwise(F.lit("PASS")))
    return with_base.select("load_date", "row_count", "baseline", status.alias("status"))


# --- upsert -----------------------------------------------------------------

def _target_applications(data: Recruiting) -> DataFrame:
    return data.applications.select(*MERGE_COLUMNS)


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the first correction batch to the applications table."""
    data = Recruiting(spark, folder)
    path = _lake(spark, "upsert").path("silver", "applications_merged")
    upsert.upsert_table(spark, path, _target_applications(data), ["application_id"])
    first_batch = data.updates.filter(F.col("batch_no") == 1).select(*MERGE_COLUMNS).distinct()
    return upsert.upsert_table(spark, path, first_batch, ["application_id"])


def merge_application_updates(spark: SparkSession, lake: Lake, data: Recruiting) -> DataFrame:
    """Merge every correction batch, in batch order, into the applications table."""
    path = lake.path("silver", "applications_merged")
    upsert.upsert_table(spark, path, _target_applications(data), ["application_id"])
    latest = upsert.latest_per_key(data.updates, ["application_id"], "batch_no", MERGE_COLUMNS)
    return upsert.upsert_table(spark, path, latest, ["application_id"])


def upsert_application_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every correction batch into the applications table by application_id."""
    return merge_application_updates(spark, _lake(spark, "upsert"), Recruiting(spark, folder))


def refresh_time_to_hire_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the corrections, then rewrite time-to-hire per job."""
    data = Recruiting(spark, folder)
    lake = _lake(spark, "refresh")
    merged = merge_application_updates(spark, lake, data)
    per_job = hiring.days_to_hire_per_job_after_merge(merged, data.events)
    return lake.overwrite(per_job, "gold", "metric_time_to_hire_per_job")


def application_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every version of each application through the correction batches.

    :func:`talentflow.operators.history.as_of_batch` reads the table as of a batch.
    """
    data = Recruiting(spark, folder)
    versions = history.version_history(data.applications, data.updates, "application_id", "batch_no", MERGE_COLUMNS)
    return _lake(spark, "history").overwrite(versions, "silver", "application_history")


# --- tables and feed --------------------------------------------------------

def table_overwrite_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write applications twice in overwrite mode and read the table back."""
    apps = Recruiting(spark, folder).applications
    path = _lake(spark, "roundtrip").path("bronze", "applications")
    write_overwrite(apps, path)
    write_overwrite(apps, path)
    return spark.read.parquet(path)


def append_batches(updates: DataFrame, path: str, batch_col: str = "batch_no") -> None:
    """Append each batch to the landing table at ``path`` in ascending batch order.

    The first append creates the table.  Only the list of batch numbers
    comes to the driver.  The input is persisted once, so the per-batch
    appends do not each scan the whole source.
    """
    cached = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbers = [r[0] for r in cached.select(batch_col).distinct().orderBy(batch_col).collect()]
        for number in numbers:
            write_append(cached.filter(F.col(batch_col) == number), path)
    finally:
        cached.unpersist()


def table_append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land each correction batch by appending, in batch order."""
    updates = Recruiting(spark, folder).updates
    path = _lake(spark, "landing").path("bronze", "application_updates")
    append_batches(updates, path)
    return spark.read.parquet(path)


def scan_json_lines_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw feed lines as JSON Lines, keeping unreadable lines as corrupt records."""
    return scan_json_lines(Recruiting(spark, folder).feed_lines)


def ingest_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed into typed events and write them; quarantine lines that are not one JSON object."""
    parsed = parse_feed(Recruiting(spark, folder).feed_lines)
    path = _lake(spark, "feed").path("bronze", "feed")
    write_overwrite(parsed, path, partition_by=("outcome",))
    return feed_events(read_path(spark, path, parsed.schema))


def feed_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes present in the JSON-lines feed or the event log but not equally in both."""
    data = Recruiting(spark, folder)
    feed_events, _ = parse_feed_lines(data.feed_lines)
    return event_ops.feed_log_reconciliation(feed_events, data.events)


def education_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Education rows per folded degree and field of study."""
    return education.education_degree_summary(Recruiting(spark, folder).education)


# --- model ------------------------------------------------------------------

def hire_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a hire-outcome model on earlier applications and score all, later ones held out."""
    data = Recruiting(spark, folder)
    features = model.hire_features(data.applications, data.jobs, data.events)
    return model.train_and_score(features)


# --- keeping tables up to date ----------------------------------------------

def refresh_lake_incrementally(spark: SparkSession, folder: str) -> DataFrame:
    """The gold time-to-hire table after taking in the arrivals quarter by quarter."""
    data = Recruiting(spark, folder)
    tables = PublishedTables(spark, new_work_dir(spark, "refreshed-lake"))
    refresh.refresh_by_quarter(tables, data.applications, data.events, dt.date(2024, 7, 1))
    return refresh.time_to_hire(tables)


def duplicate_ids_across_loads(spark: SparkSession, folder: str) -> DataFrame:
    """New, returning and repeated application ids of each quarterly load, checked as it arrives."""
    tables = PublishedTables(spark, new_work_dir(spark, "load-checks"))
    return load_checks.check_quarterly_loads(tables, Recruiting(spark, folder).applications)


def land_damaged_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw event lines in bronze, with unknown keys, mistyped values and unreadable lines."""
    tables = PublishedTables(spark, new_work_dir(spark, "event-lines"))
    return landing.land_event_lines(tables, "event_lines", "first", Recruiting(spark, folder).feed_lines.select("line_id", "line"))


def erase_inactive_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the personal data of candidates inactive since 2023; rows erased and left per table."""
    tables = PublishedTables(spark, new_work_dir(spark, "erasure"))
    tables.publish("as-exported", {(name, WHOLE): table_path(folder, name) for name in erasure.TABLES})
    return erasure.erase_inactive(tables, "erase-2023-01-01", dt.date(2023, 1, 1))


# --- versions and waiting times ---------------------------------------------

def job_version_at_application(spark: SparkSession, folder: str) -> DataFrame:
    """Each application with the version of its posting that was in force when it was made."""
    data = Recruiting(spark, folder)
    return job_versions.job_version_at_application(data.applications, data.jobs)


def time_to_hire_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per department and day, the estimated share of applications still waiting to be hired."""
    data = Recruiting(spark, folder)
    return survival.time_to_hire_survival(data.applications, data.events, data.jobs)


def unify_event_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write one history of status changes from the event log and the feed, each change once."""
    data = Recruiting(spark, folder)
    events, _ = parse_feed_lines(data.feed_lines)
    return _lake(spark, "unified").overwrite(event_ops.unified_changes(data.events, events), "silver", "status_changes")


def merge_candidate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write one profile per person, merged from all candidate ids that share an email address."""
    data = Recruiting(spark, folder)
    people = saved(identities.link_candidate_identities(data.candidates))
    merged = identities.merge_candidate_profiles(data.candidates, data.applications, people)
    return _lake(spark, "profiles").overwrite(merged, "silver", "people")


# --- declared expectations ----------------------------------------------------

STATUSES = ["Applied", "Screening", "Interview", "Offer", "Hired", "Rejected", "Withdrawn"]
EXPECTATIONS = [
    {"table": "applications", "column": "application_id", "expect": "unique"},
    {"table": "applications", "column": "job_id", "expect": "not_null"},
    {"table": "applications", "column": "job_id", "expect": "references", "values": ["jobs", "job_id"]},
    {"table": "applications", "column": "candidate_id", "expect": "references", "values": ["candidates", "candidate_id"]},
    {"table": "workflow_events", "column": "application_id", "expect": "references", "values": ["applications", "application_id"]},
    {"table": "workflow_events", "column": "new_status", "expect": "in_set", "values": STATUSES},
    {"table": "workflow_events", "column": "event_timestamp", "expect": "is_date"},
    {"table": "education", "column": "gpa", "expect": "between", "values": [0, 4]},
]


def run_declared_expectations(spark: SparkSession, folder: str) -> DataFrame:
    """Check the tables against EXPECTATIONS; write the failing rows and the verdicts."""
    data = Recruiting(spark, folder)
    return pipeline.run_expectations(_lake(spark, "expectations"), {name: data.table(name) for name in RAW_TABLES}, EXPECTATIONS)
