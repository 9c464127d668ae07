"""Data-quality checks on silver applications and events.

Each check yields a one-row result ``(check_name, status, details)`` as a
DataFrame, computed by Spark; nothing is pulled to the driver.  Checks that
find offending rows also expose them as an issues DataFrame.

Statuses: PASS, FAIL, WARN and INFO.  In the exported expectation suite
only PASS counts as success.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date, keep_where
from talentflow.operators.components import saved
from talentflow.operators.hiring import HIRED
from talentflow.operators.keys import align_key_types
from talentflow.session import checkpoint_root
from talentflow.sources.lake import table_exists

UNIQUENESS_CHECK = "expect_column_values_to_be_unique(application_id)"
FRESHNESS_CHECK = "expect_table_row_freshness_to_be_recent"
VOLUME_BASELINE_CHECK = "expect_table_row_count_to_have_baseline"
SEQUENCE_CHECK = "expect_event_timestamp_to_be_after_application_date"
DEFAULT_SUITE_NAME = "recruiting_data_quality_suite"
RESULT_COLUMNS = ("check_name", "status", "details")
# Ids of applications that may be sent to all tasks.
SENT_IDS = 1_000_000


def volume_check_name(tolerance: float) -> str:
    """Name of the volume check for a tolerance (20pct at the default 0.20)."""
    return f"expect_table_row_count_to_be_within_{round(tolerance * 100)}pct"


def _count_verdict(counts: DataFrame, n: Column, name: str, fail_details: str, pass_details: str) -> DataFrame:
    """One row from a one-row frame holding the offending count ``n``."""
    bad = n > 0
    return counts.select(
        F.lit(name).alias("check_name"),
        F.when(bad, F.lit("FAIL")).otherwise(F.lit("PASS")).alias("status"),
        F.when(bad, F.format_string(fail_details, n)).otherwise(F.lit(pass_details)).alias("details"))


# --- uniqueness -------------------------------------------------------------

def duplicate_keys(applications: DataFrame, key: str = "application_id") -> DataFrame:
    """Each key value (NULL included) carried by more than one row, with its row count."""
    return (applications.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def uniqueness_verdict(duplicates: DataFrame) -> DataFrame:
    counts = duplicates.agg(F.count(F.lit(1)).alias("n"))
    return _count_verdict(counts, F.col("n"), UNIQUENESS_CHECK,
                          "%d duplicate application_ids found", "application_id is unique")


def check_uniqueness(applications: DataFrame) -> DataFrame:
    """FAIL with the number of repeated ids (keys, not rows), else PASS."""
    return uniqueness_verdict(duplicate_keys(applications))


# --- freshness --------------------------------------------------------------

def check_freshness(events: DataFrame) -> DataFrame:
    """INFO with the latest cleaned event date, or None when there is none."""
    latest = events.agg(F.max(clean_date(events, "event_timestamp")).alias("latest"))
    return latest.select(
        F.lit(FRESHNESS_CHECK).alias("check_name"), F.lit("INFO").alias("status"),
        F.concat(F.lit("Latest event timestamp: "),
                 F.coalesce(F.date_format("latest", "yyyy-MM-dd"), F.lit("None"))).alias("details"))


# --- status order -----------------------------------------------------------

def _hire_events(events: DataFrame, hired_status: str) -> DataFrame:
    return events.filter((F.col("new_status") == hired_status) & F.col("application_id").isNotNull())


def hired_before_applied(applications: DataFrame, events: DataFrame, hired_status: str = HIRED) -> DataFrame:
    """Each hire event paired with an application row that it predates.

    Inner equi-join on application_id (NULL never matches, repeats multiply)
    with a strict ``<`` on the cleaned dates; same-day hires, NULL dates and
    orphan events pass.  Which applications are concerned is found first, from
    ids and dates alone; long texts of the others are never moved.
    """
    hires = _hire_events(events, hired_status)
    first = hires.select("application_id", clean_date(hires, "event_timestamp").alias("d")).groupBy("application_id").agg(F.min("d").alias("first"))
    last = (applications.select("application_id", clean_date(applications, "apply_date").alias("d"))
            .groupBy("application_id").agg(F.max("d").alias("last")))
    concerned = saved(first.join(align_key_types(first, last, ["application_id"]), "application_id").where("first < last").select("application_id"))
    if concerned.count() <= SENT_IDS:
        concerned = F.broadcast(concerned)
        hires = hires.join(concerned, "application_id", "left_semi")
        applications = applications.join(align_key_types(applications, concerned, ["application_id"]), "application_id", "left_semi")
    hires = hires.select("application_id", "event_id", "old_status", "new_status", "actor",
                         "ingested_at", "note",
                         clean_date(hires, "event_timestamp").alias("event_timestamp"))
    apps = applications.select("application_id", "job_id", "candidate_id", "source", "cover_letter",
                               "loaded_at", clean_date(applications, "apply_date").alias("apply_date"))
    return (hires.join(align_key_types(hires, apps, ["application_id"]), "application_id")
            .filter(F.col("event_timestamp") < F.col("apply_date")))


def sequence_verdict(issues: DataFrame) -> DataFrame:
    counts = issues.agg(F.count(F.lit(1)).alias("n"))
    return _count_verdict(counts, F.col("n"), SEQUENCE_CHECK,
                          "%d records failing workflow order", "Workflow ordering valid")


def check_status_sequence(applications: DataFrame, events: DataFrame, hired_status: str = HIRED) -> DataFrame:
    """FAIL with the number of (hire event, application) pairs out of order.

    Counted without materialising the pairs: hire events are counted per
    (application, date) and applications per (application, date) first, so
    a replayed application with many events collapses before the join.
    """
    hires = _hire_events(events, hired_status)
    hire_days = (keep_where(hires.select("application_id", clean_date(hires, "event_timestamp").alias("d")),
                            F.col("d").isNotNull())
                 .groupBy("application_id", "d").agg(F.count(F.lit(1)).alias("h")))
    apps = applications.filter(F.col("application_id").isNotNull())
    apply_days = (keep_where(apps.select("application_id", clean_date(apps, "apply_date").alias("a")),
                             F.col("a").isNotNull())
                  .groupBy("application_id", "a").agg(F.count(F.lit(1)).alias("k")))
    apply_days = align_key_types(hire_days, apply_days, ["application_id"])
    pairs = (hire_days.join(apply_days, "application_id").filter(F.col("d") < F.col("a"))
             .agg(F.coalesce(F.sum(F.col("h") * F.col("k")), F.lit(0)).alias("n")))
    return _count_verdict(pairs, F.col("n"), SEQUENCE_CHECK,
                          "%d records failing workflow order", "Workflow ordering valid")


# --- volume -----------------------------------------------------------------

def volume_verdict(applications: DataFrame, history: DataFrame | None, tolerance: float = 0.20) -> DataFrame:
    """Compare today's row count with the mean of all earlier recorded counts.

    One row with the result columns plus ``row_count``.  No history (or an
    empty one) gives INFO; WARN only strictly outside mean*(1 +/- tolerance).
    Count and mean come from one aggregate over the union of both inputs.
    """
    now = applications.select(F.lit(1).alias("is_now"), F.lit(None).cast("double").alias("past"))
    parts = now
    if history is not None:
        parts = now.unionByName(history.select(F.lit(0).alias("is_now"),
                                               F.col("row_count").cast("double").alias("past")))
    stats = parts.agg(F.coalesce(F.sum("is_now"), F.lit(0)).cast("long").alias("n"), F.avg("past").alias("m"))
    n, m = F.col("n"), F.col("m")
    outside = (n < m * (1 - tolerance)) | (n > m * (1 + tolerance))
    return stats.select(
        F.when(m.isNull(), F.lit(VOLUME_BASELINE_CHECK))
         .otherwise(F.lit(volume_check_name(tolerance))).alias("check_name"),
        F.when(m.isNull(), F.lit("INFO")).when(outside, F.lit("WARN"))
         .otherwise(F.lit("PASS")).alias("status"),
        F.when(m.isNull(), F.format_string("Baseline created: %d", n))
         .when(outside, F.format_string("%d deviates from baseline (%.2f)", n, m))
         .otherwise(F.lit("Row count stable")).alias("details"),
        n.alias("row_count"))


def check_volume(applications: DataFrame, history_path: str, tolerance: float = 0.20) -> DataFrame:
    """Decide against the stored history, then append today's count to it.

    The verdict is checkpointed (written to the shared checkpoint folder)
    before the append, so the new count never enters its own baseline.
    """
    spark = applications.sparkSession
    checkpoint_root(spark)
    history = spark.read.parquet(history_path) if table_exists(spark, history_path) else None
    verdict = volume_verdict(applications, history, tolerance).checkpoint(eager=True)
    verdict.select("row_count").write.mode("append").parquet(history_path)
    return verdict.select(*RESULT_COLUMNS)


# --- expectation-suite export -----------------------------------------------

def expectation_rows(summary: DataFrame) -> DataFrame:
    """position, expectation_type, success (PASS only) and notes per check."""
    return summary.select(F.col("position").cast("int").alias("position"),
                          F.col("check_name").alias("expectation_type"),
                          (F.col("status") == "PASS").alias("success"),
                          F.col("details").alias("notes"))


def suite_document(expectations: DataFrame, suite_name: str = DEFAULT_SUITE_NAME,
                   created: str | None = None) -> DataFrame:
    """One row, column ``value``: the expectation-suite JSON document.

    {expectation_suite_name, expectations: [{expectation_type, success,
    notes}] in position order, meta: {created}}.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "expectation_type", "success", "notes")))
    items = F.transform(ordered, lambda e: F.struct(e["expectation_type"].alias("expectation_type"),
                                                    e["success"].alias("success"),
                                                    e["notes"].alias("notes")))
    created_col = F.lit(created) if created is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    doc = F.struct(F.lit(suite_name).alias("expectation_suite_name"),
                   items.alias("expectations"),
                   F.struct(created_col.alias("created")).alias("meta"))
    return expectations.agg(F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


# --- candidate profiles -----------------------------------------------------

# An address with one @, something before it and a dotted domain after it.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
# Plausible phone numbers carry 7 to 15 digits whatever their layout.
PHONE_DIGITS = (7, 15)


def candidate_profile_issues(candidates: DataFrame) -> DataFrame:
    """Per profile issue: candidate rows showing it and distinct candidate ids.

    Issues: missing_email, malformed_email, missing_phone, odd_phone (digit
    count outside 7-15), missing_first_name, padded_name (leading or trailing
    spaces) and duplicate_skills (entries equal after trimming and lower-casing).
    Each row is expanded into its issues, then counted by a grouped aggregate.
    """
    email, phone = F.col("email"), F.col("phone")
    digits = F.length(F.regexp_replace(phone, "[^0-9]", ""))
    skills = F.filter(F.col("skills"), lambda s: s.isNotNull())
    folded = F.array_distinct(F.transform(skills, lambda s: F.lower(F.trim(s))))

    def padded(col: str) -> F.Column:
        return F.coalesce(F.col(col) != F.trim(F.col(col)), F.lit(False))

    issues = [
        ("missing_email", email.isNull()),
        ("malformed_email", email.isNotNull() & ~email.rlike(EMAIL_PATTERN)),
        ("missing_phone", phone.isNull()),
        ("odd_phone", phone.isNotNull() & ((digits < PHONE_DIGITS[0]) | (digits > PHONE_DIGITS[1]))),
        ("missing_first_name", F.col("first_name").isNull()),
        ("padded_name", padded("first_name") | padded("last_name")),
        ("duplicate_skills", F.coalesce(F.size(folded) < F.size(skills), F.lit(False))),
    ]
    flagged = candidates.select(
        "candidate_id", F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in issues])).alias("issue"))
    return (flagged.filter(F.col("issue").isNotNull())
            .groupBy("issue")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("candidate_id").alias("candidates")))
