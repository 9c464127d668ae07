"""Reports over the status-event log.

The event log is the largest table; one replayed application may hold a
large share of its rows.  Per-application results are grouped aggregates
(partial aggregation collapses the hot key map-side), and ordered
per-application logic goes through :func:`talentflow.operators.sequence.with_previous`,
which splits a hot application over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date, keep_where
from talentflow.operators.frames import union_all
from talentflow.operators.keys import align_key_types
from talentflow.operators.sequence import with_previous


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Per (old_status, new_status) as given: rows and distinct applications."""
    return (events.groupBy("old_status", "new_status")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("application_id").alias("applications")))


def current_status_per_application(events: DataFrame) -> DataFrame:
    """Latest status per application among its dated events.

    Latest is the greatest (date, ingested_at, event_id); event_count counts
    every row of the application, undated and repeated rows included.
    """
    dated = events.select("application_id", "event_id", "ingested_at", "new_status",
                          clean_date(events, "event_timestamp").alias("event_date"))
    latest = F.max(F.when(F.col("event_date").isNotNull(),
                          F.struct("event_date", "ingested_at", "event_id", "new_status")))
    per_app = (dated.filter(F.col("application_id").isNotNull())
               .groupBy("application_id")
               .agg(latest.alias("latest"), F.count(F.lit(1)).alias("event_count")))
    return (per_app.filter(F.col("latest").isNotNull())
            .select("application_id", F.col("latest.new_status").alias("current_status"),
                    F.col("latest.event_date").alias("status_date"), "event_count"))


def orphan_events(events: DataFrame, applications: DataFrame) -> DataFrame:
    """Per application_id of events that is NULL or names no application.

    Events are aggregated per application id first, so the anti join only
    sees one row per id.
    """
    per_app = (events.groupBy("application_id")
               .agg(F.count(F.lit(1)).alias("events"),
                    F.min("ingested_at").alias("first_seen"),
                    F.max("ingested_at").alias("last_seen")))
    known = applications.select("application_id").filter(F.col("application_id").isNotNull()).distinct()
    return per_app.join(align_key_types(per_app, known, ["application_id"]), "application_id", "left_anti")


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id (redelivered copies share it), date cleaned.

    Rows equal in event_id are exact copies, so a whole-row ``distinct``
    keeps one of each; it plans as a hash aggregate (no sort of the log).
    """
    once = events.distinct()
    others = [F.col(c) for c in once.columns if c != "event_timestamp"]
    return once.select(*others, clean_date(once, "event_timestamp").alias("event_timestamp"))


def late_event_report(events: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per arrival day: events, late events, undated events and the worst lateness."""
    lateness = F.datediff(F.to_date("ingested_at"), clean_date(events, "event_timestamp"))
    return (events.select(F.to_date("ingested_at").alias("ingest_date"), lateness.alias("lateness_days"))
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lateness_days") > late_after_days).alias("late_events"),
                 F.count_if(F.col("lateness_days").isNull()).alias("undated_events"),
                 F.max("lateness_days").alias("max_lateness_days")))


def ordered_distinct_events(events: DataFrame) -> DataFrame:
    """Distinct dated events of known applications with their predecessor.

    Order within an application: cleaned date, then ingested_at, then
    event_id.  Adds prev_new_status, prev_event_date and has_prev.
    """
    once = events.select("application_id", "event_id", "ingested_at", "old_status", "new_status",
                         "event_timestamp").distinct()
    dated = keep_where(
        once.filter(F.col("application_id").isNotNull())
            .select("application_id", "event_id", "ingested_at", "old_status", "new_status",
                    clean_date(once, "event_timestamp").alias("event_date")),
        F.col("event_date").isNotNull())
    return with_previous(
        dated,
        group=["application_id"],
        order=["event_date", "ingested_at", "event_id"],
        chunk=[F.col("event_date"), F.to_date("ingested_at"), F.hour("ingested_at")],
        carry=["new_status", "event_date"],
    )


def status_chain_breaks(events: DataFrame) -> DataFrame:
    """Applications where an event's old_status differs from the previous new_status."""
    seq = ordered_distinct_events(events)
    is_break = F.col("has_prev") & ~F.col("old_status").eqNullSafe(F.col("prev_new_status"))
    return (seq.groupBy("application_id")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_break).alias("breaks"))
            .filter(F.col("breaks") > 0))


def stage_durations(events: DataFrame) -> DataFrame:
    """Per status: closed stays, their mean and longest length in days."""
    seq = ordered_distinct_events(events).filter(F.col("has_prev"))
    stays = seq.select(F.col("prev_new_status").alias("status"),
                       F.datediff("event_date", "prev_event_date").alias("days"))
    return (stays.groupBy("status")
            .agg(F.count(F.lit(1)).alias("stays"), F.avg("days").alias("avg_days"),
                 F.max("days").alias("max_days")))


def rows_with_unreadable_dates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose raw date is non-NULL but cleans to NULL, each whole as JSON in ``record``.

    ``tables`` maps a table name to (DataFrame, raw date column).
    """
    parts = []
    for name, (df, col) in tables.items():
        raw = F.col(col)
        parts.append(df.filter(raw.isNotNull() & clean_date(df, col).isNull())
                     .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                             raw.alias("raw_value"), F.to_json(F.struct(*df.columns)).alias("record")))
    return union_all(parts)


def count_unreadable_dates(rows: DataFrame) -> DataFrame:
    """Quarantined rows per table, column and raw value."""
    return rows.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def feed_log_reconciliation(feed_events: DataFrame, events: DataFrame) -> DataFrame:
    """Status changes seen by only one of the two event integrations.

    Both sides are reduced to counts per (application_id, new_status,
    event_date) first, so the outer join compares small aggregates.  One row
    per key where the counts differ: feed_events, log_events and the side
    that has more (``feed`` or ``log``).  NULL keys are compared as values.
    """
    keys = ["application_id", "new_status", "event_date"]
    feed = (feed_events.select("application_id", "new_status", "event_date")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("feed_events")))
    log = (events.select("application_id", "new_status",
                         clean_date(events, "event_timestamp").alias("event_date"))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("log_events")))
    log = align_key_types(feed, log, ["application_id"])
    cond = [feed[k].eqNullSafe(log[k]) for k in keys]
    joined = feed.join(log, cond, "full_outer").select(
        *[F.coalesce(feed[k], log[k]).alias(k) for k in keys],
        F.coalesce("feed_events", F.lit(0)).alias("feed_events"),
        F.coalesce("log_events", F.lit(0)).alias("log_events"))
    return (joined.filter(F.col("feed_events") != F.col("log_events"))
            .withColumn("more_in", F.when(F.col("feed_events") > F.col("log_events"), F.lit("feed"))
                        .otherwise(F.lit("log"))))


def unified_changes(events: DataFrame, feed_events: DataFrame) -> DataFrame:
    """One row per status change that the event log or the parsed feed reports.

    A change is an application's new status on a day; rows without one of the three
    are none. in_log and in_feed tell who reports it, first_seen_at is its earliest
    arrival in either. Partial aggregation collapses replayed applications.
    """
    rows = (events.select("application_id", "new_status", clean_date(events, "event_timestamp").alias("event_date"),
                          F.lit(True).alias("log"), F.col("ingested_at").alias("seen"))
            .unionByName(feed_events.select("application_id", "new_status", "event_date", F.lit(False).alias("log"), F.col("received_at").alias("seen"))))
    return (keep_where(rows, F.col("application_id").isNotNull() & F.col("new_status").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("application_id", "new_status", "event_date")
            .agg(F.bool_or("log").alias("in_log"), F.bool_or(~F.col("log")).alias("in_feed"), F.min("seen").alias("first_seen_at")))
