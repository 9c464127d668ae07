"""Issues found while applications and status events arrive.

* Hires dated before their application. Either side may come first, however long the
  other takes, so a table beside the checkpoint keeps the id, the date and the arrival
  time of each application and of each hire event. Spark joins what a batch adds to that
  table, so memory doesn't limit how much has arrived.
* Applications that stand still: a table beside the checkpoint keeps the last arrival and
  the latest status of each application. The clock is the arrival time of the events, so
  a replay gives the same alerts.

Every batch reads the table of its job and writes it anew, so triggers should be far enough
apart for that. A restart neither loses nor repeats a row: a batch that is repeated leaves
out what it has reported already.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentflow.functions.dates import clean_date
from talentflow.operators.hiring import HIRED
from talentflow.operators.keys import align_key_types
from talentflow.sources.lake import table_exists, write_append, write_overwrite

ENDED = ("Hired", "Rejected", "Withdrawn")


def _start_batches(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _dated_arrivals(applications: DataFrame, events: DataFrame, hired_status: str) -> DataFrame:
    """(application_id, event_id, day, arrived): hire events, and applications as rows with ``applied``. Undated ones predate nothing."""
    hires = events.filter(F.col("new_status") == hired_status).select(
        "application_id", "event_id", clean_date(events, "event_timestamp").alias("day"), F.col("ingested_at").alias("arrived"), F.lit(False).alias("applied"))
    applied = applications.select(
        "application_id", clean_date(applications, "apply_date").alias("day"), F.col("loaded_at").alias("arrived"), F.lit(True).alias("applied"))
    both = hires.unionByName(align_key_types(hires, applied, ["application_id"]), allowMissingColumns=True)
    return both.where("application_id IS NOT NULL AND day IS NOT NULL")


def new_early_hires(arrivals: DataFrame) -> DataFrame:
    """A row for each hire event and application of the same id that it predates, if either of them is ``new``."""
    hires = arrivals.where("NOT applied").select("application_id", "event_id", F.col("day").alias("event_timestamp"), F.col("arrived").alias("ingested_at"), "new")
    applied = arrivals.where("applied").select("application_id", F.col("day").alias("apply_date"), F.col("arrived").alias("loaded_at"), F.col("new").alias("new_too"))
    return (hires.join(applied, "application_id").where("event_timestamp < apply_date AND (new OR new_too)")
            .select("application_id", "event_id", "apply_date", "event_timestamp", F.greatest("loaded_at", "ingested_at").alias("found_at")))


def start_hired_before_applied(applications: DataFrame, events: DataFrame, issues_path: str, checkpoint: str,
                               available_now: bool = True, hired_status: str = HIRED) -> StreamingQuery:
    """Append the pairs to an issue table as soon as both have arrived, with the number of the ``batch`` that found them."""

    def match(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Two tables in turn: a batch that is repeated finds the one before it unchanged.
        tables = [f"{checkpoint}/arrivals/{n % 2}" for n in (number - 1, number)]
        arrivals = batch.withColumn("new", F.lit(True))
        if number:
            arrivals = arrivals.unionByName(spark.read.parquet(tables[0]).withColumn("new", F.lit(False)))
        write_overwrite(arrivals, tables[1])
        found = new_early_hires(spark.read.parquet(tables[1])).withColumn("batch", F.lit(number).cast("long"))
        if table_exists(spark, issues_path):
            found = found.exceptAll(spark.read.parquet(issues_path).where(F.col("batch") == number).select(found.columns))
        write_append(found, issues_path)

    return _start_batches(_dated_arrivals(applications, events, hired_status), match, checkpoint, available_now)


def _arrived(events: DataFrame, patience: dt.timedelta) -> DataFrame:
    """(application_id, first, last, dated): arrivals that lie within half of ``patience``, taken together.

    No standstill can lie between them, and an application with very many events has few such rows.
    """
    span = max(1, patience // dt.timedelta(microseconds=2))
    day = clean_date(events, "event_timestamp")
    dated = F.when(day.isNotNull(), F.struct(day.alias("day"), "ingested_at", "event_id", F.col("new_status").alias("status")))
    return (events.where("ingested_at IS NOT NULL")
            .groupBy("application_id", F.floor(F.unix_micros(F.col("ingested_at").cast("timestamp")) / span).alias("span"))
            .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.max(dated).alias("dated")).drop("span"))


def follow_applications(events: DataFrame, known: DataFrame | None, patience: dt.timedelta) -> DataFrame:
    """(application_id, last, dated, alerted, newest, alert): how applications stand after more ``events``.

    Rows with ``newest`` are the next call's ``known``; those with ``alert`` are new
    standstills. Events without an application only move the clock.
    """
    rows = _arrived(events, patience).withColumns({"alerted": F.lit(False), "new": F.lit(True)})
    clock = events.agg(F.max("ingested_at").alias("clock"))
    if known is not None:
        before = known.where("newest").select("application_id", F.col("last").alias("first"), "last", "dated", "alerted", F.lit(False).alias("new"))
        rows = before.unionByName(rows)
        clock = clock.unionByName(before.agg(F.max("last").alias("clock"))).agg(F.max("clock").alias("clock"))
    now = F.lit(clock.first().clock)
    order = W.partitionBy("application_id").orderBy("new", "first")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.select(
        "application_id", F.max("last").over(so_far).alias("last"), F.max("dated").over(so_far).alias("dated"), F.lead("first").over(order).alias("next"),
        F.first("alerted").over(so_far).alias("alerted"), F.first("last").over(so_far).alias("before"))
    # An alert given before holds until a later event arrives.
    alerted = F.col("alerted") & (F.col("last") == F.col("before"))
    still = F.coalesce("next", now) > F.col("last") + F.lit(patience)
    open_still = F.col("application_id").isNotNull() & ~F.coalesce(F.col("dated.status").isin(*ENDED), F.lit(False))
    return (rows.select("application_id", "last", "dated", (alerted | still).alias("alerted"), F.col("next").isNull().alias("newest"),
                        (still & ~alerted & open_still).alias("alert"))
            .where("newest OR alert"))


def start_stalled_applications(events: DataFrame, alerts_path: str, checkpoint: str, patience: dt.timedelta = dt.timedelta(days=30),
                               available_now: bool = True) -> StreamingQuery:
    """Append (application_id, status, last_arrival, alert_at) to a table whenever no event of an application has arrived for ``patience``.

    Applications whose latest status is one of ENDED don't count, redelivered events
    change nothing. ``events`` must come in the order of ingested_at, give or take a batch.
    """

    def follow(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Two tables in turn: a batch that is repeated finds the one before it unchanged.
        tables = [f"{checkpoint}/applications/{n % 2}" for n in (number - 1, number)]
        write_overwrite(follow_applications(batch, spark.read.parquet(tables[0]) if number else None, patience), tables[1])
        found = spark.read.parquet(tables[1]).where("alert").select(
            "application_id", F.col("dated.status").alias("status"), F.col("last").alias("last_arrival"), (F.col("last") + F.lit(patience)).alias("alert_at"))
        if table_exists(spark, alerts_path):
            found = found.join(spark.read.parquet(alerts_path), ["application_id", "last_arrival"], "left_anti").select(found.columns)
        write_append(found, alerts_path)

    return _start_batches(events, follow, checkpoint, available_now)
