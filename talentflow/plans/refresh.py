"""Brings silver and the gold time-to-hire table up to date with what has newly arrived.

A run reads only its arrivals in full. It adds them to silver, works out which
applications get an earlier hire date from them, and rewrites only those parts of
the gold table that hold such applications. Parts are the months of applying within
one run, so that late events touch few of them. Everything that a run writes is
published in one step.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators import events as event_ops
from talentflow.operators import hiring, silver, star
from talentflow.sources.published import PublishedTables

APPLICATIONS, EVENTS, FIRST_HIRES, TIME_TO_HIRE = "silver_applications", "silver_events", "first_hires", "metric_time_to_hire"


def _not_stored_yet(tables: PublishedTables, events: DataFrame) -> DataFrame:
    """Events without the copies of those in silver.

    A copy has the arrival time of its original, so only stored events of the same times are looked at.
    """
    events = event_ops.dedup_events(silver.silver_events(events))
    stored = tables.read(EVENTS)
    first, last = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if stored is None or first is None:
        return events
    same_time = stored.where(F.col("ingested_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    return events.join(same_time.select("event_id"), "event_id", "left_anti").select(*events.columns)


def _earlier_hires(tables: PublishedTables, events: DataFrame) -> DataFrame:
    """Applications that ``events`` give their first or an earlier hire date."""
    hires = hiring.first_hire_date(events).where("hire_date IS NOT NULL")
    known = tables.read(FIRST_HIRES)
    if known is None:
        return hires
    before = known.groupBy("application_id").agg(F.min("hire_date").alias("before"))
    return hires.join(before, "application_id", "left").where("before IS NULL OR hire_date < before").select("application_id", "hire_date")


def _time_to_hire(facts: DataFrame, hires: DataFrame, run: str) -> DataFrame:
    """Gold rows of new applications, with the part of the table that they go to."""
    month = F.coalesce(F.date_format("apply_date", "yyyy-MM"), F.lit("undated"))
    return (facts.join(hires, "application_id", "left")
            .withColumn("time_to_hire_days", F.datediff("hire_date", "apply_date"))
            .withColumn("part", F.concat(month, F.lit(f"_{run}"))))


def _parts_to_change(gold: DataFrame, hires: DataFrame) -> set[str]:
    """The parts of the gold table with applications that ``hires`` give another hire date."""
    earlier = hires.select("application_id", F.col("hire_date").alias("new_date"))
    changed = gold.select("application_id", "part", "hire_date").join(earlier, "application_id").where("hire_date IS NULL OR new_date < hire_date")
    return {r.part for r in changed.select("part").distinct().collect()}


def _with_new_hires(gold: DataFrame, hires: DataFrame) -> DataFrame:
    joined = gold.join(hires.select("application_id", F.col("hire_date").alias("new_date")), "application_id", "left")
    return (joined.withColumn("hire_date", F.least("hire_date", "new_date"))
            .withColumn("time_to_hire_days", F.datediff("hire_date", "apply_date")).select(*gold.columns))


def refresh(tables: PublishedTables, run: str, applications: DataFrame, events: DataFrame) -> None:
    """Takes in the applications and status events that have arrived since the last run.

    ``run`` names these arrivals (letters, digits, ``_`` and ``-``); a run that has
    finished isn't repeated. An event may arrive before its application. Repeated rows
    of applications are kept, each event is stored once.
    """
    if not re.fullmatch(r"[\w-]+", run):
        raise ValueError(f"run {run!r} may hold only letters, digits, _ and -")
    if tables.finished(run):
        return
    new = {(APPLICATIONS, run): tables.write(silver.silver_applications(applications), APPLICATIONS),
           (EVENTS, run): tables.write(_not_stored_yet(tables, events), EVENTS)}
    read = tables.spark.read.parquet
    new[FIRST_HIRES, run] = tables.write(_earlier_hires(tables, read(new[EVENTS, run])), FIRST_HIRES)
    hires = read(new[FIRST_HIRES, run])
    known = tables.read(FIRST_HIRES)
    first = hires if known is None else known.unionByName(hires).groupBy("application_id").agg(F.min("hire_date").alias("hire_date"))
    rows = _time_to_hire(star.fact_applications(read(new[APPLICATIONS, run])), first, run)
    gold = tables.read(TIME_TO_HIRE)
    change = _parts_to_change(gold, hires) if gold is not None else set()
    if change:
        rows = rows.unionByName(_with_new_hires(tables.read(TIME_TO_HIRE, change), hires))
    tables.publish(run, new | tables.write_parts(rows, TIME_TO_HIRE, "part"))


def time_to_hire(tables: PublishedTables) -> DataFrame:
    """The gold time-to-hire table as of the last run."""
    return tables.read(TIME_TO_HIRE).drop("part")


def _next_quarter(day: dt.date) -> dt.date:
    month = day.month + 3
    return dt.date(day.year + (month > 12), (month - 1) % 12 + 1, 1)


def refresh_by_quarter(tables: PublishedTables, applications: DataFrame, events: DataFrame, first_end: dt.date) -> None:
    """Catches up with long histories: one run for all that arrived before ``first_end``, then one for each three months.

    Applications arrive at their loaded_at, events at their ingested_at.
    """
    latest = applications.agg(F.max("loaded_at").alias("at")).unionByName(events.agg(F.max("ingested_at").alias("at"))).agg(F.max("at")).first()[0]
    start, end = None, first_end
    while start is None or latest is not None and start <= latest.date():

        def arrived(time: str):
            before = F.col(time) < F.lit(end).cast("timestamp_ntz")
            return before if start is None else before & (F.col(time) >= F.lit(start).cast("timestamp_ntz"))

        refresh(tables, f"before-{end}", applications.where(arrived("loaded_at")), events.where(arrived("ingested_at")))
        start, end = end, _next_quarter(end)
