"""How far applications get, and where they stand month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentflow.functions.dates import clean_date, keep_where
from talentflow.operators.keys import align_key_types

# Funnel columns and the status, exactly as written in events, that each counts.
STAGES = {"screening": "Screening", "interview": "Interview", "offer": "Offer", "hired": "Hired"}


def hiring_funnel(applications: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct applications per stage reached: overall, per department, per department and channel.

    Applications are paired with the job rows they name; those without one drop
    out.  Events are reduced to one row of flags per application before the
    join, so a replayed application is small by then.
    """
    reached = (events.filter(F.col("new_status").isin(*STAGES.values()) & F.col("application_id").isNotNull())
               .groupBy("application_id")
               .agg(*[F.max((F.col("new_status") == status).cast("long")).alias(name) for name, status in STAGES.items()]))
    apps = applications.select("application_id", "job_id", "source").distinct()
    departments = align_key_types(apps, jobs.select("job_id", "department").distinct(), ["job_id"])
    none = F.lit(None).cast("string")

    def group(level, department, source):
        return F.struct(F.lit(level).alias("level"), department.alias("department"), source.alias("source"))

    groups = F.array(group("all", none, none), group("department", F.col("department"), none),
                     group("department_source", F.col("department"), F.col("source")))
    members = (apps.join(departments, "job_id").select("application_id", F.inline(groups)).distinct())
    members = members.join(align_key_types(members, reached, ["application_id"]), "application_id", "left")
    return (members.groupBy("level", "department", "source")
            .agg(F.count("application_id").alias("applications"),
                 *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in STAGES]))


def month_end_status_counts(events: DataFrame) -> DataFrame:
    """Applications per status at the end of each month, from the first event's month to the last's.

    Each application is reduced to its last status per month.  It enters that
    status then and leaves it in the next month that has events of it.  Entries
    and exits are added up per status and month, which leaves a small table for
    the running totals.
    """
    dated = keep_where(events.filter(F.col("application_id").isNotNull())
                       .select("application_id", "ingested_at", "event_id", "new_status",
                               clean_date(events, "event_timestamp").alias("event_date")),
                       F.col("event_date").isNotNull())
    last = (dated.groupBy("application_id", F.trunc("event_date", "month").alias("month"))
            .agg(F.max(F.struct("event_date", "ingested_at", "event_id", "new_status")).alias("last"))
            .select("application_id", "month", F.col("last.new_status").alias("status")))
    following = F.lead("month").over(Window.partitionBy("application_id").orderBy("month"))
    moves = (last.withColumn("left", following)
             .select("status", F.inline(F.array(F.struct(F.col("month"), F.lit(1).alias("change")),
                                                F.struct(F.col("left").alias("month"), F.lit(-1).alias("change")))))
             .filter(F.col("month").isNotNull())
             .groupBy("status", "month").agg(F.sum("change").alias("change")))
    by_status = Window.partitionBy("status").orderBy("month")
    standing = (moves.withColumn("applications", F.sum("change").over(by_status))
                .withColumn("next", F.lead("month").over(by_status))
                .withColumn("final", F.max("month").over(Window.partitionBy())))
    until = F.coalesce(F.add_months("next", -1), F.col("final"))
    return (standing.filter(F.col("applications") > 0)
            .select(F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "status", "applications")
            .select(F.last_day("month").alias("month_end"), "status", "applications"))
