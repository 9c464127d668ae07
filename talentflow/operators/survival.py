"""How long hiring takes when those still waiting count as well."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date
from talentflow.operators.events import current_status_per_application
from talentflow.operators.hiring import first_hire_date
from talentflow.operators.keys import align_key_types

CLOSED = ("Rejected", "Withdrawn")


def waiting_times(applications: DataFrame, events: DataFrame) -> DataFrame:
    """(job_id, days, hired, pairs): how many applications to each posting were hired after, or have waited, so many days.

    An application that was turned down or withdrawn has waited until then, any other
    one until the latest event of all. Applications without a date, and those whose
    hires have none, are left out.
    """
    rows = applications.select("application_id", "job_id", clean_date(applications, "apply_date").alias("apply_date")).where("job_id IS NOT NULL AND apply_date IS NOT NULL")
    hires = first_hire_date(events).withColumn("was_hired", F.lit(True))
    closed = (current_status_per_application(events).where(F.col("current_status").isin(*CLOSED))
              .select("application_id", F.col("status_date").alias("closed_date")))
    last = events.agg(F.max(clean_date(events, "event_timestamp"))).scalar()
    joined = (rows.join(align_key_types(rows, hires, ["application_id"]), "application_id", "left")
              .join(align_key_types(rows, closed, ["application_id"]), "application_id", "left"))
    hired = F.col("hire_date").isNotNull()
    until = F.coalesce("hire_date", "closed_date", last)
    return (joined.where(hired | F.col("was_hired").isNull())
            .groupBy("job_id", F.datediff(until, "apply_date").alias("days"), hired.alias("hired")).agg(F.count("*").alias("pairs")))


def time_to_hire_survival(applications: DataFrame, events: DataFrame, jobs: DataFrame) -> DataFrame:
    """(department, days, at_risk, hired, share_waiting) for each number of days after which somebody was hired.

    at_risk: application and posting pairs that were hired after, or waited, at least
    that long; share_waiting: the estimated share still waiting after those days, the
    product of 1 - hired / at_risk over all days so far (Kaplan-Meier). The median
    time to hire is the first days with a share of 0.5 or less.

    Applications are counted per posting and day before the postings' departments are
    joined, so the windows see only as many rows as there are days.
    """
    per_job = waiting_times(applications, events)
    departments = jobs.where("job_id IS NOT NULL").groupBy("job_id", "department").agg(F.count("*").alias("rows"))
    per_day = (per_job.join(align_key_types(per_job, departments, ["job_id"]), "job_id").groupBy("department", "days")
               .agg(F.sum(F.col("pairs") * F.col("rows")).alias("leaving"),
                    F.coalesce(F.sum(F.when(F.col("hired"), F.col("pairs") * F.col("rows"))), F.lit(0)).alias("hired")))
    from_here = Window.partitionBy("department").orderBy(F.desc("days"))
    so_far = Window.partitionBy("department").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("leaving").over(from_here)).where("hired > 0")
    return (at_risk.withColumn("share_waiting", F.product(1 - F.col("hired") / F.col("at_risk")).over(so_far))
            .select("department", "days", "at_risk", "hired", "share_waiting"))
