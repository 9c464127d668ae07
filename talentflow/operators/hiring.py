"""Time-to-hire: first hire per application and its roll-ups.

Scale notes.  Status events are the largest table and one replayed
application may hold a large share of them.  The first hire is therefore a
grouped ``min`` (partial aggregation on the map side collapses a hot
application before the shuffle) and never a window.  Roll-ups by job or
department aggregate per job first and only then join the small job table,
so the skewed applications side is never shuffled on the job key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentflow.functions.dates import clean_date, with_clean_date
from talentflow.operators.keys import align_key_types

HIRED = "Hired"


def first_hire_date(events: DataFrame, hired_status: str = HIRED) -> DataFrame:
    """Earliest cleaned date of an exactly-``Hired`` event per application.

    Later statuses do not undo a hire; NULL dates are ignored (NULL when all
    are NULL); orphan applications are included; repeated events change
    nothing.  The status filter reaches the Parquet scan.
    """
    hires = events.filter((F.col("new_status") == hired_status) & F.col("application_id").isNotNull())
    return (hires
            .select("application_id", clean_date(events, "event_timestamp").alias("event_date"))
            .groupBy("application_id")
            .agg(F.min("event_date").alias("hire_date")))


def time_to_hire_per_application(applications: DataFrame, events: DataFrame,
                                 hired_status: str = HIRED) -> DataFrame:
    """Every silver application row with hire_date and time_to_hire_days.

    Days are hire_date minus apply_date in calendar days; NULL when either is
    NULL; zero and negative values are kept.  The hire side is one row per
    application, so the left join cannot multiply application rows.
    """
    silver = with_clean_date(applications, "apply_date")
    hires = align_key_types(silver, first_hire_date(events, hired_status), ["application_id"])
    return (silver.join(hires, "application_id", "left")
            .withColumn("time_to_hire_days", F.datediff("hire_date", "apply_date")))


def time_to_hire_per_job(per_application: DataFrame) -> DataFrame:
    """Mean days to hire per job_id (NULL and unknown ids are groups too)."""
    return (per_application.groupBy("job_id")
            .agg(F.avg("time_to_hire_days").alias("avg_time_to_hire_days")))


def _per_job_sums(per_application: DataFrame, *extra_keys) -> DataFrame:
    """Per job (and extra keys): sum and count of non-NULL days, and row counts."""
    days = F.col("time_to_hire_days")
    return (per_application.filter(F.col("job_id").isNotNull())
            .groupBy("job_id", *extra_keys)
            .agg(F.sum(days).alias("days_sum"), F.count(days).alias("days_n"),
                 F.count(F.lit(1)).alias("rows"), F.count("hire_date").alias("hired")))


def _job_departments(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_id", "department").filter(F.col("job_id").isNotNull())


def time_to_hire_per_department(per_application: DataFrame, jobs: DataFrame) -> DataFrame:
    """Mean days to hire per department over application/job pairs.

    Pairs every per-application row with every job row of equal job_id (a
    job listed twice counts its applications twice).  This is a mean over
    applications, not a mean of job means: the per-job sums and counts are
    added per department before dividing.
    """
    per_job = _per_job_sums(per_application)
    joined = per_job.join(align_key_types(per_job, _job_departments(jobs), ["job_id"]), "job_id")
    return (joined.groupBy("department")
            .agg(F.try_divide(F.sum("days_sum"), F.sum("days_n")).alias("avg_time_to_hire_days")))


def time_to_hire_by_apply_month(per_application: DataFrame) -> DataFrame:
    """Monthly cohorts by month of applying: applications, hires, mean days."""
    return (per_application
            .groupBy(F.trunc("apply_date", "month").alias("apply_month"))
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count("hire_date").alias("hired"),
                 F.avg("time_to_hire_days").alias("avg_time_to_hire_days")))


def hires_by_department_month(per_application: DataFrame, jobs: DataFrame) -> DataFrame:
    """First hires per department and month of hire, with mean days to hire."""
    hired = per_application.filter(F.col("hire_date").isNotNull())
    per_job = _per_job_sums(hired, F.trunc("hire_date", "month").alias("hire_month"))
    joined = per_job.join(align_key_types(per_job, _job_departments(jobs), ["job_id"]), "job_id")
    return (joined.groupBy("department", "hire_month")
            .agg(F.sum("rows").alias("hires"),
                 F.try_divide(F.sum("days_sum"), F.sum("days_n")).alias("avg_time_to_hire_days")))


def time_to_hire_quantiles(per_application: DataFrame, jobs: DataFrame,
                           quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Quantiles of days to hire per department over application/job pairs.

    Days are whole numbers in a range bounded by the calendar, so the pairs
    are reduced to a histogram (department, days, count) first: per job
    counts are joined to the job table and added per department.  The value
    at rank ceil(q*n) is then read off the cumulative counts, which is the
    exact order statistic; the histogram is tiny whatever the data size.
    """
    days = F.col("time_to_hire_days")
    per_job = (per_application.filter(F.col("job_id").isNotNull() & days.isNotNull())
               .groupBy("job_id", "time_to_hire_days").agg(F.count(F.lit(1)).alias("cnt")))
    hist = (per_job.join(align_key_types(per_job, _job_departments(jobs), ["job_id"]), "job_id")
            .groupBy("department", "time_to_hire_days").agg(F.sum("cnt").alias("cnt")))
    by_dept = Window.partitionBy("department")
    running = Window.partitionBy("department").orderBy("time_to_hire_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("n", F.sum("cnt").over(by_dept))
            .withColumn("cum", F.sum("cnt").over(running)))
    aggs = [F.first("n").alias("n")]
    for q in quantiles:
        rank = F.ceil(F.col("n") * F.lit(q))
        name = f"p{int(round(q * 100))}_days"
        aggs.append(F.min(F.when(F.col("cum") >= rank, days)).cast("int").alias(name))
    return hist.groupBy("department").agg(*aggs)


def days_to_hire_per_job_after_merge(merged_applications: DataFrame, events: DataFrame) -> DataFrame:
    """Per job_id: application rows and mean days to hire, for merged applications."""
    per_app = time_to_hire_per_application(merged_applications, events)
    return (per_app.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.avg("time_to_hire_days").alias("avg_time_to_hire_days")))
