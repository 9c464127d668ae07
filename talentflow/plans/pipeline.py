"""The batch pipeline: bronze, silver, gold, time-to-hire metrics and quality.

Every stage writes its tables in overwrite mode, so rerunning a stage gives
the same tables.  Later stages read what earlier stages wrote instead of
recomputing it from the raw inputs, so each input is cleaned once.  The
returned DataFrames count rows of the written tables (lazily, when the
caller acts on them).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators import expectations, hiring, quality, star
from talentflow.operators.frames import union_all
from talentflow.operators.keys import align_key_types
from talentflow.operators.silver import SILVER_BUILDERS, SILVER_DATE_COLUMNS
from talentflow.sources import raw_files
from talentflow.sources.lake import Lake, run_concurrently
from talentflow.sources.tables import RAW_TABLES


def _count_rows(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


# --- bronze -----------------------------------------------------------------

@dataclass(frozen=True)
class RawFiles:
    """Locations of the five raw exports (files or folders of files).

    ``csv_multi_line`` keeps quoted line breaks inside CSV fields (job
    descriptions carry them); each CSV file is then read by one task, so
    large exports should arrive as many files.  Set it to False only when
    no CSV field can hold a line break, which lets Spark split big files.
    """

    jobs: str
    candidates: str
    education: str
    applications: str
    workflow_events: str
    csv_multi_line: bool = True


def read_raw(lake: Lake, raw: RawFiles) -> dict[str, DataFrame]:
    """The five raw sources: CSV as text by header name, JSON with declared schemas."""
    spark = lake.spark
    return {
        "jobs": raw_files.read_csv_text(spark, raw.jobs, raw_files.JOBS_COLUMNS, raw.csv_multi_line),
        "candidates": raw_files.read_json_document(spark, raw.candidates),
        "education": raw_files.read_csv_text(spark, raw.education, raw_files.EDUCATION_COLUMNS,
                                             raw.csv_multi_line),
        "applications": raw_files.read_csv_text(spark, raw.applications, raw_files.APPLICATIONS_COLUMNS,
                                                raw.csv_multi_line),
        "workflow_events": raw_files.read_json_lines(spark, raw.workflow_events),
    }


def ingest_bronze(lake: Lake, raw: RawFiles) -> DataFrame:
    """Land the five raw sources unchanged as bronze tables (overwrite)."""
    sources = read_raw(lake, raw)
    written = run_concurrently([lambda n=n, df=df: lake.overwrite(df, "bronze", n) for n, df in sources.items()])
    return union_all([_count_rows(w, table_name=n) for n, w in zip(sources, written)])


def read_bronze(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.read("bronze", name) for name in RAW_TABLES}


# --- silver -----------------------------------------------------------------

def build_silver(lake: Lake, bronze: dict[str, DataFrame]) -> DataFrame:
    """Write silver jobs, applications and events; count rows and NULL dates."""
    names = list(SILVER_BUILDERS)
    tables = run_concurrently([lambda n=n: lake.overwrite(SILVER_BUILDERS[n](bronze[n].drop(raw_files.CORRUPT_RECORD, raw_files.OTHER_FIELDS)), "silver", n) for n in names])
    parts = []
    for name, written in zip(names, tables):
        date_col = SILVER_DATE_COLUMNS[name]
        parts.append(written.agg(F.count(F.lit(1)).alias("row_count"),
                                 F.count_if(F.col(date_col).isNull()).alias("null_date_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_date_count"))
    return union_all(parts)


def read_silver(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.read("silver", name) for name in SILVER_BUILDERS}


# --- gold -------------------------------------------------------------------

GOLD_STAR_TABLES = ("dim_job", "dim_candidate", "dim_date", "fact_applications",
                    "fact_workflow_events", "metric_time_to_hire")


def build_gold_star(lake: Lake, silver: dict[str, DataFrame], candidates: DataFrame) -> DataFrame:
    """Write the star schema and the gold time-to-hire table; count their rows.

    The time-to-hire table is built from the written fact tables.
    """
    plans = {
        "dim_job": star.dim_job(silver["jobs"]),
        "dim_candidate": star.dim_candidate(candidates),
        "dim_date": star.dim_date(silver["applications"], silver["workflow_events"]),
        "fact_applications": star.fact_applications(silver["applications"]),
        "fact_workflow_events": star.fact_workflow_events(silver["workflow_events"]),
    }
    tables = run_concurrently([lambda n=n, df=df: lake.overwrite(df, "gold", n) for n, df in plans.items()])
    written = dict(zip(plans, tables))
    metric = metric_time_to_hire(written["fact_applications"], written["fact_workflow_events"])
    written["metric_time_to_hire"] = lake.overwrite(metric, "gold", "metric_time_to_hire")
    return union_all([_count_rows(written[name], table_name=name) for name in GOLD_STAR_TABLES])


def metric_time_to_hire(fact_apps: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Application facts with first hire date and days to hire."""
    hires = align_key_types(fact_apps, hiring.first_hire_date(fact_events), ["application_id"])
    return (fact_apps.join(hires, "application_id", "left")
            .withColumn("time_to_hire_days", F.datediff("hire_date", "apply_date")))


# --- metrics ----------------------------------------------------------------

METRIC_TABLES = ("metric_time_to_hire_per_application", "metric_time_to_hire_per_job",
                 "metric_time_to_hire_per_department")


def time_to_hire_metrics(lake: Lake, silver: dict[str, DataFrame]) -> DataFrame:
    """Write per-application, per-job and per-department time-to-hire tables.

    Per-application rows are computed once and the roll-ups read them back.
    """
    per_app = lake.overwrite(
        hiring.time_to_hire_per_application(silver["applications"], silver["workflow_events"]),
        "gold", "metric_time_to_hire_per_application")
    per_job, per_dept = run_concurrently([
        lambda: lake.overwrite(hiring.time_to_hire_per_job(per_app), "gold", "metric_time_to_hire_per_job"),
        lambda: lake.overwrite(hiring.time_to_hire_per_department(per_app, silver["jobs"]),
                               "gold", "metric_time_to_hire_per_department"),
    ])
    written = dict(zip(METRIC_TABLES, (per_app, per_job, per_dept)))
    return union_all([_count_rows(written[name], table_name=name) for name in METRIC_TABLES])


# --- quality ----------------------------------------------------------------

def quality_run(lake: Lake, applications: DataFrame, events: DataFrame,
                suite_name: str = quality.DEFAULT_SUITE_NAME, created: str | None = None,
                tolerance: float = 0.20) -> DataFrame:
    """Run the four checks in order and store summary, issues, history and report.

    Issue tables are written in full (empty when clean) and the failing
    counts are read from what was written, so no check runs twice.
    """
    dups, late_hires = run_concurrently([
        lambda: lake.overwrite(quality.duplicate_keys(applications), "quality", "duplicate_application_ids"),
        lambda: lake.overwrite(quality.hired_before_applied(applications, events), "quality", "hired_before_applied"),
    ])
    checks = [
        quality.uniqueness_verdict(dups),
        quality.check_freshness(events),
        quality.check_volume(applications, lake.path("quality", "volume_history"), tolerance),
        quality.sequence_verdict(late_hires),
    ]
    summary = union_all([c.select(F.lit(i).alias("position"), *quality.RESULT_COLUMNS)
                      for i, c in enumerate(checks, start=1)])
    summary = lake.overwrite(summary, "quality", "summary")
    export_quality_report(lake, summary, suite_name, created)
    return summary


def run_expectations(lake: Lake, tables: Mapping[str, DataFrame], rules: Sequence[Mapping]) -> DataFrame:
    """Checks tables against declared rules; stores every failing row, and one verdict per rule, which is returned.

    See :mod:`talentflow.operators.expectations` for what can be declared.
    """
    failures = lake.overwrite(expectations.all_failing_rows(rules, tables), "quality", "expectation_failures")
    return lake.overwrite(expectations.verdicts(rules, tables, failures), "quality", "expectation_results")


def export_quality_report(lake: Lake, summary: DataFrame, suite_name: str = quality.DEFAULT_SUITE_NAME,
                          created: str | None = None) -> DataFrame:
    """Write the expectation-suite JSON document; return its expectation rows."""
    rows = quality.expectation_rows(summary)
    doc = quality.suite_document(rows, suite_name, created)
    doc.coalesce(1).write.mode("overwrite").text(lake.path("quality", "great_expectations.json"))
    return rows


# --- whole pipeline ---------------------------------------------------------

def run_etl(lake: Lake, raw: RawFiles, suite_name: str = quality.DEFAULT_SUITE_NAME,
            created: str | None = None) -> DataFrame:
    """Rebuild bronze, silver, gold and metric tables, then run the quality checks.

    Returns (layer, table_name, row_count) for every written table except
    the quality tables.
    """
    bronze_counts = ingest_bronze(lake, raw).select(F.lit("bronze").alias("layer"), "table_name", "row_count")
    bronze = read_bronze(lake)
    silver_counts = build_silver(lake, bronze).select(F.lit("silver").alias("layer"), "table_name", "row_count")
    silver = read_silver(lake)
    gold_counts = build_gold_star(lake, silver, bronze["candidates"])
    metric_counts = time_to_hire_metrics(lake, silver)
    quality_run(lake, silver["applications"], silver["workflow_events"], suite_name, created)
    gold = gold_counts.unionByName(metric_counts).select(F.lit("gold").alias("layer"), "table_name", "row_count")
    return union_all([bronze_counts, silver_counts, gold])
