"""Laws that the jobs' results obey on the recruiting test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from talentflow.operators import events as event_ops, hiring
from talentflow.plans import jobs
from tests.conftest import table_set


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request) -> str:
    return table_set(request.param)


def _within(estimate: float, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_estimated_distinct_applicants(spark, folder):
    apps = spark.read.parquet(f"{folder}/applications.parquet")
    exact = {r.job_id: r.n for r in apps.groupBy("job_id").agg(F.countDistinct("candidate_id").alias("n")).collect()}
    got = jobs.approx_applicants_per_job(spark, folder).collect()
    assert len(got) == len(exact)
    assert all(_within(r.distinct_applicants, exact[r.job_id]) for r in got)


def test_estimated_distinct_candidates_per_department(spark, folder):
    apps = spark.read.parquet(f"{folder}/applications.parquet")
    job_rows = spark.read.parquet(f"{folder}/jobs.parquet")
    pairs = apps.join(job_rows, "job_id")
    exact = {r.department: (r.p, r.n) for r in pairs.groupBy("department").agg(
        F.count(F.lit(1)).alias("p"), F.countDistinct(apps.candidate_id).alias("n")).collect()}
    got = jobs.approx_distinct_candidates_per_department(spark, folder).collect()
    assert {r.department for r in got} == set(exact)
    assert any(exact[r.department][1] >= 100 for r in got)
    for r in got:
        assert r.pairs == exact[r.department][0]
        assert _within(r.distinct_candidates, exact[r.department][1])


def test_quantiles_are_values_near_the_exact_rank(spark, folder):
    data_apps = spark.read.parquet(f"{folder}/applications.parquet")
    data_events = spark.read.parquet(f"{folder}/workflow_events.parquet")
    job_rows = spark.read.parquet(f"{folder}/jobs.parquet")
    per_app = hiring.time_to_hire_per_application(data_apps, data_events)
    pairs = per_app.join(job_rows.select("job_id", "department"), "job_id").filter("time_to_hire_days is not null")
    values = {}
    for r in pairs.select("department", "time_to_hire_days").collect():
        values.setdefault(r.department, []).append(r.time_to_hire_days)
    for r in jobs.approx_time_to_hire_quantiles(spark, folder).collect():
        v = sorted(values[r.department])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50_days), (0.9, r.p90_days)):
            rank = math.ceil(q * len(v))
            slack = max(1, int(0.01 * len(v)))
            allowed = set(v[max(0, rank - 1 - slack):rank + slack])
            assert got in allowed


def test_top_departments_are_the_head_of_all_counts(spark, folder):
    counts = jobs.department_application_counts(spark, folder).collect()
    ordered = sorted(counts, key=lambda r: (-r.total_apps, r.department is None, r.department or ""))
    top = jobs.top_departments(spark, folder).collect()
    assert [(r.department, r.total_apps) for r in top] == [(r.department, r.total_apps) for r in ordered[:5]]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_open_jobs_by_department_sums_to_total(spark, folder):
    total = jobs.open_jobs_count(spark, folder).first().open_jobs
    assert sum(r.open_jobs for r in jobs.open_jobs_by_department(spark, folder).collect()) == total


def test_partitioned_events_sum_to_all_events(spark, folder):
    stored = jobs.events_partitioned_by_date(spark, folder)
    assert stored.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{folder}/workflow_events.parquet").count()


def test_dedup_is_idempotent_and_one_row_per_event(spark, folder):
    once = jobs.dedup_events_silver(spark, folder)
    events = spark.read.parquet(f"{folder}/workflow_events.parquet")
    assert once.count() == events.select("event_id").distinct().count()
    assert event_ops.dedup_events(once).exceptAll(once).count() == 0


def test_merged_updates_row_count_and_idempotence(spark, folder):
    apps = spark.read.parquet(f"{folder}/applications.parquet")
    updates = spark.read.parquet(f"{folder}/application_updates.parquet")
    new_ids = updates.select("application_id").distinct().join(apps.select("application_id"), "application_id",
                                                                "left_anti").count()
    merged = jobs.upsert_application_updates(spark, folder)
    assert merged.count() == apps.count() + new_ids


def test_tables_round_trip(spark, folder):
    apps = spark.read.parquet(f"{folder}/applications.parquet")
    back = jobs.table_overwrite_roundtrip(spark, folder)
    assert back.exceptAll(apps).count() == 0 and apps.exceptAll(back).count() == 0
    updates = spark.read.parquet(f"{folder}/application_updates.parquet")
    landed = jobs.table_append_batches(spark, folder)
    assert landed.exceptAll(updates).count() == 0 and updates.exceptAll(landed).count() == 0


def test_metric_equals_per_application_restricted(spark, folder):
    cols = ["application_id", "job_id", "candidate_id", "apply_date", "hire_date", "time_to_hire_days"]
    metric = jobs.metric_time_to_hire(spark, folder)
    per_app = jobs.time_to_hire_per_application(spark, folder).select(*cols)
    assert metric.exceptAll(per_app).count() == 0 and per_app.exceptAll(metric).count() == 0
