"""Physical plans: filters reach the scan, top-k stays top-k, no Python in the hot path."""

from __future__ import annotations

import os

from talentflow.operators import silver
from talentflow.plans import jobs
from talentflow.sources.tables import Recruiting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hire_filter_is_pushed_to_the_scan(spark, small_folder):
    plan = _plan(jobs.first_hire_date(spark, small_folder))
    assert "PushedFilters: [IsNotNull(new_status), EqualTo(new_status,Hired)" in plan


def test_top_departments_is_a_top_k(spark, small_folder):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.top_departments(spark, small_folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_folder):
    plan = _plan(jobs.time_to_hire_per_department(spark, small_folder))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert schemas, plan
    for unused in ("description", "cover_letter", "note", "actor", "title"):
        assert all(unused not in schema for schema in schemas), (unused, schemas)


def test_no_python_evaluation_in_core_jobs(spark, small_folder):
    for name in ["time_to_hire_per_department", "status_chain_breaks", "current_status_per_application",
                 "approx_distinct_candidates_per_department", "ingest_event_feed", "sql_analysis_report"]:
        plan = _plan(getattr(jobs, name)(spark, small_folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_date_bounded_reads_prune_partitions(spark, small_folder, tmp_path):
    path = str(tmp_path / "events_by_date")
    jobs.write_events_by_date(silver.silver_events(Recruiting(spark, small_folder).events), path)
    df = jobs.events_between(spark, path, "2023-01-01", "2023-01-31")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    days = {r.event_date for r in df.select("event_date").distinct().collect()}
    assert days and all(d.year == 2023 and d.month == 1 for d in days)
    assert os.path.isdir(path)


def test_hot_keys_are_combined_before_shuffles(spark, small_folder):
    assert "partial_min(" in _plan(jobs.first_hire_date(spark, small_folder))
    dept = _plan(jobs.time_to_hire_per_department(spark, small_folder))
    assert "partial_sum(time_to_hire_days" in dept
    sketches = _plan(jobs.approx_distinct_candidates_per_department(spark, small_folder))
    assert "hll_sketch_agg" in sketches and "hll_union_agg" in sketches


def test_event_order_windows_are_chunked(spark, small_folder):
    plan = _plan(jobs.status_chain_breaks(spark, small_folder))
    event_windows = [line for line in plan.split("\n") if "Window [row_number()" in line]
    assert event_windows and all("_chunk0" in line and "_chunk2" in line for line in event_windows)
