"""Operators on the hand-built edge-case set and on single-application cases."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row

from talentflow.functions.json_text import arrays_to_json, flatten_structs
from talentflow.operators import analytics, events as event_ops, hiring, quality, star
from tests.edge_set import frames


def test_four_days_from_apply_to_hire(spark):
    apps = spark.createDataFrame([Row(application_id=1, apply_date="2023-01-01")])
    events = spark.createDataFrame([Row(application_id=1, new_status="Hired", event_timestamp="2023-01-05")])
    row = hiring.time_to_hire_per_application(apps, events).first()
    assert row.time_to_hire_days == 4


def test_non_hire_events_do_not_count(spark):
    apps = spark.createDataFrame([Row(application_id=1, apply_date="2023-01-01")])
    events = spark.createDataFrame([Row(application_id=1, new_status="hired", event_timestamp="2023-01-05"),
                                    Row(application_id=1, new_status="Hired ", event_timestamp="2023-01-06")])
    assert hiring.time_to_hire_per_application(apps, events).first().time_to_hire_days is None


def test_per_application_days(spark):
    jobs, apps, events, _ = frames(spark)
    rows = hiring.time_to_hire_per_application(apps, events).select("application_id", "time_to_hire_days").collect()
    got = sorted((r.application_id, r.time_to_hire_days) for r in rows)
    assert got == [("app1", 4), ("app2", 10), ("app3", 1), ("app4", -2), ("app5", 0), ("app6", None),
                   ("app7", None), ("app7", None)]


def test_per_job_and_department_means(spark):
    jobs, apps, events, _ = frames(spark)
    per_app = hiring.time_to_hire_per_application(apps, events)
    per_job = {r.job_id: r.avg_time_to_hire_days for r in hiring.time_to_hire_per_job(per_app).collect()}
    assert per_job == {"J1": 7.0, "J2": 1.0, "J3": -2.0, "J4": None, "J9": 0.0}
    per_dept = {r.department: r.avg_time_to_hire_days
                for r in hiring.time_to_hire_per_department(per_app, jobs).collect()}
    assert per_dept == {"Engineering": 5.0, "Sales": -2.0, None: None}


def test_hiring_questions(spark):
    jobs, apps, events, cands = frames(spark)
    assert analytics.open_jobs_count(jobs).first().open_jobs == 2
    top = [(r.rank, r.department, r.total_apps) for r in analytics.top_departments(apps, jobs).collect()]
    assert top == [(1, "Engineering", 3), (2, "Sales", 3), (3, None, 1)]
    freq = [(r.candidate_id, r.first_name, r.apps) for r in analytics.frequent_applicants(apps, cands).collect()]
    assert freq == [("C1", "Ana", 4)]


def test_frequent_applicants_counts_pairs_and_takes_smallest_name(spark):
    apps = spark.createDataFrame([("a1", "J1", "C1"), ("a2", "J2", "C1"), ("a3", None, "C1")],
                                 "application_id string, job_id string, candidate_id string")
    cands = spark.createDataFrame([("C1", "Zed", "A"), ("C1", None, "B")],
                                  "candidate_id string, first_name string, last_name string")
    row = analytics.frequent_applicants(apps, cands).first()
    assert (row.first_name, row.last_name, row.apps) == (None, "B", 4)


def test_dim_date_keeps_observed_dates_and_one_null(spark):
    _, apps, events, _ = frames(spark)
    rows = star.dim_date(apps, events).collect()
    assert len(rows) == 10
    assert sum(1 for r in rows if r.date_value is None and r.date_key is None) == 1
    assert all(r.date_key == int(r.date_value.strftime("%Y%m%d")) for r in rows if r.date_value)


def test_quality_checks_on_edge_set(spark):
    _, apps, events, _ = frames(spark)
    assert quality.check_uniqueness(apps).first().asDict() == {
        "check_name": quality.UNIQUENESS_CHECK, "status": "FAIL", "details": "1 duplicate application_ids found"}
    assert quality.check_freshness(events).first().details == "Latest event timestamp: 2023-03-01"
    seq = quality.check_status_sequence(apps, events).first()
    assert (seq.status, seq.details) == ("FAIL", "1 records failing workflow order")
    issues = quality.hired_before_applied(
        apps.withColumn("source", apps.job_id).withColumn("cover_letter", apps.job_id)
            .withColumn("loaded_at", apps.job_id),
        events.withColumn("event_id", events.application_id).withColumn("actor", events.old_status)
              .withColumn("ingested_at", events.old_status).withColumn("note", events.old_status))
    assert [r.application_id for r in issues.collect()] == ["app4"]


def test_freshness_without_dates(spark):
    events = spark.createDataFrame([("x",)], "event_timestamp string")
    assert quality.check_freshness(events).first().details == "Latest event timestamp: None"


def test_volume_verdicts(spark):
    history = spark.createDataFrame([(90,), (110,)], "row_count long")

    def verdict(n, hist):
        apps = spark.range(n)
        return quality.volume_verdict(apps, hist).first()

    assert verdict(5, None).status == "INFO" and verdict(5, None).details == "Baseline created: 5"
    assert verdict(80, history).status == "PASS"
    assert verdict(120, history).status == "PASS"
    assert verdict(79, history).details == "79 deviates from baseline (100.00)"
    assert verdict(121, history).status == "WARN"
    assert verdict(80, history).check_name == "expect_table_row_count_to_be_within_20pct"


def test_volume_check_decides_before_appending(spark, tmp_path):
    path = str(tmp_path / "history")
    apps = spark.range(100)
    first = quality.check_volume(apps, path).first()
    assert first.status == "INFO"
    second = quality.check_volume(spark.range(130), path).first()
    assert (second.status, second.details) == ("WARN", "130 deviates from baseline (100.00)")
    assert sorted(r.row_count for r in spark.read.parquet(path).collect()) == [100, 130]


def test_volume_check_name_follows_tolerance():
    assert quality.volume_check_name(0.2) == "expect_table_row_count_to_be_within_20pct"
    assert quality.volume_check_name(0.1) == "expect_table_row_count_to_be_within_10pct"


def test_suite_document(spark):
    summary = spark.createDataFrame(
        [(2, "b", "INFO", "x"), (1, "a", "PASS", "ok"), (3, "c", "WARN", None)],
        "position int, check_name string, status string, details string")
    doc = json.loads(quality.suite_document(quality.expectation_rows(summary), "suite", "then").first().value)
    assert doc == {"expectation_suite_name": "suite",
                   "expectations": [{"expectation_type": "a", "success": True, "notes": "ok"},
                                    {"expectation_type": "b", "success": False, "notes": "x"},
                                    {"expectation_type": "c", "success": False, "notes": None}],
                   "meta": {"created": "then"}}


def test_json_helpers(spark):
    df = spark.createDataFrame([("C1", ["a", "b b"], ("x", 1)), ("C2", [], None), ("C3", None, ("y", None))],
                               "id string, skills array<string>, profile struct<city:string,years:int>")
    enc = {r.id: r.skills for r in arrays_to_json(df).collect()}
    assert enc == {"C1": '["a","b b"]', "C2": "[]", "C3": None}
    flat = flatten_structs(df)
    assert flat.columns == ["id", "skills", "profile.city", "profile.years"]


def test_current_status_and_transitions(spark):
    rows = [(1, 10, "Applied", "Screening", "2023-01-02", dt.datetime(2023, 1, 2)),
            (2, 10, "Screening", "Offer", "2023-01-03", dt.datetime(2023, 1, 3)),
            (3, 10, "Offer", "Hired", "bad", dt.datetime(2023, 1, 4)),
            (3, 10, "Offer", "Hired", "bad", dt.datetime(2023, 1, 4)),
            (4, None, "Applied", "Hired", "2023-01-05", dt.datetime(2023, 1, 5))]
    ev = spark.createDataFrame(rows, "event_id long, application_id long, old_status string, new_status string, "
                                     "event_timestamp string, ingested_at timestamp_ntz")
    cur = event_ops.current_status_per_application(ev).collect()
    assert [(r.application_id, r.current_status, r.status_date, r.event_count) for r in cur] == [
        (10, "Offer", dt.date(2023, 1, 3), 4)]
    trans = {(r.old_status, r.new_status): (r.events, r.applications)
             for r in event_ops.status_transition_counts(ev).collect()}
    assert trans[("Offer", "Hired")] == (2, 1) and trans[("Applied", "Hired")] == (1, 0)
