"""Funnel, month ends, identities and versions on made-up rows with literal results."""

from __future__ import annotations

import datetime as dt

from talentflow.operators import funnel, history, identities, upsert
from talentflow.plans import jobs as jobs_plans
from talentflow.sources.tables import Recruiting


def test_funnel_counts_applications_once_overall(spark):
    jobs = spark.createDataFrame([(1, "A"), (1, "B"), (1, "A"), (2, None)], "job_id long, department string")
    apps = spark.createDataFrame([(10, 1, "web"), (10, 1, "web"), (11, 2, None), (12, 9, "web"), (13, None, "web")],
                                 "application_id long, job_id long, source string")
    events = spark.createDataFrame([(10, "Offer"), (10, "Offer"), (10, "hired"), (11, "Hired"), (12, "Hired")],
                                   "application_id long, new_status string")
    got = {tuple(r) for r in funnel.hiring_funnel(apps, jobs, events).collect()}
    assert got == {("all", None, None, 2, 0, 0, 1, 1),
                   ("department", "A", None, 1, 0, 0, 1, 0), ("department", "B", None, 1, 0, 0, 1, 0),
                   ("department", None, None, 1, 0, 0, 0, 1),
                   ("department_source", "A", "web", 1, 0, 0, 1, 0), ("department_source", "B", "web", 1, 0, 0, 1, 0),
                   ("department_source", None, None, 1, 0, 0, 0, 1)}


def test_month_ends_carry_a_status_through_quiet_months(spark):
    t = dt.datetime(2023, 6, 1)
    events = spark.createDataFrame([(1, 10, "Applied", "2023-01-05", t), (2, 10, "Hired", "2023-03-31", t),
                                    (3, 11, None, "2023-02-01", t), (4, 11, "Offer", "soon", t), (5, None, "Offer", "2024-01-01", t)],
                                   "event_id long, application_id long, new_status string, event_timestamp string, ingested_at timestamp_ntz")
    got = {(str(r.month_end), r.status, r.applications) for r in funnel.month_end_status_counts(events).collect()}
    assert got == {("2023-01-31", "Applied", 1), ("2023-02-28", "Applied", 1), ("2023-02-28", None, 1),
                   ("2023-03-31", "Hired", 1), ("2023-03-31", None, 1)}


def test_identities_link_through_other_ids(spark):
    rows = [("b", "X@example.com "), ("c", "x@example.com"), ("c", "\u00c9@example.com"), ("a", "\u00e9@example.com"),
            ("d", "n/a"), ("e", "n/a"), ("f", None), ("f", None)]
    got = {tuple(r) for r in identities.link_candidate_identities(
        spark.createDataFrame(rows, "candidate_id string, email string")).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1)}


def test_versions_of_rows(spark):
    original = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (3, "a"), (None, "n")], "k long, v string")
    batches = spark.createDataFrame(
        [(1, 1, "a"), (2, 1, "a"), (3, 1, "c"), (5, 1, "a"), (2, 2, "z"), (2, 2, "z"), (4, 4, None), (6, 4, None),
         (3, None, "n"), (4, None, "m")], "batch int, k long, v string")
    versions = history.version_history(original, batches, "k", "batch", ["k", "v"])
    assert sorted(map(tuple, versions.collect()), key=repr) == sorted([
        (1, "a", None, 3), (1, "b", None, 1), (1, "c", 3, 5), (1, "a", 5, None), (2, "a", None, 2), (2, "z", 2, None),
        (3, "a", None, None), (4, None, 4, None), (None, "n", None, None), (None, "m", 4, None)], key=repr)
    assert {tuple(r) for r in history.as_of_batch(versions, 2).collect()} == {(1, "a"), (2, "z"), (3, "a"), (None, "n")}


def test_last_versions_are_the_merged_table(spark, odd_folder):
    versions = jobs_plans.application_history(spark, odd_folder)
    data = Recruiting(spark, odd_folder)
    columns = jobs_plans.MERGE_COLUMNS
    target = data.applications.select(*columns)
    for batch in sorted(r[0] for r in data.updates.select("batch_no").distinct().collect())[:3]:
        source = data.updates.filter(f"batch_no = {batch}").select(*columns).distinct()
        target = upsert.merge_frames(target, source, ["application_id"]).distinct().checkpoint()
        then = history.as_of_batch(versions, batch)
        assert then.exceptAll(target).isEmpty() and target.exceptAll(then).isEmpty()
    merged = jobs_plans.upsert_application_updates(spark, odd_folder).distinct()
    now = versions.filter("valid_to IS NULL").select(*columns)
    assert now.exceptAll(merged).isEmpty() and merged.exceptAll(now).isEmpty()
