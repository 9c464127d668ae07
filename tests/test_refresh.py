"""Tables brought up to date with new arrivals equal a full rebuild. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentflow.operators import hiring
from talentflow.plans import erasure, load_checks, pipeline, refresh
from talentflow.session import new_work_dir
from talentflow.sources.published import WHOLE, PublishedTables

APPLICATIONS = "application_id long, job_id long, candidate_id string, apply_date string, source string, cover_letter string, loaded_at timestamp_ntz"
EVENTS = "event_id long, application_id long, old_status string, new_status string, event_timestamp string, actor string, note string, ingested_at timestamp_ntz"


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture
def tables(spark):
    return PublishedTables(spark, new_work_dir(spark, "refresh-test"))


def _application(number, date, loaded, candidate="c"):
    return number, 1, candidate, date, "referral", "Dear all", day(loaded)


def _hire(event, application, date, arrived, status="Hired"):
    return event, application, "Offer", status, date, None, "by phone", day(arrived)


def test_a_hire_in_a_later_run_updates_only_its_part(spark, tables):
    frames = lambda apps, events: (spark.createDataFrame(apps, APPLICATIONS), spark.createDataFrame(events, EVENTS))
    refresh.refresh(tables, "one", *frames([_application(1, "2023-01-05", "2023-01-06"), _application(2, "2023-02-05", "2023-02-06")],
                                           [_hire(7, 3, "03/01/2023", "2023-03-01"), _hire(8, 2, "2023-02-20", "2023-03-01", "Offer")]))
    before = tables.parts(refresh.TIME_TO_HIRE)
    second = frames([_application(3, "2023-02-10", "2023-03-03"), _application(3, "2023-02-10", "2023-03-03")],
                    [_hire(9, 1, "2023-01-15T10:00:00", "2023-03-03"), _hire(7, 3, "03/01/2023", "2023-03-01"), _hire(9, 1, "2023-01-15T10:00:00", "2023-03-03")])
    refresh.refresh(tables, "two", *second)
    days = sorted((r.application_id, r.time_to_hire_days) for r in refresh.time_to_hire(tables).collect())
    assert days == [(1, 10), (2, None), (3, 19), (3, 19)]
    after = tables.parts(refresh.TIME_TO_HIRE)
    assert after["2023-02_one"] == before["2023-02_one"] and after["2023-01_one"] != before["2023-01_one"]
    assert sorted(r.event_id for r in tables.read(refresh.EVENTS).collect()) == [7, 8, 9]
    refresh.refresh(tables, "two", *second)
    assert tables.parts(refresh.TIME_TO_HIRE) == after and tables.read(refresh.APPLICATIONS).count() == 4


def test_a_failed_run_changes_nothing_and_can_be_repeated(spark, tables, monkeypatch):
    arrivals = spark.createDataFrame([_application(1, "2023-01-05", "2023-01-06")], APPLICATIONS), spark.createDataFrame([_hire(1, 1, "2023-01-09", "2023-01-10")], EVENTS)
    with monkeypatch.context() as broken:
        broken.setattr(PublishedTables, "write_parts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh(tables, "one", *arrivals)
    assert tables.read(refresh.EVENTS) is None
    refresh.refresh(tables, "one", *arrivals)
    assert [r.time_to_hire_days for r in refresh.time_to_hire(tables).collect()] == [4]


@pytest.mark.parametrize("first_end", [dt.date(2021, 4, 1), dt.date(2024, 10, 1), dt.date(2030, 1, 1)])
def test_how_arrivals_are_split_does_not_matter(spark, tables, small_folder, first_end):
    few = F.col("application_id") % 20 == 0
    applications, events = (spark.read.parquet(f"{small_folder}/{n}.parquet").where(few) for n in ("applications", "workflow_events"))
    refresh.refresh_by_quarter(tables, applications, events, first_end)
    whole = pipeline.metric_time_to_hire(*(df for df in _facts(applications, events)))
    got = refresh.time_to_hire(tables).select(*whole.columns)
    assert got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def _facts(applications, events):
    from talentflow.operators import silver, star
    return star.fact_applications(silver.silver_applications(applications)), star.fact_workflow_events(silver.silver_events(events))


def test_empty_arrivals(spark, tables):
    refresh.refresh_by_quarter(tables, spark.createDataFrame([], APPLICATIONS), spark.createDataFrame([], EVENTS), dt.date(2024, 1, 1))
    assert refresh.time_to_hire(tables).count() == 0


# --- erasure ------------------------------------------------------------------

@pytest.fixture
def exported(tables, odd_folder):
    tables.publish("as-exported", {(n, WHOLE): f"{odd_folder}/{n}.parquet" for n in erasure.TABLES})
    return tables


def test_erasure_leaves_metrics_and_other_rows_alone(spark, exported, odd_folder):
    before = {n: exported.read(n) for n in erasure.TABLES}
    cutoff = dt.date(2023, 1, 1)
    gone = {r[0] for r in erasure.inactive_candidates(before["candidates"], before["education"], before["applications"], cutoff).collect()}
    report = {r.table_name: r for r in erasure.erase_inactive(exported, "erase", cutoff).collect()}
    after = {n: exported.read(n) for n in erasure.TABLES}
    assert gone and all(report[n].rows_erased > 0 and report[n].rows_left == after[n].count() for n in erasure.TABLES)
    for name in ("candidates", "education"):
        kept = before[name].where(F.col("candidate_id").isNull() | ~F.col("candidate_id").isin(*gone))
        assert kept.exceptAll(after[name]).isEmpty() and after[name].exceptAll(kept).isEmpty()
    theirs = F.coalesce(F.col("candidate_id").isin(*gone), F.lit(False))
    blanked = before["applications"].withColumns({c: F.when(~theirs, F.col(c)) for c in ("candidate_id", "cover_letter")})
    assert blanked.exceptAll(after["applications"]).isEmpty() and after["applications"].exceptAll(blanked).isEmpty()
    ids = {r[0] for r in before["applications"].where(theirs).select("application_id").collect()}
    noted = before["workflow_events"].withColumn("note", F.when(~F.coalesce(F.col("application_id").isin(*ids), F.lit(False)), F.col("note")))
    assert noted.exceptAll(after["workflow_events"]).isEmpty() and after["workflow_events"].exceptAll(noted).isEmpty()
    jobs = spark.read.parquet(f"{odd_folder}/jobs.parquet")
    days = [hiring.time_to_hire_per_department(hiring.time_to_hire_per_application(t["applications"], t["workflow_events"]), jobs) for t in (before, after)]
    assert sorted(map(str, days[0].collect())) == sorted(map(str, days[1].collect()))
    assert {r.rows_erased for r in erasure.erase_inactive(exported, "again", cutoff).collect()} == {0}
    assert {r.part for r in exported.replaced().collect()} == {WHOLE}


def test_a_failed_erasure_loses_no_row(exported, monkeypatch):
    before = {n: exported.parts(n) for n in erasure.TABLES}
    monkeypatch.setattr(PublishedTables, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        erasure.erase_inactive(exported, "erase", dt.date(2023, 1, 1))
    assert {n: exported.parts(n) for n in erasure.TABLES} == before


# --- repeated ids across loads --------------------------------------------------

def test_loads_are_checked_once_against_the_ids_seen(spark, tables):
    loads = [[1, 2, 2, None], [2, 3, 1], [], [-2**63, 3, 3, 2**63 - 1], [4]]
    for number, ids in enumerate(loads):
        for _ in range(2):
            load_checks.check_load(tables, f"load-{number}", spark.createDataFrame([(i,) for i in ids], "id long"), "id", {"load": number})
    report = sorted(tuple(r) for r in tables.read(load_checks.REPORT).collect())
    assert report == [(0, 4, 2, 0, 1), (1, 3, 1, 2, 2), (2, 0, 0, 0, 2), (3, 4, 2, 1, 3), (4, 1, 1, 0, 3)]
