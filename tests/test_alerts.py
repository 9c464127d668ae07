"""Alerts found in streams, with a stop and restart between arrivals. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from talentflow.streaming import alerts, event_streams

START = dt.datetime(2023, 1, 1)
EVENTS = event_streams.EVENTS_SCHEMA
APPLICATIONS = "application_id long, apply_date string, loaded_at timestamp_ntz"


def at(day: float) -> dt.datetime:
    return START + dt.timedelta(days=day)


def event(number, application, day, status="Screening", dated="2023-01-01"):
    return number, application, None, status, dated, None, at(day), None


# Application 1 stands still twice, 2 was hired, 3 keeps moving, 4 has no dated event, 5 stands still at the end.
EARLY = [event(1, 1, 0), event(2, 2, 1, "Hired"), event(3, 3, 1), event(4, 4, 2, dated="soon"), event(1, 1, 0), event(5, 3, 25), event(6, None, 30)]
LATE = [event(7, 1, 35, "Offer", "2023-02-05"), event(8, 3, 50), event(9, 5, 51), event(10, 3, 80), event(11, 3, 100)]
STALLED = {(1, "Screening", at(0)), (4, None, at(2)), (1, "Offer", at(35)), (5, "Screening", at(51))}


@pytest.mark.parametrize("cut", [[EARLY, LATE], [EARLY + LATE], [EARLY[:2], EARLY[2:], LATE[:2], LATE[2:]]])
def test_every_standstill_gives_one_alert(spark, tmp_path, cut):
    landing, found, checkpoint = (str(tmp_path / n) for n in ("landing", "alerts", "checkpoint"))
    for arrivals in cut:
        spark.createDataFrame(arrivals, EVENTS).coalesce(1).write.mode("append").parquet(landing)
        alerts.start_stalled_applications(event_streams.read_event_stream(spark, landing), found, checkpoint).awaitTermination()
    rows = [tuple(r) for r in spark.read.parquet(found).collect()]
    assert sorted(rows, key=str) == sorted([(*s, s[2] + dt.timedelta(days=30)) for s in STALLED], key=str)


def test_standstill_counts_from_the_first_microsecond_and_once_when_a_batch_repeats(spark):
    patience, moment = dt.timedelta(days=30), dt.timedelta(microseconds=1)
    alerted = lambda rows: [tuple(r) for r in rows.where("alert").select("application_id", "last").collect()]
    batch = lambda *rows: spark.createDataFrame(rows, EVENTS)
    first = alerts.follow_applications(batch(event(1, 1, 0), event(2, None, 30)), None, patience)
    assert alerted(first) == []
    late = (*event(3, None, 30)[:6], at(30) + moment, None)
    second = alerts.follow_applications(batch(late), first, patience)
    assert alerted(second) == [(1, at(0))]
    assert alerted(alerts.follow_applications(batch(late), second, patience)) == []


def test_pairs_are_found_whichever_side_comes_first(spark, tmp_path):
    landed, applied, found, checkpoint = (str(tmp_path / n) for n in ("events", "applications", "issues", "checkpoint"))
    hire = lambda number, application, day, dated: event(number, application, day, "Hired", dated)
    steps = [([hire(1, 1, 0, "2023-01-05")], [(2, "2023-03-01", at(3))]),
             ([hire(2, 2, 9, "02/01/2023"), hire(3, 2, 9, "2023-03-01")], [(1, "2023-01-06", at(400)), (1, "2023-01-06", at(400)), (1, "2023-01-05", at(1))])]
    for events, applications in steps:
        spark.createDataFrame(events, EVENTS).coalesce(1).write.mode("append").parquet(landed)
        spark.createDataFrame(applications, APPLICATIONS).coalesce(1).write.mode("append").parquet(applied)
        schema = spark.createDataFrame([], APPLICATIONS).schema
        alerts.start_hired_before_applied(event_streams.read_event_stream(spark, applied, schema=schema),
                                          event_streams.read_event_stream(spark, landed), found, checkpoint).awaitTermination()
    assert sorted((r.application_id, r.event_id, r.found_at) for r in spark.read.parquet(found).collect()) == [(1, 1, at(400)), (1, 1, at(400)), (2, 2, at(9))]


def test_waiting_rows_are_kept_in_a_table_and_a_repeated_batch_adds_nothing(spark, tmp_path):
    landed, applied, found, checkpoint = (str(tmp_path / n) for n in ("events", "applications", "issues", "checkpoint"))
    schema = spark.createDataFrame([], APPLICATIONS).schema

    def arrive(hires, applications):
        spark.createDataFrame(hires, EVENTS).coalesce(1).write.mode("append").parquet(landed)
        spark.createDataFrame(applications, APPLICATIONS).coalesce(1).write.mode("append").parquet(applied)
        follow()

    def follow():
        alerts.start_hired_before_applied(event_streams.read_event_stream(spark, applied, schema=schema),
                                          event_streams.read_event_stream(spark, landed), found, checkpoint).awaitTermination()

    hire = event(1, 1, 0, "Hired", "2023-01-05")
    arrive([hire], [(1, "2023-01-06", at(1)), (2, "2023-01-06", at(1))])
    arrive([hire, hire], [(3, "2023-01-06", at(1))])
    assert not (tmp_path / "checkpoint" / "state").exists()
    assert spark.read.parquet(found).count() == 3
    # As after a stop between writing the pairs and noting that the batch is done.
    for name in ("1", ".1.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    follow()
    assert [(r.application_id, r.event_id, r.found_at) for r in spark.read.parquet(found).collect()] == [(1, 1, at(1))] * 3
