"""Streaming jobs equal their batch counterparts; a restart loses and repeats nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from talentflow.operators import events as event_ops, hiring
from talentflow.sources.feed import parse_feed_lines
from talentflow.streaming import event_streams, feed_ingest

EVENT_COLS = "event_id long, application_id long, old_status string, new_status string, " \
             "event_timestamp string, actor string, ingested_at timestamp_ntz, note string"


def _events(spark):
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(60):
        ts = base + dt.timedelta(days=i)
        status = "Hired" if i % 7 == 0 else "Interview"
        rows.append((i, i % 9, "Applied", status, (ts - dt.timedelta(days=i % 5)).strftime("%Y-%m-%d"), None, ts, None))
        if i % 10 == 0:
            rows.append((i, i % 9, "Applied", status, (ts - dt.timedelta(days=i % 5)).strftime("%Y-%m-%d"), None, ts,
                         None))
    return spark.createDataFrame(rows, EVENT_COLS)


def _land(df, landing, time_col, unit="month"):
    starts = [r[0] for r in df.select(F.date_trunc(unit, time_col)).distinct().orderBy(1).collect()]
    for s in starts:
        df.filter(F.date_trunc(unit, time_col) == F.lit(s)).coalesce(1).write.mode("append").parquet(landing)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_event_streams_equal_batch(spark, tmp_path):
    events = _events(spark)
    landing = str(tmp_path / "landing")
    _land(events, landing, "ingested_at")

    stream = event_streams.read_event_stream(spark, landing, files_per_trigger=1)
    event_streams.start_dedup_events(stream, str(tmp_path / "dedup"), str(tmp_path / "ck1")).awaitTermination()
    cols = events.columns
    assert _rows(spark.read.parquet(str(tmp_path / "dedup")), cols) == _rows(event_ops.dedup_events(events), cols)

    stream = event_streams.read_event_stream(spark, landing, files_per_trigger=1)
    event_streams.start_daily_status_counts(stream, str(tmp_path / "daily"), str(tmp_path / "ck2")).awaitTermination()
    got = event_streams.daily_status_counts_result(spark, str(tmp_path / "daily"), str(tmp_path / "ck2"))
    expected = (events.select(hiring.clean_date(events, "event_timestamp").alias("event_date"), "new_status")
                .groupBy("event_date", "new_status").count())
    assert _rows(got, ["event_date", "new_status", "events"]) == _rows(expected, ["event_date", "new_status", "count"])

    stream = event_streams.read_event_stream(spark, landing, files_per_trigger=1)
    event_streams.start_first_hire(stream, str(tmp_path / "hire"), str(tmp_path / "ck3")).awaitTermination()
    cols = ["application_id", "hire_date"]
    assert _rows(event_streams.read_first_hires(spark, str(tmp_path / "hire")), cols) == _rows(hiring.first_hire_date(events), cols)


def test_feed_ingest_resumes_from_checkpoint(spark, tmp_path):
    # Made-up feed lines, some of them broken on purpose.
    t0 = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(40):
        line = (f'{{"application_id": {i % 6}, "new_status": "Hired", "event_timestamp": "2023-01-{1 + i % 28:02d}"}}'
                if i % 8 else "not json")
        rows.append((i, "week.jsonl", t0 + dt.timedelta(days=i), line))
    lines = spark.createDataFrame(rows, "line_id long, source_file string, received_at timestamp_ntz, line string")
    landing, table, ck = (str(tmp_path / n) for n in ("landing", "feed", "ck"))
    early = lines.filter(F.col("line_id") < 20)
    late = lines.filter(F.col("line_id") >= 20)
    _land(early, landing, "received_at")
    feed_ingest.start_feed_ingest(feed_ingest.read_feed_stream(spark, landing), table, ck).awaitTermination()
    _land(late, landing, "received_at")
    feed_ingest.start_feed_ingest(feed_ingest.read_feed_stream(spark, landing), table, ck).awaitTermination()
    expected_events, expected_bad = parse_feed_lines(lines)
    cols = expected_events.columns
    assert _rows(feed_ingest.read_bronze_feed(spark, table), cols) == _rows(expected_events, cols)
    assert _rows(feed_ingest.read_quarantine(spark, table), ["line_id"]) == _rows(expected_bad, ["line_id"])


def test_first_hire_batches_leave_earlier_files_alone(spark, tmp_path):
    events = _events(spark)
    landing, table, ck = (str(tmp_path / n) for n in ("landing", "hire", "ck"))

    def run(part):
        _land(part, landing, "ingested_at")
        stream = event_streams.read_event_stream(spark, landing)
        event_streams.start_first_hire(stream, table, ck).awaitTermination()
        return {f.name: f.stat().st_mtime_ns for f in (tmp_path / "hire").glob("*.parquet")}

    first = run(events.filter("event_id < 30"))
    second = run(events.filter("event_id >= 30"))
    assert first.items() < second.items()
    cols = ["application_id", "hire_date"]
    assert _rows(event_streams.read_first_hires(spark, table), cols) == _rows(hiring.first_hire_date(events), cols)
