"""Feed lines: exactly one JSON object per good line; the rest is quarantined."""

from __future__ import annotations

import datetime as dt

from talentflow.sources.feed import parse_feed_lines, scan_json_lines

T0 = dt.datetime(2023, 1, 1)

# Made-up feed lines for the test, one per awkward case.
LINES = [
    (1, '{"application_id": 7, "old_status": "Applied", "new_status": "Hired", "event_timestamp": "2023-01-05T10:00:00"}'),
    (2, '  {"application_id": "8", "new_status": "Offer", "event_timestamp": " 2023-01-06  "}\t'),
    (3, '{"application_id": "8x", "New_Status": "Hired", "old_status": "Offer"}'),
    (4, '{"application_id": 9, "new_status": "Caf\\u00e9", "meta": {"source": "x", "seq": 1, "tags": ["a"]}}'),
    (5, '{"application_id": 10, "old_status": "Offer",'),
    (6, "not json: nothing here"),
    (7, ""),
    (8, "   "),
    (9, '{"application_id": 11} trailing'),
    (10, '{"application_id": 12}{"application_id": 13}'),
    (11, '[{"application_id": 14}]'),
    (12, '{"application_id": null, "note": "n"}'),
    (13, '{"application_id": 1}] {"x":2}'),
    (14, '{"application_id": 1e3, "new_status": "Offer", "new_status": "Hired"}'),
    (15, '{"application_id": "16\\n"}'),
    (16, '{"application_id": 1.5}'),
]


def _lines(spark):
    return spark.createDataFrame([(i, "week1.jsonl", T0, line) for i, line in LINES],
                                 "line_id long, source_file string, received_at timestamp_ntz, line string")


def test_parse_feed_lines(spark):
    events, bad = parse_feed_lines(_lines(spark))
    got = {r.line_id: (r.application_id, r.old_status, r.new_status, r.event_timestamp, r.event_date)
           for r in events.collect()}
    assert got == {
        1: (7, "Applied", "Hired", "2023-01-05T10:00:00", dt.date(2023, 1, 5)),
        2: (8, None, "Offer", " 2023-01-06  ", dt.date(2023, 1, 6)),
        3: (None, "Offer", None, None, None),
        4: (9, None, "Café", None, None),
        12: (None, None, None, None, None),
        14: (1000, None, "Hired", None, None),
        15: (None, None, None, None, None),
        16: (None, None, None, None, None),
    }
    assert sorted(r.line_id for r in bad.collect()) == [5, 6, 7, 8, 9, 10, 11, 13]


def test_scan_json_lines_keeps_corrupt_records(spark):
    rows = {r.line_id: r for r in scan_json_lines(_lines(spark)).collect()}
    assert 7 not in rows and 8 not in rows
    assert rows[1].application_id == "7" and rows[1].corrupt_record is None
    assert rows[2].application_id == "8"
    assert rows[6].corrupt_record == "not json: nothing here" and rows[6].new_status is None
