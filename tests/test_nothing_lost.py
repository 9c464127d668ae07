"""No row, column or value is lost on the way: made-up rows with literal results."""

from __future__ import annotations

import datetime as dt
import json

from talentflow.operators import events, model, quality
from talentflow.sources import raw_files


def test_model_scores_undated_applications_and_tells_posting_ages_apart(spark):
    jobs = spark.createDataFrame([(1, "A", "2020-01-01", dt.datetime(2020, 1, 1))],
                                 "job_id long, department string, posted_date string, updated_at timestamp_ntz")
    days = ["2021-02-04", "2022-06-19", "2022-07-01", "2022-08-01", None, "unknown"]
    apps = spark.createDataFrame([(i, 1, d, "referral") for i, d in enumerate(days)],
                                 "application_id long, job_id long, apply_date string, source string")
    hires = spark.createDataFrame([(1, "Hired", "2022-09-01")], "application_id long, new_status string, event_timestamp string")
    features = model.hire_features(apps, jobs, hires)
    age = {r.application_id: r.days_since_posting for r in features.collect()}
    assert (age[0], age[1]) == (400.0, 900.0)
    scored = {r.application_id: r for r in model.train_and_score(features).collect()}
    assert {i: r.split for i, r in scored.items() if r.split == "undated"} == {4: "undated", 5: "undated"}
    assert len(scored) == 6 and all(0 <= r.hire_probability <= 1 for r in scored.values())


def test_csv_keeps_unknown_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("badge,candidate_id,institution,degree,field_of_study,graduation_year,gpa\nx1,C1,Uni,BSc,CS,2020,3.5\n")
    row = raw_files.read_csv_text(spark, str(tmp_path), raw_files.EDUCATION_COLUMNS).first()
    assert (row.candidate_id, row.badge, row.__fields__[-1]) == ("C1", "x1", "badge")


def test_json_lines_keep_damaged_records(spark, tmp_path):
    lines = ['{"event_id": 1, "new_status": "Hired"}', '{"event_id": 2, "new_st', '{"event_id": "x7", "new_status": "Offer"}']
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    rows = raw_files.read_json_lines(spark, str(tmp_path)).collect()
    assert {r._corrupt_record for r in rows} == {None, *lines[1:]}
    assert [r.event_id for r in raw_files.read_json_lines(spark, str(tmp_path), mode="DROPMALFORMED").collect()] == [1]


def test_json_lines_keep_unknown_keys(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"event_id": 1, "meta": {"tags": ["a"]}, "Note": 2}\n\n{"event_id": 2}')
    rows = {r.event_id: r._other_fields for r in raw_files.read_json_lines(spark, str(tmp_path)).collect()}
    assert json.loads(rows.pop(1)) == {"meta": {"tags": ["a"]}, "Note": 2}
    assert rows == {2: None}


def test_volume_of_an_empty_table_is_zero(spark):
    row = quality.volume_verdict(spark.createDataFrame([], "application_id long"), None).first()
    assert (row.status, row.details, row.row_count) == ("INFO", "Baseline created: 0", 0)


def test_rows_with_unreadable_dates_are_kept_whole(spark):
    jobs = spark.createDataFrame([(1, "soon"), (2, "2023-01-05"), (3, "soon"), (4, None)], "job_id long, posted_date string")
    rows = events.rows_with_unreadable_dates({"jobs": (jobs, "posted_date")})
    assert sorted(r.record for r in rows.collect()) == ['{"job_id":1,"posted_date":"soon"}', '{"job_id":3,"posted_date":"soon"}']
    assert [tuple(r) for r in events.count_unreadable_dates(rows).collect()] == [("jobs", "posted_date", "soon", 2)]
