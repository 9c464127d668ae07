"""The batch pipeline from raw files: every layer written, reruns idempotent."""

from __future__ import annotations

import json

from talentflow.plans.pipeline import RawFiles, run_etl
from talentflow.sources.lake import Lake
from tests.edge_set import APPLICATIONS, CANDIDATES, EVENTS, JOBS


def _write_raw(root) -> RawFiles:
    (root / "jobs").mkdir(parents=True)
    (root / "education").mkdir()
    (root / "applications").mkdir()
    (root / "candidates").mkdir()
    (root / "events").mkdir()
    lines = ["job_id,title,department,posted_date,status,location,description,updated_at"]
    lines += [f"{j},{t},{d or ''},{p},{s},,," for j, t, d, p, s in JOBS]
    (root / "jobs" / "part-0.csv").write_text("\n".join(lines) + "\n")
    (root / "education" / "part-0.csv").write_text(
        "candidate_id,institution,degree,field_of_study,graduation_year,gpa\nC1,Uni,BSc,CS,2020,3.5\n")
    lines = ["application_id,job_id,candidate_id,apply_date,source,cover_letter,loaded_at"]
    lines += [f"{a},{j},{c},{d},,," for a, j, c, d in APPLICATIONS]
    (root / "applications" / "part-0.csv").write_text("\n".join(lines) + "\n")
    docs = [dict(zip(["candidate_id", "first_name", "last_name", "email", "phone", "skills"], c)) for c in CANDIDATES]
    (root / "candidates" / "part-0.json").write_text(json.dumps(docs, indent=1))
    ev = [{"event_id": i, "application_id": None, "old_status": o, "new_status": n, "event_timestamp": t}
          for i, (_, o, n, t) in enumerate(EVENTS)]
    (root / "events" / "part-0.jsonl").write_text("\n".join(json.dumps(e) for e in ev) + "\n")
    return RawFiles(jobs=str(root / "jobs"), candidates=str(root / "candidates"), education=str(root / "education"),
                    applications=str(root / "applications"), workflow_events=str(root / "events"))


def test_run_etl_writes_every_layer_and_reruns_identically(spark, tmp_path):
    raw = _write_raw(tmp_path / "raw")
    lake = Lake(spark, str(tmp_path / "lake"))
    first = sorted(tuple(r) for r in run_etl(lake, raw, created="t0").collect())
    tables = {(layer, name) for layer, name, _ in first}
    assert ("bronze", "education") in tables and ("silver", "workflow_events") in tables
    assert ("gold", "metric_time_to_hire_per_department") in tables and len(first) == 17
    summary_1 = sorted(tuple(r) for r in lake.read("quality", "summary").collect())
    second = sorted(tuple(r) for r in run_etl(lake, raw, created="t0").collect())
    assert first == second
    summary_2 = sorted(tuple(r) for r in lake.read("quality", "summary").collect())
    assert [s for s in summary_1 if s[0] != 3] == [s for s in summary_2 if s[0] != 3]
    assert summary_1[2][2] == "INFO" and summary_2[2][2] == "PASS"
    assert lake.read("quality", "volume_history").count() == 2
    doc = json.loads(lake.spark.read.text(lake.path("quality", "great_expectations.json")).first().value)
    assert doc["meta"] == {"created": "t0"} and len(doc["expectations"]) == 4
