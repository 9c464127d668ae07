"""Raw export readers and lake tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from talentflow.sources import raw_files
from talentflow.sources.lake import Lake, table_exists, write_append, write_overwrite


def test_csv_reader_keeps_quoted_text(spark, tmp_path):
    path = tmp_path / "jobs.csv"
    # Made-up export rows: quoted comma, doubled quotes, a line break, an empty field, N/A, a short row.
    path.write_text(
        'status,job_id,title,department,posted_date,location,description,updated_at\n'
        'Open,1,"Engineer, Data","Engineering ",2023-01-05,,"Line one\nline ""two""",2023-01-05T10:00:00\n'
        'Closed,2,Tester,N/A,01/05/2023,Remote,,\n'
        'Draft,3\n', encoding="utf-8")
    rows = {r.job_id: r for r in raw_files.read_csv_text(spark, str(path), raw_files.JOBS_COLUMNS).collect()}
    assert rows["1"].title == "Engineer, Data"
    assert rows["1"].department == "Engineering "
    assert rows["1"].description == 'Line one\nline "two"'
    assert rows["1"].location is None
    assert rows["2"].department == "N/A" and rows["2"].description is None
    assert rows["3"].title is None


def test_json_document_reader(spark, tmp_path):
    path = tmp_path / "candidates.json"
    # Made-up candidate profiles.
    docs = [{"candidate_id": "c1", "first_name": "Zoë", "last_name": "Ito", "skills": ["sql", "sql "],
             "profile": {"city": "Kyoto", "country": None, "years_experience": 3, "open_to_remote": True},
             "created_at": "2023-01-05T10:00:00.123456"},
            {"candidate_id": "c2", "last_name": "Ray", "skills": []},
            {"candidate_id": "c3", "last_name": "Moe", "skills": None, "profile": None}]
    path.write_text(json.dumps(docs, indent=2, ensure_ascii=False), encoding="utf-8")
    rows = {r.candidate_id: r for r in raw_files.read_json_document(spark, str(path)).collect()}
    assert rows["c1"].first_name == "Zoë" and rows["c1"].skills == ["sql", "sql "]
    assert rows["c1"].profile.city == "Kyoto" and rows["c1"].created_at.microsecond == 123456
    assert rows["c2"].skills == [] and rows["c2"].first_name is None
    assert rows["c3"].skills is None and rows["c3"].profile is None


def test_json_lines_reader_tolerates_bad_lines(spark, tmp_path):
    path = tmp_path / "events.jsonl"
    # Made-up status events with a blank and a malformed line.
    path.write_text('{"event_id": 1, "application_id": 5, "new_status": "Hired", "event_timestamp": "2023-01-05"}\n'
                    '\n'
                    '{"event_id": 2, "application_id": \n', encoding="utf-8")
    rows = raw_files.read_json_lines(spark, str(path)).collect()
    assert [r.event_id for r in rows if r.event_id is not None] == [1]


def test_lake_overwrite_and_append(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    df = spark.range(5).withColumn("v", F.lit("x"))
    assert not lake.exists("bronze", "t")
    lake.overwrite(df, "bronze", "t")
    assert lake.overwrite(df, "bronze", "t").count() == 5
    assert lake.append(df, "bronze", "u").count() == 5
    assert lake.append(df, "bronze", "u").count() == 10
    assert table_exists(spark, lake.path("bronze", "u"))


def test_lake_inventory(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    assert lake.inventory() is None
    lake.overwrite(spark.range(3), "bronze", "a")
    lake.overwrite(spark.range(2), "gold", "b")
    rows = sorted(tuple(r) for r in lake.inventory().collect())
    assert rows == [("bronze", "a", 3), ("gold", "b", 2)]


def test_lake_tables_take_less_room_than_with_the_default_compression(spark, tmp_path):
    texts = spark.range(0, 5000, numPartitions=1).select(F.concat_ws(" ", *[F.hash("id", F.lit(n)) % 500 for n in range(40)]).alias("letter"))
    texts.write.parquet(str(tmp_path / "plain"))
    write_overwrite(texts, str(tmp_path / "replaced"))
    write_append(texts, str(tmp_path / "added"))
    size = {name: sum(f.stat().st_size for f in (tmp_path / name).glob("*.parquet")) for name in ("plain", "replaced", "added")}
    assert max(size["replaced"], size["added"]) < 0.8 * size["plain"]
    assert spark.read.parquet(str(tmp_path / "replaced")).exceptAll(texts).isEmpty()
