"""Raw exports that don't keep to one form are landed in full. All contents are made up for the test."""

from __future__ import annotations

import gzip
import json

import pytest

from talentflow.plans import landing
from talentflow.session import new_work_dir
from talentflow.sources.lake import Lake
from talentflow.sources.published import PublishedTables
from talentflow.sources.raw_files import read_csv_text, read_json_document


@pytest.fixture
def lake(spark):
    return Lake(spark, f"{new_work_dir(spark, 'landing-test')}/lake")


def _rows(df):
    return sorted((r.asDict() for r in df.collect()), key=str)


# --- CSV with changing columns ------------------------------------------------

def test_values_go_to_the_column_their_own_header_names(lake, tmp_path):
    (tmp_path / "a.csv").write_text('id,degree\n1,"MSc, ""hons"""\n')
    (tmp_path / "b.csv").write_text("degree,id\nBSc,2\n")
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "c.csv.gz").write_bytes(gzip.compress(b'id,"since, about",degree\n3,"two\nlines",\n'))
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "only-header.csv").write_text("id,unused\n")
    landed = landing.land_csv_exports(lake, "degrees", str(tmp_path))
    assert landed.columns == ["degree", "id", "since, about", "unused"]
    expected = [{"degree": 'MSc, "hons"', "id": "1", "since, about": None, "unused": None},
                {"degree": "BSc", "id": "2", "since, about": None, "unused": None},
                {"degree": None, "id": "3", "since, about": "two\nlines", "unused": None}]
    assert _rows(landed) == sorted(expected, key=str)
    assert _rows(landing.land_csv_exports(lake, "degrees", str(tmp_path))) == sorted(expected, key=str)


def test_wanted_columns_come_first_and_must_exist(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    (tmp_path / "b.csv").write_text("a,c\n3,4\n")
    df = read_csv_text(spark, str(tmp_path), ["c", "b"])
    assert df.columns == ["c", "b", "a"]
    assert sorted(map(tuple, df.collect()), key=str) == [("4", None, "3"), (None, "1", "2")]
    with pytest.raises(ValueError, match="lacks columns"):
        read_csv_text(spark, str(tmp_path), ["d"])


# --- typed exports ------------------------------------------------------------

VALUES = {"whole": ["1", "-2", "+3", "N/A", "007"], "decimal": ["1", "2.5", "1e3", ".5", ""], "huge": ["1", "9223372036854775808", "2", "3", "4"],
          "text": ["1", "2", "3", "4", "5 "], "none": ["", "NaN", "null", "None", "NA"], "day": ["2023-01-05"] * 5}


def _write_export(folder, order):
    for i in order:
        (folder / f"{i}.csv").write_text(",".join(VALUES) + "\n" + ",".join(v[i] for v in VALUES.values()) + "\n")


@pytest.mark.parametrize("order", [range(5), [4, 2, 0, 3, 1]])
def test_types_come_from_all_values(lake, tmp_path, order):
    _write_export(tmp_path, order)
    found = {r.column_name: (r.data_type, r.value_count) for r in landing.load_typed_export(lake, "export", str(tmp_path)).collect()}
    assert found == {"whole": ("bigint", 4), "decimal": ("double", 4), "huge": ("double", 5), "text": ("string", 5), "none": ("string", 0), "day": ("string", 5)}
    stored = lake.read("silver", "export")
    assert dict(stored.dtypes) == {c: t for c, (t, _) in found.items()}
    assert sorted(r.whole for r in stored.where("whole IS NOT NULL").collect()) == [-2, 1, 3, 7]


def test_declared_types(lake, tmp_path):
    _write_export(tmp_path, range(5))
    landing.load_typed_export(lake, "export", str(tmp_path), {"day": "date", "whole": "double"})
    assert {"day": "date", "whole": "double"}.items() <= dict(lake.read("silver", "export").dtypes).items()
    for wrong in ({"text": "date"}, {"unknown": "date"}):
        with pytest.raises(ValueError):
            landing.load_typed_export(lake, "export", str(tmp_path), wrong)
    assert lake.read("silver", "export").count() == 5


# --- JSON lines ---------------------------------------------------------------

LINES = [
    '{"application_id": 1, "new_status": "Hired", "who": {"b": [1, null]}, "\\u00e9": "x", "New_Status": 2.5}',
    '  {"application_id": "12", "old_status": null, "event_timestamp": "2023-01-05"}\t',
    '{"application_id": 1e3, "application_id": 2.0}',
    '{"application_id": 1.5, "new_status": "Offer"}',
    '{"application_id": 9223372036854775808, "old_status": 7, "x": 1}',
    '{"application_id": 3} {"application_id": 4}', '{"application_id": 3', "[1]", "no json", "{}", "", " \t",
]
LANDED = {
    0: (1, None, "Hired", None, ["New_Status", "who", "é"], {"who": {"b": [1, None]}, "é": "x", "New_Status": 2.5}, False),
    1: (12, None, None, "2023-01-05", [], None, False),
    2: (2, None, None, None, [], None, False),
    3: (None, None, "Offer", None, [], None, True),
    4: (None, None, None, None, ["x"], {"x": 1}, True),
    **{i: (None, None, None, None, None, None, True) for i in (5, 6, 7, 8)},
    9: (None, None, None, None, [], None, False),
}


def _landed(df):
    return {r.line_id: (*r[1:6], json.loads(r.other_fields) if r.other_fields else None, r.corrupt_record == LINES[r.line_id]) for r in df.collect()}


def test_damaged_lines(spark):
    tables = PublishedTables(spark, new_work_dir(spark, "lines-test"))
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_id long, line string")
    assert _landed(landing.land_event_lines(tables, "events", "first", lines)) == LANDED
    with pytest.raises(landing.CorruptLineError):
        landing.land_event_lines(tables, "events", "second", lines, landing.FAIL_ON_CORRUPT)
    assert _landed(tables.read("events")) == LANDED and not tables.finished("second")
    sound = {i: row for i, row in LANDED.items() if not row[-1]}
    assert _landed(landing.land_event_lines(tables, "events", "third", lines, landing.DROP_CORRUPT)) == sound
    good = lines.where(lines.line_id.isin(*sound))
    assert _landed(landing.land_event_lines(tables, "events", "fourth", good, landing.FAIL_ON_CORRUPT)) == sound


# --- JSON documents -----------------------------------------------------------

def test_a_document_that_is_cut_off_is_kept(spark, tmp_path):
    (tmp_path / "good.json").write_text('[{"candidate_id": "a"}, {"candidate_id": "b", "nickname": "Bee"}]')
    (tmp_path / "cut.json").write_text('[{"candidate_id": "c"}, {"candidate_id": "d"}, {"candi')
    rows = read_json_document(spark, str(tmp_path)).collect()
    assert sorted(r.candidate_id for r in rows if r._corrupt_record is None) == ["a", "b"]
    assert [r._corrupt_record for r in rows if r._corrupt_record] == ['[{"candidate_id": "c"}, {"candidate_id": "d"}, {"candi']
