"""Expectations declared as data. All rows are made up for the test."""

from __future__ import annotations

import json

import pytest

from talentflow.operators import expectations
from talentflow.plans import pipeline
from talentflow.session import new_work_dir
from talentflow.sources.lake import Lake

RULES = [
    {"table": "parts", "column": "code", "expect": "unique"},
    {"table": "parts", "column": "made", "expect": "is_date"},
    {"table": "parts", "column": "weight", "expect": "between", "values": [1, 5]},
    {"table": "orders", "column": "part", "expect": "references", "values": ["parts", "code"]},
    {"table": "orders", "column": "part", "expect": "not_null"},
    {"table": "orders", "column": "state", "expect": "in_set", "values": ["open", "done"]},
]


@pytest.fixture
def tables(spark):
    parts = [("a", "2023-01-05", 1.0), ("a", "never", 5.0), (None, None, None), ("b", "05-Jan-2023 at noon", float("nan")), ("c", "2023-01-05", 0.5)]
    return {"parts": spark.createDataFrame(parts, "code string, made string, weight double"),
            "orders": spark.createDataFrame([("a", "open"), ("z", "Open"), (None, None)], "part string, state string")}


def test_failing_rows_and_verdicts(spark, tables):
    lake = Lake(spark, new_work_dir(spark, "expectations-test"))
    results = [(r.rule, r.checked, r.failed, r.success) for r in pipeline.run_expectations(lake, tables, RULES).orderBy("rule").collect()]
    assert results == [(1, 4, 2, False), (2, 4, 1, False), (3, 4, 2, False), (4, 2, 1, False), (5, 3, 1, False), (6, 2, 1, False)]
    failures = [(r.rule, json.loads(r.record)) for r in lake.read("quality", "expectation_failures").collect()]
    assert [row for rule, row in failures if rule == 4] == [{"part": "z", "state": "Open"}]
    assert sorted(row["made"] for rule, row in failures if rule == 1) == ["2023-01-05", "never"]


def test_tables_without_rows_pass(spark, tables):
    lake = Lake(spark, new_work_dir(spark, "expectations-test"))
    results = pipeline.run_expectations(lake, {name: df.limit(0) for name, df in tables.items()}, RULES).collect()
    assert {(r.checked, r.failed, r.success) for r in results} == {(0, 0, True)} and len(results) == 6


@pytest.mark.parametrize("wrong", [{"expect": "pretty"}, {"column": "colour"}, {"table": "people"}, {"expect": "references", "values": ["parts", "x"]}])
def test_wrong_declarations_are_refused(tables, wrong):
    with pytest.raises(ValueError, match="expectation 1"):
        expectations.all_failing_rows([RULES[0] | wrong], tables)
