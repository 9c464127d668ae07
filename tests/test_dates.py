"""Date rules: the lenient and strict matrices and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from talentflow.functions.dates import clean_date, lenient_date, strict_date_iso, with_clean_date

D = dt.date(2023, 1, 5)

LENIENT = [
    ("2023-01-05", D), ("2023-1-5", D), ("01/05/2023", D), ("1/5/2023", D),
    ("05-Jan-2023", D), ("5-JAN-2023", D), ("05-jan-2023", D), ("05-January-2023", D), ("05-JANUARY-2023", D),
    ("2023-01-05T10:30:00", D), ("2023-01-05 10:30:00", D), (" 2023-01-05  ", D), ("2023-01-05junk", D),
    ("29-Feb-2024", dt.date(2024, 2, 29)),
    ("2023-02-30", None), ("13/01/2023", None), ("01/05/23", None), ("05-Jan-23", None), ("2023/01/05", None),
    ("2023.01.05", None), ("05-01-2023", None), ("Jan 5, 2023", None), ("", None), ("unknown", None),
    ("N/A", None), ("0000-00-00", None), ("13/45/2022", None), ("2023-01-055", None), ("29-Feb-2023", None),
    ("0000-01-05", None), ("01/05/0000", None), ("05-Jan-0000", None), ("0001-01-05", dt.date(1, 1, 5)),
    (None, None),
]

STRICT = [
    ("2023-01-05", "2023-01-05"), ("2023-1-5", "2023-01-05"), ("01/05/2023", "2023-01-05"),
    ("1/5/2023", "2023-01-05"), ("05-Jan-2023", "2023-01-05"), ("5-JAN-2023", "2023-01-05"),
    ("2023-01-05T10:30:00", None), ("2023-01-05 10:30:00", None), (" 2023-01-05", None), ("2023-01-05 ", None),
    ("05-January-2023", None), ("01/05/23", None), ("2023-02-30", None), ("", None), (None, None),
    ("0000-01-05", None), ("05-Jan-0000", None),
]


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_lenient_matrix(spark):
    got = _frame(spark, [v for v, _ in LENIENT]).select("s", lenient_date("s").alias("d")).collect()
    assert [(r.s, r.d) for r in got] == LENIENT


def test_strict_matrix(spark):
    got = _frame(spark, [v for v, _ in STRICT]).select("s", strict_date_iso("s").alias("d")).collect()
    assert [(r.s, r.d) for r in got] == STRICT


def test_three_layouts_give_exact_dates(spark):
    df = spark.createDataFrame([("2023-01-01",), ("01/05/2023",), ("05-Jan-2023",)], "posted_date string")
    got = [r.posted_date for r in with_clean_date(df, "posted_date").collect()]
    assert got == [dt.date(2023, 1, 1), D, D]


def test_lenient_is_idempotent_and_keeps_dates(spark):
    df = _frame(spark, [v for v, _ in LENIENT])
    once = with_clean_date(df, "s")
    twice = with_clean_date(once, "s")
    assert once.collect() == twice.collect()
    assert dict(once.dtypes)["s"] == "date"
    assert once.select(clean_date(once, "s")).collect() == once.collect()


def test_strict_results_map_to_themselves(spark):
    df = _frame(spark, [v for v, _ in STRICT]).select(strict_date_iso("s").alias("iso"))
    rows = df.select("iso", strict_date_iso("iso").alias("again")).collect()
    assert all(r.iso == r.again for r in rows if r.iso is not None)


@pytest.mark.parametrize("conf", [("spark.sql.ansi.enabled", "true"), ("spark.sql.ansi.enabled", "false"),
                                  ("spark.sql.legacy.timeParserPolicy", "LEGACY")])
def test_rules_do_not_depend_on_session_settings(spark, conf):
    key, value = conf
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        got = _frame(spark, [v for v, _ in LENIENT]).select(lenient_date("s").alias("d")).collect()
        assert [r.d for r in got] == [d for _, d in LENIENT]
    finally:
        spark.conf.set(key, old)


def test_timestamp_keeps_its_day(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 5, 23, 59),)], "t timestamp_ntz")
    assert df.select(clean_date(df, "t").alias("d")).first().d == D


def test_date_rule_is_pure_jvm(spark):
    plan = _frame(spark, ["2023-01-05"]).select(lenient_date("s"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
