"""The date rules agree with a direct Python reading of them on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from talentflow.functions.dates import lenient_date, strict_date_iso

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def _date(y: int, m: int, d: int):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _month_number(name: str, full: bool):
    for i, month in enumerate(MONTHS, start=1):
        if (month.lower() if full else month[:3].lower()) == name.lower():
            return i
    return None


def lenient_python(text):
    if text is None:
        return None
    body = text.lstrip(" ")
    tail = r"(?:[^0-9]|$)"
    m = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + tail, body)
    if m and _date(int(m[1]), int(m[2]), int(m[3])):
        return _date(int(m[1]), int(m[2]), int(m[3]))
    m = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + tail, body)
    if m and _date(int(m[3]), int(m[1]), int(m[2])):
        return _date(int(m[3]), int(m[1]), int(m[2]))
    m = re.match(r"([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})" + tail, body)
    if m and _month_number(m[2], False) and _date(int(m[3]), _month_number(m[2], False), int(m[1])):
        return _date(int(m[3]), _month_number(m[2], False), int(m[1]))
    m = re.match(r"([0-9]{1,2})-([A-Za-z]{4,9})-([0-9]{4})" + tail, body)
    if m and _month_number(m[2], True) and _date(int(m[3]), _month_number(m[2], True), int(m[1])):
        return _date(int(m[3]), _month_number(m[2], True), int(m[1]))
    return None


def strict_python(text):
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"), (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
                         (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y")):
        if re.fullmatch(pattern, text):
            try:
                d = dt.datetime.strptime(text, fmt)
                return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"
            except ValueError:
                pass
    return None


def _case(name: str, variant: int) -> str:
    return [name, name.upper(), name.lower()][variant]


@st.composite
def date_text(draw):
    y = draw(st.one_of(st.integers(1000, 9999), st.integers(0, 999)))
    m = draw(st.integers(0, 13))
    d = draw(st.integers(0, 32))
    pad = draw(st.booleans())
    month = MONTHS[(m - 1) % 12]
    variant = draw(st.integers(0, 2))
    layout = draw(st.sampled_from(["ymd", "mdy", "dmony", "dmonthy", "junk"]))
    mm = f"{m:02d}" if pad else str(m)
    dd = f"{d:02d}" if pad else str(d)
    yyyy = f"{y:04d}"
    body = {"ymd": f"{yyyy}-{mm}-{dd}", "mdy": f"{mm}/{dd}/{yyyy}", "dmony": f"{dd}-{_case(month[:3], variant)}-{yyyy}",
            "dmonthy": f"{dd}-{_case(month, variant)}-{yyyy}",
            "junk": draw(st.text(alphabet="0123456789-/ :TJanuaryFeb", max_size=14))}[layout]
    lead = draw(st.sampled_from(["", " ", "  "]))
    tail = draw(st.sampled_from(["", " ", "T10:30:00", " 10:30:00", "x", "5", "  "]))
    return lead + body + tail


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(date_text(), st.none()), min_size=30, max_size=120))
def test_date_rules_match_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", lenient_date("s").alias("lenient"), strict_date_iso("s").alias("strict")).collect()
    for row in rows:
        assert row.lenient == lenient_python(row.s), row.s
        assert row.strict == strict_python(row.s), row.s
