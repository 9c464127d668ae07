"""Every job with a SQL statement returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from talentflow.plans import jobs, jobs_sql
from tests.compare import diff, duck, spark_rows, sql_rows

CASES = sorted(name.lower() for name in dir(jobs_sql)
               if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower()))


@pytest.mark.parametrize("folder_name", ["small_folder", "odd_folder"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = sql_rows(duck(folder), getattr(jobs_sql, name.upper()))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
