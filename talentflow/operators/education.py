"""Education records: degree spellings folded together, per field of study.

Exports spell one degree several ways (``BSc``, ``B.Sc.``, ``bsc``) and mix
GPA scales (a few on 0-100).  The summary folds spellings to a key of
lower-case letters and digits, and puts percentages on the 4-point scale
(value / 25) before averaging.  Weighted GPAs somewhat above 4 stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# GPAs above this value, which no point scale reaches, are percentages.
POINT_SCALE_MAX = 10.0


def text_key(col: str) -> F.Column:
    """Lower-case letters and digits of a text value; NULL when none remain."""
    key = F.lower(F.regexp_replace(F.col(col), "[^A-Za-z0-9]", ""))
    return F.when(key != "", key)


def education_degree_summary(education: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Per (degree_key, field_key): rows, distinct candidates, future graduations, mean GPA.

    ``as_of_year`` defaults to the current year; graduation years after it
    are counted as future.
    """
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    gpa = F.col("gpa")
    gpa4 = F.when(gpa > POINT_SCALE_MAX, gpa / 25.0).otherwise(gpa)
    return (education
            .select(text_key("degree").alias("degree_key"), text_key("field_of_study").alias("field_key"),
                    "candidate_id", "graduation_year", gpa4.alias("gpa4"))
            .groupBy("degree_key", "field_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("candidate_id").alias("candidates"),
                 F.count_if(F.col("graduation_year") > year).alias("future_graduations"),
                 F.avg("gpa4").alias("avg_gpa_4pt")))
