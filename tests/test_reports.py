"""Education and candidate-profile reports on hand-built rows."""

from __future__ import annotations

from talentflow.operators.education import education_degree_summary
from talentflow.operators.quality import candidate_profile_issues


def test_degree_spellings_fold_and_gpa_scales(spark):
    rows = [("c1", "Uni", "BSc", "Computer Science", 2020, 3.5),
            ("c2", "Uni", "B.Sc.", "computer science ", 2030, 87.5),
            ("c2", "Uni", "bsc", "Computer-Science", 2019, None),
            ("c4", "Uni", "MSc", "Art", 2020, 4.3), ("c5", "Uni", "MSc", "Art", 2020, 87.5),
            ("c3", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "candidate_id string, institution string, degree string, "
                                     "field_of_study string, graduation_year int, gpa double")
    got = {(r.degree_key, r.field_key): r for r in education_degree_summary(df, as_of_year=2025).collect()}
    bsc = got[("bsc", "computerscience")]
    assert (bsc.rows, bsc.candidates, bsc.future_graduations, bsc.avg_gpa_4pt) == (3, 2, 1, 3.5)
    assert abs(got[("msc", "art")].avg_gpa_4pt - 3.9) < 1e-12
    assert got[(None, None)].rows == 1


def test_candidate_profile_issues(spark):
    # Made-up candidate profiles, each with a deliberate flaw.
    rows = [("c1", "Ana", "Ito", "ana@example.com", "+1 555 010 0101", ["sql", "spark"]),
            ("c2", " Bo", "Ray", "not-an-email", "555-12", ["SQL", " sql"]),
            ("c3", None, "Moe ", None, None, None),
            ("c3", None, "Moe ", None, None, [])]
    df = spark.createDataFrame(rows, "candidate_id string, first_name string, last_name string, email string, "
                                     "phone string, skills array<string>")
    got = {r.issue: (r.rows, r.candidates) for r in candidate_profile_issues(df).collect()}
    assert got == {"malformed_email": (1, 1), "odd_phone": (1, 1), "duplicate_skills": (1, 1),
                   "padded_name": (3, 2), "missing_email": (2, 1), "missing_phone": (2, 1),
                   "missing_first_name": (2, 1)}
