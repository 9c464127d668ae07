"""A hand-built recruiting data set with the awkward cases spelled out.

Ids are text here on purpose: operators must not assume an id type.
"""

from __future__ import annotations

JOBS = [
    ("J1", "Data Engineer", "Engineering", "2023-01-01", "Open"),
    ("J2", "Tester", "Engineering", "01/05/2023", "Closed"),
    ("J3", "Account Manager", "Sales", "05-Jan-2023", "Open"),
    ("J4", "Analyst", None, "unknown", "open"),
    ("J5", "Designer", "Product", "2023-01-02", "Draft"),
]
JOBS_SCHEMA = "job_id string, title string, department string, posted_date string, status string"

APPLICATIONS = [
    ("app1", "J1", "C1", "2023-01-01"),
    ("app2", "J1", "C1", "01/10/2023"),
    ("app3", "J2", "C1", "10-Jan-2023"),
    ("app4", "J3", "C1", "2023-02-01"),
    ("app5", "J9", "C2", "2023-01-05"),
    ("app6", "J4", "C2", "unknown"),
    ("app7", "J3", "C3", "2023-01-10"),
    ("app7", "J3", "C3", "2023-01-10"),
]
APPLICATIONS_SCHEMA = "application_id string, job_id string, candidate_id string, apply_date string"

EVENTS = [
    ("app1", "Applied", "Screening", "2023-01-02"),
    ("app1", "Screening", "Hired", "2023-01-05T09:30:00"),
    ("app1", "Hired", "Hired", "01/20/2023"),
    ("app2", "Applied", "Hired", "20-Jan-2023"),
    ("app3", "Applied", "Hired", "2023-01-11"),
    ("app4", "Applied", "Hired", "2023-01-30"),
    ("app5", "Applied", "Hired", "2023-01-05"),
    ("app6", "Applied", "Hired", "2023-01-11"),
    ("app7", "Applied", "Rejected", "2023-01-11"),
    ("app8", "Applied", "Hired", "2023-03-01"),
]
EVENTS_SCHEMA = "application_id string, old_status string, new_status string, event_timestamp string"

CANDIDATES = [
    ("C1", "Ana", "Ito", "ana@example.com", "555-1", ["sql", "spark"]),
    ("C2", "Bo", "Ray", "bo@example.com", "555-2", []),
    ("C3", "Cy", "Moe", None, None, None),
]
CANDIDATES_SCHEMA = ("candidate_id string, first_name string, last_name string, email string, phone string, "
                     "skills array<string>")


def frames(spark):
    return (spark.createDataFrame(JOBS, JOBS_SCHEMA), spark.createDataFrame(APPLICATIONS, APPLICATIONS_SCHEMA),
            spark.createDataFrame(EVENTS, EVENTS_SCHEMA), spark.createDataFrame(CANDIDATES, CANDIDATES_SCHEMA))
