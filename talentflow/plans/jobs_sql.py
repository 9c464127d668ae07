"""SQL (DuckDB dialect) stating what each job in :mod:`talentflow.plans.jobs` returns.

Each constant states, over views named after the recruiting tables, what
the job of the same name returns.  The test-suite runs both and compares.
Jobs whose result is an estimate or a fitted model have no constant here.
"""

from __future__ import annotations

# Readable date layouts with their strptime formats, stated here anew so that
# a comparison notices a wrong pattern in the library.
_STRICT_LAYOUTS = [(r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"), (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
                   (r"\d\d?-[a-zA-Z]{3}-\d{4}", "%d-%b-%Y")]
_LENIENT_LAYOUTS = [*_STRICT_LAYOUTS, (r"\d\d?-[a-zA-Z]{4,}-\d{4}", "%d-%B-%Y")]


def _real(date_sql: str) -> str:
    """Dates in the common era only: a year 0000 is not a calendar year."""
    return f"(CASE WHEN {date_sql} >= DATE '0001-01-01' THEN {date_sql} END)"


def lenient(expr: str) -> str:
    """SQL of the lenient date rule applied to ``expr``."""
    parts = [
        _real("CAST(try_strptime(regexp_extract(" + expr + ", '^ *(" + shape + ")([^0-9]|$)', 1), '"
              + fmt + "') AS DATE)")
        for shape, fmt in _LENIENT_LAYOUTS
    ]
    return "coalesce(" + ", ".join(parts) + ")"


def strict(expr: str) -> str:
    """SQL of the strict rule: ISO text or NULL."""
    parts = [
        "CASE WHEN regexp_full_match(" + expr + ", '" + shape + "') THEN "
        + _real("CAST(try_strptime(" + expr + ", '" + fmt + "') AS DATE)") + " END"
        for shape, fmt in _STRICT_LAYOUTS
    ]
    return "strftime(CAST(coalesce(" + ", ".join(parts) + ") AS DATE), '%Y-%m-%d')"


EV_DATE = lenient("event_timestamp")
APPLY_DATE = lenient("apply_date")
POSTED_DATE = lenient("posted_date")

HIRES = f"""
SELECT application_id, min({EV_DATE}) AS hire_date
FROM workflow_events
WHERE new_status = 'Hired' AND application_id IS NOT NULL
GROUP BY application_id
"""

PER_APPLICATION = f"""
SELECT a.application_id, a.job_id, a.candidate_id, a.source, a.cover_letter, a.loaded_at,
       {lenient('a.apply_date')} AS apply_date, h.hire_date,
       CAST(h.hire_date - {lenient('a.apply_date')} AS INTEGER) AS time_to_hire_days
FROM applications a LEFT JOIN ({HIRES}) h ON a.application_id = h.application_id
"""

NORMALIZE_DATE_LENIENT = f"SELECT event_id, event_timestamp, {EV_DATE} AS event_date FROM workflow_events"

NORMALIZE_DATE_STRICT = f"SELECT application_id, apply_date, {strict('apply_date')} AS apply_date_iso FROM applications"

SKILLS_TO_JSON = """
SELECT candidate_id, first_name, last_name, email, phone,
       CASE WHEN skills IS NULL THEN NULL ELSE CAST(to_json(skills) AS VARCHAR) END AS skills
FROM candidates
"""

FLATTEN_STRUCTS = """
SELECT candidate_id, first_name, last_name, email, phone,
       CASE WHEN skills IS NULL THEN NULL ELSE CAST(to_json(skills) AS VARCHAR) END AS skills,
       profile.city AS "profile.city", profile.country AS "profile.country",
       profile.years_experience AS "profile.years_experience", profile.open_to_remote AS "profile.open_to_remote",
       created_at
FROM candidates
"""

SILVER_JOBS = f"""
SELECT job_id, title, department, status, location, description, updated_at, {POSTED_DATE} AS posted_date
FROM jobs
"""

SILVER_APPLICATIONS = f"""
SELECT application_id, job_id, candidate_id, source, cover_letter, loaded_at, {APPLY_DATE} AS apply_date
FROM applications
"""

SILVER_WORKFLOW_EVENTS = f"""
SELECT event_id, application_id, old_status, new_status, actor, ingested_at, note, {EV_DATE} AS event_timestamp
FROM workflow_events
"""

BUILD_SILVER = f"""
SELECT 'jobs' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {POSTED_DATE} IS NULL) AS null_date_count FROM jobs
UNION ALL
SELECT 'applications', count(*), count(*) FILTER (WHERE {APPLY_DATE} IS NULL) FROM applications
UNION ALL
SELECT 'workflow_events', count(*), count(*) FILTER (WHERE {EV_DATE} IS NULL) FROM workflow_events
"""

DIM_JOB = f"SELECT job_id, title, department, {POSTED_DATE} AS posted_date FROM jobs"

DIM_CANDIDATE = "SELECT candidate_id, first_name, last_name, email, phone, skills FROM candidates"

_ALL_DATES = f"SELECT {APPLY_DATE} AS d FROM applications UNION ALL SELECT {EV_DATE} FROM workflow_events"

DIM_DATE = f"""
SELECT DISTINCT d AS date_value, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key
FROM ({_ALL_DATES})
"""

FACT_APPLICATIONS = f"SELECT application_id, job_id, candidate_id, {APPLY_DATE} AS apply_date FROM applications"

FACT_WORKFLOW_EVENTS = f"""
SELECT application_id, old_status, new_status, {EV_DATE} AS event_timestamp FROM workflow_events
"""

METRIC_TIME_TO_HIRE = f"""
SELECT application_id, job_id, candidate_id, apply_date, hire_date, time_to_hire_days FROM ({PER_APPLICATION})
"""

BUILD_GOLD_STAR = f"""
SELECT 'dim_job' AS table_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'dim_candidate', count(*) FROM candidates
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE})
UNION ALL SELECT 'fact_applications', count(*) FROM applications
UNION ALL SELECT 'fact_workflow_events', count(*) FROM workflow_events
UNION ALL SELECT 'metric_time_to_hire', count(*) FROM applications
"""

DAILY_APPLICATIONS_AND_HIRES = f"""
WITH days AS (SELECT DISTINCT d FROM ({_ALL_DATES}) WHERE d IS NOT NULL),
     apps AS (SELECT {APPLY_DATE} AS d, count(*) AS n FROM applications GROUP BY 1),
     hires AS (SELECT hire_date AS d, count(*) AS n FROM ({HIRES}) GROUP BY 1)
SELECT CAST(year(days.d) * 10000 + month(days.d) * 100 + day(days.d) AS INTEGER) AS date_key,
       days.d AS date_value, coalesce(apps.n, 0) AS applications, coalesce(hires.n, 0) AS hires
FROM days LEFT JOIN apps ON days.d = apps.d LEFT JOIN hires ON days.d = hires.d
"""

FIRST_HIRE_DATE = HIRES

TIME_TO_HIRE_PER_APPLICATION = PER_APPLICATION

TIME_TO_HIRE_PER_JOB = f"""
SELECT job_id, avg(time_to_hire_days) AS avg_time_to_hire_days FROM ({PER_APPLICATION}) GROUP BY job_id
"""

_PAIRS = f"SELECT t.*, j.department FROM ({PER_APPLICATION}) t JOIN jobs j ON t.job_id = j.job_id"

TIME_TO_HIRE_PER_DEPARTMENT = f"""
SELECT department, avg(time_to_hire_days) AS avg_time_to_hire_days FROM ({_PAIRS}) GROUP BY department
"""

TIME_TO_HIRE_METRICS = """
SELECT 'metric_time_to_hire_per_application' AS table_name, count(*) AS row_count FROM applications
UNION ALL SELECT 'metric_time_to_hire_per_job', count(DISTINCT coalesce(CAST(job_id AS VARCHAR), '<null>')) FROM applications
UNION ALL SELECT 'metric_time_to_hire_per_department', count(DISTINCT coalesce(j.department, '<null>'))
  FROM jobs j WHERE j.job_id IN (SELECT job_id FROM applications WHERE job_id IS NOT NULL)
"""

TIME_TO_HIRE_BY_APPLY_MONTH = f"""
SELECT CAST(date_trunc('month', apply_date) AS DATE) AS apply_month, count(*) AS applications,
       count(hire_date) AS hired, avg(time_to_hire_days) AS avg_time_to_hire_days
FROM ({PER_APPLICATION}) GROUP BY 1
"""

HIRES_BY_DEPARTMENT_MONTH = f"""
SELECT department, CAST(date_trunc('month', hire_date) AS DATE) AS hire_month, count(*) AS hires,
       avg(time_to_hire_days) AS avg_time_to_hire_days
FROM ({_PAIRS}) WHERE hire_date IS NOT NULL GROUP BY 1, 2
"""

APPROX_TIME_TO_HIRE_QUANTILES = f"""
WITH v AS (SELECT department, time_to_hire_days AS d,
                  row_number() OVER (PARTITION BY department ORDER BY time_to_hire_days) AS r,
                  count(*) OVER (PARTITION BY department) AS n
           FROM ({_PAIRS}) WHERE time_to_hire_days IS NOT NULL)
SELECT department, max(n) AS n,
       CAST(min(d) FILTER (WHERE r >= ceil(0.5 * n)) AS INTEGER) AS p50_days,
       CAST(min(d) FILTER (WHERE r >= ceil(0.9 * n)) AS INTEGER) AS p90_days
FROM v GROUP BY department
"""

TABLE_ROW_COUNTS = """
SELECT 'jobs' AS table_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'candidates', count(*) FROM candidates
UNION ALL SELECT 'education', count(*) FROM education
UNION ALL SELECT 'applications', count(*) FROM applications
UNION ALL SELECT 'workflow_events', count(*) FROM workflow_events
"""

OPEN_JOBS_COUNT = "SELECT count(*) AS open_jobs FROM jobs WHERE status = 'Open'"

OPEN_JOBS_BY_DEPARTMENT = "SELECT department, count(*) AS open_jobs FROM jobs WHERE status = 'Open' GROUP BY department"

DEPARTMENT_APPLICATION_COUNTS = """
SELECT j.department, count(a.application_id) AS total_apps
FROM applications a JOIN jobs j ON j.job_id = a.job_id GROUP BY j.department
"""

TOP_DEPARTMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_apps DESC, department ASC NULLS LAST) AS INTEGER) AS rank,
       department, total_apps
FROM ({DEPARTMENT_APPLICATION_COUNTS}) ORDER BY total_apps DESC, department ASC NULLS LAST LIMIT 5
"""

FREQUENT_APPLICANTS = """
WITH names AS (SELECT candidate_id, first_name, last_name,
                      row_number() OVER (PARTITION BY candidate_id
                                         ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS rn
               FROM candidates),
     counts AS (SELECT c.candidate_id, count(a.job_id) AS apps
                FROM applications a JOIN candidates c ON c.candidate_id = a.candidate_id
                GROUP BY c.candidate_id HAVING count(a.job_id) > 3)
SELECT counts.candidate_id, names.first_name, names.last_name, counts.apps
FROM counts JOIN names ON names.candidate_id = counts.candidate_id AND names.rn = 1
"""


def _missing(col: str) -> str:
    return f"CASE WHEN {col} IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'None') THEN NULL ELSE {col} END"


SQL_ANALYSIS_REPORT = f"""
WITH j AS (SELECT job_id, {_missing('department')} AS department, {_missing('status')} AS status FROM jobs),
     a AS (SELECT application_id, job_id, {_missing('candidate_id')} AS candidate_id FROM applications),
     c AS (SELECT {_missing('candidate_id')} AS candidate_id FROM candidates),
     dept AS (SELECT j.department, count(a.application_id) AS total_apps
              FROM a JOIN j ON j.job_id = a.job_id GROUP BY j.department),
     top AS (SELECT department, total_apps FROM dept ORDER BY total_apps DESC, department ASC NULLS LAST LIMIT 5)
SELECT 'row_count' AS metric, 'jobs' AS label, count(*) AS value FROM jobs
UNION ALL SELECT 'row_count', 'candidates', count(*) FROM candidates
UNION ALL SELECT 'row_count', 'education', count(*) FROM education
UNION ALL SELECT 'row_count', 'applications', count(*) FROM applications
UNION ALL SELECT 'row_count', 'workflow_events', count(*) FROM workflow_events
UNION ALL SELECT 'open_jobs', NULL, count(*) FROM j WHERE status = 'Open'
UNION ALL SELECT 'top_department', department, total_apps FROM top
UNION ALL SELECT 'frequent_applicant', c.candidate_id, count(a.job_id)
          FROM a JOIN c ON c.candidate_id = a.candidate_id GROUP BY c.candidate_id HAVING count(a.job_id) > 3
"""

APPLICATIONS_UNKNOWN_JOB = """
SELECT application_id, job_id, candidate_id, apply_date,
       CASE WHEN job_id IS NULL THEN 'missing_job_id' ELSE 'unknown_job_id' END AS reason
FROM applications a
WHERE job_id IS NULL OR NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = a.job_id)
"""

CANDIDATE_APPLICATION_SUMMARY = f"""
SELECT candidate_id, count(*) AS applications, count(DISTINCT job_id) AS distinct_jobs,
       count(hire_date) AS hires, min(apply_date) AS first_apply, max(apply_date) AS last_apply
FROM ({PER_APPLICATION}) WHERE candidate_id IS NOT NULL GROUP BY candidate_id
"""

DUPLICATE_CANDIDATES = """
SELECT candidate_id, count(*) AS row_count,
       count(DISTINCT {'a': candidate_id, 'b': first_name, 'c': last_name, 'd': email, 'e': phone,
                       'f': skills, 'g': profile, 'h': created_at}) AS distinct_rows,
       count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS distinct_emails
FROM candidates GROUP BY candidate_id HAVING count(*) > 1
"""

STATUS_TRANSITION_COUNTS = """
SELECT old_status, new_status, count(*) AS events, count(DISTINCT application_id) AS applications
FROM workflow_events GROUP BY old_status, new_status
"""

CURRENT_STATUS_PER_APPLICATION = f"""
WITH dated AS (SELECT application_id, new_status, {EV_DATE} AS d, ingested_at, event_id FROM workflow_events
               WHERE application_id IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY application_id
                                             ORDER BY d DESC, ingested_at DESC, event_id DESC) AS rn
                FROM dated WHERE d IS NOT NULL),
     counts AS (SELECT application_id, count(*) AS event_count FROM dated GROUP BY application_id)
SELECT r.application_id, r.new_status AS current_status, r.d AS status_date, c.event_count
FROM ranked r JOIN counts c ON c.application_id = r.application_id WHERE r.rn = 1
"""

ORPHAN_EVENTS = """
SELECT application_id, count(*) AS events, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM workflow_events e
WHERE application_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM applications a WHERE a.application_id = e.application_id)
GROUP BY application_id
"""

DEDUP_EVENTS_SILVER = f"SELECT DISTINCT * FROM ({SILVER_WORKFLOW_EVENTS})"

LATE_EVENT_REPORT = f"""
WITH t AS (SELECT CAST(ingested_at AS DATE) AS ingest_date,
                  CAST(CAST(ingested_at AS DATE) - {EV_DATE} AS INTEGER) AS lateness_days
           FROM workflow_events)
SELECT ingest_date, count(*) AS events, count(*) FILTER (WHERE lateness_days > 1) AS late_events,
       count(*) FILTER (WHERE lateness_days IS NULL) AS undated_events, max(lateness_days) AS max_lateness_days
FROM t GROUP BY ingest_date
"""

_ORDERED_EVENTS = f"""
SELECT *, lag(new_status) OVER w AS prev_new_status, lag(d) OVER w AS prev_d,
       row_number() OVER w AS pos
FROM (SELECT DISTINCT event_id, application_id, old_status, new_status, ingested_at, {EV_DATE} AS d
      FROM workflow_events) e
WHERE application_id IS NOT NULL AND d IS NOT NULL
WINDOW w AS (PARTITION BY application_id ORDER BY d, ingested_at, event_id)
"""

STATUS_CHAIN_BREAKS = f"""
SELECT application_id, count(*) AS events,
       count(*) FILTER (WHERE pos > 1 AND old_status IS DISTINCT FROM prev_new_status) AS breaks
FROM ({_ORDERED_EVENTS}) GROUP BY application_id
HAVING count(*) FILTER (WHERE pos > 1 AND old_status IS DISTINCT FROM prev_new_status) > 0
"""

STAGE_DURATIONS = f"""
SELECT prev_new_status AS status, count(*) AS stays, avg(CAST(d - prev_d AS INTEGER)) AS avg_days,
       max(CAST(d - prev_d AS INTEGER)) AS max_days
FROM ({_ORDERED_EVENTS}) WHERE pos > 1 GROUP BY prev_new_status
"""

EVENTS_PARTITIONED_BY_DATE = f"SELECT {EV_DATE} AS event_date, count(*) AS rows FROM workflow_events GROUP BY 1"

UNPARSEABLE_DATES = f"""
SELECT table_name, column_name, raw_value, count(*) AS rows FROM (
  SELECT 'jobs' AS table_name, 'posted_date' AS column_name, posted_date AS raw_value FROM jobs
   WHERE posted_date IS NOT NULL AND {POSTED_DATE} IS NULL
  UNION ALL SELECT 'applications', 'apply_date', apply_date FROM applications
   WHERE apply_date IS NOT NULL AND {APPLY_DATE} IS NULL
  UNION ALL SELECT 'workflow_events', 'event_timestamp', event_timestamp FROM workflow_events
   WHERE event_timestamp IS NOT NULL AND {EV_DATE} IS NULL
) GROUP BY 1, 2, 3
"""

DUPLICATE_APPLICATION_IDS = """
SELECT application_id, count(*) AS row_count FROM applications GROUP BY application_id HAVING count(*) > 1
"""

CHECK_UNIQUENESS = f"""
SELECT 'expect_column_values_to_be_unique(application_id)' AS check_name,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN n > 0 THEN CAST(n AS VARCHAR) || ' duplicate application_ids found'
            ELSE 'application_id is unique' END AS details
FROM (SELECT count(*) AS n FROM ({DUPLICATE_APPLICATION_IDS}))
"""

CHECK_FRESHNESS = f"""
SELECT 'expect_table_row_freshness_to_be_recent' AS check_name, 'INFO' AS status,
       'Latest event timestamp: ' || coalesce(strftime(max({EV_DATE}), '%Y-%m-%d'), 'None') AS details
FROM workflow_events
"""

HIRED_BEFORE_APPLIED = f"""
SELECT e.application_id, e.event_id, e.old_status, e.new_status, e.actor, e.ingested_at, e.note,
       {lenient('e.event_timestamp')} AS event_timestamp, a.job_id, a.candidate_id, a.source, a.cover_letter,
       a.loaded_at, {lenient('a.apply_date')} AS apply_date
FROM workflow_events e JOIN applications a ON a.application_id = e.application_id
WHERE e.new_status = 'Hired' AND {lenient('e.event_timestamp')} < {lenient('a.apply_date')}
"""

CHECK_STATUS_SEQUENCE = f"""
SELECT 'expect_event_timestamp_to_be_after_application_date' AS check_name,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN n > 0 THEN CAST(n AS VARCHAR) || ' records failing workflow order'
            ELSE 'Workflow ordering valid' END AS details
FROM (SELECT count(*) AS n FROM ({HIRED_BEFORE_APPLIED}))
"""

QUALITY_RUN = f"""
SELECT 1 AS position, * FROM ({CHECK_UNIQUENESS})
UNION ALL SELECT 2, * FROM ({CHECK_FRESHNESS})
UNION ALL SELECT 3, 'expect_table_row_count_to_have_baseline', 'INFO',
                 'Baseline created: ' || CAST(count(*) AS VARCHAR) FROM applications
UNION ALL SELECT 4, * FROM ({CHECK_STATUS_SEQUENCE})
"""

QUALITY_EXPORT = f"""
SELECT CAST(position AS INTEGER) AS position, check_name AS expectation_type, status = 'PASS' AS success,
       details AS notes
FROM ({QUALITY_RUN})
"""

DAILY_VOLUME_CHECK = """
WITH d AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count FROM applications GROUP BY 1),
     b AS (SELECT *, avg(row_count) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS baseline FROM d)
SELECT load_date, row_count, baseline,
       CASE WHEN baseline IS NULL THEN 'INFO'
            WHEN row_count < baseline * (1 - 0.2) OR row_count > baseline * (1 + 0.2) THEN 'WARN'
            ELSE 'PASS' END AS status
FROM b
"""

_TARGET = "SELECT application_id, job_id, candidate_id, apply_date, source FROM applications"


def _merge(source: str) -> str:
    return f"""
WITH t AS ({_TARGET}), s AS ({source})
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.application_id = t.application_id)
UNION ALL
SELECT s.* FROM t JOIN s ON s.application_id = t.application_id
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.application_id = s.application_id)
"""


UPSERT_BY_KEY = _merge("""
SELECT DISTINCT application_id, job_id, candidate_id, apply_date, source FROM application_updates WHERE batch_no = 1
""")

_LATEST_UPDATES = """
SELECT application_id, job_id, candidate_id, apply_date, source FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY batch_no DESC) AS rn FROM application_updates)
WHERE rn = 1
"""

UPSERT_APPLICATION_UPDATES = _merge(_LATEST_UPDATES)

REFRESH_TIME_TO_HIRE_AFTER_UPDATES = f"""
WITH m AS ({UPSERT_APPLICATION_UPDATES}), h AS ({HIRES})
SELECT m.job_id, count(*) AS applications,
       avg(CAST(h.hire_date - {lenient('m.apply_date')} AS INTEGER)) AS avg_time_to_hire_days
FROM m LEFT JOIN h ON h.application_id = m.application_id GROUP BY m.job_id
"""

TABLE_OVERWRITE_ROUNDTRIP = "SELECT * FROM applications"

TABLE_APPEND_BATCHES = "SELECT * FROM application_updates"

_GOOD_LINE = "(json_valid(trim(line, ' \t\n\r')) AND starts_with(trim(line, ' \t\n\r'), '{'))"


def _json_text(key: str) -> str:
    return f"json_extract_string(trim(line, ' \t\n\r'), '$.\"{key}\"')"


_APP_ID = ("CASE WHEN json_type(trim(line, ' \t\n\r'), '$.\"application_id\"') IN ('BIGINT', 'UBIGINT') "
           "THEN TRY_CAST(" + _json_text("application_id") + " AS BIGINT) "
           "WHEN json_type(trim(line, ' \t\n\r'), '$.\"application_id\"') = 'VARCHAR' "
           "AND regexp_full_match(" + _json_text("application_id") + ", '[0-9]+') "
           "THEN TRY_CAST(" + _json_text("application_id") + " AS BIGINT) END")

INGEST_EVENT_FEED = f"""
SELECT line_id, received_at, {_APP_ID} AS application_id, {_json_text('old_status')} AS old_status,
       {_json_text('new_status')} AS new_status, {_json_text('event_timestamp')} AS event_timestamp,
       {lenient(_json_text('event_timestamp'))} AS event_date
FROM event_feed_lines WHERE {_GOOD_LINE}
"""

SCAN_JSON_LINES_EVENTS = f"""
SELECT line_id,
       CASE WHEN {_GOOD_LINE} THEN {_json_text('application_id')} END AS application_id,
       CASE WHEN {_GOOD_LINE} THEN {_json_text('old_status')} END AS old_status,
       CASE WHEN {_GOOD_LINE} THEN {_json_text('new_status')} END AS new_status,
       CASE WHEN {_GOOD_LINE} THEN {_json_text('event_timestamp')} END AS event_timestamp,
       CASE WHEN {_GOOD_LINE} THEN NULL ELSE line END AS corrupt_record
FROM event_feed_lines WHERE NOT regexp_full_match(line, '\\s*')
"""

_FEED_EVENTS = INGEST_EVENT_FEED

FEED_LOG_RECONCILIATION = f"""
WITH f AS (SELECT application_id, new_status, event_date, count(*) AS feed_events FROM ({_FEED_EVENTS}) GROUP BY 1, 2, 3),
     l AS (SELECT application_id, new_status, {EV_DATE} AS event_date, count(*) AS log_events
           FROM workflow_events GROUP BY 1, 2, 3),
     j AS (SELECT coalesce(f.application_id, l.application_id) AS application_id,
                  coalesce(f.new_status, l.new_status) AS new_status,
                  coalesce(f.event_date, l.event_date) AS event_date,
                  coalesce(f.feed_events, 0) AS feed_events, coalesce(l.log_events, 0) AS log_events
           FROM f FULL OUTER JOIN l ON f.application_id IS NOT DISTINCT FROM l.application_id
                AND f.new_status IS NOT DISTINCT FROM l.new_status AND f.event_date IS NOT DISTINCT FROM l.event_date)
SELECT *, CASE WHEN feed_events > log_events THEN 'feed' ELSE 'log' END AS more_in
FROM j WHERE feed_events <> log_events
"""


def _key(col: str) -> str:
    return f"nullif(lower(regexp_replace({col}, '[^A-Za-z0-9]', '', 'g')), '')"


EDUCATION_DEGREE_SUMMARY = f"""
SELECT {_key('degree')} AS degree_key, {_key('field_of_study')} AS field_key, count(*) AS rows,
       count(DISTINCT candidate_id) AS candidates,
       count(*) FILTER (WHERE graduation_year > year(current_date)) AS future_graduations,
       avg(CASE WHEN gpa > 10 THEN gpa / 25.0 ELSE gpa END) AS avg_gpa_4pt
FROM education GROUP BY 1, 2
"""

JOB_STATUS_HISTORY = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, status DESC NULLS LAST) AS rn
           FROM jobs),
     g AS (SELECT job_id, count(*) AS versions, count(DISTINCT status) AS distinct_statuses,
                  min(updated_at) AS first_updated, max(updated_at) AS last_updated FROM jobs GROUP BY job_id)
SELECT g.*, r.status AS current_status, coalesce(r.status = 'Open', false) AS open_now
FROM g JOIN r ON r.job_id IS NOT DISTINCT FROM g.job_id AND r.rn = 1
"""

_SKILLS = "list_filter(skills, lambda x: x IS NOT NULL)"
_DIGITS = "length(regexp_replace(phone, '[^0-9]', '', 'g'))"

CANDIDATE_PROFILE_QUALITY = f"""
WITH flags AS (
  SELECT candidate_id, 'missing_email' AS issue FROM candidates WHERE email IS NULL
  UNION ALL SELECT candidate_id, 'malformed_email' FROM candidates
   WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')
  UNION ALL SELECT candidate_id, 'missing_phone' FROM candidates WHERE phone IS NULL
  UNION ALL SELECT candidate_id, 'odd_phone' FROM candidates
   WHERE phone IS NOT NULL AND ({_DIGITS} < 7 OR {_DIGITS} > 15)
  UNION ALL SELECT candidate_id, 'missing_first_name' FROM candidates WHERE first_name IS NULL
  UNION ALL SELECT candidate_id, 'padded_name' FROM candidates
   WHERE coalesce(first_name <> trim(first_name), false) OR coalesce(last_name <> trim(last_name), false)
  UNION ALL SELECT candidate_id, 'duplicate_skills' FROM candidates
   WHERE coalesce(len(list_distinct(list_transform({_SKILLS}, lambda x: lower(trim(x))))) < len({_SKILLS}), false)
)
SELECT issue, count(*) AS rows, count(DISTINCT candidate_id) AS candidates FROM flags GROUP BY issue
"""

HIRING_FUNNEL = """
WITH reached AS (
  SELECT DISTINCT a.application_id, j.department, a.source, e.new_status
  FROM applications a JOIN jobs j ON a.job_id = j.job_id
  LEFT JOIN workflow_events e ON e.application_id = a.application_id
), levels AS (
  SELECT 'all' AS level, NULL AS department, NULL AS source, application_id, new_status FROM reached
  UNION ALL SELECT 'department', department, NULL, application_id, new_status FROM reached
  UNION ALL SELECT 'department_source', department, source, application_id, new_status FROM reached
)
SELECT level, department, source, count(DISTINCT application_id) AS applications,
       count(DISTINCT application_id) FILTER (WHERE new_status = 'Screening') AS screening,
       count(DISTINCT application_id) FILTER (WHERE new_status = 'Interview') AS interview,
       count(DISTINCT application_id) FILTER (WHERE new_status = 'Offer') AS offer,
       count(DISTINCT application_id) FILTER (WHERE new_status = 'Hired') AS hired
FROM levels GROUP BY level, department, source
"""

MONTH_END_STATUS_COUNTS = f"""
WITH dated AS (
  SELECT application_id, ingested_at, event_id, new_status, {EV_DATE} AS d
  FROM workflow_events WHERE application_id IS NOT NULL AND {EV_DATE} IS NOT NULL
), months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS m FROM dated)
), standing AS (
  SELECT month_end, new_status AS status,
         row_number() OVER (PARTITION BY month_end, application_id ORDER BY d DESC, ingested_at DESC, event_id DESC) AS n
  FROM months JOIN dated ON d <= month_end
)
SELECT month_end, status, count(*) AS applications FROM standing WHERE n = 1 GROUP BY month_end, status
"""

REFRESH_LAKE_INCREMENTALLY = METRIC_TIME_TO_HIRE

DUPLICATE_IDS_ACROSS_LOADS = """
WITH a AS (SELECT application_id AS id, CAST(date_trunc('quarter', loaded_at) AS DATE) AS load_start FROM applications),
     loads AS (SELECT DISTINCT load_start FROM a),
     firsts AS (SELECT id, min(load_start) AS first_load FROM a GROUP BY id),
     twice AS (SELECT id, load_start FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_start) AS n FROM a) WHERE n = 2)
SELECT l.load_start, (SELECT count(*) FROM a WHERE a.load_start = l.load_start) AS rows,
       (SELECT count(*) FROM firsts WHERE first_load = l.load_start) AS new_ids,
       (SELECT count(DISTINCT a.id) FROM a JOIN firsts f ON a.id = f.id WHERE a.load_start = l.load_start AND f.first_load < l.load_start) AS returning_ids,
       (SELECT count(*) FROM twice WHERE twice.load_start <= l.load_start) AS duplicate_ids
FROM loads l
"""

ERASE_INACTIVE_CANDIDATES = """
WITH active AS (SELECT candidate_id FROM candidates WHERE created_at >= TIMESTAMP '2023-01-01'
                UNION SELECT candidate_id FROM applications WHERE loaded_at >= TIMESTAMP '2023-01-01' AND candidate_id IS NOT NULL),
     blanked AS (SELECT * FROM applications WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (FROM active)),
     gone AS (SELECT count(*) AS n FROM candidates WHERE candidate_id NOT IN (FROM active)),
     unschooled AS (SELECT count(*) AS n FROM education WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (FROM active))
SELECT 'candidates' AS table_name, n AS rows_erased, (SELECT count(*) FROM candidates) - n AS rows_left FROM gone
UNION ALL SELECT 'education', n, (SELECT count(*) FROM education) - n FROM unschooled
UNION ALL SELECT 'applications', (SELECT count(*) FROM blanked), count(*) FROM applications
UNION ALL SELECT 'workflow_events', (SELECT count(*) FROM workflow_events WHERE application_id IN (SELECT application_id FROM blanked)), count(*)
FROM workflow_events
"""

JOB_VERSION_AT_APPLICATION = f"""
WITH a AS (SELECT row_number() OVER () AS n, application_id, job_id, candidate_id, {APPLY_DATE} AS apply_date FROM applications),
     ranked AS (SELECT a.n, j.*, row_number() OVER (PARTITION BY a.n ORDER BY
                    j.updated_at < CAST(a.apply_date AS TIMESTAMP) + INTERVAL 1 DAY DESC,
                    CASE WHEN j.updated_at < CAST(a.apply_date AS TIMESTAMP) + INTERVAL 1 DAY THEN -epoch_us(j.updated_at) ELSE epoch_us(j.updated_at) END,
                    j.title NULLS FIRST, j.department NULLS FIRST, j.status NULLS FIRST) AS place
                FROM a JOIN jobs j ON a.job_id = j.job_id WHERE a.apply_date IS NOT NULL)
SELECT a.application_id, a.job_id, a.candidate_id, a.apply_date, r.title, r.department, r.status, r.updated_at AS version_at
FROM a LEFT JOIN ranked r ON a.n = r.n AND r.place = 1
"""

TIME_TO_HIRE_SURVIVAL = f"""
WITH last AS (SELECT max({EV_DATE}) AS d FROM workflow_events),
     pairs AS (SELECT p.department, p.time_to_hire_days AS hired_after,
                      CAST(coalesce(CASE WHEN s.current_status IN ('Rejected', 'Withdrawn') THEN s.status_date END, last.d) - p.apply_date AS INTEGER) AS waited
               FROM ({_PAIRS}) p CROSS JOIN last
               LEFT JOIN ({CURRENT_STATUS_PER_APPLICATION}) s ON p.application_id = s.application_id
               WHERE p.apply_date IS NOT NULL
                 AND (p.application_id IS NULL OR p.application_id NOT IN (SELECT application_id FROM ({HIRES}) WHERE hire_date IS NULL))),
     days AS (SELECT department, hired_after AS days, count(*) AS hired FROM pairs WHERE hired_after IS NOT NULL GROUP BY ALL),
     risk AS (SELECT d.department, d.days, count(*) AS at_risk, any_value(d.hired) AS hired
              FROM days d JOIN pairs p ON d.department IS NOT DISTINCT FROM p.department AND coalesce(p.hired_after, p.waited) >= d.days GROUP BY ALL)
SELECT department, days, at_risk, hired,
       list_reduce(list(1 - hired / at_risk) OVER (PARTITION BY department ORDER BY days), lambda a, b: a * b) AS share_waiting
FROM (SELECT department, days, at_risk, hired FROM risk)
"""

UNIFY_EVENT_SOURCES = f"""
WITH both_sources AS (SELECT application_id, new_status, {EV_DATE} AS event_date, true AS log, ingested_at AS seen FROM workflow_events
                      UNION ALL SELECT application_id, new_status, event_date, false, received_at FROM ({INGEST_EVENT_FEED}))
SELECT application_id, new_status, event_date, bool_or(log) AS in_log, bool_or(NOT log) AS in_feed, min(seen) AS first_seen_at
FROM both_sources WHERE application_id IS NOT NULL AND new_status IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
"""

_RULES = [
    ("applications", "application_id", "unique", "application_id IN (SELECT application_id FROM applications GROUP BY 1 HAVING count(*) > 1)"),
    ("applications", "job_id", "not_null", "job_id IS NULL"),
    ("applications", "job_id", "references", "job_id NOT IN (SELECT job_id FROM jobs)"),
    ("applications", "candidate_id", "references", "candidate_id NOT IN (SELECT candidate_id FROM candidates)"),
    ("workflow_events", "application_id", "references", "application_id NOT IN (SELECT application_id FROM applications)"),
    ("workflow_events", "new_status", "in_set", "new_status NOT IN ('Applied', 'Screening', 'Interview', 'Offer', 'Hired', 'Rejected', 'Withdrawn')"),
    ("workflow_events", "event_timestamp", "is_date", f"event_timestamp IS NOT NULL AND {EV_DATE} IS NULL"),
    ("education", "gpa", "between", "gpa < 0 OR gpa > 4 OR isnan(gpa)"),
]

RUN_DECLARED_EXPECTATIONS = " UNION ALL ".join(f"""
SELECT {number} AS rule, '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS expectation,
       count({'*' if kind == 'not_null' else column}) AS checked, count(*) FILTER (WHERE {broken}) AS failed, failed = 0 AS success FROM {table}
""" for number, (table, column, kind, broken) in enumerate(_RULES, 1))


def _latest(column: str) -> str:
    return f"""(SELECT c.{column} FROM c WHERE c.person_id = p.person_id AND c.{column} IS NOT NULL ORDER BY c.created_at DESC, c.{column} LIMIT 1) AS {column}"""


# Persons are found by following shared addresses from every id.
MERGE_CANDIDATE_PROFILES = f"""
WITH RECURSIVE addresses AS (SELECT DISTINCT candidate_id AS id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email FROM candidates WHERE contains(email, '@')),
     links AS (SELECT DISTINCT a.id AS x, b.id AS y FROM addresses a JOIN addresses b ON a.email = b.email),
     reached AS (SELECT DISTINCT candidate_id AS x, candidate_id AS y FROM candidates
                 UNION SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x),
     people AS (SELECT x AS candidate_id, min(y) AS person_id FROM reached GROUP BY x),
     c AS (SELECT * FROM candidates JOIN people USING (candidate_id)),
     p AS (SELECT person_id, count(DISTINCT candidate_id) AS linked_ids FROM c GROUP BY 1)
SELECT p.person_id, {_latest('first_name')}, {_latest('last_name')}, {_latest('email')}, {_latest('phone')},
       coalesce((SELECT list_sort(list(DISTINCT s)) FROM (SELECT lower(regexp_replace(unnest(c.skills), '^\\s+|\\s+$', '', 'g')) AS s, c.person_id FROM c) k
                 WHERE k.person_id = p.person_id AND s != ''), []) AS skills, p.linked_ids,
       (SELECT count(DISTINCT a.application_id) FROM applications a JOIN people USING (candidate_id) WHERE people.person_id = p.person_id) AS applications
FROM p
"""
