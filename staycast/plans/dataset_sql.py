"""DuckDB reference queries for the prepared dataset and its reports."""

from staycast.domain import SURVEY_QUESTIONS

_TEXT_COLUMNS = (
    "attrition",
    "business_travel",
    "department",
    "education_field",
    "gender",
    "job_role",
    "marital_status",
    "over18",
    "over_time",
)

_TRIMS = ", ".join(f"trim({name}, ' ') AS {name}" for name in _TEXT_COLUMNS)

_ANSWERS = ", ".join(
    f"""CASE WHEN regexp_full_match(trim({name}, ' '), '[+-]?[0-9]{{1,9}}([.][0-9]+)?')
        THEN try_cast(split_part({name}, '.', 1) AS INT) END AS survey_{name}"""
    for name in SURVEY_QUESTIONS
)

DERIVED_COLUMNS = """
    (attrition = 'Yes')::INT AS attrition_label,
    (over_time = 'Yes')::INT AS overtime_flag,
    monthly_income::DOUBLE * 12 AS income_yearly,
    years_at_company / (total_working_years::DOUBLE + 1e-9) AS tenure_ratio
"""

TRIMMED_RECORDS = f"SELECT * REPLACE ({_TRIMS}) FROM hr_records"

CURRENT_RECORDS = f"""
SELECT * EXCLUDE (record_id, exported_at) FROM ({TRIMMED_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY employee_number ORDER BY exported_at DESC, record_id DESC) = 1
"""

LATEST_SURVEY_ANSWERS = f"""
SELECT employee_number, response_id, {_ANSWERS}
FROM survey_responses WHERE employee_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_number ORDER BY submitted_at DESC, response_id DESC) = 1
"""

WORKFORCE = f"SELECT *, {DERIVED_COLUMNS} FROM ({CURRENT_RECORDS})"

EMPLOYEES = f"SELECT * FROM ({WORKFORCE}) WHERE employee_number IS NOT NULL"

EMPLOYEE_DATASET = f"""
SELECT * EXCLUDE (attrition, response_id), {DERIVED_COLUMNS}
FROM ({CURRENT_RECORDS}) LEFT JOIN ({LATEST_SURVEY_ANSWERS}) USING (employee_number)
"""

DATASET_COLUMNS = f"""
SELECT column_name, column_type <> 'VARCHAR' AS is_number, row_number() OVER () AS position
FROM (DESCRIBE {EMPLOYEE_DATASET})
"""

RUN_METRICS = f"""
SELECT count(*) AS "rows",
       count(*) FILTER (attrition_label = 1) AS attrition_positive,
       attrition_positive / nullif(count(*), 0) AS attrition_rate,
       (SELECT list(column_name ORDER BY position) FROM ({DATASET_COLUMNS})) AS "columns"
FROM ({EMPLOYEE_DATASET})
"""

SURVEY_JOIN_COVERAGE = f"""
WITH employees AS ({EMPLOYEES}),
answered AS (
    SELECT employee_number, count(DISTINCT response_id) AS responses
    FROM survey_responses WHERE employee_number IS NOT NULL GROUP BY ALL),
groups AS (
    SELECT CASE WHEN e.employee_number IS NULL THEN 'no_record'
                WHEN a.employee_number IS NULL THEN 'no_response'
                ELSE 'matched' END AS match_status,
           department, count(*) AS n_keys, coalesce(sum(responses), 0)::BIGINT AS n_responses
    FROM employees e FULL JOIN answered a ON e.employee_number = a.employee_number GROUP BY 1, 2)
SELECT *, CASE WHEN match_status <> 'no_record' THEN n_keys / (
    SELECT count(*) FROM employees e WHERE e.department IS NOT DISTINCT FROM g.department
) END AS share
FROM groups g
"""
