"""DuckDB SQL queries for the data quality gate reports."""

_FEED_ROWS = """
SELECT 'hr_records' AS input_name, employee_number, record_id AS id, exported_at AS sent_at
FROM hr_records
UNION ALL
SELECT 'survey_responses', employee_number, response_id, submitted_at FROM survey_responses
"""

RAW_CELLS = """
SELECT 'hr_records' AS input_name, *
FROM (SELECT COLUMNS(* EXCLUDE (record_id, exported_at))::VARCHAR FROM hr_records)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'survey_responses', *
FROM (SELECT COLUMNS(* EXCLUDE (response_id, submitted_at))::VARCHAR FROM survey_responses)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
"""

QUALITY_CHECKS = f"""
WITH keys AS (SELECT input_name, employee_number, count(*) AS n FROM ({_FEED_ROWS}) GROUP BY ALL),
key_checks AS (
    SELECT input_name, 'null_key' AS check_name,
           coalesce(sum(n) FILTER (employee_number IS NULL), 0)::BIGINT AS found
    FROM keys GROUP BY 1
    UNION ALL
    SELECT input_name, 'duplicates', count(*) FILTER (n > 1) FROM keys GROUP BY 1),
checks AS (
    SELECT input_name, 'nulls_fraction' AS check_name, column_name,
           count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS n,
           n / count(*) AS frac, frac > 0.25 AS failed
    FROM ({RAW_CELLS}) GROUP BY 1, 3
    UNION ALL
    SELECT input_name, check_name, 'employee_number', found, NULL, found > 0 FROM key_checks
    UNION ALL
    SELECT 'hr_records', 'attrition_domain', 'attrition', count(DISTINCT attrition), NULL, false
    FROM hr_records WHERE attrition NOT IN ('Yes', 'No'))
SELECT *, if(bool_or(failed) OVER (), 'FAIL', 'PASS') AS status FROM checks
"""

DUPLICATE_KEYS = f"""
SELECT input_name, employee_number, count(*) AS n_rows, count(DISTINCT id) AS n_versions,
       first(id ORDER BY sent_at DESC, id DESC) AS kept_id
FROM ({_FEED_ROWS}) GROUP BY ALL HAVING n_rows > 1
"""

ATTRITION_VALUE_COUNTS = """
SELECT attrition, count(*) AS n, attrition IN ('Yes', 'No') AS allowed,
       (trim(attrition, ' ') = 'Yes')::INT AS attrition_label
FROM hr_records WHERE attrition IS NOT NULL GROUP BY attrition
"""
