"""DuckDB SQL query for the incrementally built dataset."""

from staycast.plans.dataset_sql import EMPLOYEE_DATASET

BACKFILLED_DATASET = f"""
WITH arrivals AS (
    SELECT employee_number, exported_at AS arrived, true AS is_record FROM hr_records
    UNION ALL
    SELECT employee_number, submitted_at, false FROM survey_responses
    WHERE employee_number IS NOT NULL),
batches AS (
    SELECT *, 1 + (arrived >= '2025-10-01')::INT + (arrived >= '2025-12-01')::INT AS batch
    FROM arrivals),
spans AS (
    SELECT employee_number, min(batch) FILTER (is_record) AS first_batch, max(batch) AS last_batch
    FROM batches GROUP BY ALL)
SELECT d.*, first_batch, last_batch
FROM ({EMPLOYEE_DATASET}) d JOIN spans s ON d.employee_number IS NOT DISTINCT FROM s.employee_number
"""
