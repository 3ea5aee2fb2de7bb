"""DuckDB reference queries for the streaming reports after all input is processed."""

from staycast.plans.dataset_sql import EMPLOYEES, WORKFORCE
from staycast.plans.risk_sql import decisions_sql

DEPARTMENT_ATTRITION = f"""
SELECT department, count(*) AS n, count(*) FILTER (attrition_label = 1) AS attrition_positive,
       avg(attrition_label) AS attrition_rate
FROM ({WORKFORCE}) GROUP BY department
"""

WEEKLY_SURVEY_QUALITY = """
SELECT week_start, column_name, count(*) AS n,
       count(*) FILTER (coalesce(trim(cell, ' '), '') = '') AS n_missing,
       n_missing / n AS frac, frac > 0.25 AS failed
FROM (
    SELECT date_trunc('week', submitted_at)::DATE AS week_start,
           COLUMNS(* EXCLUDE (response_id, submitted_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM survey_responses)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE week_start)))
GROUP BY week_start, column_name
"""

WEEKLY_TEAM_ALERTS = f"""
SELECT model_name, period AS week_start, department, count(*) AS n,
       sum(pred)::BIGINT AS n_flagged, n_flagged / n AS flagged_share,
       n_flagged > 0
           AND rank() OVER (PARTITION BY model_name, period ORDER BY flagged_share DESC) <= 3
           AS alert
FROM ({decisions_sql("date_trunc('week', scored_at)::DATE")}) JOIN ({EMPLOYEES}) USING (employee_number)
GROUP BY model_name, period, department
"""
