"""DuckDB SQL queries for the KPI tables."""

from staycast.plans.dataset_sql import EMPLOYEE_DATASET, WORKFORCE

_MEASURES = """
    count(*) AS n,
    count(*) FILTER (attrition_label = 1) AS attrition_positive,
    avg(attrition_label) AS attrition_rate
"""

BANDS = """
    CASE WHEN income_yearly < 40000 THEN '<40k'
         WHEN income_yearly < 60000 THEN '40–60k'
         WHEN income_yearly < 80000 THEN '60–80k'
         WHEN income_yearly < 100000 THEN '80–100k'
         ELSE '>=100k' END AS income_band,
    CASE WHEN years_at_company < 2 THEN '0–2'
         WHEN years_at_company < 5 THEN '2–5'
         WHEN years_at_company < 10 THEN '5–10'
         ELSE '>=10' END AS tenure_band
"""

DASHBOARD_KPIS = f"""
WITH segments AS (
    SELECT attrition_label, job_role AS jobrole, department, over_time AS overtime,
           {BANDS}
    FROM ({WORKFORCE}))
SELECT kpi_table, segment, {_MEASURES}
FROM segments UNPIVOT INCLUDE NULLS (segment FOR kpi_table IN (COLUMNS(* EXCLUDE attrition_label)))
GROUP BY ALL
UNION ALL
SELECT 'overview', 'all', count(*), count(*) FILTER (attrition_label = 1),
       coalesce(avg(coalesce(attrition_label, 0)), 0)
FROM segments
"""

TOP_JOB_ROLES = f"""
SELECT job_role,
       row_number() OVER (
           ORDER BY avg(attrition_label) DESC NULLS LAST, job_role NULLS LAST)::INT AS role_rank,
       count(*) AS n, avg(attrition_label) AS attrition_rate
FROM ({WORKFORCE}) GROUP BY job_role QUALIFY role_rank <= 10
"""

ATTRITION_BY_SURVEY_ANSWER = f"""
SELECT prefixed[8:] AS question, answer, count(*) AS n, avg(attrition_label) AS attrition_rate
FROM ({EMPLOYEE_DATASET}) UNPIVOT INCLUDE NULLS (answer FOR prefixed IN (COLUMNS('^survey_')))
GROUP BY ALL
"""

SLICER_TOTALS = f"""
SELECT coalesce(nullif(concat_ws('+',
           if(grouping(department) = 0, 'department', NULL),
           if(grouping(job_role) = 0, 'job_role', NULL),
           if(grouping(over_time) = 0, 'over_time', NULL)), ''), 'all') AS grouped_by,
       department, job_role, over_time, {_MEASURES}
FROM ({WORKFORCE}) GROUP BY CUBE (department, job_role, over_time) HAVING n > 0
"""
