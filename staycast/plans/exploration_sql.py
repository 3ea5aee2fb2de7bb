"""DuckDB SQL queries for exploratory analysis of the dataset."""

from staycast.plans.dataset_sql import DATASET_COLUMNS, EMPLOYEE_DATASET, WORKFORCE
from staycast.plans.kpis_sql import TOP_JOB_ROLES

DATASET_CELLS = f"""
SELECT *, if(is_number, try_cast(cell AS DOUBLE), NULL) AS number
FROM (
    SELECT employee_number AS row_key, attrition_label AS row_label, COLUMNS(*)::VARCHAR
    FROM ({EMPLOYEE_DATASET})
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key, row_label))))
JOIN ({DATASET_COLUMNS}) USING (column_name)
"""

_QUARTILES = """
    quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median,
    quantile_cont(number, 0.75) AS q3
"""

DATASET_PREVIEW = f"""
SELECT *, count(*) OVER () AS total_rows FROM ({EMPLOYEE_DATASET})
ORDER BY employee_number NULLS LAST LIMIT 5
"""

CLASS_BALANCE = f"""
SELECT attrition_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS pct
FROM ({WORKFORCE}) GROUP BY attrition_label
"""

NULL_PROFILE = f"""
SELECT position::INT - 1 AS column_index, column_name,
       count(*) - count(cell) AS "nulls", (count(*) - count(cell)) / count(*) AS frac
FROM ({DATASET_CELLS}) GROUP BY column_name, position
"""

TOP_NULL_COLUMNS = f"""
SELECT column_name, row_number() OVER (ORDER BY "nulls" DESC, column_index)::INT AS null_rank,
       "nulls", frac
FROM ({NULL_PROFILE}) QUALIFY null_rank <= 10
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, count(number) AS n, avg(number) AS mean, stddev_samp(number) AS std,
       min(number) AS min_value, {_QUARTILES}, max(number) AS max_value
FROM ({DATASET_CELLS}) WHERE is_number GROUP BY column_name
"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT * FROM ({DATASET_CELLS}) WHERE column_name IN (
        'attrition_label', 'monthly_income', 'total_working_years', 'years_at_company',
        'years_in_current_role', 'job_satisfaction', 'work_life_balance', 'survey_engagement',
        'survey_satisfaction'))
SELECT a.column_name AS column_a, b.column_name AS column_b,
       count(a.number + b.number) AS n_pairs,
       nullif(corr(a.number, b.number), 'NaN'::DOUBLE) AS corr
FROM cells a JOIN cells b ON a.row_key IS NOT DISTINCT FROM b.row_key GROUP BY ALL
"""

_INCOMES_WITH_FENCES = f"""
WITH incomes AS (
    SELECT * FROM (
        SELECT employee_number, attrition_label, income_yearly,
               monthly_income::DOUBLE AS monthly_income
        FROM ({WORKFORCE}) WHERE attrition_label IS NOT NULL
    ) UNPIVOT (number FOR column_name IN (monthly_income, income_yearly))),
boxes AS (SELECT column_name, attrition_label, {_QUARTILES} FROM incomes GROUP BY ALL)
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM incomes JOIN boxes USING (column_name, attrition_label)
"""

INCOME_BOX_STATS = f"""
SELECT column_name, attrition_label, count(*) AS n, q1, median, q3,
       least(q1, min(number) FILTER (number >= low)) AS whisker_low,
       greatest(q3, max(number) FILTER (number <= high)) AS whisker_high,
       count(*) FILTER (number NOT BETWEEN low AND high) AS n_outliers
FROM ({_INCOMES_WITH_FENCES}) GROUP BY column_name, attrition_label, q1, median, q3
"""

INCOME_OUTLIERS = f"""
SELECT employee_number, attrition_label, number::INT AS monthly_income,
       if(number < low, 'low', 'high') AS side, if(number < low, low, high) AS fence
FROM ({_INCOMES_WITH_FENCES}) WHERE column_name = 'monthly_income' AND number NOT BETWEEN low AND high
"""

_ATTRITION_BY_OVERTIME = f"""
SELECT over_time, count(*) AS n, avg(attrition_label) AS attrition_rate
FROM ({WORKFORCE}) GROUP BY ALL
"""


def _section_sql(name: str, sql: str, item: str, detail: str, measures: str) -> str:
    return f"""
    SELECT '{name}' AS section, {item}::VARCHAR AS item, {detail}::VARCHAR AS detail,
           measure, figure::DOUBLE AS figure
    FROM ({sql}) UNPIVOT INCLUDE NULLS (figure FOR measure IN ({measures}))
    """


_SUMMARY_MEASURES = "n, mean, std, min_value, q1, median, q3, max_value"
_BOX_MEASURES = "n, q1, median, q3, whisker_low, whisker_high, n_outliers"

EXPLORATION_REPORT = f"""
{_section_sql("class_balance", CLASS_BALANCE, "attrition_label", "NULL", "n, pct")}
UNION ALL
{_section_sql("top_null_columns", TOP_NULL_COLUMNS, "column_name", "NULL", '"nulls", frac')}
UNION ALL
{_section_sql("numeric_summary", NUMERIC_SUMMARY, "column_name", "NULL", _SUMMARY_MEASURES)}
UNION ALL
{_section_sql("correlation_matrix", CORRELATION_MATRIX, "column_a", "column_b", "corr")}
UNION ALL
{_section_sql("income_box_stats", INCOME_BOX_STATS, "column_name", "attrition_label", _BOX_MEASURES)}
UNION ALL
{_section_sql("top_job_roles", TOP_JOB_ROLES, "job_role", "NULL", "n, attrition_rate")}
UNION ALL
{_section_sql("over_time", _ATTRITION_BY_OVERTIME, "over_time", "NULL", "n, attrition_rate")}
"""
