"""DuckDB reference queries for saved models' feature effects and unseen categories."""

from staycast.plans.dataset_sql import EMPLOYEE_DATASET, EMPLOYEES
from staycast.plans.scoring_sql import term_values_sql

TOP_MODEL_TERMS = """
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY abs(weight) DESC, term_id)::INT
           AS driver_rank,
       concat_ws('_', input_column, category) AS feature, weight AS "value"
FROM model_terms QUALIFY driver_rank <= 20
"""

EMPLOYEE_RISK_REASONS = f"""
WITH contributions AS (
    SELECT row_id, input_column, sum(weight * (x - fill_value) / divisor) AS contribution
    FROM ({term_values_sql(EMPLOYEE_DATASET, "employee_number")}) GROUP BY ALL)
SELECT row_id AS employee_number,
       row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, input_column)::INT
           AS reason_rank,
       input_column, contribution
FROM contributions WHERE contribution > 0 QUALIFY reason_rank <= 3
"""

UNSEEN_CATEGORIES = f"""
WITH employees AS ({EMPLOYEES}),
known AS (
    SELECT model_name, input_column, list(category) AS categories
    FROM model_terms WHERE category IS NOT NULL GROUP BY ALL)
SELECT model_name, input_column, category, count(*) AS n,
       count(*) / (SELECT count(*) FROM employees) AS share
FROM employees UNPIVOT INCLUDE NULLS (category FOR input_column IN (
    business_travel, department, education_field, gender, job_role, marital_status, over_time))
JOIN known USING (input_column)
WHERE category IS NULL OR NOT list_contains(categories, category)
GROUP BY model_name, input_column, category
"""
