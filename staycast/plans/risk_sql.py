"""DuckDB SQL queries for the dashboard risk views."""

from staycast.plans.dataset_sql import EMPLOYEES
from staycast.plans.kpis_sql import BANDS
from staycast.plans.registry_sql import CENTRAL_REGISTRY


def decisions_sql(period: str = "NULL") -> str:
    """Build SQL for the latest valid prediction and decision per model, employee and ``period``."""
    return f"""
    SELECT model_name, employee_number, prediction_id, proba, {period} AS period,
           coalesce(m.threshold, 0.5) AS threshold,
           (proba >= coalesce(m.threshold, 0.5))::INT AS pred
    FROM prediction_log LEFT JOIN saved_models m USING (model_name)
    WHERE proba BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_name, employee_number, period
        ORDER BY scored_at DESC, prediction_id DESC) = 1
    """


LATEST_PREDICTIONS = f"SELECT * EXCLUDE period FROM ({decisions_sql()})"

_SCORED = f"({LATEST_PREDICTIONS}) JOIN ({EMPLOYEES}) USING (employee_number)"

SCORED_EMPLOYEES = f"""
SELECT employee_number, proba, pred, department, job_role, gender, age, monthly_income,
       years_at_company, over_time
FROM {_SCORED} WHERE model_name = 'LogReg'
"""

RANKED_RISK_LIST = f"""
SELECT model_name, employee_number,
       row_number() OVER (PARTITION BY model_name ORDER BY proba DESC, employee_number)
           AS risk_rank,
       proba, pred, department, job_role
FROM {_SCORED}
"""

STAY_INTERVIEW_SHORTLIST = f"""
SELECT employee_number, department,
       row_number() OVER (PARTITION BY department ORDER BY proba DESC, employee_number)::INT
           AS risk_rank,
       job_role, proba, count(*) OVER (PARTITION BY department) AS n_candidates
FROM {_SCORED} WHERE model_name = 'LogReg' AND pred = 1 AND attrition IS DISTINCT FROM 'Yes'
QUALIFY risk_rank <= 20
"""

SCORE_HISTOGRAM = f"""
SELECT model_name, segment_column, segment, least(floor(proba * 10), 9)::INT AS bin, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, segment_column, segment) AS share
FROM (SELECT * FROM {_SCORED})
UNPIVOT INCLUDE NULLS (segment FOR segment_column IN (department, job_role, over_time))
GROUP BY model_name, segment_column, segment, bin
"""

DEPARTMENT_RISK = f"""
SELECT model_name, department, count(*) AS n, sum(pred)::BIGINT AS n_flagged,
       sum(pred) / count(*) AS flagged_share, avg(proba) AS mean_proba,
       avg(attrition_label) AS attrition_rate,
       rank() OVER (PARTITION BY model_name ORDER BY flagged_share DESC)::INT AS risk_rank
FROM {_SCORED} GROUP BY model_name, department
"""

ROLE_OVERTIME_RISK = f"""
WITH cells AS (
    SELECT model_name, job_role, overtime_flag, count(*) AS n, avg(proba) AS mean_proba,
           avg(pred) AS flagged_share
    FROM {_SCORED} GROUP BY ALL)
SELECT c.*, c.mean_proba / nullif(base.mean_proba, 0) AS risk_ratio
FROM cells c LEFT JOIN cells base
  ON base.model_name = c.model_name AND base.job_role IS NOT DISTINCT FROM c.job_role
 AND base.overtime_flag = 0
"""

INCOME_TENURE_RISK = f"""
SELECT model_name,
       if(income_yearly IS NULL, 'unknown', income_band) AS income_band,
       1 + (income_yearly >= 40000)::INT + (income_yearly >= 60000)::INT
         + (income_yearly >= 80000)::INT + (income_yearly >= 100000)::INT AS income_band_order,
       if(years_at_company IS NULL, 'unknown', tenure_band) AS tenure_band,
       1 + (years_at_company >= 2)::INT + (years_at_company >= 5)::INT
         + (years_at_company >= 10)::INT AS tenure_band_order,
       count(*) AS n, sum(pred)::BIGINT AS n_flagged,
       avg(pred) AS flagged_share, avg(proba) AS mean_proba, avg(attrition_label) AS attrition_rate
FROM (SELECT *, {BANDS} FROM {_SCORED}) GROUP BY ALL
"""

SUMMARY_KPIS = f"""
WITH employees AS ({EMPLOYEES})
SELECT model_name, (SELECT count(*) FROM employees) AS n_employees,
       (SELECT avg(coalesce(attrition_label, 0)) FROM employees) AS attrition_rate,
       count(*) AS n_scored, avg(proba) AS mean_proba, avg(pred) AS flagged_share,
       roc_auc, pr_auc, f1_opt, thr_opt
FROM {_SCORED} LEFT JOIN ({CENTRAL_REGISTRY}) USING (model_name)
GROUP BY model_name, roc_auc, pr_auc, f1_opt, thr_opt
"""
