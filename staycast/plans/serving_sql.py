"""DuckDB SQL queries for the published serving tables."""

from staycast.plans.dataset_sql import EMPLOYEE_DATASET
from staycast.plans.registry_sql import CENTRAL_REGISTRY
from staycast.plans.scoring_sql import probabilities

EMPLOYEE_FEATURES = f"""
SELECT employee_number, department, job_role AS jobrole, gender, age,
       monthly_income::DOUBLE AS monthlyincome, years_at_company AS yearsatcompany,
       over_time AS overtime, survey_engagement, survey_satisfaction,
       survey_work_life_balance_survey AS survey_worklifebalancesurvey,
       survey_manager_relationship AS survey_managerrelationship,
       survey_remote_work_satisfaction AS survey_remoteworksatisfaction,
       overtime_flag, income_yearly, tenure_ratio
FROM ({EMPLOYEE_DATASET}) WHERE employee_number IS NOT NULL
"""

PUBLISHED_PREDICTIONS = f"""
SELECT employee_number, proba,
       (proba >= coalesce(
           (SELECT thr_opt FROM ({CENTRAL_REGISTRY}) WHERE model_name = 'LogReg'), 0.5))::INT
           AS pred,
       'LogReg' AS model_name
FROM ({probabilities(EMPLOYEE_DATASET, "employee_number")})
UNION ALL
SELECT employee_number, proba, NULL, model_name FROM prediction_log WHERE model_name <> 'LogReg'
QUALIFY row_number() OVER (
    PARTITION BY model_name, employee_number ORDER BY scored_at DESC, prediction_id DESC) = 1
"""

FEATURE_EFFECTS = """
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY weight DESC, term_id)::INT
           AS effect_rank,
       concat_ws('_', input_column, category) AS feature, weight AS "value",
       if(kind = 'linear', 'effect', 'importance') AS measure
FROM model_terms JOIN saved_models USING (model_name) WHERE kind IN ('linear', 'forest')
"""
