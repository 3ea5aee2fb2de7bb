"""DuckDB reference queries for the employee streams' output after all input is processed."""

from staycast.plans import dataset_sql, serving_sql
from staycast.plans.scoring_sql import probabilities

LATEST_SURVEY_ANSWERS = dataset_sql.LATEST_SURVEY_ANSWERS

EMPLOYEE_FEATURES = serving_sql.EMPLOYEE_FEATURES

_PREPARED_RECORDS = f"""
SELECT DISTINCT *, {dataset_sql.DERIVED_COLUMNS}
FROM ({dataset_sql.TRIMMED_RECORDS}) LEFT JOIN ({LATEST_SURVEY_ANSWERS}) USING (employee_number)
WHERE employee_number IS NOT NULL
"""

RECORD_SCORES = f"""
SELECT DISTINCT record_id, employee_number, proba,
       (proba >= (
           SELECT coalesce(threshold, 0.5) FROM saved_models WHERE model_name = 'LogReg'))::INT
           AS pred
FROM ({probabilities(_PREPARED_RECORDS, "record_id")}) JOIN hr_records USING (record_id)
"""
