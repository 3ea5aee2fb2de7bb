"""DuckDB SQL queries for exit warning lead times."""

LEAVERS = """
SELECT employee_number, left_on FROM employee_exits WHERE employee_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_number ORDER BY recorded_at DESC, exit_id DESC) = 1
    AND left_on IS NOT NULL
"""

WARNING_LEAD_TIMES = f"""
WITH leavers AS ({LEAVERS}),
decided AS (
    SELECT model_name, employee_number, scored_at, proba,
           proba >= coalesce(threshold, 0.5) AS flagged
    FROM prediction_log JOIN leavers USING (employee_number)
    LEFT JOIN saved_models USING (model_name)
    WHERE proba BETWEEN 0 AND 1 AND scored_at < left_on
    QUALIFY row_number() OVER (
        PARTITION BY model_name, employee_number, scored_at ORDER BY prediction_id DESC) = 1),
streaks AS (
    SELECT *, bool_and(flagged) OVER (
        PARTITION BY model_name, employee_number ORDER BY scored_at DESC) AS unbroken
    FROM decided)
SELECT model_name, employee_number, left_on, count(proba) AS n_scores,
       arg_max(proba, scored_at) AS last_proba,
       CASE bool_or(unbroken) WHEN true THEN 'warned' WHEN false THEN 'missed'
            ELSE 'unscored' END AS status,
       (left_on - (min(scored_at) FILTER (unbroken))::DATE)::INT AS lead_days
FROM leavers LEFT JOIN streaks USING (employee_number)
GROUP BY model_name, employee_number, left_on
"""
