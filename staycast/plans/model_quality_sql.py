"""DuckDB SQL queries for model evaluation metrics and curves."""

from staycast.plans.dataset_sql import EMPLOYEES
from staycast.plans.risk_sql import decisions_sql

SCORES = (
    "SELECT * FROM validation_scores WHERE outcome IN (0, 1) AND score BETWEEN 0 AND 1"
)

_F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"


def _sweep_sql(scores_sql: str, group_by: str) -> str:
    return f"""
    SELECT *, {_F1} AS f1 FROM (
        SELECT DISTINCT {group_by}, score AS threshold,
               count(*) FILTER (outcome = 1) OVER flagged AS tp,
               count(*) FILTER (outcome = 0) OVER flagged AS fp,
               count(*) FILTER (outcome = 1) OVER (PARTITION BY {group_by}) - tp AS fn,
               count(*) FILTER (outcome = 0) OVER (PARTITION BY {group_by}) - fp AS tn
        FROM ({scores_sql}) WINDOW flagged AS (PARTITION BY {group_by} ORDER BY score DESC))
    """


def _metrics_sql(scores_sql: str, group_by: str, threshold: str = "0.5") -> str:
    """Build SQL for confusion matrix counts at one threshold and rank-sum ROC-AUC."""
    return f"""
    SELECT {group_by}, count(*) AS n, sum(outcome)::BIGINT AS positives,
           count(*) FILTER (outcome = 1 AND score >= {threshold}) AS tp,
           count(*) FILTER (outcome = 0 AND score >= {threshold}) AS fp,
           positives - tp AS fn, n - positives - fp AS tn, {_F1} AS f1,
           (sum(outcome * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * (n - positives), 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by}
    """


THRESHOLD_SWEEP = _sweep_sql(SCORES, "model_name")

_THRESHOLD_DESC_WINDOW = "(PARTITION BY model_name ORDER BY threshold DESC)"

ROC_CURVE_POINTS = f"""
WITH corners AS (
    SELECT * FROM ({THRESHOLD_SWEEP}) WHERE tp + fn > 0 AND fp + tn > 0
    WINDOW w AS {_THRESHOLD_DESC_WINDOW}
    QUALIFY coalesce(tp - lag(tp) OVER w <> lead(tp) OVER w - tp
                  OR fp - lag(fp) OVER w <> lead(fp) OVER w - fp, true))
SELECT model_name, row_number() OVER {_THRESHOLD_DESC_WINDOW} AS point_no, threshold,
       fp / (fp + tn) AS fpr, tp / (tp + fn) AS tpr
FROM corners
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, 0, 0 FROM corners
"""

PRECISION_RECALL_POINTS = f"""
WITH points AS (SELECT * FROM ({THRESHOLD_SWEEP}) WHERE tp + fn > 0)
SELECT model_name, row_number() OVER {_THRESHOLD_DESC_WINDOW} AS point_no, threshold,
       tp / (tp + fp) AS "precision", tp / (tp + fn) AS recall
FROM points
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, 1, 0 FROM points
"""

REGISTERED_METRICS = f"""
WITH points AS (
    SELECT *, tp / (tp + fp) AS p, tp / (tp + fn) AS r, 2 * p * r / (p + r + 1e-9) AS f,
           lead(threshold, 1, 0.5) OVER {_THRESHOLD_DESC_WINDOW} AS next_lower
    FROM ({THRESHOLD_SWEEP}) WHERE tp + fn > 0),
tuned AS (
    SELECT model_name, max(f) AS f1_opt, first(next_lower ORDER BY f DESC, threshold) AS thr_opt
    FROM points GROUP BY ALL),
precisions AS (
    SELECT s.model_name, avg(p) AS pr_auc
    FROM ({SCORES}) s JOIN points ON s.model_name = points.model_name AND score = threshold
    WHERE outcome = 1 GROUP BY ALL)
SELECT model_name, n, roc_auc, pr_auc, f1_opt, thr_opt
FROM ({_metrics_sql(SCORES, "model_name")})
LEFT JOIN precisions USING (model_name) LEFT JOIN tuned USING (model_name)
"""

DEFAULT_CONFUSION = f"""
SELECT model_name, tp, fp, fn, tn, (tp + tn) / n AS accuracy, f1
FROM ({_metrics_sql(SCORES, "model_name")})
"""

BEST_F1_THRESHOLD = f"""
SELECT model_name, threshold AS best_threshold, f1 AS best_f1, tp, fp, fn, tn
FROM ({THRESHOLD_SWEEP})
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
"""

FOLD_SUMMARY = f"""
SELECT model_name, count(*)::INT AS n_folds,
       avg(roc_auc) AS auc_mean, stddev_pop(roc_auc) AS auc_std,
       avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std
FROM ({_metrics_sql(SCORES, "model_name, fold")}) WHERE fold IS NOT NULL GROUP BY model_name
"""

THRESHOLDS_FOR_RECALL = f"""
SELECT model_name, target_pct, threshold, tp + fp AS n_flagged,
       tp / (tp + fp) AS "precision", tp / (tp + fn) AS recall
FROM (SELECT *, unnest([50, 70, 80, 90, 100]) AS target_pct FROM ({THRESHOLD_SWEEP}))
WHERE tp > 0 AND 100 * tp >= target_pct * (tp + fn)
QUALIFY row_number() OVER (PARTITION BY model_name, target_pct ORDER BY threshold DESC) = 1
"""

THRESHOLDS_FOR_COST = f"""
SELECT model_name, miss_cost, threshold, tp, fp, fn, miss_cost * fn + fp AS cost,
       miss_cost * (tp + fn) - cost AS saving
FROM (SELECT *, unnest([2, 5, 10, 20]) AS miss_cost FROM (
    SELECT model_name, threshold, tp, fp, fn FROM ({THRESHOLD_SWEEP})
    UNION ALL
    SELECT model_name, NULL, 0, 0, sum(outcome)::BIGINT FROM ({SCORES}) GROUP BY model_name))
QUALIFY row_number() OVER (PARTITION BY model_name, miss_cost ORDER BY cost, threshold) = 1
"""

OBSERVED_RATE_BY_SCORE_BAND = f"""
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS n,
       sum(outcome)::BIGINT AS positives, avg(score) AS mean_score, avg(outcome) AS observed_rate
FROM ({SCORES}) GROUP BY ALL
"""

_SCORES_BY_DEPARTMENT = (
    f"SELECT * FROM ({SCORES}) JOIN ({EMPLOYEES}) USING (employee_number)"
)

DEPARTMENT_MODEL_QUALITY = f"""
SELECT model_name, department, n, positives, roc_auc, f1
FROM ({_metrics_sql(_SCORES_BY_DEPARTMENT, "model_name, department")})
"""

_MONTHLY_DECISIONS = decisions_sql("date_trunc('month', scored_at)::DATE")

_MONTHLY_SCORES = f"""
SELECT model_name, period AS month_start, threshold AS served, proba AS score,
       attrition_label AS outcome
FROM ({_MONTHLY_DECISIONS})
JOIN ({EMPLOYEES}) USING (employee_number) WHERE attrition_label IS NOT NULL
"""

MONTHLY_PERFORMANCE = f"""
SELECT model_name, month_start, n, tp, fp, fn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, f1, retuned_threshold
FROM ({_metrics_sql(_MONTHLY_SCORES, "model_name, month_start", "served")})
JOIN (
    SELECT model_name, month_start,
           first(threshold ORDER BY f1 DESC, threshold) AS retuned_threshold
    FROM ({_sweep_sql(_MONTHLY_SCORES, "model_name, month_start")}) GROUP BY ALL
) USING (model_name, month_start)
"""

_SMOOTHED_SHARE = (
    "greatest(count(*) FILTER (least(floor(score * 10), 9) = bin) / count(*), 1e-4)"
)

MONTHLY_SCORE_DRIFT = f"""
WITH served AS (
    SELECT model_name, period AS month_start, bin, count(*) AS n, avg(score) AS mean,
           {_SMOOTHED_SHARE} AS p
    FROM (SELECT *, proba AS score, unnest(range(10)) AS bin FROM ({_MONTHLY_DECISIONS}))
    GROUP BY 1, 2, 3),
held_out AS (
    SELECT model_name, bin, count(*) AS n_baseline, avg(score) AS mean, {_SMOOTHED_SHARE} AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM validation_scores WHERE score BETWEEN 0 AND 1)
    GROUP BY 1, 2)
SELECT model_name, month_start, n, min(served.mean) AS mean_score, n_baseline,
       min(held_out.mean) AS mean_score_baseline, sum((p - q) * ln(p / q)) AS psi,
       psi > 0.25 AS drifted
FROM served LEFT JOIN held_out USING (model_name, bin)
GROUP BY model_name, month_start, n, n_baseline
"""
