"""Tests that each query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from staycast.plans import (
    dataset,
    dataset_sql,
    exits,
    exits_sql,
    exploration,
    exploration_sql,
    incremental,
    incremental_sql,
    kpis,
    kpis_sql,
    model_quality,
    model_quality_sql,
    registry,
    risk,
    risk_sql,
)
from staycast.streaming import employees, employees_sql, monitors, monitors_sql
from tests.awkward_tables import write_table
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    dataset.etl_employee_dataset: dataset_sql.EMPLOYEE_DATASET,
    dataset.etl_run_metrics: dataset_sql.RUN_METRICS,
    dataset.survey_join_coverage: dataset_sql.SURVEY_JOIN_COVERAGE,
    incremental.incremental_dataset_refresh: incremental_sql.BACKFILLED_DATASET,
    exploration.explore_dataset_report: exploration_sql.EXPLORATION_REPORT,
    exploration.dataset_preview: exploration_sql.DATASET_PREVIEW,
    exploration.class_balance: exploration_sql.CLASS_BALANCE,
    exploration.dataset_null_profile: exploration_sql.NULL_PROFILE,
    exploration.top_null_columns: exploration_sql.TOP_NULL_COLUMNS,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.income_box_stats: exploration_sql.INCOME_BOX_STATS,
    exploration.income_outliers: exploration_sql.INCOME_OUTLIERS,
    kpis.dashboard_kpi_export: kpis_sql.DASHBOARD_KPIS,
    kpis.top_job_roles: kpis_sql.TOP_JOB_ROLES,
    kpis.attrition_by_survey_answer: kpis_sql.ATTRITION_BY_SURVEY_ANSWER,
    kpis.attrition_slicer_totals: kpis_sql.SLICER_TOTALS,
    model_quality.threshold_sweep: model_quality_sql.THRESHOLD_SWEEP,
    model_quality.roc_curve_points: model_quality_sql.ROC_CURVE_POINTS,
    model_quality.precision_recall_points: model_quality_sql.PRECISION_RECALL_POINTS,
    model_quality.evaluate_model_scores: model_quality_sql.REGISTERED_METRICS,
    model_quality.confusion_at_default_threshold: model_quality_sql.DEFAULT_CONFUSION,
    model_quality.best_f1_threshold: model_quality_sql.BEST_F1_THRESHOLD,
    model_quality.cv_fold_summary: model_quality_sql.FOLD_SUMMARY,
    model_quality.threshold_for_recall: model_quality_sql.THRESHOLDS_FOR_RECALL,
    model_quality.threshold_for_cost: model_quality_sql.THRESHOLDS_FOR_COST,
    model_quality.department_model_quality: model_quality_sql.DEPARTMENT_MODEL_QUALITY,
    model_quality.observed_rate_by_score_band: model_quality_sql.OBSERVED_RATE_BY_SCORE_BAND,
    model_quality.monthly_score_drift: model_quality_sql.MONTHLY_SCORE_DRIFT,
    model_quality.monthly_model_monitoring: model_quality_sql.MONTHLY_PERFORMANCE,
    exits.exit_warning_lead_time: exits_sql.WARNING_LEAD_TIMES,
    risk.predictions_latest: risk_sql.LATEST_PREDICTIONS,
    risk.scored_employees: risk_sql.SCORED_EMPLOYEES,
    risk.ranked_risk_list: risk_sql.RANKED_RISK_LIST,
    risk.stay_interview_shortlist: risk_sql.STAY_INTERVIEW_SHORTLIST,
    risk.score_histogram: risk_sql.SCORE_HISTOGRAM,
    risk.department_risk: risk_sql.DEPARTMENT_RISK,
    risk.role_overtime_risk: risk_sql.ROLE_OVERTIME_RISK,
    risk.income_tenure_risk: risk_sql.INCOME_TENURE_RISK,
    risk.dashboard_summary_kpis: risk_sql.SUMMARY_KPIS,
    employees.stream_latest_survey_answers: employees_sql.LATEST_SURVEY_ANSWERS,
    employees.stream_employee_features: employees_sql.EMPLOYEE_FEATURES,
    employees.stream_score_records: employees_sql.RECORD_SCORES,
    monitors.stream_department_attrition: monitors_sql.DEPARTMENT_ATTRITION,
    monitors.stream_weekly_survey_quality: monitors_sql.WEEKLY_SURVEY_QUALITY,
    monitors.stream_weekly_team_alerts: monitors_sql.WEEKLY_TEAM_ALERTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), medium_dir, SQL_BY_QUERY[query])
