"""Dashboard risk views that join the latest predictions to employee records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.domain import DASHBOARD_MODEL, KEY, LABEL, MODEL, PREDICTION_VERSION
from staycast.functions.metric_json import TUNING_METRICS
from staycast.functions.scalars import bucketize, bucket_sort_order
from staycast.functions.scores import (
    DEFAULT_THRESHOLD,
    is_probability,
    predict,
    score_bin,
)
from staycast.operators.bounded import broadcast_if_small
from staycast.operators.keyed import join_null_safe, latest_per_key, top_k_per_group
from staycast.operators.ordering import add_row_numbers
from staycast.operators.rates import stack
from staycast.plans.dataset import filter_non_null_keys, read_workforce
from staycast.plans.kpis import BAND_TABLES, SLICERS
from staycast.plans.registry import central_registry
from staycast.scratch import checkpoint, output_folder
from staycast.sources.model_table import ModelTable
from staycast.sources.tables import read_table

DISPLAY_COLUMNS = (
    "department",
    "job_role",
    "gender",
    "age",
    "monthly_income",
    "years_at_company",
    "over_time",
)
SHORTLIST_SIZE = 20


def get_latest_predictions(
    prediction_log: DataFrame, period_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid prediction per model, employee and optional period columns."""
    valid_predictions = prediction_log.where(is_probability(F.col("proba")))
    return latest_per_key(
        valid_predictions, [KEY, MODEL, *period_cols], PREDICTION_VERSION
    )


def with_threshold(predictions: DataFrame, models: DataFrame) -> DataFrame:
    """Add each model's saved ``threshold`` (or the default) and the predicted class ``pred``."""
    thresholds = broadcast_if_small(models.select(MODEL, "threshold"))
    return (
        predictions.join(thresholds, MODEL, "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("pred", predict(F.col("proba"), F.col("threshold")))
    )


def risk_by(scored: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Aggregate predicted risk and observed attrition by model and segment."""
    return scored.groupBy(MODEL, *segment_cols).agg(
        F.count("*").alias("n"),
        F.sum("pred").alias("n_flagged"),
        F.avg("pred").alias("flagged_share"),
        F.avg("proba").alias("mean_proba"),
        F.avg(LABEL).alias("attrition_rate"),
    )


def _risk_sort_order() -> list[Column]:
    return [F.desc("proba"), F.asc(KEY)]


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Rank all employees by descending attrition probability for each model."""
    projected = scored.select(MODEL, KEY, "proba", "pred", "department", "job_role")
    ranked = add_row_numbers(projected, [MODEL], _risk_sort_order(), "risk_rank")
    return ranked.select(
        MODEL, KEY, "risk_rank", "proba", "pred", "department", "job_role"
    )


def build_shortlist(scored: DataFrame, size: int = SHORTLIST_SIZE) -> DataFrame:
    """Return one model's highest-risk flagged employees per department, excluding known leavers."""
    not_known_leaver = ~F.col(LABEL).eqNullSafe(1)
    flagged = scored.where((F.col("pred") == 1) & not_known_leaver)
    candidates = checkpoint(flagged.select(KEY, "department", "job_role", "proba"))
    top_k = top_k_per_group(
        candidates, ["department"], _risk_sort_order(), size, "risk_rank"
    )
    counts = candidates.groupBy("department").agg(F.count("*").alias("n_candidates"))
    return join_null_safe(top_k, counts, ["department"]).select(
        KEY, "department", "risk_rank", "job_role", "proba", "n_candidates"
    )


def histogram(
    scored: DataFrame, columns: Sequence[str] = SLICERS, bins: int = 10
) -> DataFrame:
    """Compute a probability histogram per model for each value of each segment column."""
    stacked = stack(
        scored, {name: F.col(name) for name in columns}, "segment_column", "segment"
    )
    group_by = [MODEL, "segment_column", "segment"]
    counts = stacked.groupBy(
        *group_by, score_bin(F.col("proba"), bins).alias("bin")
    ).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*group_by))
    )


def risk_by_department(scored: DataFrame) -> DataFrame:
    """Rank departments by their share of flagged employees for each model."""
    rank_window = Window.partitionBy(MODEL).orderBy(F.desc("flagged_share"))
    return risk_by(scored, ["department"]).withColumn(
        "risk_rank", F.rank().over(rank_window)
    )


def risk_by_role_and_overtime(scored: DataFrame) -> DataFrame:
    """Aggregate risk by role and overtime flag, with a ratio to the role's no-overtime baseline."""
    segment_cols = ["job_role", "overtime_flag"]
    no_overtime_proba = F.max(F.when(F.col("overtime_flag") == 0, F.col("mean_proba")))
    baseline = no_overtime_proba.over(Window.partitionBy(MODEL, "job_role"))
    risk_ratio = F.try_divide("mean_proba", baseline).alias("risk_ratio")
    segment_risk = risk_by(scored, segment_cols)
    return segment_risk.select(
        MODEL, *segment_cols, "n", "mean_proba", "flagged_share", risk_ratio
    )


def summary_kpis(
    scored: DataFrame, employees: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return workforce attrition, the flagged share and registered metrics for each model."""
    totals = F.struct(
        F.count("*").alias("n_employees"),
        F.try_divide(F.count_if(F.col(LABEL) == 1), F.count("*")).alias(
            "attrition_rate"
        ),
    )
    return (
        risk_by(scored, [])
        .join(registry, MODEL, "left")
        .withColumns(
            {"workforce": employees.agg(totals).scalar(), "n_scored": F.col("n")}
        )
        .select(
            MODEL,
            "workforce.*",
            "n_scored",
            "mean_proba",
            "flagged_share",
            *TUNING_METRICS,
        )
    )


def read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest prediction per model and employee, with its threshold and predicted class."""
    predictions = get_latest_predictions(read_table(spark, data_dir, "prediction_log"))
    return with_threshold(predictions, read_table(spark, data_dir, "saved_models"))


def read_scored_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest decisions to current employees. Neither has hot keys after deduplication."""
    return read_decisions(spark, data_dir).join(read_workforce(spark, data_dir), KEY)


def read_scored_workforce_for_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    """Join one model's latest decisions to current employees.

    The log is deduplicated by employee key alone so that the join can reuse its partitioning.
    """
    log = read_table(spark, data_dir, "prediction_log")
    valid_predictions = log.where(
        (F.col(MODEL) == model_name) & is_probability(F.col("proba"))
    )
    latest_predictions = latest_per_key(valid_predictions, [KEY], PREDICTION_VERSION)
    decisions = with_threshold(
        latest_predictions, read_table(spark, data_dir, "saved_models")
    )
    return decisions.join(read_workforce(spark, data_dir), KEY)


def predictions_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest decisions to a table, overwriting each model's existing rows."""
    decisions = read_decisions(spark, data_dir).select(
        MODEL, KEY, "prediction_id", "proba", "threshold", "pred"
    )
    table = ModelTable(
        spark, output_folder(spark, output_dir, "decisions"), decisions.schema
    )
    table.replace_models(decisions)
    return table.read()


def scored_employees(
    spark: SparkSession, data_dir: str, model_name: str = DASHBOARD_MODEL
) -> DataFrame:
    """Return one model's latest decisions with the employee attributes shown on the dashboard."""
    scored = read_scored_workforce_for_model(spark, data_dir, model_name)
    return scored.select(KEY, "proba", "pred", *DISPLAY_COLUMNS)


def ranked_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the workforce by attrition probability per model to prioritize retention efforts."""
    return rank_by_risk(read_scored_workforce(spark, data_dir))


def stay_interview_shortlist(
    spark: SparkSession, data_dir: str, model_name: str = DASHBOARD_MODEL
) -> DataFrame:
    """Return the top 20 flagged employees per department to prioritize for stay interviews."""
    return build_shortlist(read_scored_workforce_for_model(spark, data_dir, model_name))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's probability histograms by department, job role and overtime."""
    predictions = get_latest_predictions(read_table(spark, data_dir, "prediction_log"))
    return histogram(predictions.join(read_workforce(spark, data_dir), KEY))


def department_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed attrition and predicted risk to identify high-risk departments."""
    return risk_by_department(read_scored_workforce(spark, data_dir))


def role_overtime_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with and without overtime for each job role."""
    return risk_by_role_and_overtime(read_scored_workforce(spark, data_dir))


def income_tenure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted risk and observed attrition by income and tenure band.

    Used to target retention policy. Unlike in the KPI tables, null values get a separate
    ``unknown`` band with a null sort order.
    """
    band_exprs = {}
    for name, (column, (edges, labels)) in BAND_TABLES.items():
        band_exprs[name] = bucketize(F.col(column), edges, labels, null_label="unknown")
        band_exprs[f"{name}_order"] = bucket_sort_order(F.col(column), edges)
    return risk_by(
        read_scored_workforce(spark, data_dir).withColumns(band_exprs), list(band_exprs)
    )


def dashboard_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-model KPIs for the dashboard's summary page."""
    return summary_kpis(
        read_scored_workforce(spark, data_dir),
        filter_non_null_keys(read_workforce(spark, data_dir)),
        central_registry(read_table(spark, data_dir, "metric_files")),
    )
