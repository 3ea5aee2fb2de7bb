"""Model evaluation: curves, metrics and thresholds computed from held-out scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.domain import KEY, LABEL, MODEL
from staycast.functions.scalars import month_start
from staycast.functions.scores import is_probability
from staycast.ml import isotonic
from staycast.operators import evaluation, sketches
from staycast.operators.skew import join_salted
from staycast.plans.dataset import filter_non_null_keys, filter_labelled, read_workforce
from staycast.plans.risk import get_latest_predictions, with_threshold
from staycast.scratch import output_folder
from staycast.sources.exports import store_json, store_parquet
from staycast.sources.tables import read_table

RECALL_TARGETS_PCT = (50, 70, 80, 90, 100)
MISS_COSTS = (2, 5, 10, 20)
# By convention, a population stability index (PSI) above this value indicates significant drift.
DRIFT_THRESHOLD = 0.25

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read held-out scores with a known outcome (renamed to ``label``) and a valid probability."""
    scores = read_table(spark, data_dir, "validation_scores")
    valid_scores = scores.where(
        F.col("outcome").isin(0, 1) & is_probability(F.col("score"))
    )
    return valid_scores.withColumnRenamed("outcome", "label")


def _model_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.sweep_thresholds(read_validation_scores(spark, data_dir), [MODEL])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and F1 using every distinct score as a threshold."""
    f1 = evaluation.point_f1().alias("f1")
    return _model_sweep(spark, data_dir).select(
        MODEL, "threshold", *_CONFUSION_COLUMNS, f1
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each model's ROC curve."""
    return evaluation.roc_curve(_model_sweep(spark, data_dir), [MODEL])


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's precision-recall curve."""
    return evaluation.precision_recall_curve(_model_sweep(spark, data_dir), [MODEL])


def evaluate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics training registers: ROC-AUC, average precision, best F1 and threshold."""
    metrics = evaluation.summarize(_model_sweep(spark, data_dir), [MODEL])
    return metrics.select(MODEL, "n", "roc_auc", "pr_auc", "f1_opt", "thr_opt")


def confusion_at_default_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy and F1, with scores >= 0.5 as positive."""
    matrix = evaluation.confusion_matrix(
        read_validation_scores(spark, data_dir), [MODEL]
    )
    return matrix.select(MODEL, *_CONFUSION_COLUMNS, "accuracy", "f1")


def best_f1_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each model's F1-optimal threshold and write it with its confusion matrix as JSON."""
    best = evaluation.summarize(_model_sweep(spark, data_dir), [MODEL]).select(
        MODEL, "best.*"
    )
    thresholds = best.withColumnsRenamed(
        {"threshold": "best_threshold", "f1": "best_f1"}
    )
    return store_json(thresholds, output_folder(spark, output_dir, "thresholds"))


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the variation in each model's ROC-AUC and F1 across cross-validation folds."""
    return evaluation.fold_summary(read_validation_scores(spark, data_dir), [MODEL])


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold that meets each recall target, and the number of rows it flags."""
    return evaluation.recall_thresholds(
        _model_sweep(spark, data_dir), [MODEL], RECALL_TARGETS_PCT
    )


def threshold_for_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold for FN:FP cost ratios of 2, 5, 10 and 20."""
    return evaluation.cheapest_thresholds(
        _model_sweep(spark, data_dir), [MODEL], MISS_COSTS
    )


def observed_rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probability with the observed attrition rate in ten bands."""
    return evaluation.calibration_bands(
        read_validation_scores(spark, data_dir), [MODEL]
    )


def calibrate_served_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest predictions with their calibrated attrition probabilities.

    The fitted calibrations are also saved so ``isotonic.calibrate`` can apply them to later scores.
    """
    fitted = isotonic.fit_calibrations(read_validation_scores(spark, data_dir), MODEL)
    calibrations = store_parquet(
        fitted, output_folder(spark, output_dir, "calibrations")
    )
    predictions = get_latest_predictions(read_table(spark, data_dir, "prediction_log"))
    predictions = predictions.select(MODEL, KEY, "proba")
    calibrated = isotonic.calibrate(
        predictions, calibrations, MODEL, "proba", "calibrated_proba"
    )
    return store_parquet(
        calibrated, output_folder(spark, output_dir, "calibrated_predictions")
    )


def approx_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC, average precision and a near-optimal threshold without sorting scores."""
    return sketches.approx_metrics(read_validation_scores(spark, data_dir), [MODEL])


def department_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC-AUC and F1 by department."""
    departments = filter_non_null_keys(read_workforce(spark, data_dir)).select(
        KEY, "department"
    )
    scored = join_salted(read_validation_scores(spark, data_dir), departments, KEY)
    group_keys = [MODEL, "department"]
    metrics = evaluation.summarize(
        evaluation.sweep_thresholds(scored, group_keys), group_keys
    )
    return metrics.select(*group_keys, "n", "positives", "roc_auc", "f1")


def _monthly_scores(prediction_log: DataFrame) -> DataFrame:
    """Return the latest valid prediction per model, employee and month as ``score``."""
    with_month = prediction_log.withColumn(
        "month_start", month_start(F.col("scored_at"))
    )
    return get_latest_predictions(with_month, ["month_start"]).withColumn(
        "score", F.col("proba")
    )


def monthly_performance(
    prediction_log: DataFrame, employees: DataFrame, models: DataFrame
) -> DataFrame:
    """Evaluate each employee's latest prediction against their label, by model and month."""
    labels = filter_labelled(employees).select(KEY, F.col(LABEL).alias("label"))
    predictions = with_threshold(
        _monthly_scores(prediction_log).join(labels, KEY), models
    )
    scored = predictions.withColumnRenamed("threshold", "served_threshold")

    group_keys = [MODEL, "month_start", "served_threshold"]
    points = evaluation.sweep_thresholds(scored, group_keys)
    return evaluation.summarize(points, group_keys, F.col("served_threshold")).select(
        MODEL,
        "month_start",
        *("n", "tp", "fp", "fn", "precision", "recall", "f1"),
        F.col("best.threshold").alias("retuned_threshold"),
    )


def monthly_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly precision, recall, F1 and a retuned threshold for each served model."""
    return monthly_performance(
        read_table(spark, data_dir, "prediction_log"),
        read_workforce(spark, data_dir),
        read_table(spark, data_dir, "saved_models"),
    )


def monthly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift (PSI) of served scores against each model's held-out scores.

    No labels are required, so drift can be detected well before exits are observed.
    """
    prediction_log = read_table(spark, data_dir, "prediction_log")
    validation_scores = read_table(spark, data_dir, "validation_scores")
    baseline = validation_scores.where(is_probability(F.col("score")))
    drift = evaluation.score_drift(
        _monthly_scores(prediction_log), baseline, [MODEL], "month_start"
    )
    return drift.withColumn("drifted", F.col("psi") > DRIFT_THRESHOLD)
