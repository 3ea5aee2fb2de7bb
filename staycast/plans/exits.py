"""Evaluate predictions against actual employee exits recorded by payroll."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.concurrency import run_together
from staycast.domain import EXIT_VERSION, KEY, LABEL, MODEL
from staycast.functions.scores import is_probability
from staycast.operators import evaluation
from staycast.operators.bounded import create_local_dataframe
from staycast.operators.keyed import latest_per_key
from staycast.operators.splits import class_sizes
from staycast.plans.dataset import AS_OF, build_dataset, filter_non_null_keys
from staycast.plans.risk import with_threshold
from staycast.plans.scoring import fit_on_all_labelled
from staycast.scratch import new_folder, stored
from staycast.sources.exports import store_parquet
from staycast.sources.files import write_json
from staycast.sources.schemas import BIGINT, DATE, DOUBLE, INT, schema_of
from staycast.sources.tables import read_table

QUARTER_STARTS = (
    date(2025, 4, 1),
    date(2025, 7, 1),
    date(2025, 10, 1),
    date(2026, 1, 1),
)
HORIZON_MONTHS = 3

_SCORES_SCHEMA = schema_of(
    cutoff=DATE, employee_number=BIGINT, outcome=INT, score=DOUBLE
)
_METRICS_SCHEMA = schema_of(n_train=BIGINT, roc_auc=DOUBLE, pr_auc=DOUBLE)


def get_leavers(exits: DataFrame) -> DataFrame:
    """Return ``left_on`` from each employee's latest exit record, excluding withdrawn notices."""
    latest_exits = latest_per_key(filter_non_null_keys(exits), [KEY], EXIT_VERSION)
    return latest_exits.where(F.col("left_on").isNotNull()).select(KEY, "left_on")


def _daily_decisions(prediction_log: DataFrame, models: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated predictions by model, employee and day.

    Each row has the score count, the last score and its flag, and whether any score was unflagged.
    """
    valid = prediction_log.where(is_probability(F.col("proba")))
    deduplicated = latest_per_key(valid, [MODEL, KEY, "scored_at"], ["prediction_id"])
    return (
        with_threshold(deduplicated, models)
        .groupBy(MODEL, KEY, F.col("scored_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.max_by("proba", "scored_at").alias("last_proba"),
            F.max_by(F.col("pred") == 1, "scored_at").alias("ends_flagged"),
            F.bool_or(F.col("pred") == 0).alias("has_unflagged"),
        )
    )


def warning_lead_times(
    exits: DataFrame, prediction_log: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the warning status at the last pre-exit score and the lead time, per leaver and model.

    The log is pre-aggregated by day to bound the number of rows per employee in the join.
    """
    daily_decisions = _daily_decisions(prediction_log, models).withColumnRenamed(
        KEY, "scored"
    )
    join_condition = (F.col(KEY) == F.col("scored")) & (F.col("day") < F.col("left_on"))
    unflagged_day = F.when(F.col("has_unflagged"), F.col("day"))
    last_unflagged_day = F.max(unflagged_day).over(Window.partitionBy(KEY, MODEL))
    is_warning = F.col("ends_flagged") & (
        F.col("day") >= F.coalesce(last_unflagged_day, "day")
    )
    lead_times = (
        get_leavers(exits)
        .join(daily_decisions, join_condition, "left")
        .withColumn("warning_day", F.when(is_warning, F.col("day")))
        .groupBy(MODEL, KEY, "left_on")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_scores"),
            F.max_by("last_proba", "day").alias("last_proba"),
            F.datediff("left_on", F.min("warning_day")).alias("lead_days"),
        )
    )
    status = (
        F.when(F.col("n_scores") == 0, "unscored")
        .when(F.isnull("lead_days"), "missed")
        .otherwise("warned")
    )
    return lead_times.select(
        *lead_times.columns[:-1], status.alias("status"), "lead_days"
    )


def _backtest_cutoff(
    snapshot: DataFrame, leavers: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    spark = snapshot.sparkSession
    n_negative, n_positive = class_sizes(snapshot, LABEL)
    report = {
        "cutoff": cutoff.isoformat(),
        "n_train": n_negative + n_positive,
        "train_positives": n_positive,
    }
    report |= {"n": 0, "positives": 0, "roc_auc": None, "pr_auc": None}
    scores = create_local_dataframe(spark, [], _SCORES_SCHEMA)

    if n_negative and n_positive:
        active_employees = snapshot.where(~F.col(LABEL).eqNullSafe(1))
        outcome = F.col("left_on") < F.add_months(F.lit(cutoff), HORIZON_MONTHS)
        scores = (
            fit_on_all_labelled(snapshot)
            .score(active_employees)
            .join(leavers, KEY, "left")
            .where(F.isnull("left_on") | (F.col("left_on") >= cutoff))
            .withColumns(
                {"cutoff": F.lit(cutoff), "outcome": F.zeroifnull(outcome.cast("int"))}
            )
        )
        scores = store_parquet(
            scores.select(*_SCORES_SCHEMA.names), f"{output_dir}/scores"
        )
        points = evaluation.sweep_thresholds(
            scores.withColumnRenamed("outcome", "label"), ["cutoff"]
        )
        metrics = evaluation.summarize(points, ["cutoff"])
        if metrics_row := metrics.select("n", "positives", "roc_auc", "pr_auc").first():
            report |= metrics_row.asDict()

    write_json(spark, f"{output_dir}/metrics.json", report)
    return scores.withColumns(
        {f.name: F.lit(report[f.name]).cast(f.dataType) for f in _METRICS_SCHEMA}
    )


def run_backtest(
    records: DataFrame,
    responses: DataFrame,
    exits: DataFrame,
    cutoffs: Sequence[date],
    output_dir: str,
) -> DataFrame:
    """Train on the data available before each cutoff and evaluate on the next quarter's exits.

    Exits define the evaluation population and outcomes but are never model inputs. Each cutoff's
    scores, row counts and metrics are written to a separate directory. A cutoff whose training
    data is missing either class produces no scores.
    """
    spark, cutoffs = records.sparkSession, sorted(set(cutoffs))
    empty_result = create_local_dataframe(
        spark, [], schema_of(_SCORES_SCHEMA, _METRICS_SCHEMA)
    )
    if not cutoffs:
        return empty_result
    snapshots = filter_non_null_keys(build_dataset(records, responses, cutoffs=cutoffs))
    snapshots, leavers = run_together(
        spark,
        [
            partial(stored, snapshots, "datasets", AS_OF),
            partial(stored, get_leavers(exits), "leavers"),
        ],
    )

    def run_cutoff(cutoff_index: int, cutoff: date) -> DataFrame:
        snapshot = snapshots.where(F.col(AS_OF) == cutoff_index).drop(AS_OF)
        return _backtest_cutoff(snapshot, leavers, cutoff, f"{output_dir}/{cutoff}")

    tasks = [partial(run_cutoff, *entry) for entry in enumerate(cutoffs)]
    return reduce(DataFrame.unionByName, run_together(spark, tasks), empty_result)


def exit_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each served model flagged each exit in advance, and the lead time in days."""
    table_names = "employee_exits", "prediction_log", "saved_models"
    return warning_lead_times(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def temporal_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Backtest the logistic regression model against each quarter's actual exits."""
    table_names = "hr_records", "survey_responses", "employee_exits"
    inputs = [read_table(spark, data_dir, name) for name in table_names]
    return run_backtest(*inputs, cutoffs, output_dir or new_folder(spark, "backtest"))
