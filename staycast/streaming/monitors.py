"""Streaming jobs that maintain small reports on attrition, survey quality and team alerts.

A newer row can remove an employee from a group, and streaming aggregations cannot express such
retractions. The reports are therefore stored as counters that each batch increments and decrements.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.domain import (
    KEY,
    LABEL,
    MAX_MISSING_FRACTION,
    MODEL,
    PREDICTION_VERSION,
    SURVEY_QUESTIONS,
    RECORD_VERSION,
)
from staycast.functions.scalars import is_missing, week_start
from staycast.functions.scores import is_probability
from staycast.operators.cleaning import trim_string_columns
from staycast.operators.keyed import latest_per_key
from staycast.operators.rates import stack
from staycast.plans.dataset import derive_columns, read_workforce
from staycast.plans.risk import with_threshold
from staycast.scratch import checkpoint, output_folder
from staycast.sources.keyed_table import BatchFolders, KeyedTable, create_lookup_table
from staycast.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, TEXT, schema_of
from staycast.sources.tables import read_table, stream_table
from staycast.streaming.job import StreamJob
from staycast.streaming.sinks import CounterTable, upsert_latest

MAX_ALERTED_DEPARTMENTS = 3

DEPARTMENT_ATTRITION = schema_of(
    department=TEXT,
    n=BIGINT,
    attrition_positive=BIGINT,
    attrition_rate=DOUBLE,
    n_labelled=BIGINT,
)
WEEKLY_QUALITY = schema_of(
    week_start=DATE,
    column_name=TEXT,
    n=BIGINT,
    n_missing=BIGINT,
    frac=DOUBLE,
    failed=BOOLEAN,
)
TEAM_ALERTS = schema_of(
    model_name=TEXT,
    week_start=DATE,
    department=TEXT,
    n=BIGINT,
    n_flagged=BIGINT,
    flagged_share=DOUBLE,
    alert=BOOLEAN,
)


def department_attrition_job(records: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks attrition per department, regrouping employees as records change."""
    spark = records.sparkSession
    df = derive_columns(trim_string_columns(records)).select(
        KEY, *RECORD_VERSION, "department", LABEL
    )
    employees = KeyedTable(spark, f"{folder}/employees", df.schema, [KEY])
    rate = F.try_divide("attrition_positive", "n_labelled")
    kpis = CounterTable(
        BatchFolders(spark, f"{folder}/department_attrition", DEPARTMENT_ATTRITION),
        ["department"],
        {
            "attrition_positive": F.col(LABEL) == 1,
            "n_labelled": F.col(LABEL).isNotNull(),
        },
        lambda counts: counts.withColumn("attrition_rate", rate),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        kpis.update(
            batch_id, *upsert_latest(employees, batch_df, RECORD_VERSION, batch_id)
        )

    return StreamJob(df, write_batch, lambda: kpis.read().drop("n_labelled"), folder)


def survey_quality_job(
    responses: DataFrame,
    folder: str,
    max_missing_fraction: float = MAX_MISSING_FRACTION,
) -> StreamJob:
    """Build a job that tracks missing-value rates per week and column on deduplicated responses."""
    spark = responses.sparkSession
    flags = {name: f"lacks_{name}" for name in (KEY, *SURVEY_QUESTIONS)}
    df = responses.select(
        "response_id",
        week_start(F.col("submitted_at")).alias("week_start"),
        *[
            is_missing(F.col(name).cast("string")).alias(flag)
            for name, flag in flags.items()
        ],
    ).dropDuplicates(["response_id"])
    fraction = F.col("n_missing") / F.col("n")
    weekly_quality = CounterTable(
        BatchFolders(spark, f"{folder}/weekly_quality", WEEKLY_QUALITY),
        ["week_start", "column_name"],
        {"n_missing": F.col("missing")},
        lambda counts: counts.withColumns(
            {"frac": fraction, "failed": fraction > max_missing_fraction}
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        missing_flags = {name: F.col(flag) for name, flag in flags.items()}
        weekly_quality.update(
            batch_id, stack(batch_df, missing_flags, "column_name", "missing")
        )

    return StreamJob(df, write_batch, weekly_quality.read, folder)


def _with_alerts(counts: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(MODEL, "week_start").orderBy(
        F.desc("flagged_share")
    )
    alert = (F.col("n_flagged") > 0) & (
        F.rank().over(rank_window) <= MAX_ALERTED_DEPARTMENTS
    )
    shares = counts.withColumn("flagged_share", F.col("n_flagged") / F.col("n"))
    return shares.withColumn("alert", alert)


def team_alerts_job(
    prediction_log: DataFrame, employees: DataFrame, models: DataFrame, folder: str
) -> StreamJob:
    """Build a job that tracks the flagged share per model, week and department.

    The top three departments get an alert. Only each employee's latest prediction per week counts.
    """
    spark = prediction_log.sparkSession
    departments = create_lookup_table(
        employees.select(KEY, "department"), KEY, "departments"
    )
    # Week is the leading sort key, so a batch reads only the weeks it has scores for.
    keys = ["week_start", KEY, MODEL]
    df = (
        with_threshold(prediction_log.where(is_probability(F.col("proba"))), models)
        .withColumn("week_start", week_start(F.col("scored_at")))
        .select(*keys, *PREDICTION_VERSION, "pred")
    )
    predictions = KeyedTable(
        spark, f"{folder}/predictions", schema_of(df.schema, department=TEXT), keys
    )
    alerts = CounterTable(
        BatchFolders(spark, f"{folder}/alerts", TEAM_ALERTS),
        [MODEL, "week_start", "department"],
        {"n_flagged": F.col("pred") == 1},
        _with_alerts,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate before the join to avoid skew from employees with many predictions.
        latest = checkpoint(latest_per_key(batch_df, keys, PREDICTION_VERSION))
        enriched = latest.join(departments.read(matching=latest), KEY)
        alerts.update(
            batch_id,
            *upsert_latest(predictions, enriched, PREDICTION_VERSION, batch_id),
        )

    return StreamJob(df, write_batch, alerts.read, folder)


def stream_department_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available HR records and return attrition per department."""
    records = stream_table(spark, data_dir, "hr_records")
    folder = output_folder(spark, output_dir, "departments")
    return department_attrition_job(records, folder).catch_up()


def stream_weekly_survey_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available survey responses and return the weekly missing-value checks."""
    responses = stream_table(spark, data_dir, "survey_responses")
    folder = output_folder(spark, output_dir, "survey_quality")
    return survey_quality_job(responses, folder).catch_up()


def stream_weekly_team_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available logged predictions and return weekly alerts per department."""
    return team_alerts_job(
        stream_table(spark, data_dir, "prediction_log"),
        read_workforce(spark, data_dir),
        read_table(spark, data_dir, "saved_models"),
        output_folder(spark, output_dir, "team_alerts"),
    ).catch_up()
