"""Streaming jobs that maintain one row per employee or HR record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.domain import (
    DASHBOARD_MODEL,
    KEY,
    SURVEY_QUESTIONS,
    RECORD_VERSION,
    RESPONSE_VERSION,
)
from staycast.functions.scores import predict
from staycast.ml.models import Model
from staycast.operators.cleaning import trim_string_columns
from staycast.operators.skew import join_salted
from staycast.plans.dataset import (
    answer_columns,
    get_latest_answers,
    derive_columns,
    filter_non_null_keys,
)
from staycast.plans.incremental import (
    union_feeds,
    build_dataset_from_merged,
    latest_feed_aggregates,
)
from staycast.plans.risk import DISPLAY_COLUMNS
from staycast.plans.scoring import load_linear_model
from staycast.plans.serving import EMPLOYEES, employee_attributes
from staycast.scratch import checkpoint, output_folder
from staycast.sources.keyed_table import (
    BATCH,
    BatchFolders,
    KeyedTable,
    create_lookup_table,
)
from staycast.sources.schemas import BIGINT, DOUBLE, INT, schema_of
from staycast.sources.tables import read_table, stream_table
from staycast.streaming.job import StreamJob

RECORD_SCORES = schema_of(
    record_id=BIGINT, employee_number=BIGINT, proba=DOUBLE, pred=INT
)


def _upsert_job(updates: DataFrame, folder: str, table_name: str) -> StreamJob:
    path = f"{folder}/{table_name}"
    table = KeyedTable(
        updates.sparkSession, path, updates.schema, [KEY], searchable=False
    )
    return StreamJob(updates, table.upsert, table.read, folder)


def latest_answers_job(responses: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the latest answers, keeping one response per employee in state."""
    latest_response = F.max(F.struct(*RESPONSE_VERSION, *SURVEY_QUESTIONS)).alias(
        "response"
    )
    latest = (
        filter_non_null_keys(responses)
        .groupBy(KEY)
        .agg(latest_response)
        .select(KEY, "response.*")
    )
    return _upsert_job(
        latest.select(KEY, "response_id", *answer_columns(latest)), folder, "answers"
    )


def employee_features_job(
    records: DataFrame, responses: DataFrame, folder: str
) -> StreamJob:
    """Build a job that updates the dashboard's employee table when either feed changes.

    The feeds are unioned and aggregated instead of joined, so the state holds one record and one
    response per employee, and a response can wait indefinitely for its matching record.
    """
    projected = records.select(
        KEY, *RECORD_VERSION, *DISPLAY_COLUMNS, "total_working_years"
    )
    merged = (
        union_feeds(projected, responses).groupBy(KEY).agg(*latest_feed_aggregates())
    )
    return _upsert_job(
        employee_attributes(build_dataset_from_merged(merged)), folder, EMPLOYEES.name
    )


def record_scoring_job(
    records: DataFrame,
    responses: DataFrame,
    model: Model,
    threshold: float,
    folder: str,
) -> StreamJob:
    """Build a job that scores each incoming record once.

    Records are enriched with the employee's latest answers from the static ``responses``.
    """
    spark = records.sparkSession
    # Materialize once to avoid deduplicating the whole survey in every batch.
    answers = create_lookup_table(get_latest_answers(responses), KEY, "answers")
    scores = BatchFolders(spark, f"{folder}/scores", RECORD_SCORES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        joined = join_salted(batch_df, answers.read(matching=batch_df), KEY, "left")
        scored = model.score(derive_columns(joined), "proba")
        scores.write(
            scored.withColumn("pred", predict(F.col("proba"), threshold)), batch_id
        )

    # The state holds every record ID seen. There is no watermark because late rows must be kept.
    deduplicated = trim_string_columns(filter_non_null_keys(records)).dropDuplicates(
        ["record_id"]
    )
    return StreamJob(
        deduplicated,
        write_batch,
        lambda: scores.read(scores.numbers()).drop(BATCH),
        folder,
    )


def stream_latest_survey_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available survey responses and return each employee's latest answers."""
    responses = stream_table(spark, data_dir, "survey_responses")
    return latest_answers_job(
        responses, output_folder(spark, output_dir, "answers")
    ).catch_up()


def stream_employee_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available data from both feeds and return the dashboard's employee table."""
    return employee_features_job(
        stream_table(spark, data_dir, "hr_records"),
        stream_table(spark, data_dir, "survey_responses"),
        output_folder(spark, output_dir, "employees"),
    ).catch_up()


def stream_score_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = DASHBOARD_MODEL,
) -> DataFrame:
    """Score all available HR records with a saved linear model and return every record's score."""
    return record_scoring_job(
        stream_table(spark, data_dir, "hr_records"),
        read_table(spark, data_dir, "survey_responses"),
        *load_linear_model(spark, data_dir, model_name),
        output_folder(spark, output_dir, "record_scores"),
    ).catch_up()
