"""The prepared dataset: one row per employee, with survey answers and derived columns.

Both feeds are deduplicated to the latest row per key. Each task drops superseded rows before the
shuffle, so a hot key such as a shared kiosk login adds no shuffle cost. The join then reuses that
partitioning, so each feed is shuffled only once.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.domain import (
    ANSWER_PREFIX,
    KEY,
    LABEL,
    SURVEY_QUESTIONS,
    RECORD_VERSION,
    RESPONSE_VERSION,
    TARGET,
)
from staycast.functions.scalars import flag, named, parse_int
from staycast.operators.bounded import create_local_dataframe
from staycast.operators.cleaning import (
    cast_declared_columns,
    normalize_key,
    get_existing_columns,
    require_column,
    normalize_column_name,
    normalize_column_names,
    trim_string_columns,
)
from staycast.operators.keyed import latest_per_key_as_of, latest_per_key
from staycast.scratch import checkpoint, output_folder
from staycast.sources.exports import store_parquet
from staycast.sources.files import write_json
from staycast.sources.schemas import HR_RECORDS, SURVEY_RESPONSES, TEXT, schema_of
from staycast.sources.tables import read_input, read_table, table_path

MONTHS_PER_YEAR = 12.0
# Avoids division by zero in the tenure ratio for employees with no working years.
TENURE_EPSILON = 1e-9
# The leading underscore hides the file from Parquet readers.
RUN_METRICS_FILE = "_etl_metrics.json"
# In point-in-time snapshots, the index of the cutoff that a row belongs to.
AS_OF = "_as_of"

_SURVEY_INPUT_SCHEMA = schema_of(
    SURVEY_RESPONSES, **{ANSWER_PREFIX + name: TEXT for name in SURVEY_QUESTIONS}
)


def _deduplicate_feed(
    feed: DataFrame, key: str, version_cols: Sequence[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Keep the latest row per key. Unversioned exports use a content hash to pick a stable row.

    With ``cutoffs``, keep the latest row per key before each one. ``AS_OF`` lists a row's cutoffs.
    """
    if cutoffs:
        order_cols = [version_cols[0], *get_existing_columns(feed, version_cols[1:])]
        return latest_per_key_as_of(feed, [key], order_cols, cutoffs, AS_OF).drop(
            *order_cols
        )
    order_cols = get_existing_columns(feed, version_cols)
    if not order_cols:
        feed = feed.withColumn("_content", F.xxhash64("*"))
        order_cols = ["_content"]
    return latest_per_key(feed, [key], order_cols).drop(*order_cols)


def _resolve_answer_headers(responses: DataFrame) -> dict[str, str]:
    """Map each answer's dataset column name to its source column."""
    matches = {
        q: get_existing_columns(responses, [q, ANSWER_PREFIX + q])
        for q in SURVEY_QUESTIONS
    }
    return {
        ANSWER_PREFIX + question: names[0]
        for question, names in matches.items()
        if names
    }


def answer_columns(responses: DataFrame) -> list[Column]:
    """Parse the available answers, prefixed or not, as prefixed int columns; null if invalid."""
    headers = _resolve_answer_headers(responses).items()
    return [
        parse_int(F.col(header).cast("string")).alias(name) for name, header in headers
    ]


def _resolve_name_collisions(
    names: Sequence[str], reserved: Iterable[str]
) -> dict[str, str]:
    """Map survey columns to dataset names, prefixing reserved names until they are unique."""
    reserved = {name.lower() for name in reserved}
    used = reserved | {name.lower() for name in names}
    renames = {}
    for name in names:
        new_name = name
        while name.lower() in reserved and new_name.lower() in used:
            new_name = ANSWER_PREFIX + new_name
        used.add(new_name.lower())
        renames[name] = new_name
    return renames


def get_latest_records(
    records: DataFrame, key: str = KEY, cutoffs: Sequence[date] = ()
) -> DataFrame:
    """Return the latest HR record per key, with strings trimmed. Null keys form one group."""
    return trim_string_columns(_deduplicate_feed(records, key, RECORD_VERSION, cutoffs))


def get_latest_answers(
    responses: DataFrame, key: str = KEY, cutoffs: Sequence[date] = ()
) -> DataFrame:
    """Return the answers and extra columns of each employee's latest response, strings trimmed."""
    latest = _deduplicate_feed(
        responses.where(named(key).isNotNull()), key, RESPONSE_VERSION, cutoffs
    )
    headers = _resolve_answer_headers(responses)
    extras = [name for name in latest.columns if name not in (key, *headers.values())]
    extra_cols = [
        named(old).alias(new)
        for old, new in _resolve_name_collisions(extras, headers).items()
    ]
    return trim_string_columns(
        latest.select(named(key), *answer_columns(responses), *extra_cols)
    )


def derive_columns(df: DataFrame) -> DataFrame:
    """Add the label, the overtime flag, yearly income and the tenure ratio.

    Columns whose inputs are missing are skipped. The raw target column is dropped to prevent
    target leakage.
    """
    working_years = F.col("total_working_years") + TENURE_EPSILON
    definitions = {
        LABEL: ({TARGET}, flag(F.col(TARGET))),
        "overtime_flag": ({"over_time"}, flag(F.col("over_time"))),
        "income_yearly": (
            {"monthly_income"},
            F.col("monthly_income") * MONTHS_PER_YEAR,
        ),
        "tenure_ratio": (
            {"years_at_company", "total_working_years"},
            F.col("years_at_company") / working_years,
        ),
    }
    columns = set(df.columns)
    derived = {
        name: expr for name, (inputs, expr) in definitions.items() if inputs <= columns
    }
    return df.withColumns(derived).drop(TARGET)


def build_dataset(
    records: DataFrame,
    responses: DataFrame,
    key: str = KEY,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Left join the latest HR records to the latest answers, keeping employees with no response.

    Given ascending ``cutoffs``, a single scan of the feeds yields a point-in-time snapshot before
    each cutoff, identified by the ``AS_OF`` column.
    """
    employees = get_latest_records(records, key, cutoffs)
    answers = get_latest_answers(responses, key, cutoffs)
    # Survey column names must not collide with HR columns or the columns derived from them.
    reserved = {
        *employees.columns,
        *HR_RECORDS.names,
        *derive_columns(employees).columns,
    }
    renames = _resolve_name_collisions(answers.columns[1:], reserved)
    answers = answers.withColumnsRenamed(renames)
    if not cutoffs:
        return derive_columns(employees.join(answers, key, "left"))
    employees = employees.withColumn(AS_OF, F.explode(AS_OF))
    answers = answers.withColumnRenamed(key, "_respondent")
    cond = (named(key) == F.col("_respondent")) & F.array_contains(
        renames[AS_OF], F.col(AS_OF)
    )
    joined = employees.join(answers, cond, "left")
    return derive_columns(joined.drop("_respondent", renames[AS_OF]))


def write_run_metrics(
    employees: DataFrame, columns: list[str], folder: str
) -> DataFrame:
    """Write the row count, positive count, attrition rate and columns as JSON, and return them."""
    positives_expr = F.count_if(F.col(LABEL) == 1) if LABEL in columns else F.lit(None)
    row_count, positives = employees.agg(F.count("*"), positives_expr).first()
    metrics = {
        "rows": row_count,
        "attrition_positive": positives,
        "attrition_rate": (
            positives / row_count if row_count and positives is not None else None
        ),
        "columns": columns,
    }
    spark = employees.sparkSession
    report = {"timestamp": datetime.now(UTC).isoformat(), **metrics, "outdir": folder}
    write_json(spark, f"{folder}/{RUN_METRICS_FILE}", report)
    schema = "rows bigint, attrition_positive bigint, attrition_rate double, columns array<string>"
    return create_local_dataframe(spark, [list(metrics.values())], schema)


def read_feed(
    spark: SparkSession, path: str, schema: StructType, key: str, multiline: bool = True
) -> DataFrame:
    """Read a raw input and apply the schema's names and types, matching headers case-insensitively.

    Extra columns are kept, with inferred types.
    """
    declared = [key, *schema.names]
    feed = normalize_column_names(read_input(spark, path, multiline), declared)
    require_column(feed, key, path)
    if extra_cols := [name for name in feed.columns if name not in declared]:
        inferred = read_input(spark, path, multiline, infer_types=True).schema
        schema = StructType([*schema, *(inferred[name] for name in extra_cols)])
    return normalize_key(cast_declared_columns(feed, schema), key)


def run_etl(
    spark: SparkSession,
    records_path: str,
    responses_path: str,
    output_dir: str,
    key: str = KEY,
    multiline: bool = True,
) -> DataFrame:
    """Build the dataset from Parquet or CSV inputs, overwrite ``output_dir`` and return its rows.

    The run metrics are written last, so their presence marks a complete dataset.
    """
    key = normalize_column_name(key, HR_RECORDS.names)
    records = read_feed(spark, records_path, HR_RECORDS, key, multiline)
    responses = read_feed(spark, responses_path, _SURVEY_INPUT_SCHEMA, key, multiline)
    dataset = store_parquet(build_dataset(records, responses, key), output_dir)
    write_run_metrics(dataset, dataset.columns, output_dir)
    return dataset


def filter_non_null_keys(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null employee number."""
    require_column(df, KEY, "the input")
    return df.where(F.col(KEY).isNotNull())


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows usable for training: those with a non-null employee number and label."""
    require_column(df, LABEL, "the input")
    return filter_non_null_keys(df).where(F.col(LABEL).isNotNull())


def read_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset lazily from the feeds, for reports that scan it only once."""
    records = read_table(spark, data_dir, "hr_records")
    return build_dataset(records, read_table(spark, data_dir, "survey_responses"))


def materialize_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and checkpoint the dataset, for jobs that scan all its columns several times."""
    return checkpoint(read_dataset(spark, data_dir))


def read_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset without survey answers, which avoids reading the largest feed."""
    return derive_columns(get_latest_records(read_table(spark, data_dir, "hr_records")))


def etl_employee_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the dataset for downstream jobs, and return the stored rows."""
    return run_etl(
        spark,
        table_path(data_dir, "hr_records"),
        table_path(data_dir, "survey_responses"),
        output_folder(spark, output_dir, "dataset"),
    )


def etl_run_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row of run metrics. The rate's denominator includes unlabelled rows."""
    folder = output_folder(spark, output_dir, "dataset")
    # The survey adds columns but no rows, so it doesn't need to be scanned.
    columns = read_dataset(spark, data_dir).columns
    return write_run_metrics(read_workforce(spark, data_dir), columns, folder)


def survey_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees with and without responses by department, and responses with no HR record."""
    employees = filter_non_null_keys(read_workforce(spark, data_dir)).withColumn(
        "on_record", F.lit(True)
    )
    responses = filter_non_null_keys(read_table(spark, data_dir, "survey_responses"))
    response_counts = (
        responses.select(KEY, "response_id").distinct().groupBy(KEY).count()
    )
    status = (
        F.when(F.isnull("on_record"), "no_record")
        .when(F.isnull("count"), "no_response")
        .otherwise("matched")
    )
    counts = (
        employees.join(response_counts, KEY, "full")
        .groupBy(status.alias("match_status"), "department")
        .agg(
            F.count("*").alias("n_keys"),
            F.zeroifnull(F.sum("count")).alias("n_responses"),
        )
    )
    headcount = F.when(F.col("match_status") != "no_record", F.col("n_keys"))
    return counts.withColumn(
        "share", headcount / F.sum(headcount).over(Window.partitionBy("department"))
    )
