"""Refresh the dataset incrementally by upserting new feed rows instead of rebuilding it.

Each employee's state consists of two structs, ``record`` and ``response``, whose leading fields
are the version columns. Merging is therefore a plain ``max``, which is order-independent and
idempotent, and lets Spark partially aggregate before the shuffle.
"""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.domain import KEY, SURVEY_QUESTIONS, RECORD_VERSION, RESPONSE_VERSION
from staycast.operators.bounded import create_local_dataframe
from staycast.operators.cleaning import trim_string_columns
from staycast.plans.dataset import answer_columns, derive_columns, filter_non_null_keys
from staycast.scratch import output_folder
from staycast.sources.files import (
    DataFile,
    iter_data_files,
    exists,
    read_json,
    write_json,
)
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.schemas import (
    DATASET,
    HR_RECORDS,
    INT,
    SURVEY_RESPONSES,
    TABLES,
    schema_of,
)
from staycast.sources.tables import table_path

# Start dates of the second and third backfill batches.
BACKFILL_CUTOFFS = ("2025-10-01", "2025-12-01")

_TIMESTAMP_COLUMNS = {"hr_records": "exported_at", "survey_responses": "submitted_at"}


def union_feeds(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Union both feeds, batch or streaming. Each row sets either ``record`` or ``response``."""
    attributes = [
        name for name in records.columns if name not in (KEY, *RECORD_VERSION)
    ]
    record = F.struct(*RECORD_VERSION, *attributes).alias("record")
    response = F.struct(*RESPONSE_VERSION, *SURVEY_QUESTIONS).alias("response")
    return records.select(KEY, record).unionByName(
        filter_non_null_keys(responses).select(KEY, response), allowMissingColumns=True
    )


def latest_feed_aggregates() -> list[Column]:
    """Return aggregate expressions that select the latest ``record`` and ``response``."""
    return [F.max(column).alias(column) for column in ("record", "response")]


def build_dataset_from_merged(merged_feeds: DataFrame) -> DataFrame:
    """Build dataset rows from the merged feeds, excluding employees with no HR record yet."""
    flattened = merged_feeds.where(F.col("record").isNotNull()).select(
        "*", "record.*", "response.*"
    )
    raw_columns = (
        "record",
        "response",
        *RECORD_VERSION,
        *RESPONSE_VERSION,
        *SURVEY_QUESTIONS,
    )
    return derive_columns(
        trim_string_columns(
            flattened.select("*", *answer_columns(flattened)).drop(*raw_columns)
        )
    )


class IncrementalDataset:
    """A persisted dataset updated by upsert. Each merge writes only the employees in its batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        empty_feeds = [
            create_local_dataframe(spark, [], feed_schema)
            for feed_schema in (HR_RECORDS, SURVEY_RESPONSES)
        ]
        schema = schema_of(
            union_feeds(*empty_feeds).schema, first_batch=INT, last_batch=INT
        )
        self._table = KeyedTable(spark, path, schema, [KEY])

    def merge(self, records: DataFrame, responses: DataFrame, batch_id: int) -> None:
        """Upsert rows for the period numbered ``batch_id``. Safe for late or replayed rows."""
        updates = union_feeds(records, responses).withColumns(
            {
                "first_batch": F.when(F.col("record").isNotNull(), batch_id),
                "last_batch": F.lit(batch_id),
            }
        )
        batch_bounds = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        self._table.merge(
            updates,
            [*latest_feed_aggregates(), *batch_bounds],
            self._table.next_batch(),
        )

    def read(self) -> DataFrame:
        """Read the dataset with the batch IDs of each employee's first record and last update."""
        return build_dataset_from_merged(self._table.read()).select(
            *DATASET.names, "first_batch", "last_batch"
        )


def _read_files(
    spark: SparkSession, table_name: str, files: Sequence[DataFile]
) -> DataFrame:
    if not files:
        return create_local_dataframe(spark, [], TABLES[table_name])
    return spark.read.schema(TABLES[table_name]).parquet(*[file.path for file in files])


def _filter_time_range(
    feed: DataFrame, timestamp_column: str, start: str | None, end: str | None
) -> DataFrame:
    if start:
        feed = feed.where(F.col(timestamp_column) >= start)
    return feed.where(F.col(timestamp_column) < end) if end else feed


def incremental_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Refresh the persisted dataset from both feeds, one period at a time.

    Each period tracks its processed files in a manifest. A rerun reads only unprocessed files, so
    it resumes after an interruption and picks up new data, including late-arriving rows.
    """
    state_dir = output_folder(spark, output_dir, "incremental")
    dataset = IncrementalDataset(spark, f"{state_dir}/employees")
    files = {
        name: list(iter_data_files(spark, table_path(data_dir, name)))
        for name in _TIMESTAMP_COLUMNS
    }
    for batch_id, period in enumerate(pairwise([None, *cutoffs, None]), start=1):
        manifest_path = (
            f"{state_dir}/merged/{period[0] or 'start'}_{period[1] or 'end'}.json"
        )
        processed_files = (
            set(map(tuple, read_json(spark, manifest_path)))
            if exists(spark, manifest_path)
            else set()
        )
        new_files = {
            name: [file for file in files[name] if file not in processed_files]
            for name in files
        }
        if any(new_files.values()):
            feeds = [
                _filter_time_range(
                    _read_files(spark, name, new_files[name]),
                    _TIMESTAMP_COLUMNS[name],
                    *period,
                )
                for name in new_files
            ]
            dataset.merge(*feeds, batch_id)
            write_json(spark, manifest_path, list(chain(*files.values())))
    return dataset.read()
