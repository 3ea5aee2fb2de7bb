"""Parse and validate pairs of CSV files delivered by external sites, and load those that pass.

Employee numbers are scoped to a delivery, so every key here includes ``delivery_id``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from staycast.domain import (
    ANSWER_PREFIX,
    KEY,
    MAX_MISSING_FRACTION,
    SURVEY_QUESTIONS,
    RECORD_VERSION,
    TARGET,
    TARGET_VALUES,
)
from staycast.functions.csv_text import csv_fields, parse_csv_records
from staycast.functions.scalars import array_literal, parse_int, parse_key
from staycast.operators import embedded_csv
from staycast.plans.dataset import derive_columns
from staycast.plans.gate import Status
from staycast.scratch import output_folder
from staycast.sources.exports import store_json
from staycast.sources.keyed_table import BATCH, BatchFolders
from staycast.sources.schemas import (
    BIGINT,
    DATASET,
    HR_RECORDS,
    INT,
    TABLES,
    TEXT,
    schema_of,
    drop_fields,
)
from staycast.sources.tables import read_table

DELIVERY = "delivery_id"

# The output map column that holds each file's undeclared columns.
_EXTRA_COLUMNS_BY_FILE = {"hr_csv": "further_hr", "survey_csv": "further_survey"}
_VALIDATED_SCHEMA = schema_of(TABLES["file_deliveries"], status=TEXT)
_PASSED_FILTER = f"status = '{Status.PASS.name}'"


def hr_rows(
    deliveries: DataFrame, extras_col: str | None = None, *keep: str
) -> DataFrame:
    """Parse the HR files into typed, trimmed rows. Invalid numbers become null."""
    parser_by_type = {BIGINT: parse_key, INT: parse_int, TEXT: F.trim}
    parsers = {
        f.name: parser_by_type[f.dataType]
        for f in drop_fields(HR_RECORDS, *RECORD_VERSION)
    }
    return embedded_csv.read_records(
        deliveries, "hr_csv", [DELIVERY, *keep], parsers, (), extras_col
    )


def parse_survey_rows(
    deliveries: DataFrame, extras_col: str | None = None
) -> DataFrame:
    """Parse the survey files into rows, with the answers as prefixed int columns."""
    parsers = {KEY: parse_key, **dict.fromkeys(SURVEY_QUESTIONS, parse_int)}
    rows = embedded_csv.read_records(
        deliveries, "survey_csv", [DELIVERY], parsers, [KEY], extras_col
    )
    return rows.withColumnsRenamed(
        {question: ANSWER_PREFIX + question for question in SURVEY_QUESTIONS}
    )


def with_verdicts(
    deliveries: DataFrame, max_missing_fraction: float = MAX_MISSING_FRACTION
) -> DataFrame:
    """Add each delivery's validation status and data quality counts.

    A null file or a missing key column gives ERROR. Null keys, duplicate keys or a sparse column
    give FAIL. Invalid labels are reported but don't affect the status.
    """
    audits = {
        feed: embedded_csv.audit_csv(
            F.col(csv_col), KEY, max_missing_fraction, TARGET, TARGET_VALUES
        )
        for feed, csv_col in (("hr", "hr_csv"), ("survey", "survey_csv"))
    }
    is_readable = F.col("hr").isNotNull() & F.col("survey").isNotNull()

    def sum_across_files(metric: str) -> Column:
        return F.col("hr")[metric] + F.col("survey")[metric]

    failure_metrics = ("null_keys", "duplicate_keys", "sparse_columns")
    exit_code = (
        F.when(~is_readable, Status.ERROR.value)
        .when(
            F.greatest(*map(sum_across_files, failure_metrics)) > 0, Status.FAIL.value
        )
        .otherwise(Status.PASS.value)
    )
    return deliveries.withColumns(audits).select(
        *deliveries.columns,
        array_literal([status.name for status in Status], "array<string>")[
            exit_code
        ].alias("status"),
        exit_code.alias("exit_code"),
        *[
            F.when(is_readable, F.col(feed)["rows"]).alias(f"{feed}_rows")
            for feed in audits
        ],
        *[sum_across_files(metric).alias(metric) for metric in failure_metrics],
        F.when(is_readable, F.col("hr.labels_valid")).alias("labels_valid"),
    )


def build_delivery_dataset(deliveries: DataFrame) -> DataFrame:
    """Build dataset rows from deliveries that passed validation and therefore have unique keys.

    Each file's undeclared columns are preserved as a map from header to string value.
    """
    hr_extras, survey_extras = _EXTRA_COLUMNS_BY_FILE.values()
    # Employees with no response still get the survey's extra columns, with null values.
    header = csv_fields(F.get(parse_csv_records(F.col("survey_csv")), 0))
    extra_names = F.array_except(header, F.lit([KEY, *SURVEY_QUESTIONS]))
    null_entries = F.transform(
        extra_names, lambda name: F.struct(name, F.lit(None).cast("string"))
    )
    files = deliveries.withColumn("unanswered", F.map_from_entries(null_entries))

    answers = parse_survey_rows(deliveries, survey_extras)
    joined = hr_rows(files, hr_extras, "unanswered").join(
        answers, [DELIVERY, KEY], "left"
    )
    filled = joined.withColumn(
        survey_extras, F.coalesce(survey_extras, "unanswered")
    ).drop("unanswered")
    return derive_columns(filled)


def filter_passing_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Validate the deliveries once, write them all to ``folder`` and return those that passed.

    The output is partitioned by status, so readers scan only the partitions they need.
    """
    validated = with_verdicts(deliveries).select(*_VALIDATED_SCHEMA.names)
    validated.write.parquet(folder, mode="overwrite", partitionBy="status")
    return (
        deliveries.sparkSession.read.schema(_VALIDATED_SCHEMA)
        .parquet(folder)
        .where(_PASSED_FILTER)
    )


class DeliveryStore:
    """Store of accepted rows and quarantined files. A delivery's latest load replaces earlier ones.

    A load writes only its own deliveries. It commits by writing their IDs last, so an interrupted
    load never exposes partial results.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        id_schema = schema_of(delivery_id=BIGINT)
        self._loads = BatchFolders(spark, f"{path}/loads", id_schema)
        extras = dict.fromkeys(_EXTRA_COLUMNS_BY_FILE.values(), MapType(TEXT, TEXT))
        self._accepted = BatchFolders(
            spark, f"{path}/accepted", schema_of(id_schema, DATASET, **extras)
        )
        self._files = BatchFolders(spark, f"{path}/files", _VALIDATED_SCHEMA)

    def load(self, deliveries: DataFrame) -> None:
        """Validate the deliveries, write the rows of those that pass and quarantine the rest."""
        batch_number = max(self._loads.numbers(), default=0) + 1
        passed = filter_passing_deliveries(deliveries, self._files.folder(batch_number))
        self._accepted.write(build_delivery_dataset(passed), batch_number)
        self._loads.write(deliveries, batch_number)

    def accepted(self) -> DataFrame:
        """Return the dataset rows of all deliveries whose latest load passed."""
        return self._current(self._accepted).drop(*_EXTRA_COLUMNS_BY_FILE.values())

    def further_columns(self) -> DataFrame:
        """Return the accepted rows' undeclared columns in long format, one field per row."""
        rows = self._current(self._accepted)
        map_cols = [
            F.col(column).alias(name) for name, column in _EXTRA_COLUMNS_BY_FILE.items()
        ]
        by_file = rows.unpivot([DELIVERY, KEY], map_cols, "input_name", "fields")
        fields = F.explode("fields").alias("column_name", "field_value")
        return by_file.select(DELIVERY, KEY, "input_name", fields)

    def quarantined(self) -> DataFrame:
        """Return the files and status of all deliveries whose latest load did not pass."""
        return self._current(self._files).where(f"NOT {_PASSED_FILTER}")

    def _current(self, table: BatchFolders) -> DataFrame:
        committed_batches = self._loads.numbers()
        rows = table.read(committed_batches)
        later_loads = self._loads.read(committed_batches[1:])
        superseded = (rows[DELIVERY] == later_loads[DELIVERY]) & (
            rows[BATCH] < later_loads[BATCH]
        )
        return rows.join(later_loads, superseded, "left_anti").drop(BATCH)


def read_hr_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered HR files into one typed table, using each file's own header."""
    return hr_rows(read_table(spark, data_dir, "file_deliveries"))


def read_survey_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered survey files into one table, ignoring the case of the key header."""
    return parse_survey_rows(read_table(spark, data_dir, "file_deliveries"))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type and role, to show where one bad value makes it categorical."""
    deliveries = read_table(spark, data_dir, "file_deliveries")
    files = deliveries.unpivot(DELIVERY, ["hr_csv", "survey_csv"], "input_name", "text")
    role = F.when(F.col("data_type") == "string", "categorical").otherwise("numeric")
    column_types = embedded_csv.infer_types(files, "text", [DELIVERY, "input_name"])
    return column_types.withColumn("column_role", role)


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each delivery a PASS, FAIL or ERROR status, and write the results as JSON."""
    validated = with_verdicts(read_table(spark, data_dir, "file_deliveries"))
    results = validated.drop("received_at", "hr_csv", "survey_csv")
    return store_json(results, output_folder(spark, output_dir, "verdicts"))


def delivery_gate_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the data quality findings for each site to fix in its files, and write them as JSON.

    A delivery passes the quality gate if and only if none of its findings is ``blocking``.
    """
    findings_by_file = {
        name: embedded_csv.list_audit_findings(
            F.col(name), KEY, MAX_MISSING_FRACTION, target, TARGET_VALUES
        )
        for name, target in (("hr_csv", TARGET), ("survey_csv", None))
    }
    findings = (
        read_table(spark, data_dir, "file_deliveries")
        .withColumns(findings_by_file)
        .unpivot(DELIVERY, list(findings_by_file), "input_name", "findings")
        .select(DELIVERY, "input_name", F.inline("findings"))
        .withColumn("blocking", ~F.col("finding").isin("no_label_column", "odd_label"))
    )
    return store_json(findings, output_folder(spark, output_dir, "findings"))


def _load_delivery_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DeliveryStore:
    store = DeliveryStore(spark, output_folder(spark, output_dir, "deliveries"))
    store.load(read_table(spark, data_dir, "file_deliveries"))
    return store


def gated_delivery_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries that pass validation, quarantine the rest and return the accepted rows."""
    return _load_delivery_store(spark, data_dir, output_dir).accepted()


def load_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries that pass validation and return their undeclared columns in long format."""
    return _load_delivery_store(spark, data_dir, output_dir).further_columns()
