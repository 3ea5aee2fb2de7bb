"""Parquet, CSV and JSON sinks that overwrite an entire output directory."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from staycast.errors import InputError
from staycast.sources.files import contains_only_spark_output
from staycast.sources.tables import CSV_NULL

# RFC 4180: escape quotes by doubling them and preserve whitespace in fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _safe_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``folder`` contains non-Spark files."""
    if not contains_only_spark_output(df.sparkSession, folder):
        raise InputError(
            f"{folder} holds other files; choose a folder of its own for this output"
        )
    return df.write.mode("overwrite")


def store_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with Snappy-compressed Parquet and read the result back."""
    _safe_overwrite_writer(df, folder).parquet(folder, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with JSON Lines, including null fields, and read the result back."""
    _safe_overwrite_writer(df, folder).json(folder, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(folder)


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files with headers, preserving sort order across part files."""
    _safe_overwrite_writer(df, folder).options(**_CSV_OPTIONS).csv(folder)


def read_csv_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a CSV export, preserving string values and validating the header against the schema."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(folder, schema=schema, nullValue=CSV_NULL)
