"""Readers for the source tables and for raw inputs given by path."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from staycast.errors import InputError
from staycast.sources.files import iter_data_files
from staycast.sources.schemas import TABLES

# By default Spark also reads quoted empty strings as null. With a sentinel that appears in no file,
# only unquoted empty fields become null.
CSV_NULL = "\0null\0"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table as a stream that processes each file once."""
    # A streaming source needs a folder or a glob. Using a glob also supports single-file tables.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether an input is Parquet rather than CSV, based on its file extension."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    first_file = next(iter_data_files(spark, path), None)
    return first_file is not None and first_file.path.endswith(".parquet")


def read_input(
    spark: SparkSession, path: str, multiline: bool = True, infer_types: bool = False
) -> DataFrame:
    """Read Parquet, or CSV with a header, from a file or folder.

    CSV columns are read as strings unless ``infer_types`` is set, which costs an extra pass.
    Multiline parsing makes files unsplittable (one task per file), so pass ``multiline=False`` for
    large files without quoted line breaks.
    """
    try:
        if is_parquet(spark, path):
            return spark.read.parquet(path)
        reader = spark.read.options(header=True, escape='"', enforceSchema=False)
        return reader.csv(
            path, multiLine=multiline, inferSchema=infer_types, nullValue=CSV_NULL
        )
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"cannot read {path}: {error}") from error
