"""Reports on the metric files stored in analysts' workspaces.

Files may be empty, truncated or duplicated. Such files are flagged or skipped and never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.domain import CENTRAL_WORKSPACE, FILE_VERSION, MODEL
from staycast.operators.keyed import latest_per_key, top_k_per_group
from staycast.scratch import checkpoint, output_folder
from staycast.sources.exports import export_csv, store_json, store_parquet
from staycast.sources.keyed_table import KeyedTable
from staycast.sources.tables import read_table

SERVED_MODELS = ("LogReg", "RF")

_ENTRY_KEY = ("workspace", MODEL)


def _filter_by_file_name(files: DataFrame, *file_names: str) -> DataFrame:
    return files.where(F.col("file_name").isin(*file_names))


def _latest_file_versions(files: DataFrame) -> DataFrame:
    return latest_per_key(files, ["workspace", "file_name"], FILE_VERSION)
