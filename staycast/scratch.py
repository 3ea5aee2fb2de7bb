"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from staycast.errors import StaycastError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _local_temp_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise StaycastError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="staycast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_temp_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, falling back to a new scratch path."""
    return f"{output_dir}/{name}" if output_dir else new_folder(spark, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and predicate pushdown on downstream reads.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
