"""Small-file I/O and directory listings for any file system that Spark supports.

Reports and model settings use the Hadoop FileSystem API rather than ``open``, so the same code
works on local disk, HDFS and object stores.
"""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Bypass checksum sidecar files, which would make a report unreadable after a manual edit.
    gateway = spark.sparkContext._gateway
    if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or a directory of only part, marker and hidden files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    visible, parts = (
        fs.globStatus(hadoop_path.suffix(glob)) for glob in ("/[^_.]*", "/part-*")
    )
    return fs.getFileStatus(hadoop_path).isDirectory() and len(visible) == len(parts)


class DataFile(NamedTuple):
    """Metadata identifying a file version. A rewrite changes the size or modification time."""

    path: str
    size: int
    modified: int


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily yield all files under a path, skipping markers and hidden files or directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    root = fs.makeQualified(hadoop_path).toString()
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        status = file_iterator.next()
        file_path = status.getPath().toString()
        if not re.search("/[_.]", file_path.removeprefix(root)):
            yield DataFile(file_path, status.getLen(), status.getModificationTime())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Raises ``FileNotFoundError`` if missing or ``ValueError`` if malformed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()

    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, options)
