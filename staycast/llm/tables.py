"""Read corpus tables and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from staycast.errors import InputError
from staycast.sources.files import total_bytes
from staycast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
_SMALL_TABLE_BYTES = 64 << 20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table.

    A small table with few files would use only a few cores, however expensive its rows are to
    process, so it is repartitioned across all cores.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and total_bytes(spark, path) < _SMALL_TABLE_BYTES
    ):
        return df.repartition(parallelism)
    return df


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, file_name)
