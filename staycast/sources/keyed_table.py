"""Fault-tolerant Parquet tables that are written incrementally in batches.

Each batch is written to its own numbered folder and becomes visible once Spark writes the success
marker. Rewriting a batch overwrites its folder, so retries are idempotent, and no job overwrites
its own input. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staycast.operators.bounded import create_local_dataframe
from staycast.operators.keyed import join_null_safe, latest_per_key
from staycast.scratch import new_folder
from staycast.sources.files import list_completed_folders, exists

BATCH = "batch"
MAX_PUSHDOWN_KEYS = 500
# A Parquet page is the smallest unit that a lookup can read.
_PAGE_ROWS = 1024
# Maximum number of 64-bit words in a batch's key bitmap, regardless of the key count.
_BITMAP_WORDS = 2**19


@dataclass(frozen=True)
class BatchFolders:
    """Reads and writes the ``batch=<number>`` partition folders under a base path."""

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the IDs of the completed batches in ascending order."""
        names = list_completed_folders(self.spark, self.path)
        return sorted(int(name.removeprefix(f"{BATCH}=")) for name in names)

    def write(
        self, df: DataFrame, batch_id: int, bloom_columns: Sequence[str] = ()
    ) -> None:
        """Write a batch, overwriting any earlier attempt.

        Bloom filters are enabled on ``bloom_columns`` so that lookups can skip whole files.
        """
        writer = df.select(*self.schema.names).write.mode("overwrite")
        for name in bloom_columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{name}", True)
            writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            self.folder(batch_id)
        )

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def is_complete(self, batch_id: int) -> bool:
        """Check for a batch's success marker. Unlike ``numbers``, this needs no file listing."""
        return exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def folder(self, batch_id: int) -> str:
        """Return the path of a batch's folder."""
        return f"{self.path}/{BATCH}={batch_id}"


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced ``OR`` tree. Unlike ``IN``, each term is checked against Parquet stats."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])


def _prefilter_by_pushdown(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` by the distinct keys in ``keys_df``, allowing false positives.

    Small key sets are pushed down as equality predicates, and large ones as a min/max range.
    """
    key_rows = keys_df.take(MAX_PUSHDOWN_KEYS + 1)
    for key in keys:
        column = F.col(key)
        if len(key_rows) <= MAX_PUSHDOWN_KEYS:
            values = {row[key] for row in key_rows}
            predicate = _balanced_or(
                [
                    column.isNull() if value is None else column == value
                    for value in values
                ]
            )
        else:
            predicate = (
                column.between(*keys_df.agg(F.min(key), F.max(key)).first())
                | column.isNull()
            )
        df = df.where(predicate)
    return df


def _prefilter_by_hash_bitmap(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a hash bitmap of the keys in ``keys_df``, allowing false positives.

    The bitmap is always small enough to broadcast. An exact join on a large key set would shuffle
    the rows that this filter is meant to keep out of the shuffle.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    word = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
    bit = F.pmod(key_hash, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, using predicate pushdown to prune key-sorted Parquet."""
    keys_df = keys_df.select(*keys).distinct()
    return join_null_safe(
        _prefilter_by_pushdown(df, keys_df, keys), keys_df, keys, "left_semi"
    )


class KeyedTable:
    """A merge-on-read table with one row per key and write cost roughly proportional to batch size.

    Batch IDs start at 0, and reads return each key's row from the latest batch that contains it.
    Every ``fan_in``-th batch compacts the preceding folders, with further compaction levels at
    powers of ``fan_in``. Rewrites per row and folders opened per read are therefore logarithmic in
    the number of batches. Folders superseded by compaction are not read by later batches and can
    be expired.

    A ``searchable`` table sorts each folder by key, so that small lookups read only a few pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fan_in: int = 8,
        searchable: bool = True,
    ) -> None:
        self.keys = keys
        self._folders = BatchFolders(spark, path, schema)
        self._fan_in = fan_in
        self._searchable = searchable

    def next_batch(self) -> int:
        """Return the ID to use for the next batch."""
        return max(self._folders.numbers(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. The input must be unique by key."""
        if batches_to_compact := self._layers(self._first_covered(batch_id), batch_id):
            df = df.select(*self._folders.schema.names, F.lit(batch_id).alias(BATCH))
            versions = df.unionByName(self._folders.read(batches_to_compact))
            df = latest_per_key(versions, self.keys, [BATCH])
        self._folders.write(
            df.orderBy(*self.keys) if self._searchable else df, batch_id
        )

    def merge(self, df: DataFrame, aggregates: Sequence[Column], batch_id: int) -> None:
        """Merge any number of rows per key with the stored row in a single shuffle.

        ``aggregates`` compute the non-key columns. They must be duplicate-insensitive, like ``min``
        and ``max``, so that superseded versions can be aggregated without deduplicating first.
        The output is sorted within partitions to avoid an additional range shuffle.
        """
        compaction_start = self._first_covered(batch_id)
        older_batches = self._layers(0, compaction_start)
        existing = self._folders.read(older_batches)
        if older_batches:
            keys_df = df.select(*self.keys).distinct()
            existing = _prefilter_by_hash_bitmap(
                _prefilter_by_pushdown(existing, keys_df, self.keys), df, self.keys
            )
        pending = df.unionByName(
            self._folders.read(self._layers(compaction_start, batch_id)).drop(BATCH)
        )
        merged = (
            pending.withColumn("_due", F.lit(True))
            .unionByName(existing.drop(BATCH).withColumn("_due", F.lit(False)))
            .groupBy(*self.keys)
            .agg(*aggregates, F.bool_or("_due").alias("_due"))
            .where("_due")
        )
        self._folders.write(
            merged.sortWithinPartitions(*self.keys), batch_id, self.keys
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        If ``matching`` is given, rows are filtered to its keys before versions are deduplicated.
        """
        batch_ids = self._layers(0, self.next_batch() if before is None else before)
        df = self._folders.read(batch_ids)
        if batch_ids and matching is not None:
            df = filter_by_keys(df, matching, self.keys)
        if len(batch_ids) > 1:
            df = latest_per_key(df, self.keys, [BATCH])
        return df.drop(BATCH)

    def _first_covered(self, batch_id: int) -> int:
        """Return the first batch ID in this batch's compaction range."""
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        return batch_id + 1 - span

    def _layers(self, start: int, end: int) -> list[int]:
        """Return the IDs of the fewest folders that cover the batch range ``[start, end)``."""
        batch_ids = []
        while end > start:
            end -= 1
            if self._folders.is_complete(end):
                batch_ids.append(end)
                end = self._first_covered(end)
        return batch_ids


def create_lookup_table(df: DataFrame, key: str, label: str) -> KeyedTable:
    """Materialize a static DataFrame in scratch space for repeated lookups by small batches."""
    table = KeyedTable(
        df.sparkSession, new_folder(df.sparkSession, label), df.schema, [key]
    )
    table.upsert(df, 0)
    return table
