"""Runner for streaming queries that write to a stored table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that the session has not already set.

    State grows with the number of employees, so it is kept off-heap by default.
    """
    unset_keys = [
        name for name in _ROCKSDB_STATE_CONFIG if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_STATE_CONFIG[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` sink and a reader for the output table.

    On restart, Spark replays the unfinished batch with the same batch ID. Every sink in this
    package is idempotent, which gives exactly-once semantics.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    folder: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, for example with ``processingTime="1 minute"``."""
        writer = self.rows.writeStream.outputMode("update").trigger(**trigger)
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return writer.foreachBatch(self.store).start(
                checkpointLocation=f"{self.folder}/stream"
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
