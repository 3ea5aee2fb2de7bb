"""Incremental sinks that write only the changes from each batch.

Each sink reads stored state only from earlier batches, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.keyed import latest_per_key
from staycast.scratch import checkpoint
from staycast.sources.keyed_table import BATCH, BatchFolders, KeyedTable

Transform = Callable[[DataFrame], DataFrame]


def upsert_latest(
    table: KeyedTable, df: DataFrame, version_columns: Sequence[str], batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest row per key and return the (latest, previous) rows for the batch's keys."""
    df = checkpoint(df)
    previous = checkpoint(table.read(before=batch_id, matching=df))
    latest = checkpoint(
        latest_per_key(previous.unionByName(df), table.keys, version_columns)
    )
    table.upsert(latest, batch_id)
    return latest, previous


@dataclass(frozen=True)
class CounterTable:
    """Persisted per-group counts of the rows matching each condition, with the total in ``n``.

    ``finish`` adds columns derived from the counts, such as rates and ranks.
    """

    folders: BatchFolders
    groups: Sequence[str]
    conditions: Mapping[str, Column]
    finish: Transform

    def update(
        self, batch_id: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Increment counts for ``added``, decrement them for ``removed`` and drop empty groups."""
        deltas = self._votes(added, 1)
        if removed is not None:
            deltas = deltas.unionByName(self._votes(removed, -1))
        if batch_id > 0:
            deltas = deltas.unionByName(
                self.folders.read([batch_id - 1]).select(*deltas.columns)
            )
        sums = [F.sum(name).alias(name) for name in ("n", *self.conditions)]
        counts = deltas.groupBy(*self.groups).agg(*sums).where(F.col("n") > 0)
        self.folders.write(self.finish(counts), batch_id)

    def read(self) -> DataFrame:
        """Read the report as of the latest batch."""
        return self.folders.read(self.folders.numbers()[-1:]).drop(BATCH)

    def _votes(self, df: DataFrame, sign: int) -> DataFrame:
        deltas = [
            F.when(cond, sign).otherwise(0).alias(name)
            for name, cond in self.conditions.items()
        ]
        return df.select(*self.groups, F.lit(sign).alias("n"), *deltas)
