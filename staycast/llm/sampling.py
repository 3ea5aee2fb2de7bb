"""Bounded, class-balanced training samples that represent rare labels as fully as possible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.bounded import collect_bounded, create_local_dataframe

MAX_LABELS = 1000
_HASH_RANGE = 1 << 53


def _compute_label_quota(counts: Sequence[int], max_rows: int) -> float:
    """Return the per-label row quota that fills the sample. Labels under quota keep all their rows."""
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) > max_rows:
            return max_rows / (len(counts) - i)
        max_rows -= count
    return max(counts, default=0)


def balanced_sample(
    df: DataFrame, max_rows: int, **column_overrides: Column
) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, by the hash of their ``key``.

    Adds ``draw``, a pseudorandom sort key, and ``weight``, the number of input rows each represents.
    The sample does not depend on the input partitioning. ``column_overrides`` replaces columns of
    the sampled rows before the global sort and limit.
    """
    df = df.dropna(subset="label")
    counts = dict(collect_bounded(df.groupBy("label").count(), MAX_LABELS, "labels"))
    quota = _compute_label_quota(list(counts.values()), max_rows)
    weights = create_local_dataframe(
        df.sparkSession,
        [(label, max(count / quota, 1.0)) for label, count in counts.items()],
        df.select("label", F.lit(1.0).alias("weight")).schema,
    )
    draw = F.pmod(F.xxhash64("key"), F.lit(_HASH_RANGE)) / _HASH_RANGE * F.col("weight")
    weighted_df = df.join(F.broadcast(weights), "label").withColumn("draw", draw)
    sampled_df = weighted_df.filter("draw < 1").withColumns(column_overrides)
    return sampled_df.orderBy("draw", *df.columns).limit(max_rows)
