"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` gathers all distinct values of a group in one task. Here they are
counted and range-sorted across the cluster, and quantiles are computed from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.bounded import broadcast_if_small
from staycast.operators.keyed import join_null_safe
from staycast.operators.ordering import running_counts_near_quantiles
from staycast.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count each non-null ``value`` per group as ``n``; checkpointed, as sorting reads it twice."""
    non_null_df = df.where(F.col("value").isNotNull())
    return checkpoint(
        non_null_df.groupBy(*groups, "value").agg(F.count("*").alias("n"))
    )


def quantile(p: float) -> Column:
    """Aggregate cumulative counts to the interpolated value at position ``p * (n - 1)``."""
    position = p * (F.col("total_n") - 1)
    lower = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
    return lower + (upper.cast("double") - lower) * F.min(position - F.floor(position))


def _compute_quartiles(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    running = running_counts_near_quantiles(counts, groups, list(QUARTILES.values()))
    return running.groupBy(*groups).agg(
        *[quantile(p).alias(name) for name, p in QUARTILES.items()]
    )


def describe(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and quartiles of ``value`` per group."""
    counts = value_counts(df, groups)
    n = F.sum("n")
    min_value = F.min("value")
    max_value = F.max("value")
    mean = F.sum(F.col("value").cast("double") * F.col("n")) / n
    means = counts.groupBy(*groups).agg(mean.alias("mean"))
    stats_df = broadcast_if_small(
        join_null_safe(means, _compute_quartiles(counts, groups), groups)
    )

    deviation = F.col("value") - F.col("mean")
    sum_squares = F.when(min_value == max_value, 0.0).otherwise(
        F.sum(F.col("n") * deviation * deviation)
    )
    return (
        join_null_safe(counts, stats_df, groups)
        .groupBy(*groups)
        .agg(
            n.alias("n"),
            F.min("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_squares, n - 1)).alias("std"),
            min_value.alias("min_value"),
            *[F.min(name).alias(name) for name in QUARTILES],
            max_value.alias("max_value"),
        )
    )


def _compute_quartiles_and_fences(
    counts: DataFrame, groups: Sequence[str]
) -> DataFrame:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    return broadcast_if_small(_compute_quartiles(counts, groups).withColumns(fences))


def _is_within_fences() -> Column:
    return F.col("value").between(F.col("fence_low"), F.col("fence_high"))


def compute_box_plot_stats(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute box plot statistics of ``value`` per group: quartiles, whiskers and outlier count."""
    counts = value_counts(df, groups)
    joined_df = join_null_safe(
        counts, _compute_quartiles_and_fences(counts, groups), groups
    )
    inlier = F.when(_is_within_fences(), F.col("value"))
    return joined_df.groupBy(*groups).agg(
        F.sum("n").alias("n"),
        *[F.min(name).alias(name) for name in QUARTILES],
        F.min(F.least(inlier, "q1")).alias("whisker_low"),
        F.max(F.greatest(inlier, "q3")).alias("whisker_high"),
        F.sum(F.when(_is_within_fences(), 0).otherwise(F.col("n"))).alias("n_outliers"),
    )


def find_outliers(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return rows whose ``value`` is outside their group's fences, adding ``side`` and ``fence``.

    The input is read twice, so checkpoint it first if it is expensive to compute.
    """
    joined_df = join_null_safe(
        df, _compute_quartiles_and_fences(value_counts(df, groups), groups), groups
    )
    is_low = F.col("value") < F.col("fence_low")
    return joined_df.where(~_is_within_fences()).select(
        *df.columns,
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, F.col("fence_low"))
        .otherwise(F.col("fence_high"))
        .alias("fence"),
    )
