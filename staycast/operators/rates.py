"""Counts and outcome rates by segment, for a nullable 0/1 label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rate_aggregates(label: str) -> list[Column]:
    """Return aggregates for the row count ``n``, ``positives`` and ``rate`` among labelled rows."""
    return [
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.avg(label).alias("rate"),
    ]


def rates_by(df: DataFrame, segments: Sequence[str], label: str) -> DataFrame:
    """Compute the rate aggregates grouped by the segment columns. Nulls form their own group."""
    return df.groupBy(*segments).agg(*rate_aggregates(label))


def stack(
    df: DataFrame, values: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot ``values`` into one row per entry, so several breakdowns can share one shuffle."""
    entries = [
        F.struct(F.lit(key).alias(name_col), values[key].alias(value_col))
        for key in values
    ]
    return df.select("*", F.inline(F.array(*entries)))


def rate_cube(df: DataFrame, segments: Sequence[str], label: str) -> DataFrame:
    """Compute the rate aggregates for every subset of the segments, named in ``grouped_by``."""
    names = F.concat_ws(
        "+", *[F.when(F.grouping(name) == 0, name) for name in segments]
    )
    grouped_by = F.when(names == "", "all").otherwise(names).alias("grouped_by")
    cube = df.cube(*segments).agg(grouped_by, *rate_aggregates(label))
    return cube.select("grouped_by", *segments, "n", "positives", "rate")


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count (``n``) and fraction of all rows (``pct``) for each label value."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    # The unpartitioned window is safe: it has at most three rows (0, 1 and null).
    return counts.withColumn("pct", F.col("n") / F.sum("n").over(Window.partitionBy()))
