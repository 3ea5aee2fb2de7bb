"""Key-based operators: top-k selection, deduplication, null-safe joins and key validation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.errors import InputError
from staycast.functions.scalars import named


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*map(named, groups)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Only they enter the single-partition window."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null is a regular key value."""
    order_by = [F.desc(name) for name in version_cols]
    return top_k_per_group(df, keys, order_by, 1, "_recency").drop("_recency")


def latest_per_key_as_of(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    cutoffs: Sequence[date],
    output_col: str,
) -> DataFrame:
    """Return the rows that are the latest for their key before at least one of the ``cutoffs``.

    ``cutoffs`` must be ascending, and ``version_cols`` must start with a time column.
    ``output_col`` is an array of the indexes of the cutoffs for which the row is the latest.
    """
    time = F.col(version_cols[0])
    first_index = F.coalesce(
        *[F.when(time < cutoff, i) for i, cutoff in enumerate(cutoffs)]
    )
    periods_df = df.where(time < cutoffs[-1]).withColumn(output_col, first_index)
    # This window runs after deduplication, so it sees at most one row per key and period.
    superseded_at = F.lead(output_col, 1, len(cutoffs)).over(
        Window.partitionBy(*map(named, keys)).orderBy(output_col)
    )
    latest_df = latest_per_key(periods_df, [*keys, output_col], version_cols)
    return latest_df.withColumn(output_col, F.sequence(output_col, superseded_at - 1))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def count_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting null-key rows (``null_keys``) and duplicate keys (``repeated_keys``).

    Null counts as one duplicate key if it occurs more than once.
    """
    counts = df.groupBy(named(key).alias("key")).count()
    return counts.agg(
        F.zeroifnull(F.sum(F.when(F.isnull("key"), F.col("count")))).alias("null_keys"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
    )


def require_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``InputError`` if the key column contains nulls or duplicates."""
    null_keys, duplicate_keys = count_key_violations(df, key).first()
    if null_keys or duplicate_keys:
        raise InputError(
            f"{key} is null in {null_keys} rows and repeats {duplicate_keys} values"
        )
