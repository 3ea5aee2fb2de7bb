"""Running totals and ranks within groups that are too large for one task.

A window partitioned by model or class would put that whole group in a single task. Instead, rows
are range-partitioned, sorted and split into slices of bounded size. Window functions run within
each slice, and an offset table with one row per slice supplies the totals of preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staycast.operators.bounded import broadcast_if_small
from staycast.scratch import checkpoint

SLICE_BITS = 14
# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_PARTITION_BITS = 33


def _assign_sorted_slices(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], slice_bits: int
) -> DataFrame:
    """Sort the rows and add ``_position`` and ``_slice``, a struct key for null-safe joins."""
    # Range bounds are sampled, so checkpoint to keep the positions stable across both reads.
    sorted_df = checkpoint(
        df.orderBy(*groups, *order).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    )
    slice_number = F.shiftright("_position", slice_bits).alias("_number")
    return sorted_df.withColumn("_slice", F.struct(*groups, slice_number))


def _slice_window(groups: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*[F.col("_slice")[name] for name in groups]).orderBy(
        "_slice._number"
    )


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str] = (),
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Sort each group by ``order``, which must have no ties, and add these columns:

    * ``row_number``, starting at 1;
    * ``running_<measure>``, including the current row, and the group's ``total_<measure>``;
    * ``next_row``, a struct of the following row, null at the end of the group.

    Added columns that a query doesn't use are pruned. No window partition holds more than
    ``2 ** slice_bits`` input rows.
    """
    sliced = _assign_sorted_slices(df, groups, order, slice_bits)
    row_struct = F.struct(*df.columns)

    group_window = _slice_window(groups)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced.groupBy("_slice").agg(
        F.count("*").alias("_rows"),
        F.min_by(row_struct, "_position").alias("_first_row"),
        *[F.sum(name).alias(name) for name in measures],
    )
    offsets = slice_totals.select(
        "_slice",
        F.lead("_first_row").over(group_window).alias("_after_slice"),
        _sum_preceding("_rows", group_window).alias("_earlier_rows"),
        *[
            _sum_preceding(name, group_window).alias(f"_before_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_frame).alias(f"total_{name}") for name in measures],
    )

    row_window = Window.partitionBy("_slice").orderBy("_position")
    running_frame = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sliced.join(offsets, "_slice").select(
        *df.columns,
        (F.col("_earlier_rows") + F.row_number().over(row_window)).alias("row_number"),
        *[
            (F.col(f"_before_{name}") + F.sum(name).over(running_frame)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[f"total_{name}" for name in measures],
        F.coalesce(F.lead(row_struct).over(row_window), "_after_slice").alias(
            "next_row"
        ),
    )


def running_counts_near_quantiles(
    counts: DataFrame,
    groups: Sequence[str],
    probs: Sequence[float],
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Return the distinct values near each group's quantiles, with ``running_n`` and ``total_n``.

    ``counts`` holds each ``value`` with its count ``n``, and ``probs`` the quantile probabilities.
    Slice totals identify the few slices containing the target ranks; only those are reshuffled.
    """
    sliced = _assign_sorted_slices(counts, groups, ["value"], slice_bits)
    window = _slice_window(groups)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced.groupBy("_slice").agg(F.sum("n").alias("_size"))
    slice_totals = slice_totals.withColumns(
        {
            "_before": _sum_preceding("_size", window),
            "total_n": F.sum("_size").over(full_frame),
        }
    )
    bounds = F.col("_before") - 1, F.col("_before") + F.col("_size")
    in_range = F.exists(
        F.lit(list(probs)), lambda p: (p * (F.col("total_n") - 1)).between(*bounds)
    )
    running_count = F.sum("n").over(Window.partitionBy("_slice").orderBy("_position"))
    return sliced.join(
        broadcast_if_small(slice_totals.where(in_range)), "_slice"
    ).select(
        *counts.columns,
        (F.col("_before") + running_count).alias("running_n"),
        "total_n",
    )


def add_row_numbers(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add the bigint ``output_col``: the 1-based row number within each group, sorted by ``order``.

    Positions are consecutive within a partition, so a per-partition offset converts them to row
    numbers without another shuffle after the sort.
    """
    sliced = _assign_sorted_slices(df, groups, order, _PARTITION_BITS)
    sizes = sliced.groupBy("_slice").agg(
        F.count("*").alias("n"), F.min("_position").alias("first")
    )
    offset = _sum_preceding("n", _slice_window(groups)) + 1 - F.col("first")
    offsets = broadcast_if_small(sizes.select("_slice", offset.alias("_shift")))
    row_number = F.col("_position") + F.col("_shift")
    return sliced.join(offsets, "_slice").select(
        *df.columns, row_number.alias(output_col)
    )
