"""Isotonic calibration: the best-fitting non-decreasing mapping from score to outcome.

A calibration is a table of linear *segments* per group. The segments cover the full score range, so
a calibration is applied with a join and can be stored like any other table.
"""

from functools import partial, reduce
from itertools import pairwise

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.concurrency import run_together
from staycast.functions.scores import score_bin
from staycast.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)
from staycast.operators.evaluation import count_labels_by_score
from staycast.scratch import stored

MAX_GROUPS = 1000
# Bin the range join so each score is compared only with the segments overlapping its bin.
_BINS = 256
_SEGMENT_SCHEMA = (
    "n_fit bigint, start double, start_value double, end double, end_value double"
)


def _fit_group(points: DataFrame, group_col: str, name: str, n_fit: int) -> DataFrame:
    regression = IsotonicRegression(
        featuresCol="threshold", labelCol="rate", weightCol="n"
    )
    model = regression.fit(points.where(F.col(group_col) == name))
    knots = list(
        zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
    )
    knots = [(-1.0, knots[0][1]), *knots, (2.0, knots[-1][1])]
    rows = [(name, n_fit, *start, *end) for start, end in pairwise(knots)]
    return create_local_dataframe(
        points.sparkSession, rows, f"{group_col} string, {_SEGMENT_SCHEMA}"
    )


def fit_calibrations(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Fit a calibration per group on ``score`` and the 0/1 ``label``, and return the segments.

    Rows are first aggregated by distinct score. MLlib then pools adjacent violators within each
    task and collects only the pool boundaries.
    """
    n = F.col("pos") + F.col("neg")
    points = count_labels_by_score(scored_df, [group_col]).withColumns(
        {"n": n, "rate": F.col("pos") / n}
    )
    points = stored(points.sortWithinPartitions(group_col), "score-counts")
    group_sizes = collect_bounded(
        points.groupBy(group_col).sum("n"), MAX_GROUPS, "calibrations"
    )
    spark = scored_df.sparkSession
    segment_dfs = run_together(
        spark, [partial(_fit_group, points, group_col, *row) for row in group_sizes]
    )
    return reduce(
        DataFrame.union,
        segment_dfs,
        create_local_dataframe(spark, [], f"{group_col} string, {_SEGMENT_SCHEMA}"),
    )


def calibrate(
    df: DataFrame,
    segments_df: DataFrame,
    group_col: str,
    score_col: str,
    output_col: str,
) -> DataFrame:
    """Add the calibrated score and training row count ``n_fit`` (null and 0 if no segment matches)."""
    first_bin, last_bin = (
        score_bin(F.greatest(bound, F.lit(0.0)), _BINS) for bound in ("start", "end")
    )
    overlapping_bins = F.explode(F.sequence(first_bin, last_bin))
    binned_df = segments_df.select(
        F.struct("*").alias("_piece"), overlapping_bins.alias("_bin")
    )
    score, segment = F.col(score_col), F.col("_piece")
    join_conditions = [
        F.col(group_col) == segment[group_col],
        score_bin(score, _BINS) == F.col("_bin"),
        (segment.start <= score) & (score < segment.end),
    ]
    fraction = (score - segment.start) / (segment.end - segment.start)
    delta = (segment.end_value - segment.start_value) * fraction
    # Clamp so that rounding error cannot push a segment's end above the start of the next.
    calibrated = F.least(segment.start_value + delta, segment.end_value)
    return (
        df.join(broadcast_if_small(binned_df), join_conditions, "left")
        .withColumns({output_col: calibrated, "n_fit": F.zeroifnull(segment.n_fit)})
        .drop("_piece", "_bin")
    )
