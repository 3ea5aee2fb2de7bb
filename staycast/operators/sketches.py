"""Approximate aggregates with documented error, for when exact results need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.functions.scores import score_bin
from staycast.operators import evaluation
from staycast.operators.bounded import broadcast_if_small
from staycast.operators.distribution import QUARTILES
from staycast.operators.keyed import join_null_safe
from staycast.operators.profile import aggregate_columns
from staycast.scratch import checkpoint

STRIPES = 256
SCORE_BINS = 1 << 14
# Maximum absolute errors allowed by ``approx_metrics``.
ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.01
F1_TOLERANCE = 0.005


def _partial_sketches(
    df: DataFrame, columns: Sequence[str], agg_template: str, groups: Sequence[str] = ()
) -> GroupedData:
    """Build partial sketches per stripe (a bucket of partitions), grouped for the final merge.

    The two-stage merge prevents a single task from receiving a sketch from every partition.
    """
    striped = df.withColumn("_stripe", F.spark_partition_id() % STRIPES)
    partials = aggregate_columns(striped, columns, agg_template, [*groups, "_stripe"])
    return partials.groupBy(*groups, "column_name")


def approx_distinct(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The standard error is below 1% at the default precision.
    """
    # The sketch accepts only integers and strings. The prefix stops it skipping empty strings.
    cast_cols = [
        name for name, data_type in df.dtypes if data_type not in ("int", "bigint")
    ]
    encoded = df.withColumns(
        {n: F.concat(F.lit("="), named(n).cast("string")) for n in cast_cols}
    )
    agg_template = (
        f"struct(count({{0}}) AS n, hll_sketch_agg({{0}}, {precision_bits}) AS sketch)"
    )
    # Add an all-null row so an empty table still reports its columns. No aggregate is affected.
    padded = encoded.unionByName(
        df.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return _partial_sketches(padded, df.columns, agg_template).agg(
        F.sum("n").alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )


def approx_quartiles(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    sketch_size: int = 8000,
) -> DataFrame:
    """Return the exact count, min and max, and KLL sketch quartiles, per group and column.

    Quartiles are input values, not interpolated. At the default size, a rank error of 0.1% would
    be seven standard deviations.
    """
    agg_template = (
        "struct(count({0}) AS n, double(min({0})) AS min_value, double(max({0})) AS max_value,"
        f" kll_sketch_agg_double(double({{0}}), {sketch_size}) AS sketch)"
    )
    quartiles = [
        F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        ).alias(name)
        for name, p in QUARTILES.items()
    ]
    merged = _partial_sketches(df, columns, agg_template, groups).agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr(f"kll_merge_agg_double(sketch, {sketch_size})").alias("sketch"),
    )
    return merged.select(
        *groups, "column_name", "n", "min_value", *quartiles, "max_value"
    )


def frequent_keys(df: DataFrame, key: str, min_support: float = 0.001) -> DataFrame:
    """Return the keys whose ``rows / total_rows`` is at least ``min_support``, ignoring nulls.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second pass counts them, with all other keys in one group, which avoids shuffling by key.
    """
    keys = df.select(named(key).alias("key")).dropna()
    sketch = keys.freqItems(["key"], min_support / 2)
    candidates = F.broadcast(
        sketch.select(F.explode("key_freqItems").alias("candidate"))
    )
    counts = (
        keys.join(candidates, F.col("key") == F.col("candidate"), "left")
        .groupBy("candidate")
        .agg(F.count("*").alias("rows"))
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
    )
    frequent = counts.dropna().where(F.col("rows") / F.col("total_rows") >= min_support)
    return frequent.withColumnRenamed("candidate", key)


def _binned_sweep(scored: DataFrame, groups: Sequence[str], bins: int) -> DataFrame:
    """Sweep thresholds at each bin's minimum score, so ``bins`` bounds the window size."""
    counts = scored.groupBy(*groups, score_bin(F.col("score"), bins)).agg(
        F.min("score").alias("threshold"),
        (F.min("score") < F.max("score")).alias("blurred"),
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    group_window = Window.partitionBy(*groups)
    desc_window = group_window.orderBy(F.desc("threshold"))
    tp = F.sum("pos").over(desc_window)
    fp = F.sum("neg").over(desc_window)
    return counts.withColumns(
        {"tp": tp, "fp": fp, "fn": F.sum("pos").over(group_window) - tp}
    )


def _metrics_with_error_check(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute a threshold sweep's metrics and check their worst-case errors against the tolerances.

    Errors come from ``blurred`` bins, which merge distinct scores and so lose their order.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    pos = F.col("pos")
    neg = F.col("neg")
    unranked_pos = F.when(F.col("blurred"), pos).otherwise(0)
    # Best and worst case: a bin's positives all rank above its negatives, or all below them.
    precision_range = F.try_divide(tp, tp + fp - neg) - (tp - pos + 1) / (
        tp - pos + 1 + fp
    )
    max_f1 = F.when(
        unranked_pos > 0, 2 * tp / (2 * tp + fp - neg + F.col("fn"))
    ).otherwise(0.0)
    positives, negatives = F.sum(pos), F.sum(neg)
    within_tolerance = (
        (F.sum(unranked_pos / 2 * neg) <= ROC_AUC_TOLERANCE * positives * negatives)
        & (
            F.zeroifnull(F.sum(unranked_pos * precision_range))
            <= PR_AUC_TOLERANCE * positives
        )
        & (F.max(max_f1) <= F.max(evaluation.point_f1()) + F1_TOLERANCE)
    )
    best_threshold = evaluation.value_at_best_threshold(
        F.col("threshold"), evaluation.point_f1()
    )
    return points.groupBy(*groups).agg(
        (positives + negatives).alias("n"),
        positives.alias("positives"),
        evaluation.roc_auc(),
        evaluation.average_precision(),
        F.when(positives > 0, best_threshold).alias("threshold"),
        within_tolerance.alias("within_errors"),
    )


def approx_metrics(
    scored: DataFrame, groups: Sequence[str], bins: int = SCORE_BINS
) -> DataFrame:
    """Estimate ROC-AUC, average precision and the best F1 threshold per group from binned scores.

    The histogram also gives an error bound. Groups whose scores are too tightly clustered to meet
    the tolerances fall back to exact evaluation, so the tolerances hold for any distribution.
    """
    estimates = checkpoint(
        _metrics_with_error_check(_binned_sweep(scored, groups, bins), groups)
    )
    result = estimates.where("within_errors")
    fallback_groups = estimates.where("NOT within_errors").select(*groups)
    if not fallback_groups.isEmpty():
        rows = join_null_safe(
            scored, broadcast_if_small(fallback_groups), groups, "left_semi"
        )
        points = evaluation.sweep_thresholds(rows, groups).withColumn(
            "blurred", F.lit(False)
        )
        result = result.unionByName(_metrics_with_error_check(points, groups))
    return result.drop("within_errors")
