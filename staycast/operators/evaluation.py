"""Exact metrics and curves of binary classifiers, for any number of groups at once.

A *scored* table has the grouping columns, a 0/1 ``label`` and a ``score``. A threshold predicts
positive where ``score >= threshold``. ``sweep`` turns a scored table into one row per distinct
score, and every curve and ranking metric is a projection or aggregate of that table.

MLlib's evaluators don't fit here: they take one group at a time, bin scores by default, and
report the trapezoid under the precision-recall curve instead of average precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import ratio_or_zero
from staycast.functions.scores import DEFAULT_THRESHOLD, f1_score, score_bin
from staycast.operators.ordering import add_row_numbers, add_running_totals

# Keeps the tuning F-measure defined where precision and recall are both 0.
F_EPSILON = 1e-9
# The share that an empty bin counts as in the population stability index.
MIN_BIN_FRACTION = 1e-4

GroupColumns = Sequence[str]


def count_labels_by_score(scored: DataFrame, groups: GroupColumns) -> DataFrame:
    """Per group and distinct score (``threshold``), its positives and negatives: ``pos``, ``neg``.

    Ties collapse before the shuffle, so a model that gives one score to everybody is cheap.
    """
    return scored.groupBy(*groups, F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def sweep_thresholds(scored: DataFrame, groups: GroupColumns) -> DataFrame:
    """The confusion counts at each distinct score, numbered ``point_no`` from the highest."""
    counts = count_labels_by_score(scored, groups)
    running = add_running_totals(counts, groups, [F.desc("threshold")], ["pos", "neg"])
    return running.select(
        *groups,
        F.col("row_number").alias("point_no"),
        "threshold",
        "pos",
        "neg",
        F.col("running_pos").alias("tp"),
        F.col("running_neg").alias("fp"),
        (F.col("total_pos") - F.col("running_pos")).alias("fn"),
        (F.col("total_neg") - F.col("running_neg")).alias("tn"),
        F.col("next_row").alias("next_point"),
    )


def point_f1() -> Column:
    """F1 at a point of a sweep."""
    return f1_score(F.col("tp"), F.col("fp"), F.col("fn"))


def point_precision() -> Column:
    """Precision at a point of a sweep."""
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def point_recall() -> Column:
    """Recall at a point of a sweep; null without positives."""
    return F.try_divide("tp", F.col("tp") + F.col("fn"))


def roc_auc() -> Column:
    """Aggregate a sweep to the share of positive-negative pairs in order; ties count half."""
    ordered_pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    all_pairs = F.sum("pos").cast("double") * F.sum("neg")
    return F.try_divide(ordered_pairs, all_pairs).alias("roc_auc")


def average_precision() -> Column:
    """Aggregate a sweep to the mean, over positives, of the precision at their score."""
    return F.try_divide(F.sum(F.col("pos") * point_precision()), F.sum("pos")).alias(
        "pr_auc"
    )


def value_at_best_threshold(value: Column, measure: Column) -> Column:
    """Aggregate a sweep to ``value`` where ``measure`` peaks. The lowest threshold wins a tie."""
    merit = F.when(measure.isNotNull(), F.struct(measure, -F.col("threshold")))
    return F.max_by(value, merit)


def confusion_metrics_at_threshold(
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> list[Column]:
    """Aggregate a sweep or score counts to the four cells and their ratios at one threshold."""
    flagged = F.col("threshold") >= threshold
    tp = F.sum(F.when(flagged, F.col("pos")).otherwise(0))
    fp = F.sum(F.when(flagged, F.col("neg")).otherwise(0))
    fn, tn = F.sum("pos") - tp, F.sum("neg") - fp
    return [
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        f1_score(tp, fp, fn).alias("f1"),
    ]


def confusion_matrix(
    scored: DataFrame,
    groups: GroupColumns,
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Per group, the figures of ``confusion_at``, in one pass without sorting."""
    counts = scored.withColumns(
        {"threshold": F.col("score"), "pos": F.col("label"), "neg": 1 - F.col("label")}
    )
    return counts.groupBy(*groups).agg(*confusion_metrics_at_threshold(threshold))


def summarize(
    points: DataFrame,
    groups: GroupColumns,
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Every metric of a sweep, one row per group. Select what you need; the rest is pruned.

    * ``n``, ``positives``, ``roc_auc`` and ``pr_auc``;
    * the figures of ``confusion_at`` at ``threshold``;
    * ``best``: a struct of the threshold with the highest F1, that F1 and the four cells;
    * ``f1_opt`` and ``thr_opt``, which training registers. ``thr_opt`` is on purpose the next
      score below the best one, erring toward flagging, or the default if there is none.
    """
    precision = point_precision()
    recall = point_recall()
    f_measure = 2 * precision * recall / (precision + recall + F_EPSILON)
    one_step_lower = F.coalesce("next_point.threshold", F.lit(DEFAULT_THRESHOLD))
    best_point = F.struct("threshold", point_f1().alias("f1"), "tp", "fp", "fn", "tn")
    return points.groupBy(*groups).agg(
        (F.sum("pos") + F.sum("neg")).alias("n"),
        F.sum("pos").alias("positives"),
        roc_auc(),
        average_precision(),
        *confusion_metrics_at_threshold(threshold),
        value_at_best_threshold(best_point, point_f1()).alias("best"),
        F.max(f_measure).alias("f1_opt"),
        value_at_best_threshold(one_step_lower, f_measure).alias("thr_opt"),
    )


def _with_origin(curve: DataFrame, groups: GroupColumns, **origin: float) -> DataFrame:
    """Keep the axes named in ``origin``, and start each curve with a point 0 at those values."""
    point = F.struct("point_no", "threshold", *origin)
    point_zero = F.struct(
        F.lit(0).cast("bigint").alias("point_no"),
        F.lit(None).cast("double").alias("threshold"),
        *[F.lit(value).alias(axis) for axis, value in origin.items()],
    )
    rows = F.when(F.col("point_no") == 1, F.array(point_zero, point)).otherwise(
        F.array(point)
    )
    return curve.select(*groups, F.inline(rows))


def roc_curve(points: DataFrame, groups: GroupColumns) -> DataFrame:
    """The ROC curve of each group that has both classes, from (0, 0) to (1, 1).

    A point that is entered and left by the same step adds nothing to the curve and is dropped.
    """
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("fp") + F.col("tn")
    turns = F.struct("pos", "neg") != F.struct("next_point.pos", "next_point.neg")
    corners = points.where(
        (positives > 0) & (negatives > 0) & (turns | (F.col("point_no") == 1))
    )
    rates = corners.select(
        *groups,
        "threshold",
        (F.col("fp") / negatives).alias("fpr"),
        point_recall().alias("tpr"),
    )
    numbered = add_row_numbers(rates, groups, [F.desc("threshold")], "point_no")
    return _with_origin(numbered, groups, fpr=0.0, tpr=0.0)


def precision_recall_curve(points: DataFrame, groups: GroupColumns) -> DataFrame:
    """The curve of each group that has positives, closed by precision 1 at recall 0."""
    curve = points.where(F.col("tp") + F.col("fn") > 0).withColumns(
        {"precision": point_precision(), "recall": point_recall()}
    )
    return _with_origin(curve, groups, precision=1.0, recall=0.0)


def recall_thresholds(
    points: DataFrame, groups: GroupColumns, targets_pct: Sequence[int]
) -> DataFrame:
    """Per group and target, the highest threshold that catches that percentage of positives."""
    tp = F.col("tp")
    needed = F.col("target_pct") * (tp + F.col("fn"))
    return (
        points.where(F.col("pos") > 0)
        .withColumn("target_pct", F.explode(F.lit(list(targets_pct))))
        .where((100 * (tp - F.col("pos")) < needed) & (needed <= 100 * tp))
        .select(
            *groups,
            "target_pct",
            "threshold",
            (tp + F.col("fp")).alias("n_flagged"),
            point_precision().alias("precision"),
            point_recall().alias("recall"),
        )
    )


def cheapest_thresholds(
    points: DataFrame, groups: GroupColumns, miss_costs: Sequence[int]
) -> DataFrame:
    """Per group and cost of a miss, counted in false alarms, the threshold that costs least.

    Of equally cheap thresholds the lowest wins. Where flagging nobody is cheaper than all of them,
    the threshold is null. ``saving`` compares with flagging nobody, so it is never negative.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("fn")
    miss_cost = F.col("miss_cost")
    saving = miss_cost * tp - fp
    cheapest = value_at_best_threshold(
        F.struct("threshold", "tp", "fp"), F.when(saving >= 0, saving)
    )
    return (
        points.withColumn("miss_cost", F.explode(F.lit(list(miss_costs))))
        .groupBy(*groups, "miss_cost")
        .agg(cheapest.alias("point"), F.sum("pos").alias("positives"))
        .select(*groups, "miss_cost", "point.*", "positives")
        .fillna(0, ["tp", "fp"])
        .withColumn("fn", F.col("positives") - tp)
        .withColumns({"cost": miss_cost * fn + fp, "saving": saving})
        .drop("positives")
    )


def score_drift(
    scores: DataFrame, baseline: DataFrame, groups: GroupColumns, period: str
) -> DataFrame:
    """The population stability index (``psi``) of each period's scores against a group's baseline.

    Both are counted in ten bins. Shares have the same floor on both sides, so that empty bins stay
    finite and equal distributions give 0 whatever their sizes.
    """

    def histogram(df: DataFrame, keys: GroupColumns, suffix: str) -> DataFrame:
        n, bins = F.count("*"), 10
        counts = [F.count_if(score_bin(F.col("score"), bins) == i) for i in range(bins)]
        shares = F.array(
            *[F.greatest(count / n, F.lit(MIN_BIN_FRACTION)) for count in counts]
        )
        return df.groupBy(*keys).agg(
            n.alias(f"n{suffix}"),
            F.avg("score").alias(f"mean_score{suffix}"),
            shares.alias(f"shares{suffix}"),
        )

    terms = F.zip_with("shares", "shares_baseline", lambda p, q: (p - q) * F.log(p / q))
    return (
        histogram(scores, [*groups, period], "")
        .join(histogram(baseline, groups, "_baseline"), list(groups), "left")
        .withColumn(
            "psi", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
        )
        .drop("shares", "shares_baseline")
    )


def fold_summary(scored: DataFrame, groups: GroupColumns) -> DataFrame:
    """The mean and population spread of ROC-AUC and F1 over the values of the column ``fold``."""
    by_fold = [*groups, "fold"]
    folds = summarize(
        sweep_thresholds(scored.where(F.col("fold").isNotNull()), by_fold), by_fold
    )
    return folds.groupBy(*groups).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("roc_auc").alias("auc_mean"),
        F.stddev_pop("roc_auc").alias("auc_std"),
        F.avg("f1").alias("f1_mean"),
        F.stddev_pop("f1").alias("f1_std"),
    )


def calibration_bands(
    scored: DataFrame, groups: GroupColumns, bands: int = 10
) -> DataFrame:
    """The mean score next to the observed rate, per group and equal-width score band."""
    return scored.groupBy(*groups, score_bin(F.col("score"), bands).alias("band")).agg(
        F.count("*").alias("n"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("observed_rate"),
    )
