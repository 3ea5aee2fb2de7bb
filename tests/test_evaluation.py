"""Tests for exact and approximate classification metrics against a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.operators import evaluation, sketches
from staycast.plans.model_quality import approx_model_metrics, read_validation_scores
from tests import brute_force
from tests.support import assert_rows_equal

SCHEMA = "g int, label int, score double"
WORKED_EXAMPLE_ROWS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.7),
    (0, 0.7),
    (1, 0.6),
    (0, 0.4),
    (0, 0.3),
    (0, 0.1),
]


def compute_threshold_sweep(table, *groups):
    rows = [
        (g, label, score) for g, group in enumerate(groups) for label, score in group
    ]
    return evaluation.sweep_thresholds(table(SCHEMA, rows), ["g"])


def test_metrics_match_known_values(table):
    metrics = evaluation.summarize(
        compute_threshold_sweep(table, WORKED_EXAMPLE_ROWS), ["g"]
    ).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((11.5 / 15, 0.7))
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn, metrics.accuracy) == (
        3,
        2,
        0,
        3,
        0.75,
    )
    assert (metrics.best.threshold, metrics.best.f1, metrics.thr_opt) == (
        0.6,
        0.75,
        0.4,
    )


def test_registered_threshold_uses_default_when_lowest_score_is_optimal(table):
    metrics = evaluation.summarize(
        compute_threshold_sweep(table, [(0, 0.9), (1, 0.2)]), ["g"]
    ).first()
    assert (metrics.best.threshold, metrics.thr_opt) == (0.2, 0.5)


def test_group_without_positives_has_no_ranking_metrics_or_curves(table):
    points = compute_threshold_sweep(table, [(0, 0.9), (0, 0.2)])
    metrics = evaluation.summarize(points, ["g"]).first()
    assert {metrics.roc_auc, metrics.pr_auc, metrics.f1_opt, metrics.thr_opt} == {None}
    assert (metrics.best.threshold, metrics.best.f1) == (0.2, 0.0)
    assert evaluation.roc_curve(points, ["g"]).isEmpty()
    assert evaluation.precision_recall_curve(points, ["g"]).isEmpty()


def test_roc_curve_drops_intermediate_points(table):
    curve = evaluation.roc_curve(
        compute_threshold_sweep(table, WORKED_EXAMPLE_ROWS), ["g"]
    )
    thresholds = [None, 0.9, 0.8, 0.7, 0.6, 0.1]
    assert_rows_equal(
        curve.select("point_no", "threshold"), list(enumerate(thresholds))
    )


scored_rows = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 8).map(lambda n: n / 8))
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(scored_rows, min_size=20, max_size=20))
def test_metrics_match_brute_force(table, groups):
    groups = [[(0, 0.5), (1, 0.25), *group] for group in groups]
    metric_fns = (
        brute_force.roc_auc,
        brute_force.average_precision,
        brute_force.best_threshold,
    )
    expected = [
        (g, *[fn(*zip(*group)) for fn in metric_fns]) for g, group in enumerate(groups)
    ]
    metrics = evaluation.summarize(compute_threshold_sweep(table, *groups), ["g"])
    assert_rows_equal(
        metrics.select("g", "roc_auc", "pr_auc", "best.threshold"), expected
    )


def assert_within_error_bounds(estimate, labels, scores):
    assert (estimate.n, estimate.positives) == (len(labels), labels.sum())
    if not labels.any():
        assert {estimate.roc_auc, estimate.pr_auc, estimate.threshold} == {None}
        return
    best_f1 = brute_force.f1(labels, scores, brute_force.best_threshold(labels, scores))
    assert estimate.roc_auc == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.002
    )
    assert estimate.pr_auc == pytest.approx(
        brute_force.average_precision(labels, scores), abs=0.01
    )
    assert brute_force.f1(labels, scores, estimate.threshold) >= best_f1 - 0.005


def test_approx_metrics_within_error_bounds_for_narrow_score_ranges(table):
    rng = np.random.default_rng(0)
    base_scores = rng.random(1500)
    labels = (rng.random(1500) < base_scores**4).astype(int)
    score_sets = [0.15 + base_scores * width for width in (0.8, 1e-2, 1e-3, 1e-9, 0)]
    rows = [
        (g, int(y), s)
        for g, scores in enumerate(score_sets)
        for y, s in zip(labels, scores)
    ]
    estimates = sketches.approx_metrics(table(SCHEMA, rows), ["g"]).collect()
    assert len(estimates) == len(score_sets)
    for estimate in estimates:
        assert_within_error_bounds(estimate, labels, score_sets[estimate.g])


def test_approx_metrics_within_error_bounds_on_sample_tables(spark, medium_dir):
    estimates = {
        row.model_name: row for row in approx_model_metrics(spark, medium_dir).collect()
    }
    for name, rows in (
        read_validation_scores(spark, medium_dir).toPandas().groupby("model_name")
    ):
        assert_within_error_bounds(
            estimates.pop(name), rows.label.values, rows.score.values
        )
    assert not estimates


def test_min_cost_threshold_can_predict_no_positives(table):
    # The only true positive costs three false positives. That is a net loss at a false negative
    # cost of 2, break-even at 3 and a net gain at 5.
    points = compute_threshold_sweep(
        table, [(0, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (0, 0.1)]
    )
    assert_rows_equal(
        evaluation.cheapest_thresholds(points, ["g"], [2, 3, 5]),
        [
            (0, 2, None, 0, 0, 1, 2, 0),
            (0, 3, 0.6, 1, 3, 0, 3, 0),
            (0, 5, 0.6, 1, 3, 0, 3, 2),
        ],
    )


@pytest.mark.parametrize("baseline_rows", [2, 100, 1_000_000])
def test_score_drift_is_independent_of_sample_size(spark, table, baseline_rows):
    baseline = spark.range(baseline_rows).selectExpr(
        "0 AS g", "if(id % 2 = 0, .1D, .9D) AS score"
    )
    periods = {"same": [0.1, 0.9] * 50, "moved": [0.1, 0.9, 0.9, 0.9]}
    rows = [(0, name, score) for name, scores in periods.items() for score in scores]
    predictions = table("g int, period string, score double", rows)
    drift = evaluation.score_drift(predictions, baseline, ["g"], "period").select(
        "period", "psi"
    )
    # (1/4 - 1/2) ln(1/2) + (3/4 - 1/2) ln(3/2) = ln(3) / 4
    assert_rows_equal(drift, [("same", 0.0), ("moved", float(np.log(3) / 4))])
