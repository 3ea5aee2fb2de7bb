"""Tests for score calibration using isotonic regression with linear interpolation."""

import numpy as np
import pytest
from staycast.ml import isotonic
from staycast.plans.model_quality import calibrate_served_scores
from staycast.plans.risk_sql import LATEST_PREDICTIONS
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal


def fit_isotonic_max_min(scores, labels) -> tuple[np.ndarray, list[float]]:
    """Fit isotonic regression using the closed-form max-min formula over interval means."""
    knots, indices = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.append(0, np.cumsum(np.bincount(indices, w))) for w in (labels, None)
    )
    means = (sums - sums[:, None]) / np.maximum(counts - counts[:, None], 1)
    return knots, [means[: i + 1, i + 1 :].min(axis=1).max() for i in range(len(knots))]


def test_calibrated_scores_match_known_values(table):
    outcomes = [(0.2, 0), (0.4, 1), (0.6, 0), (0.6, 0), (0.8, 1)]
    scored = [("m", *row) for row in outcomes] + [("sure", 0.5, 1)]
    segments = isotonic.fit_calibrations(
        table("g string, score double, label int", scored), "g"
    )
    calibrated_by_score = {
        0.0: 0.0,
        0.3: 1 / 6,
        0.5: 1 / 3,
        0.6: 1 / 3,
        0.7: 2 / 3,
        1.0: 1.0,
    }
    expected = [("m", *row, 5) for row in calibrated_by_score.items()]
    expected += [("sure", 0.1, 1.0, 1), ("M", 0.5, None, 0)]
    predictions = table("g string, p double", [row[:2] for row in expected])
    assert_rows_equal(
        isotonic.calibrate(predictions, segments, "g", "p", "calibrated"), expected
    )
