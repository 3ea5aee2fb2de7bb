"""Tests for training jobs: holdout performance, metrics derived from scores, and saved outputs."""

import numpy as np
import pytest
from staycast.domain import KEY, LABEL
from staycast.plans import deliveries, scoring
from staycast.plans.dataset import filter_non_null_keys, read_dataset
from tests import brute_force


@pytest.fixture(scope="module")
def employees(spark, medium_dir):
    return filter_non_null_keys(read_dataset(spark, medium_dir)).orderBy(KEY).toPandas()


@pytest.fixture(scope="module")
def exact(employees):
    return brute_force.ExactLogistic(employees.dropna(subset=LABEL))


def get_single_value(values):
    (value,) = set(values)
    return value


def assert_holdout_metrics(pdf):
    labels, scores = pdf[LABEL], pdf.score
    assert pdf[KEY].is_unique and scores.between(0, 1).all()
    assert get_single_value(pdf.roc_auc) == pytest.approx(
        brute_force.roc_auc(labels, scores)
    )
    assert get_single_value(pdf.accuracy) == pytest.approx(
        ((scores >= 0.5) == labels).mean()
    )
    assert get_single_value(pdf.f1) == pytest.approx(
        brute_force.f1(labels, scores, 0.5)
    )
    assert get_single_value(pdf.best_threshold) == brute_force.best_threshold(
        labels, scores
    )


def test_reloaded_models_score_all_employees(spark, medium_dir, employees, exact):
    pdf = scoring.logreg_save_reload_score(spark, medium_dir).orderBy(KEY).toPandas()
    assert pdf.proba.to_numpy() == pytest.approx(
        exact.probabilities(employees), abs=1e-3
    )
    labeled = pdf.dropna(subset=LABEL)
    assert get_single_value(pdf.threshold) == brute_force.best_threshold(
        labeled[LABEL], labeled.proba
    )
    assert (pdf.pred == (pdf.proba >= pdf.threshold)).all()
    assert (pdf.pred_bare == (pdf.proba >= 0.5)).all()


def test_delivered_files_are_scored_by_central_model(spark, medium_dir, exact):
    sort_cols = "delivery_id", KEY
    accepted = (
        deliveries.gated_delivery_etl(spark, medium_dir).orderBy(*sort_cols).toPandas()
    )
    pdf = (
        scoring.score_delivered_files(spark, medium_dir).orderBy(*sort_cols).toPandas()
    )
    assert pdf.proba.to_numpy() == pytest.approx(
        exact.probabilities(accepted), abs=1e-3
    )
    assert list(pdf.unseen_levels) == list(exact.unseen_levels(accepted))
    assert pdf.unseen_levels.any()
