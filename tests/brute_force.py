"""Brute-force reference implementations of the metrics and logistic regression."""

import numpy as np
import pandas as pd

from staycast.domain import LABEL, NON_FEATURES


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((np.sign(differences) + 1) / 2))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def f1(labels, scores, threshold) -> float:
    labels = np.asarray(labels)
    flagged = np.asarray(scores) >= threshold
    return float(2 * labels[flagged].sum() / max(1, flagged.sum() + labels.sum()))


def best_threshold(labels, scores) -> float:
    return max(sorted(set(scores)), key=lambda threshold: f1(labels, scores, threshold))


class ExactLogistic:
    """Class-balanced, L2-regularized logistic regression fitted with Newton's method."""

    def __init__(self, train_df: pd.DataFrame) -> None:
        features = train_df.drop(columns=list(NON_FEATURES), errors="ignore")
        numeric = features.select_dtypes("number")
        self._means = numeric.mean().fillna(0)
        self._divisors = numeric.std(ddof=0).replace(0, 1).fillna(1)
        self._levels = {
            name: sorted(set(features[name]), key=lambda level: (level is None, level))
            for name in features.columns.drop(numeric.columns)
        }
        self._x = self._design(train_df)
        self._y = train_df[LABEL].to_numpy(float)
        self._weights = 0.5 / np.where(self._y == 1, self._y.mean(), 1 - self._y.mean())
        self._penalised = np.arange(self._x.shape[1]) > 0

        self.solution = np.zeros(self._x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-self._x @ self.solution))
            gradient = (
                self._x.T @ (self._weights * (p - self._y))
                + self._penalised * self.solution
            )
            hessian = (self._x.T * self._weights * p * (1 - p)) @ self._x + np.diag(
                self._penalised
            )
            self.solution -= np.linalg.solve(hessian, gradient)

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        numeric = (
            df[self._means.index].astype(float).fillna(self._means) / self._divisors
        )
        indicators = [
            [value == level for value in df[name]]
            for name, levels in self._levels.items()
            for level in levels
        ]
        return np.column_stack([np.ones(len(df)), numeric, *indicators])

    def objective(self, intercept_and_coefficients: np.ndarray) -> float:
        margins = self._x @ intercept_and_coefficients
        loss = self._weights @ (np.logaddexp(0, margins) - self._y * margins)
        return loss + np.sum(intercept_and_coefficients[self._penalised] ** 2) / 2

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self._design(df) @ self.solution))

    def unseen_levels(self, df: pd.DataFrame) -> np.ndarray:
        return sum(
            np.array([v not in seen for v in df[n]]) for n, seen in self._levels.items()
        )
