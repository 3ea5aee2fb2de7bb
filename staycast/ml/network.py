"""Train MLlib's multilayer perceptron on large tables, computing gradients over compact blocks.

Weights use MLlib's layout and initialization, and the result is an MLlib model.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from staycast.ml.blocks import Block
from staycast.ml.descent import (
    Point,
    dense_slices,
    feature_means,
    minimize,
    pack_features,
    sum_over,
)
from staycast.ml.preprocessor import ColumnStatistics
from staycast.operators.bounded import create_local_dataframe
from staycast.operators.splits import sides_of_holdout

_TOLERANCE = 1e-12


def _layers(weights: np.ndarray, layer_sizes: Sequence[int]) -> list[np.ndarray]:
    """Return a view of each layer's weights, with one row per input and a final row of biases."""
    ends = np.cumsum(
        [(n_inputs + 1) * n_units for n_inputs, n_units in pairwise(layer_sizes)]
    )
    return [
        chunk.reshape(-1, n_units)
        for chunk, n_units in zip(np.split(weights, ends), layer_sizes[1:])
    ]


def _compute_block_loss_and_gradient(
    layer_sizes: Sequence[int], means: np.ndarray, weights: np.ndarray, block: Block
) -> Iterator[tuple]:
    """Yield a block's row count, summed log loss and summed gradient."""
    loss, gradient = 0.0, np.zeros_like(weights)
    layers = _layers(weights, layer_sizes)
    layer_gradients = _layers(gradient, layer_sizes)
    for rows, matrix in dense_slices(block, np.arange(len(means) + 1)):
        activations, layer_inputs = matrix[:-1], []
        activations -= means[:, None]
        for layer in layers:
            layer_inputs.append(activations)
            activations = layer[:-1].T @ activations
            activations += layer[-1][:, None]
            if layer is not layers[-1]:
                _sigmoid_in_place(activations)
        margins = activations[1] - activations[0]
        labels = block.labels[rows]
        loss += np.logaddexp(0, np.where(labels, -margins, margins)).sum()
        errors = np.outer([-1, 1], _sigmoid_in_place(margins) - labels)
        for layer, layer_gradient, activations in reversed(
            list(zip(layers, layer_gradients, layer_inputs))
        ):
            layer_gradient[:-1] += activations @ errors.T
            layer_gradient[-1] += errors.sum(axis=1)
            if layer is not layers[0]:
                errors = layer[:-1] @ errors
                errors *= activations
                errors *= np.subtract(1, activations, out=activations)
    yield len(block.labels), loss, gradient


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


class BlockNetwork:
    """A network trained on the 'train' rows of ``split_df`` and validated on the remaining rows."""

    def __init__(
        self,
        split_df: DataFrame,
        statistics: ColumnStatistics,
        label: str,
        scaler: StandardScaler,
        estimator: MultilayerPerceptronClassifier,
    ) -> None:
        preprocessor = statistics.preprocessor()
        means = feature_means(statistics, preprocessor)
        self._terms = partial(
            _compute_block_loss_and_gradient, estimator.getLayers(), means
        )
        self._train, self._set_aside = (
            pack_features(subset_df, preprocessor, label)
            for subset_df in sides_of_holdout(split_df)
        )
        # MLlib models can only be created by fitting, so fit on the mean row with zero iterations.
        mean_df = create_local_dataframe(
            split_df.sparkSession, [(means.tolist(), 0)], "x array<double>, label int"
        )
        mean_df = mean_df.withColumn("features", array_to_vector("x"))
        self._centring = scaler.fit(mean_df)
        self._solver, self._row = estimator.setMaxIter(0), self._centring.transform(
            mean_df
        )
        self._weights = self._solver.fit(self._row).weights.toArray()

    def _evaluate(self, blocks: RDD, weights: np.ndarray) -> Point:
        count, loss, gradient = sum_over(blocks, partial(self._terms, weights))
        return Point(weights, loss / count, gradient / count)

    def advance(self, iterations: int) -> tuple[PipelineModel, float]:
        """Continue training, and return the model and its validation log loss."""
        objective = partial(self._evaluate, self._train)
        self._weights = minimize(objective, self._weights, iterations, _TOLERANCE)
        model = self._solver.setInitialWeights(self._weights).fit(self._row)
        validation_loss = self._evaluate(self._set_aside, self._weights).loss
        return PipelineModel([self._centring, model]), validation_loss
