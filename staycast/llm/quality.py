"""Document quality scoring with an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

A document is represented as a set of hashed word and word-shape n-grams. Shapes generalize
capitalization, stray symbols and word repetition to unseen words. Each binary feature is scaled
by its log-count ratio between the classes, and the vector is L2-normalized. A hinge-loss model
is fitted by dual coordinate descent (Hsieh et al., 2008), and its margins are calibrated to
probabilities by Platt scaling on out-of-fold predictions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.llm.batches import (
    combine_hashes,
    flatten_bytes,
    flatten_lists,
    hash_words,
    build_list_array,
    map_in_chunks,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)
from staycast.llm.columns import sanitize_text
from staycast.llm.sampling import balanced_sample
from staycast.scratch import stored

FEATURE_BITS = 20
WORD_NGRAM_ORDER = 2
SHAPE_NGRAM_ORDER = 4

_FOLDS = 3
_MAX_EPOCHS = 200
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, the intercept, and the Platt scaling parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Return one document's signed margin from the decision boundary."""
        return (
            float(self.weights[features] @ _build_feature_vector(self.ratios, features))
            + self.intercept
        )


def _compute_word_shapes(words: pa.DictionaryArray) -> np.ndarray:
    """Encode each word's length bucket, first and last two byte classes, and adjacent-repeat flag."""
    byte_classes = np.arange(256, dtype=np.uint64)
    byte_classes[128:] = ord("a")
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(char_class.encode())] = ord(char_class[0])
    data, offsets = flatten_bytes(words.dictionary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.log2(np.diff(offsets)).astype(np.uint64)
    for positions in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 8 | byte_classes[data[positions]]
    indices = words.indices.to_numpy()
    return shapes[indices] << 1 | (np.diff(indices, prepend=-1) == 0)


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct hashed n-grams of each text. Leading n-grams are left-padded."""
    words, offsets = split_words(texts)
    starts = offsets[:-1][np.diff(offsets) > 0]
    shapes = _compute_word_shapes(words)
    shapes[starts] &= ~np.uint64(1)
    columns = []
    for tokens, order in (
        (hash_words(words), WORD_NGRAM_ORDER),
        (shapes, SHAPE_NGRAM_ORDER),
    ):
        ngram_hashes = np.zeros_like(tokens)
        for size in range(order):
            ngram_hashes[starts] = size
            ngram_hashes = combine_hashes(ngram_hashes, tokens)
            columns.append(
                (ngram_hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
            )
            ngram_hashes = np.roll(ngram_hashes, 1)
    word_features = np.column_stack(columns)
    return [
        sorted_distinct(word_features[start:end].ravel())
        for start, end in pairwise(offsets)
    ]


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows = _extract_features(texts)
    return build_list_array(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )


def _build_feature_vector(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1)


def compute_log_count_ratios(
    rows: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return each feature's log ratio of relative document frequency, positive over negative class.

    Both frequencies get the same additive smoothing, so an unseen feature has a log ratio of zero.
    """
    counts = {label: np.zeros(1 << FEATURE_BITS, np.float32) for label in (1, -1)}
    for features, label in zip(rows, labels):
        counts[label][features] += 1
    class_sizes = {label: max(int(np.sum(labels == label)), 1) for label in counts}
    positive_freq, negative_freq = (
        counts[label] / class_sizes[label] + 1 / min(class_sizes.values())
        for label in (1, -1)
    )
    return np.log(positive_freq / negative_freq)


def fit_linear_svm(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    cost: float,
    tolerance: float = _TOLERANCE,
) -> QualityModel:
    """Minimize ``(|weights|^2 + intercept^2) / 2 + cost * hinge loss`` by dual coordinate descent.

    Stops when every projected gradient is within ``tolerance`` of zero.
    """
    ratios = compute_log_count_ratios(rows, labels)
    vectors = [_build_feature_vector(ratios, features) for features in rows]
    weights = np.zeros_like(ratios)
    intercept = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, vector, label = rows[i], vectors[i], int(labels[i])
            gradient = label * (float(weights[features] @ vector) + intercept) - 1
            new_dual = min(
                max(duals[i] - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            if new_dual != duals[i]:
                step, duals[i] = label * (new_dual - duals[i]), new_dual
                weights[features] += step * vector
                intercept += step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return QualityModel(ratios, weights, intercept)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the Platt slope and shift. Smoothed targets keep them finite for separable classes."""
    n_positive = np.sum(labels > 0)
    n_negative = np.sum(labels < 0)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params, ridge = np.zeros(2), 1e-3
    for _ in range(50):
        probs = _sigmoid(inputs @ params)
        gradient = inputs.T @ (sample_weights * (probs - targets)) + ridge * params
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(np.abs(step).max(), 1)
    return params


def _sample_training_features(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_ngrams: int
) -> pa.Table:
    """Collect the features of a document sample. Ids are sampled first to avoid shuffling other texts."""
    sampled_keys = balanced_sample(
        labels.distinct().join(docs.select("key").distinct(), "key"), max_rows
    )
    texts = (
        docs.join(F.broadcast(sampled_keys), "key")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"), F.min("weight").alias("weight"))
    )
    features = texts.withColumn(
        "features", map_in_chunks(_extract_feature_lists, F.col("text"), "array<int>")
    )
    sample = stored(
        features.withColumn("size", F.size("features")).drop("text"), "quality-sample"
    )
    sizes = sample.select("draw", "size").orderBy("draw").limit(max_rows + 1).toArrow()
    n_within_budget = min(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_ngrams, "right"),
        max_rows,
    )
    draw_cutoff = (
        sizes["draw"][n_within_budget].as_py() if n_within_budget < len(sizes) else 1
    )
    return (
        sample.filter(F.col("draw") < draw_cutoff)
        .toArrow()
        .sort_by("label")
        .sort_by("draw")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    key_col: str = "doc_id",
    max_rows: int = 4000,
    max_ngrams: int = 15_000_000,
    cost: float = 4.0,
) -> QualityModel:
    """Train on the documents whose ``key_col`` has a ``label_col`` of 1 (good) or 0 in ``labels``.

    The training sample is capped at ``max_rows`` whole documents and ``max_ngrams`` n-grams in
    total. Null keys and other labels are ignored. Labels and texts are deduplicated; a text with
    both labels counts for both classes. With only one class, every score is the smoothed class
    prior, and with no labels it is 0.5.
    """
    texts = docs.select(
        named(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    doc_labels = labels.select(
        named(key_col).alias("key"), named(label_col).cast("int").alias("label")
    )
    sample = _sample_training_features(
        texts, doc_labels.filter("label IN (0, 1)"), max_rows, max_ngrams
    )
    features, offsets = flatten_lists(sample["features"])
    rows = [features[start:end] for start, end in pairwise(offsets)]
    signed_labels = 2 * sample["label"].to_numpy() - 1

    folds = np.argsort(np.argsort(signed_labels, kind="stable")) % _FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        train_indices, holdout_indices = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = fit_linear_svm(
            [rows[i] for i in train_indices], signed_labels[train_indices], cost
        )
        margins[holdout_indices] = [model.margin(rows[i]) for i in holdout_indices]
    slope, shift = _fit_platt_scaling(
        margins, signed_labels, sample["weight"].to_numpy()
    )
    return replace(fit_linear_svm(rows, signed_labels, cost), slope=slope, shift=shift)


def _score_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    margins = np.array(
        [model.margin(features) for features in _extract_features(texts)]
    )
    return pa.array(_sigmoid(model.slope * margins + model.shift))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    output: str = "quality_score",
) -> DataFrame:
    """Add the probability that each full text is good quality, in one pass without a shuffle.

    Null and empty texts have no n-grams and are scored by the intercept alone. The score depends
    only on the text, so duplicate texts get the same score.
    Other columns are preserved unless the output overwrites them. Empty input gives empty output.
    """
    return docs.withColumn(
        output,
        map_in_chunks(partial(_score_batch, model), sanitize_text(text_col), "double"),
    )
