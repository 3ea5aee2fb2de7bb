"""Language identification using a byte-level recurrent network, mean-pooled per document.

The network is trained on a bounded sample. Inference is a single pass with no shuffle. Each full
text is split into windows that are processed in batches, so time and memory per byte do not depend
on text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.llm.batches import (
    flatten_bytes,
    map_in_chunks,
    lengths_to_offsets,
    build_struct_array,
)
from staycast.llm.columns import sanitize_text, expand_struct
from staycast.llm.gru import (
    PADDING,
    Weights,
    init_weights,
    predict_position_probabilities,
    train,
)
from staycast.llm.sampling import balanced_sample

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_WINDOW_BYTES = 128
_INFERENCE_BATCH_SIZE = 512
_TRAINING_WINDOW_BYTES = 64
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.08


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and the weights of their classifier."""

    languages: tuple[str, ...]
    weights: Weights


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    indices = starts + np.arange(window_size)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows, truncating some to mimic short documents."""
    data, offsets = flatten_bytes(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    window_size = _TRAINING_WINDOW_BYTES
    while True:
        rows = rng.choice(
            len(labels), _TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        text_starts = offsets[rows]
        text_ends = offsets[rows + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - window_size, text_starts), endpoint=True
        )
        ends = np.minimum(
            starts + rng.integers(4, 4 * window_size, len(rows)), text_ends
        )
        yield _extract_windows(data, starts, ends, window_size), labels[rows]


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    max_rows: int = 8000,
    excerpt_chars: int = 512,
    units: int = 12,
    steps: int = 200,
    seed: int = 42,
) -> LanguageModel:
    """Train the classifier on rows that have a language label and contain at least one letter.

    Samples at most ``max_rows`` documents and takes one excerpt of ``excerpt_chars`` characters
    from each, at a pseudorandom offset. ``key`` is only used for sampling. Increase ``units`` and
    ``steps`` for more than a few languages. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(
        named(key).alias("key"),
        named(language).alias("label"),
        sanitize_text(text).alias("text"),
    )
    n_start_positions = F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), n_start_positions) + 1).cast("int")
    sample = balanced_sample(
        labelled, max_rows, text=F.substring("text", start, excerpt_chars)
    )
    sample = sample.toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["text"], LETTER_PATTERN))
    sample = sample.group_by(["label", "text"], use_threads=False).aggregate([])

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    weights = init_weights(units, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_training_batches(sample["text"].combine_chunks(), labels, rng)
        train(weights, batches, np.linspace(_LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(tuple(languages), weights)


def _mean_pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities, averaged over its bytes."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // _WINDOW_BYTES))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(window_offsets))
    # Split each text evenly to avoid a trailing window of only a few bytes.
    window_idx = np.arange(len(text_idx)) - window_offsets[text_idx]
    n_windows = np.diff(window_offsets)[text_idx]
    starts, ends = (
        offsets[text_idx] + lengths[text_idx] * (window_idx + shift) // n_windows
        for shift in (0, 1)
    )

    totals = np.zeros((len(texts), len(model.languages)))
    for batch_start in range(
        0, len(text_idx) if model.languages else 0, _INFERENCE_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _extract_windows(data, starts[batch], ends[batch], _WINDOW_BYTES)
        np.add.at(
            totals,
            text_idx[batch],
            predict_position_probabilities(model.weights, windows).sum(axis=0).T,
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    probabilities = _mean_pool_probabilities(model, texts) * has_letter[:, None]
    labels = pa.array([UNDETERMINED, *model.languages])
    # Prepend a zero score for UNDETERMINED, which argmax selects only if all scores are zero.
    scores = np.insert(probabilities, 0, 0, axis=1)
    n_rows, n_languages = probabilities.shape
    return build_struct_array(
        lang_pred=labels.take(scores.argmax(axis=1)),
        lang_score=scores.max(axis=1),
        lang_shares=pa.MapArray.from_arrays(
            np.arange(n_rows + 1) * n_languages,
            labels[1:].take(np.tile(np.arange(n_languages), n_rows)),
            probabilities.ravel(),
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score``, and all probabilities as ``lang_shares``.

    A multilingual document scores highly for several languages. Ties are broken by language sort
    order. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Predictions depend only on the text, so duplicates get the same result.
    Other columns are preserved unless overwritten, and empty input produces empty output.
    """
    return_type = "struct<lang_pred: string, lang_score: double, lang_shares: map<string, double>>"
    return expand_struct(
        docs,
        map_in_chunks(
            partial(_identify_batch, model), sanitize_text(text), return_type
        ),
    )
