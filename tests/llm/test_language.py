"""Test GRU gradients and language identification accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import gru, queries
from staycast.llm.language import fit_language_model, identify_languages
from staycast.llm.sampling import balanced_sample
from staycast.llm.tables import read_corpus
from tests.llm.odd_texts import EDGE_CASE_TEXTS

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return read_corpus(spark, small_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(3 * param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    weights.embedding[0] /= 9
    windows = rng.integers(0, 4, (6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 0] = gru.PADDING

    def compute_loss() -> float:
        probs = gru.predict_position_probabilities(weights, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(probs[windows != gru.PADDING]).mean()

    for param, grad in zip(weights, gru.compute_gradients(weights, windows, labels)):
        assert grad.any()
        for idx in zip(*np.nonzero(grad)):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[idx], rel=1e-3, abs=1e-6
            )
            param[idx] -= 1e-7


def test_padding_does_not_affect_predictions(model):
    window = np.frombuffer(b"the and of", np.uint8).astype(int)[:, None]
    padded = np.vstack([window, np.full((9, 1), gru.PADDING)])
    probs, padded_probs = (
        gru.predict_position_probabilities(model.weights, x) for x in (window, padded)
    )
    assert np.allclose(padded_probs[:10], probs) and not padded_probs[10:].any()


def test_prediction_aggregates_over_all_document_bytes(docs, documents, model):
    clean_rows = docs.filter(~F.col("text").rlike("[!|#]")).orderBy("doc_id").collect()
    english, german = (
        " ".join(r.text for r in clean_rows if r.lang == lang) for lang in ("en", "de")
    )
    (row,) = identify_languages(
        documents([english[:5000] + german[:15_000]]), model
    ).collect()
    assert row.lang_pred == "de" and row.lang_score == row.lang_shares["de"]
    assert row.lang_shares == pytest.approx(
        {"en": 0.25, "de": 0.75, "es": 0, "fr": 0}, abs=0.1
    )


def test_only_texts_without_letters_are_undetermined(documents, model):
    for row in identify_languages(documents(EDGE_CASE_TEXTS), model).collect():
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0.25 <= row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], "und"),
        ([(1, "unlabelled", None), (2, None, "en"), (3, "123", "de")], "und"),
        ([(None, "only one", "en")] * 3, "en"),
    ],
)
def test_handles_empty_or_minimal_training_data(table, documents, rows, expected):
    model = fit_language_model(table(LABELLED_SCHEMA, rows))
    assert (
        identify_languages(documents(["any text"]), model).first().lang_pred == expected
    )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(table):
    df = table(
        "key int, label string",
        [(n, "rare" if n < 10 else "usual") for n in range(5000)],
    )
    sample = sorted(balanced_sample(df, 200).collect())
    assert 150 < len(sample) <= 200 and sum(row.label == "rare" for row in sample) >= 9
    assert sample == sorted(balanced_sample(df.repartition(3), 200).collect())


def test_query_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_corpus(spark, medium_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    masked_docs = docs.withColumn(
        "lang", F.when(is_held_out, "leaked").otherwise(F.col("lang"))
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.document_languages(spark, str(tmp_path)).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count() and all(row.lang_pred != "leaked" for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
