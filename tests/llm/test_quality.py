"""Test the quality classifier's hinge-loss convergence and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.quality import (
    fit_linear_svm,
    fit_quality_model,
    compute_log_count_ratios,
    score_quality,
)
from staycast.llm.tables import read_corpus
from tests.llm.odd_texts import EDGE_CASE_TEXTS

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_log_count_ratios_match_known_values():
    rows = [np.array(row) for row in ([0, 1], [0], [1, 2], [1])]
    ratios = compute_log_count_ratios(rows, np.array([1, 1, -1, -1]))
    assert ratios[:4] == pytest.approx(np.log([3 / 1, 2 / 3, 1 / 2, 1]))


def test_fitted_weights_minimize_svm_objective():
    rng = np.random.default_rng(0)
    features = rng.random((80, 6)) < 0.5
    labels = np.where(features @ [2, 1, 0, 0, -1, -2] + rng.normal(size=80) > 0, 1, -1)
    model = fit_linear_svm(
        [np.flatnonzero(row) for row in features], labels, cost=0.5, tolerance=1e-5
    )
    scaled = features * model.ratios[:6]
    vectors = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30)

    def objective(params: np.ndarray) -> float:
        margins = labels * (vectors @ params[:6] + params[6])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    fitted = np.append(model.weights[:6], model.intercept)
    perturbed_losses = [
        objective(fitted + delta) for delta in rng.normal(0, 0.01, (2000, 7))
    ]
    assert objective(fitted) <= min(perturbed_losses) + 1e-4


def test_score_uses_full_text_and_is_independent_of_row_order(
    spark, small_dir, documents
):
    docs, labels = (
        read_corpus(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels)
    clean_text = (
        docs.join(labels.filter("quality = 1"), "doc_id")
        .orderBy(F.desc("n_chars"))
        .first()
        .text
    )
    # The second text is the first with a deliberately corrupted suffix appended.
    texts = [
        clean_text,
        clean_text + " " + clean_text.upper().replace(" ", "!! "),
        *EDGE_CASE_TEXTS,
        "a",
        "a a",
    ]
    scored = [
        score_quality(documents(batch).coalesce(1), model)
        for batch in (texts, texts[::-1])
    ]
    scores, reversed_scores = (
        [row.quality_score for row in sorted(df.collect())] for df in scored
    )
    assert scores == reversed_scores[::-1] and all(0 <= score <= 1 for score in scores)
    assert scores[0] > 0.5 and scores[1] < scores[0] and scores[2] == scores[3]


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(None, 1), (0, None), (1, 7), (99, 0)], 0.5),
        ([(0, 1), (0, 1), (1, 1), (2, 1)], 0.8),
        ([(0, 0), (1, 0), (2, 0)], 0.2),
    ],
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(
    table, documents, labels, expected
):
    docs = documents(["one text", "two text", "six text", None])
    model = fit_quality_model(docs, table(LABELS_SCHEMA, labels))
    assert score_quality(docs, model).first().quality_score == pytest.approx(
        expected, abs=0.02
    )


def test_query_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    docs, labels = (
        read_corpus(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    scored, scored_flipped = (
        queries.document_quality(spark, path) for path in (medium_dir, str(tmp_path))
    )
    assert sorted(scored.collect()) == sorted(scored_flipped.collect())
    assert scored.count() == docs.count()
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
