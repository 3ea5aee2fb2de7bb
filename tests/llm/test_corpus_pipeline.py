"""Test the output and edge-case handling of each corpus pipeline stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staycast.llm.queries import SECRET_CONFIG_KEY
from staycast.llm.shingles import SimilarityRule
from staycast.llm.tables import SCHEMAS, read_corpus
from staycast.scratch import stored
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_packing import assert_valid_packing


@pytest.fixture(autouse=True)
def secret(set_conf):
    set_conf(SECRET_CONFIG_KEY, "made-up secret")


def test_each_stage_applies_its_transformation(spark, medium_dir):
    docs = read_corpus(spark, medium_dir, "documents")
    input_dtypes, stage_texts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, medium_dir), name)
        assert docs.dtypes == input_dtypes
        stage_texts.append(dict(sorted(docs.select("doc_id", "text").collect())))
    high_quality, identified, deduped, pseudonymized = stage_texts

    labels = read_corpus(spark, medium_dir, "labels").collect()
    assert sum(
        (row.doc_id in high_quality) != row.quality for row in labels
    ) <= 0.01 * len(labels)
    assert identified.items() <= high_quality.items() and len(identified) >= 0.99 * len(
        high_quality
    )
    classes, _ = brute_force_jaccard_join(
        list(identified.values()), SimilarityRule(5, 80)
    )
    assert list(deduped) == [
        doc_id for doc_id, row in zip(identified, classes) if row[0] == row[2]
    ]
    assert pseudonymized.keys() == deduped.keys()
    assert all(
        pseudonymized[doc_id] != text for doc_id, text in deduped.items() if "@" in text
    )

    packed = corpus_pipeline.run(spark, medium_dir).collect()
    assert {row.doc_id for row in packed} == set(deduped)
    assert assert_valid_packing(packed, 2048, 1) > 0.95


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_edge_cases_column_collisions_and_empty_input(
    spark, small_dir, table, name, stage
):
    rows = [(-i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    docs = table(
        SCHEMAS["documents"], [*rows, rows[4], (None, "no id", None, None, None)]
    )
    extra_cols = [
        "quality_score",
        "lang_pred",
        "pseudonyms",
        "n_tokens",
        "cluster",
        "digest",
    ]
    docs = docs.withColumns(dict.fromkeys(extra_cols, F.lit("other")))
    result = stage(spark, docs, small_dir)
    if name == "best_fit_packing":
        result = result.filter("token_start = 0")
    else:
        assert result.columns == corpus_pipeline.COLUMNS
    n_dropped = {"language_id": 5, "near_duplicates": 2}.get(name, 0)
    assert len(result.collect()) == docs.count() - n_dropped
    assert stage(spark, docs.limit(0), small_dir).collect() == []
