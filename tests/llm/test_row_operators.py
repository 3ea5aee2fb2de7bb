"""Test that operators that add columns preserve all rows and unrelated input columns."""

import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.fingerprints import fingerprint_documents
from staycast.llm.language import fit_language_model, identify_languages
from staycast.llm.main_text import TokenWeights, extract_main_text
from staycast.llm.pseudonyms import pseudonymize
from staycast.llm.quality import fit_quality_model, score_quality
from staycast.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_sentencepiece_model,
)
from staycast.llm.tables import resolve_tokenizer_path
from staycast.llm.token_counts import count_tokens, load_byte_bpe, prefix_counts
from tests.support import physical_plan

OPERATOR_NAMES = [
    "pieces",
    "counts",
    "language",
    "quality",
    "main_text",
    "fingerprint",
    "pseudonyms",
]


@pytest.fixture(scope="module")
def operators(table):
    sp_model = load_sentencepiece_model(
        resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    vocabulary = load_byte_bpe(resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE))
    rows = [(1, "the and of", "en", 1), (2, "der die das!!", "de", 0)]
    train_docs = table("doc_id bigint, text string, lang string, quality int", rows)
    train_docs = train_docs.withColumns(
        dict.fromkeys(["key", "label", "weight", "draw"], F.lit("other"))
    )
    language_model = fit_language_model(train_docs, steps=5)
    quality_model = fit_quality_model(train_docs, train_docs)
    return {
        "pieces": lambda docs: decode_pieces(encode_pieces(docs, sp_model), sp_model),
        "counts": lambda docs: count_tokens(
            prefix_counts(docs, vocabulary), vocabulary
        ),
        "language": lambda docs: identify_languages(docs, language_model),
        "quality": lambda docs: score_quality(docs, quality_model),
        "main_text": lambda docs: extract_main_text(
            docs, TokenWeights(), "text", "article"
        ),
        "fingerprint": fingerprint_documents,
        "pseudonyms": lambda docs: pseudonymize(docs, "made-up secret"),
    }


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_overwrites_only_output_columns(operators, documents, name):
    docs = documents(["some text", None])
    baseline = operators[name](docs)
    extra_cols = ["fields", "_fields", "value", "at", "x", "a.b"]
    wide_docs = docs.withColumns(
        dict.fromkeys([*baseline.columns[2:], *extra_cols], F.lit("mine"))
    )
    result = operators[name](wide_docs)
    assert result.columns == wide_docs.columns
    assert result.collect() == [
        (*row, *["mine"] * len(extra_cols)) for row in baseline.collect()
    ]


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_handles_empty_input_and_invalid_utf8(operators, documents, table, name):
    assert operators[name](documents([])).collect() == []
    # Deliberately invalid UTF-8.
    malformed_docs = table("raw binary", [(b"caf\xe9 1 \xff",)]).selectExpr(
        "string(raw) AS text"
    )
    assert len(operators[name](malformed_docs).drop("text").collect()) == 1


def test_filter_on_output_column_evaluates_udf_once(operators, documents):
    filtered = operators["language"](documents(["some text"])).filter(
        "lang_score > 0.5"
    )
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
