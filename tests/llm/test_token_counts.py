"""Test the token count of every prefix against the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staycast.errors import InputError
from staycast.llm import queries
from staycast.llm.tables import resolve_tokenizer_path
from staycast.llm.token_counts import (
    MAX_VECTORIZED_STEPS,
    count_tokens,
    load_byte_bpe,
    longest_prefix_length,
    prefix_counts,
    count_prefix_tokens,
)
from tests.llm.odd_texts import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *" \n\t 'sltrevdm1!é日😀<",
    "  ",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
    "|>",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_bpe(resolve_tokenizer_path(queries.BYTE_VOCABULARY_FILE))


def _random_text(fragments, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(fragments, k=length))


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS[:-1],
        [_random_text(TEXT_FRAGMENTS, seed % 14, seed) for seed in range(3000)],
        [unit * 150 for unit in (" ", "a", "ab", "-", "=", "\n", "0", "ÃÂ")],
        [
            "a" * 700,
            *(
                _random_text("etaoinsé", MAX_VECTORIZED_STEPS + n, n)
                for n in (-80, 0, 200)
            ),
        ],
    ],
    ids=["odd", "noise", "tied_merges", "overlong_words"],
)
def test_prefix_counts_match_encoding_each_prefix(documents, vocabulary, count, texts):
    for row in prefix_counts(documents(texts), vocabulary).collect():
        text = row.text or ""
        assert row.prefix_counts == [
            count(text[: end + 1]) for end in range(len(text))
        ], text


@pytest.mark.parametrize("budget", [0, 1, 2, 7])
def test_budget_lookups_match_brute_force(documents, vocabulary, count, budget):
    docs = documents([*EDGE_CASE_TEXTS[:-1], " international organization", "😀"])
    counts_col = F.col("prefix_counts")
    result = count_tokens(prefix_counts(docs, vocabulary), vocabulary, budget).select(
        "text",
        "fitting_chars",
        longest_prefix_length(counts_col, budget),
        count_prefix_tokens(counts_col, budget),
    )
    for text, fitting_chars, prefix_length, prefix_tokens in result.fillna(
        ""
    ).collect():
        max_length = max(
            end for end in range(len(text) + 1) if count(text[:end]) <= budget
        )
        assert (fitting_chars, prefix_length, prefix_tokens) == (
            max_length,
            max_length,
            count(text[:budget]),
        )


def test_long_texts_and_words_are_counted_without_truncation(
    documents, vocabulary, count
):
    texts = [*EDGE_CASE_TEXTS, "=" * 100_001, _random_text("etaoinshr", 100_000, 0)]
    rows = sorted(count_tokens(documents(texts), vocabulary).collect())
    assert [row.n_tokens for row in rows] == [count(text) for text in texts]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InputError):
        load_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_query_counts_tokens_for_every_document(spark, medium_dir, sample_texts, count):
    rows = sorted(
        queries.document_token_counts(spark, medium_dir).drop("fitting_chars").collect()
    )
    assert rows == [
        (doc_id, len(text.encode()), count(text), count(text) > 512)
        for doc_id, text in enumerate(sample_texts)
    ]
