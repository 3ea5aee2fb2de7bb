"""Test encoding and decoding against the sentencepiece library."""

import hashlib
import random

import pytest
import sentencepiece

from staycast.llm import queries
from staycast.llm.sentence_pieces import (
    MAX_ROUNDS,
    decode_pieces,
    encode_pieces,
    load_sentencepiece_model,
)
from staycast.llm.tables import resolve_tokenizer_path
from tests.llm.odd_texts import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_sentencepiece_model(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


def _random_text(alphabet, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.mark.parametrize(
    "texts",
    [
        EDGE_CASE_TEXTS,
        ["▁a ▁ ▁▁b", "<s> </s> <unk> <0x41>"],
        [
            unit * count
            for unit in (" ", "a", "ab", "-", " a")
            for count in range(1, 70)
        ],
        [_random_text("ab e ▁\n-é日😀t1", seed % 60, seed) for seed in range(2000)],
        [
            " " * 50_000,
            "a" * 50_001,
            *(_random_text("etaoin", MAX_ROUNDS + n, n) for n in (-1, 0, 9000)),
        ],
    ],
    ids=["odd", "marks", "tied_pairs", "noise", "overlong_words"],
)
def test_encode_and_decode_match_sentencepiece(documents, model, library, texts):
    rows = sorted(
        decode_pieces(encode_pieces(documents(texts), model), model).collect()
    )
    expected = [library.encode(text or "") for text in texts]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [library.decode(ids) for ids in expected]


def test_decoding_arbitrary_id_sequences_matches_sentencepiece(table, model, library):
    # Control and unknown IDs, word-initial pieces, and bytes that can form invalid UTF-8.
    id_pool = [0, 1, 2, 264, 28705, 259, 262]
    id_pool += [3 + byte for byte in b" a\xe2\x96\x81\xc3\xa9\xf0\xed\xa0"]
    sequences = [
        random.Random(seed).choices(id_pool, k=seed % 9) for seed in range(3000)
    ]
    result = decode_pieces(
        table("n int, token_ids array<int>", list(enumerate(sequences))), model
    )
    assert [row.decoded for row in sorted(result.collect())] == [
        library.decode(ids) for ids in sequences
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(table, model, library):
    df = table(
        "n int, token_ids array<bigint>", [(0, None), (1, [None]), (2, [-1, 10**12])]
    )
    decoded = [row.decoded for row in sorted(decode_pieces(df, model).collect())]
    assert decoded == ["", library.decode([0]), library.decode([0, 0])]


def test_query_returns_round_trip_hashes_for_every_document(
    spark, medium_dir, sample_texts, library
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in enumerate(library.encode(sample_texts))
    ]
    assert (
        sorted(queries.sentence_piece_round_trip(spark, medium_dir).collect())
        == expected
    )
