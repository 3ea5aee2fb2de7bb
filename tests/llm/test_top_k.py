"""Test branch-and-bound top-k inner product search against brute-force scoring."""

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.queries_sql import NEAREST_EMBEDDINGS
from staycast.llm.top_k import quantize, top_k_inner_product

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(query_rows: list, candidate_rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector) for vec_id, vector in candidate_rows if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "width, spread, block_rows", [(64, 90, 8192), (70, 1, 64), (5, 2, 100)]
)
def test_matches_brute_force_with_ties(table, width, spread, block_rows):
    vectors = np.random.default_rng(width).integers(-spread, spread + 1, (400, width))
    vectors[::3], vectors[20] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    inputs = table(SCHEMA, rows[::20]), table(SCHEMA, rows)
    result = top_k_inner_product(*inputs, 5, block_rows=block_rows)
    assert sorted(result.collect()) == brute_force_top_k(rows[::20], rows, 5)


def test_scores_stay_exact_beyond_double_precision(table):
    rows = [(vec_id, [10**8] * 40 + [vec_id]) for vec_id in range(1, 30)]
    result = top_k_inner_product(table(SCHEMA, rows[:1]), table(SCHEMA, rows), 3)
    assert sorted(result.collect()) == brute_force_top_k(rows[:1], rows, 3)


def test_raises_on_int64_score_overflow(table):
    vectors = table(SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k_inner_product(vectors, vectors, 1).collect()


def test_single_large_vector_does_not_raise_overflow_error(table):
    rows = [(1, [2**40]), (2, [3])]
    result = top_k_inner_product(table(SCHEMA, rows), table(SCHEMA, rows), 1)
    assert sorted(result.collect()) == brute_force_top_k(rows, rows, 1)


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [1] * 40),
        (4, [1] * 40),
        (4, [1] * 40),
    ]
    vectors = table(SCHEMA, [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])])
    vectors = vectors.withColumns(
        dict.fromkeys(["id", "count", "score", "block"], F.lit("other"))
    )
    for k in (2, 9):
        result = top_k_inner_product(vectors, vectors, k)
        assert sorted(result.collect()) == brute_force_top_k(
            valid_rows[:4], valid_rows, k
        )
    assert top_k_inner_product(vectors, table(SCHEMA, []), 5).isEmpty()
    assert top_k_inner_product(table(SCHEMA, []), vectors, 5).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(table):
    df = table(
        "v array<float>", [([0.999, -0.001, None, float("nan"), float("-inf")],)]
    )
    assert df.select(quantize(F.col("v"))).first()[0] == [255, -1, None, None, None]


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.sql(NEAREST_EMBEDDINGS).fetchall())
    result = queries.nearest_embeddings(spark, medium_dir)
    assert sorted(result.collect()) == expected
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
