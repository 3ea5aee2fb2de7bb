"""Exact top-k inner-product search using columnar branch and bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed in one task, so neither side is broadcast. Within a task, candidates use a vertical
layout, with one row per dimension. Each query accumulates its scores a few dimensions at a time. By
Cauchy-Schwarz, the remaining dimensions add at most the product of the two suffix norms; candidates
whose upper bound is below the k-th best known score are pruned.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.llm.batches import flatten_lists

DIMENSIONS_PER_STEP = 16
# Norms are floating-point numbers, so bounds are widened by more than any rounding error.
_BOUND_SAFETY_FACTOR = 1 + 1e-9
_MAX_SCORE = 2.0**62
_MAX_TASKS = 100_000


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < _MAX_SCORE, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _to_vertical_layout(
    vectors: tuple[np.ndarray, np.ndarray], n_steps: int
) -> np.ndarray:
    """Return the vectors as a zero-padded array indexed by ``(step, dimension, vector)``."""
    values, offsets = vectors
    padded = np.zeros((len(offsets) - 1, n_steps * DIMENSIONS_PER_STEP), np.int64)
    padded[np.arange(padded.shape[1]) < np.diff(offsets)[:, None]] = values
    return np.ascontiguousarray(padded.T).reshape(
        n_steps, DIMENSIONS_PER_STEP, len(padded)
    )


def _compute_suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return an array whose row ``s`` holds each vector's norm from step ``s`` onward."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_top_k(
    query: np.ndarray,
    candidates: np.ndarray,
    norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` of the ``active`` candidate indices and their scores, highest first."""
    query_norms = _compute_suffix_norms(query[:, :, None])[:, 0] * _BOUND_SAFETY_FACTOR
    if query_norms[0] * norms[0].take(active).max(initial=0) >= _MAX_SCORE:
        raise OverflowError(
            "scores may not fit in 64 bits; quantize with a smaller scale"
        )
    scores = np.einsum("d,dn->n", query[0], candidates[0])[active]
    threshold = np.iinfo(np.int64).min
    for step in range(1, len(query)):
        if len(active) > k:
            # The full scores of the current top k give a lower bound on the k-th best score.
            current_top_k = np.argpartition(scores, -k)[-k:]
            suffix_scores = np.einsum(
                "sd,sdn->n", query[step:], candidates[step:, :, active[current_top_k]]
            )
            threshold = max(threshold, (scores[current_top_k] + suffix_scores).min())
            suffix_bounds = (query_norms[step] * norms[step].take(active)).astype(
                np.int64
            )
            unpruned = np.flatnonzero(scores + suffix_bounds >= threshold)
            active = active[unpruned]
            scores = scores[unpruned]
        scores += np.einsum(
            "d,dn->n", query[step], candidates[step].take(active, axis=1)
        )
    eligible = np.flatnonzero(scores >= threshold)
    top_indices = eligible[np.argsort(-scores[eligible], kind="stable")[:k]]
    return active[top_indices], scores[top_indices]


def _search_block(
    k: int, exclude_self: bool, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    if len(candidate_ids) and len(query_ids):
        sides = flatten_lists(queries["vector"]), flatten_lists(candidates["vector"])
        n_dims = max(1, *(np.diff(offsets).max() for _, offsets in sides))
        query_vectors, candidate_vectors = (
            _to_vertical_layout(side, math.ceil(n_dims / DIMENSIONS_PER_STEP))
            for side in sides
        )
        norms = _compute_suffix_norms(candidate_vectors)
        for i, query_id in enumerate(query_ids):
            active = (
                np.flatnonzero(candidate_ids != query_id)
                if exclude_self
                else np.arange(len(candidate_ids))
            )
            top_indices, scores = _search_top_k(
                query_vectors[:, :, i].copy(), candidate_vectors, norms, active, k
            )
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        candidate_ids[top_indices],
                        scores,
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _deduplicate_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        named(id_col).cast("bigint"), named(vector_col).cast("array<bigint>")
    )
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    return (
        vectors_df.toDF("id", "vector").filter(is_valid).groupBy("id", "vector").count()
    )


def _partition_and_replicate(
    df: DataFrame, n_blocks: int, stride: int, cell_offsets: Column
) -> DataFrame:
    """Hash each row into a block and replicate it to every grid cell of that block."""
    block = F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks))
    replicated_df = df.select(
        "id", "vector", block.alias("block"), F.explode(cell_offsets).alias("other")
    )
    return replicated_df.selectExpr(
        "id", "vector", f"int(block * {stride} + other) AS cell"
    )


def top_k_inner_product(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Vectors are integer arrays (see ``quantize``), so scores are exact; ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and short vectors are zero-padded.
    ``exclude_self`` skips candidates with the same id as the query. Duplicate candidate rows are
    ranked separately; duplicate queries are deduplicated, and different queries with the same id
    share a ranking. Other columns are ignored, and the result is empty if either input is empty.
    Vectors whose scores might exceed 62 bits raise an error instead of silently overflowing.

    Each task holds about ``block_rows`` vectors from each side. Each side is shuffled once per
    block of the other, so make blocks as large as memory allows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_query_blocks, n_candidate_blocks = (
        df.count() // block_rows + 1 for df in (queries_df, candidates_df)
    )
    # At most k duplicates of a row can appear in the top k.
    repeats = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    candidate_vectors_df = _deduplicate_vectors(
        candidates_df, id_col, vector_col
    ).withColumn("repeat", repeats)
    query_vectors_df = _deduplicate_vectors(queries_df, id_col, vector_col)

    n_cells = n_query_blocks * n_candidate_blocks
    query_vectors_df = _partition_and_replicate(
        query_vectors_df,
        n_query_blocks,
        n_candidate_blocks,
        F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1)),
    )
    candidate_vectors_df = _partition_and_replicate(
        candidate_vectors_df,
        n_candidate_blocks,
        1,
        F.sequence(F.lit(0), F.lit(n_cells - 1), F.lit(n_candidate_blocks)),
    )
    # Cells are small but compute-heavy, so hash partitioning and AQE coalescing would cause skew.
    n_partitions = min(n_cells, _MAX_TASKS)
    local_top_k_df = (
        query_vectors_df.repartitionById(n_partitions, "cell")
        .groupBy("cell")
        .cogroup(
            candidate_vectors_df.repartitionById(n_partitions, "cell").groupBy("cell")
        )
        .applyInArrow(
            lambda left, right: _search_block(k, exclude_self, left, right),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = local_top_k_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
