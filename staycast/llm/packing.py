"""Pack documents into training sequences using best-fit-decreasing bin packing with conflicts.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards of bounded
size, which spreads a skewed source or a large duplicate cluster across all shards. Each shard is
packed independently, longest chunk first. Bins are sorted by remaining capacity and track their
sources and duplicate clusters in bitmaps. Each chunk goes into the fullest bin that has enough
capacity and no conflict.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.scratch import stored

_PIECE_IDENTITY_COLUMNS = (
    "doc_id",
    "source",
    "cluster",
    "doc_tokens",
    "repeat",
    "token_start",
)


@dataclass
class _Bin:
    """A bin's conflict bitmaps. ``sources[n]`` marks sources with more than ``n`` chunks in it."""

    sources: list[int]
    clusters: int = 0

    def add(self, source_bit: int, cluster_bit: int) -> None:
        level = next(
            level
            for level, bitmap in enumerate(self.sources)
            if not bitmap & source_bit
        )
        self.sources[level] |= source_bit
        self.clusters |= cluster_bit


def pack_best_fit(
    chunks: Sequence[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each ``(size, source_bit, cluster_bit)`` chunk.

    Ties are broken by the lowest bin index.
    """
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size, source_bit, cluster_bit in chunks:
        for position in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            candidate = bins[bins_by_free_space[position][1]]
            if not (
                candidate.sources[-1] & source_bit or candidate.clusters & cluster_bit
            ):
                free_space, bin_index = bins_by_free_space.pop(position)
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_index].add(source_bit, cluster_bit)
        insort(bins_by_free_space, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def _bits(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in the shard as a single-bit mask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _pack_shard(capacity: int, max_per_source: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _PIECE_IDENTITY_COLUMNS),
        ]
    )
    sizes = shard["n_tokens"].to_pylist()
    chunks = list(zip(sizes, _bits(shard["source"]), _bits(shard["cluster"])))
    bin_indices, offsets = np.array(
        list(pack_best_fit(chunks, capacity, max_per_source))
    ).T
    bin_ids = shard["shard"].to_numpy() << 32 | bin_indices
    return shard.append_column("bin_id", [bin_ids]).append_column(
        "bin_offset", [offsets]
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 1,
    key: str = "doc_id",
    size: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster",
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens without dropping any tokens.

    A bin holds at most one chunk per ``cluster`` and ``max_per_source`` chunks per ``source``.
    Returns one row per chunk, with ``doc_id, source, cluster`` and its position in the document
    (``token_start, n_tokens``) and in its bin (``bin_id, bin_offset``). Other columns are ignored.

    Null sources and clusters never conflict, and rows with null ids are packed normally. A null,
    zero or negative size produces one empty chunk. Duplicate rows are all packed and distinguished
    by ``repeat``. Chunks of equal length are ordered by id, so the result does not depend on
    partitioning. Empty input produces empty output.
    """
    if capacity < 1 or max_per_source < 1:
        raise ValueError("capacity and max_per_source must be at least 1")
    n_tokens = F.greatest(named(size).cast("bigint"), F.lit(0))
    doc_sizes = docs.select(named(key), named(source), named(cluster), n_tokens).toDF(
        *_PIECE_IDENTITY_COLUMNS[:4]
    )
    doc_sizes = stored(doc_sizes, "document-sizes")
    last_token = F.greatest(F.col("doc_tokens") - 1, F.lit(0))
    (n_chunks,) = doc_sizes.agg(
        F.zeroifnull(F.sum(F.floor(last_token / capacity) + 1))
    ).first()

    chunks = (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .withColumn(
            "token_start", F.explode(F.sequence(F.lit(0), last_token, F.lit(capacity)))
        )
        .select(
            *_PIECE_IDENTITY_COLUMNS,
            F.least(F.col("doc_tokens") - F.col("token_start"), F.lit(capacity)).alias(
                "n_tokens"
            ),
            F.pmod(
                F.xxhash64(*_PIECE_IDENTITY_COLUMNS),
                F.lit(n_chunks // shard_pieces + 1),
            ).alias("shard"),
        )
    )
    bin_columns = {
        name: F.lit(None).cast("bigint") for name in ("bin_id", "bin_offset")
    }
    packed = chunks.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(capacity, max_per_source, shard),
        chunks.withColumns(bin_columns).schema,
    )
    return packed.drop("shard", "doc_tokens")
