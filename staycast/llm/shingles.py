"""Shingle sets and prefix filtering, based on exact corpus-wide shingle frequencies.

With each set sorted by ascending frequency, two sets with Jaccard similarity ``t`` must share a
shingle in the first ``1 - t`` fraction of each. Most documents have only unique shingles in that
prefix, so they cannot match any other document.

Distinct texts are hash-partitioned into shards, and shingles into buckets, both of bounded size.
Each shard sends each bucket its partial counts as two arrays and receives the totals greater than
one. A shingle that occurs in every document therefore costs one entry per shard, and no document
ids are shuffled.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.batches import (
    combine_hashes,
    flatten_lists,
    hash_words,
    build_list_array,
    lengths_to_offsets,
    sorted_distinct,
    split_words,
)

SHARD_BYTES = 4 << 20
_BUCKET_TEXT_BYTES = 16 << 20
_COUNTS_SCHEMA = "bucket bigint, shard bigint, keys array<int>, counts array<int>"
_PROFILES_SCHEMA = (
    "digest binary, family binary, n_shingles bigint, n_rarest bigint, "
    "rare array<bigint>, shingles array<bigint>"
)
_MAX_COUNT = (1 << 31) - 1


@dataclass(frozen=True)
class SimilarityRule:
    """Match texts whose ``words``-word shingle sets have Jaccard similarity >= ``percent`` %."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts."""
        return 1 - self.percent / 100


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    shingles = np.zeros_like(hashes)
    for step in range(shingle_size):
        extended = combine_hashes(shingles, np.roll(hashes, -step))
        shingles = np.where(words_remaining > step, extended, shingles)
    shingle_sets = [
        sorted_distinct(
            shingles[start : max(end - shingle_size + 1, min(start + 1, end))]
        )
        for start, end in pairwise(offsets.tolist())
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(s) for s in shingle_sets]
    )


def _get_shard_texts(shard: pa.Table) -> pa.Array:
    return pc.list_flatten(shard["texts"]).combine_chunks()


def _compute_frequency_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Truncate hashes to a bucket id plus 32 bits. Collisions only overestimate frequencies."""
    return shingles >> np.uint64(32 - bucket_bits)


def _count_shard_shingles(
    shingle_size: int, bucket_bits: int, shard: pa.Table
) -> pa.Table:
    shingles, _ = compute_shingle_sets(_get_shard_texts(shard), shingle_size)
    keys, counts = np.unique(
        _compute_frequency_keys(shingles, bucket_bits), return_counts=True
    )
    buckets, lengths = np.unique(keys >> 32, return_counts=True)
    columns = {
        "bucket": buckets.astype(np.int64),
        "shard": np.full(len(buckets), shard["shard"][0].as_py()),
        "keys": build_list_array(keys.astype(np.int32), lengths_to_offsets(lengths)),
        "counts": build_list_array(
            counts.astype(np.int32), lengths_to_offsets(lengths)
        ),
    }
    return pa.table(columns)


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = flatten_lists(bucket["keys"])
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse, flatten_lists(bucket["counts"])[0]), _MAX_COUNT
    )[inverse]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    list_columns = build_list_array(keys[is_shared], offsets), build_list_array(
        totals[is_shared].astype(np.int32), offsets
    )
    return pa.table(
        [bucket["bucket"], bucket["shard"], *list_columns], bucket.column_names
    )


def _lookup_corpus_counts(
    shingles: np.ndarray, bucket_bits: int, totals: pa.Table
) -> np.ndarray:
    totals = totals.sort_by("bucket")
    low_bits, offsets = flatten_lists(totals["keys"])
    high_bits = np.repeat(
        totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    shared_keys = pa.array(high_bits << 32 | low_bits.view(np.uint32))
    indices = pc.index_in(
        _compute_frequency_keys(shingles, bucket_bits), value_set=shared_keys
    )
    return np.append(flatten_lists(totals["counts"])[0], 1)[
        indices.fill_null(-1).to_numpy()
    ]


def _build_shard_profiles(
    rule: SimilarityRule, bucket_bits: int, shard: pa.Table, totals: pa.Table
) -> pa.Table:
    texts = _get_shard_texts(shard)
    shingles, offsets = compute_shingle_sets(texts, rule.words)
    counts = _lookup_corpus_counts(shingles, bucket_bits, totals)
    sizes = np.diff(offsets)
    n_unique = np.diff(lengths_to_offsets(counts == 1)[offsets])
    prefix_lengths = sizes * (100 - rule.percent) // 100 + 1
    # A shorter prefix suffices when the other set is at least as large (Xiao et al., 2008).
    n_rarest = sizes * (100 - rule.percent) // (100 + rule.percent) + 1 - n_unique

    digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
    families = list(digests)
    rare_shingles = [None] * len(texts)
    shingle_sets = [None] * len(texts)
    for row in np.flatnonzero((n_unique < prefix_lengths) & (sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        shingle_sets[row] = shingles[span][
            np.argsort(counts[span], kind="stable")
        ].view(np.int64)
        rare_shingles[row] = shingle_sets[row][n_unique[row] : prefix_lengths[row]]
        if n_rarest[row] > 0:
            shared_bytes = shingle_sets[row][n_unique[row] :].tobytes()
            families[row] = hashlib.blake2s(
                shared_bytes, salt=n_unique[row].tobytes()
            ).digest()
    list_columns = [
        pa.array(column, pa.list_(pa.int64()))
        for column in (rare_shingles, shingle_sets)
    ]
    column_names = ["digest", "family", "n_shingles", "n_rarest", "rare", "shingles"]
    return pa.table([digests, families, sizes, n_rarest, *list_columns], column_names)


def profile_texts(
    texts_df: DataFrame, rule: SimilarityRule, total_bytes: int
) -> DataFrame:
    """Return one row per distinct ``text``, with its SHA-256 ``digest`` and ``n_shingles``.

    Match candidates also get their ``shingles`` and the ``rare`` prefix shingles. Any two matching
    texts share at least one ``rare`` shingle, which is among the first ``n_rarest`` of the smaller
    text.

    Matching texts that differ only in an equal number of shingles unique to each text get the same
    ``family``. Such texts (e.g. pages from one template) have identical matches with all others.
    """
    n_shards = max(
        total_bytes // SHARD_BYTES,
        texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_bits = (total_bytes // _BUCKET_TEXT_BYTES).bit_length()
    # Texts are deduplicated map-side before the shuffle, and both passes reuse the shuffle files.
    shards = (
        texts_df.groupBy(F.pmod(F.xxhash64("text"), F.lit(n_shards)).alias("shard"))
        .agg(F.collect_set("text").alias("texts"))
        .groupBy("shard")
    )
    counts_df = shards.applyInArrow(
        lambda shard: _count_shard_shingles(rule.words, bucket_bits, shard),
        _COUNTS_SCHEMA,
    )
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket_counts, _COUNTS_SCHEMA
    )
    return shards.cogroup(totals_df.groupBy("shard")).applyInArrow(
        lambda shard, totals: _build_shard_profiles(rule, bucket_bits, shard, totals),
        _PROFILES_SCHEMA,
    )
