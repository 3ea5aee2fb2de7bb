"""Test that best-fit packing places every token once and respects source and cluster limits."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.packing import pack_best_fit, pack_documents

SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster int"


def assert_valid_packing(rows: list, capacity: int, max_per_source: int) -> float:
    """Assert that bins have no gaps, overflows or conflicts, and return the mean fill ratio."""
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        assert row.bin_offset == sum(chunk.n_tokens for chunk in bins[row.bin_id])
        assert row.bin_offset + row.n_tokens <= capacity
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        for col_name, limit in (("source", max_per_source), ("cluster", 1)):
            counts = Counter(
                chunk[col_name] for chunk in chunks if chunk[col_name] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return sum(row.n_tokens for row in rows) / capacity / len(bins)


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_successor_search_matches_brute_force(max_per_source):
    randrange = random.Random(max_per_source).randrange
    chunks = [
        (randrange(60), 1 << randrange(3), 1 << randrange(20)) for _ in range(400)
    ]
    bins, expected = defaultdict(list), []
    for size, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in bins.items()
            if (used := sum(chunk[0] for chunk in bin_chunks)) + size <= 100
            and sum(chunk[1] == source for chunk in bin_chunks) < max_per_source
            and all(chunk[2] != cluster for chunk in bin_chunks)
        ]
        neg_used, bin_id = min(candidates, default=(0, len(bins)))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_used))
    assert list(pack_best_fit(chunks, 100, max_per_source)) == expected


def test_skewed_sources_and_clusters_are_spread_across_shards(table):
    rng = random.Random(0)
    rows = [
        (n, rng.randrange(1, 300), f"s{n % 3 and n % 11}", n % 4 and n)
        for n in range(3000)
    ]
    docs = table(SCHEMA, rows + [(-1, 40, "s1", None)] * 1500)
    packed = pack_documents(docs, 128, 2, shard_pieces=500).collect()
    assert assert_valid_packing(packed, 128, 2) > 0.9
    assert max(Counter(row.bin_id >> 32 for row in packed).values()) < 600
    assert sorted(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed
    ) == sorted(
        (doc_id, start, min(n_tokens - start, 128))
        for doc_id, n_tokens, _, _ in docs.collect()
        for start in range(0, n_tokens, 128)
    )
    repacked = pack_documents(docs.repartition(5), 128, 2, shard_pieces=500).collect()
    assert Counter(repacked) == Counter(packed)


def test_handles_edge_case_rows(table):
    rows = [(None, 3, None, None)] * 2 + [
        (1, None, "a", 1),
        (2, -5, "a", 1),
        (3, 20, "b", 2),
    ]
    docs = table(SCHEMA, rows).withColumns(
        dict.fromkeys(["bin_id", "count", "shard"], F.lit("x"))
    )
    packed = pack_documents(docs, 10).collect()
    assert_valid_packing(packed, 10, 1)
    assert Counter((row.doc_id, row.repeat, row.n_tokens) for row in packed) == Counter(
        [(None, 0, 3), (None, 1, 3), (1, 0, 0), (2, 0, 0), (3, 0, 10), (3, 0, 10)]
    )
    assert len({row.bin_id for row in packed}) == 3
    assert pack_documents(table(SCHEMA, [])).isEmpty()


def test_query_packs_all_tokens_with_high_fill_ratio(spark, medium_dir):
    packed = queries.packed_sequences(spark, medium_dir)
    assert assert_valid_packing(packed.collect(), 2048, 1) > 0.97
    counts = queries.document_token_counts(spark, medium_dir).select(
        "doc_id", "n_tokens"
    )
    assert sorted(packed.groupBy("doc_id").sum("n_tokens").collect()) == sorted(
        counts.collect()
    )
