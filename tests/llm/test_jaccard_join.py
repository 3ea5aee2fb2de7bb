"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.batches import lengths_to_offsets
from staycast.llm.components import find_connected_components
from staycast.llm.jaccard_join import jaccard_join
from staycast.llm.shingles import SimilarityRule, profile_texts
from staycast.llm.voronoi import BitSets, Region, split
from tests.llm.odd_texts import EDGE_CASE_TEXTS

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set:
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER)))
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {()}


def brute_force_jaccard_join(
    texts: list, rule: SimilarityRule
) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected ``classes`` and ``pairs`` rows by comparing all pairs of texts."""
    shingle_sets = [shingles(text, rule.words) for text in texts]
    doc_freq = Counter(
        shingle for text in set(texts) for shingle in shingles(text, rule.words)
    )
    group_keys = []
    for text, shingle_set in zip(texts, shingle_sets):
        shared = {shingle for shingle in shingle_set if doc_freq[shingle] > 1}
        can_group = shared and 100 * len(shared) >= rule.percent * (
            2 * len(shingle_set) - len(shared)
        )
        group_keys.append((shared, len(shingle_set)) if can_group else text or "")
    group_ids = [group_keys.index(key) for key in group_keys]
    roots, degrees, pairs = list(range(len(shingle_sets))), [0] * len(shingle_sets), []
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and 100 * intersection_size >= rule.percent * union_size:
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
            if (group_ids[left], group_ids[right]) == (left, right):
                pairs.append((left, right, intersection_size, union_size))
    return (
        list(
            zip(
                range(len(shingle_sets)),
                map(len, shingle_sets),
                roots,
                degrees,
                group_ids,
            )
        ),
        pairs,
    )


def make_chained_near_duplicates(count: int, seed: int, length: int = 60) -> list[str]:
    """Generate texts that each replace, delete or insert at most one word in a recent text."""
    rng = random.Random(seed)
    copies = [[f"w{rng.randrange(10**6)}" for _ in range(length)]]
    while len(copies) < count:
        words, pos = list(rng.choice(copies[-8:])), rng.randrange(length)
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
        copies.append(words)
    return [" ".join(words) for words in copies]


def make_near_duplicates(edit_counts: list[int], seed: int, length: int) -> list[str]:
    """Generate one copy of a base text per edit count, with up to that many word edits."""
    rng, copies = random.Random(seed), []
    for n_edits in edit_counts:
        words = [f"w{seed}-{i}" for i in range(length)]
        for pos in rng.sample(range(length), n_edits):
            words[pos : pos + rng.randrange(2)] = [
                f"x{rng.randrange(10**6)}"
            ] * rng.randrange(2)
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize(
    "rule, max_region", [(SimilarityRule(4, 85), 2048), (SimilarityRule(2, 70), 24)]
)
def test_classes_and_pairs_match_brute_force(
    documents, many_partitions, rule, max_region
):
    footer = " the same long line that every one of these texts ends with"
    texts = [
        text + footer
        for seed in range(4)
        for text in make_chained_near_duplicates(15 * seed + 2, seed)
    ]
    texts += [
        *make_chained_near_duplicates(90, 9),
        *EDGE_CASE_TEXTS,
        "TWICE  the\tsame ROW",
        "É",
        "é",
        "A",
        "a b",
    ]
    random.Random(0).shuffle(texts)
    join = jaccard_join(documents(texts), rule, max_region=max_region)
    classes, pairs = brute_force_jaccard_join(texts, rule)
    assert sorted(join.classes().collect()) == classes
    assert sorted(join.pairs().collect()) == pairs
    largest_size = (
        join.regions()
        .groupBy("centre", "path")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    assert largest_size <= max_region


def test_clusters_with_dense_cores_and_outliers_match_brute_force(documents):
    texts = make_near_duplicates([1] * 120 + [2, 3, 4, 6, 9] * 12, 1, 150)
    texts += make_near_duplicates([1, 3, 5, 7] * 20, 2, 100) + make_near_duplicates(
        [1] * 40, 3, 400
    )
    random.Random(0).shuffle(texts)
    join = jaccard_join(documents(texts), max_region=128)
    classes, _ = brute_force_jaccard_join(texts, SimilarityRule())
    assert 50 < join.cores(0.5).count() < join.gathered.count() - 50
    assert sorted(join.classes().collect()) == classes
    representative_ids = sorted(row.doc_id for row in join.representatives().collect())
    assert representative_ids == sorted({row[2] for row in classes})


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(documents):
    join = jaccard_join(documents(make_near_duplicates([2] * 6000, 0, 500)))
    assert join.texts.count() > 2048 and join.regions(join.cores(0.5)).isEmpty()
    result = join.classes().select("doc_id", "component_id", "n_links")
    assert sorted(result.collect()) == [(doc_id, 0, 5999) for doc_id in range(6000)]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(table):
    words = [f"w{i}" for i in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (20, 17, 14)
    )
    rows = [
        (7, full_text),
        (7, full_text),
        (None, at_threshold),
        (2, below_threshold),
        (2, "other"),
        (None, "alone"),
    ]
    rows += [(3, None), (3, None), (4, " ")]
    schema = "doc_id bigint, text string, identity string, node int"
    docs = table(schema, [(*row, "x", 1) for row in rows])
    join = jaccard_join(docs, SimilarityRule(1, 85))
    assert sorted(map(tuple, join.classes().drop("text_id").collect()), key=repr) == [
        (2, 1, 2, 0),
        (2, 14, 2, 0),
        (3, 0, 3, 0),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
        (7, 20, 7, 2),
        (7, 20, 7, 2),
        (None, 1, None, 0),
        (None, 17, 7, 2),
    ]
    representatives = sorted(map(tuple, join.representatives().collect()), key=repr)
    assert representatives == sorted(
        [(*row, "x", 1) for row in [rows[0], *rows[3:]]], key=repr
    )


@pytest.mark.parametrize("n_fillers, n_links", [(1, 29_999), (8, 0)])
def test_templated_pages_skip_pairwise_comparison(spark, n_fillers, n_links):
    template = F.lit(" ".join(f"w{i}" for i in range(44)))
    fillers = [F.concat("id", F.lit(f"-{i}")) for i in range(n_fillers)]
    pages = spark.range(30_000).withColumn("text", F.concat_ws(" ", template, *fillers))
    join = jaccard_join(pages, key="id")
    assert join.regions().isEmpty()
    result = join.classes().select("doc_id", "component_id", "n_links")
    assert sorted(result.collect()) == [
        (n, 0 if n_links else n, n_links) for n in range(30_000)
    ]


def test_empty_input_returns_empty_results(documents):
    join = jaccard_join(documents([]))
    assert (
        join.classes().isEmpty()
        and join.pairs().isEmpty()
        and join.representatives().isEmpty()
    )


def test_profiles_are_independent_of_shard_and_bucket_counts(documents):
    docs = documents(
        [text for seed in range(9) for text in make_chained_near_duplicates(5, seed)]
    )
    few_shards, many_shards = (
        profile_texts(docs, SimilarityRule(), size).collect() for size in (0, 1 << 30)
    )
    assert sorted(few_shards) == sorted(many_shards)


def test_split_emits_each_matching_pair_once_and_prunes_most_others():
    shingle_sets = [
        shingles(text, 2) for text in make_chained_near_duplicates(400, 1, length=30)
    ]
    hashes = np.array([hash(shingle) for s in shingle_sets for shingle in s])
    bitsets = BitSets(hashes, lengths_to_offsets([len(s) for s in shingle_sets]))
    region = Region(np.arange(400))
    distances = bitsets.distances(region.rows, np.arange(50, 400, 100))
    candidates = []
    for left, right in split(region, distances, region.rows, 0.1).values():
        candidates += (
            combinations(left, 2)
            if right is None
            else [(a, b) for a in left for b in right]
        )
    distinct_pairs = {tuple(sorted(pair)) for pair in candidates}
    matching_pairs = np.argwhere(
        np.triu(bitsets.distances(region.rows, region.rows) <= 0.1, 1)
    )
    assert len(matching_pairs) and set(map(tuple, matching_pairs)) <= distinct_pairs
    assert len(distinct_pairs) == len(candidates) < region.n_pairs / 2


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    roots = dict(find_connected_components(table("a int, b int", edges)).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_query_matches_brute_force(spark, medium_dir, sample_texts):
    expected, _ = brute_force_jaccard_join(sample_texts, SimilarityRule(4, 85))
    assert sorted(queries.jaccard_classes(spark, medium_dir).collect()) == expected
