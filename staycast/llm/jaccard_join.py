"""An exact n-gram Jaccard self-join, implemented as a metric-space join over Voronoi regions.

1. Unrelated texts are all at distance 1, so a pivot cannot separate texts far from it. The corpus
   is therefore first blocked into neighbourhoods: texts sharing a rare shingle (see ``shingles``)
   are grouped under the most central one. Linked texts always share a neighbourhood. A dense group
   near the centre forms a core and skips pairwise comparison (see ``neighbourhoods``).
2. Pivots partition each neighbourhood into Voronoi regions, and windows replicate the texts near a
   boundary (see ``voronoi``). This repeats across the cluster until every region fits in a task,
   and then within the task until few candidate pairs remain.
3. Each region emits a link count and one edge per text instead of all pairs. The connected
   components of those edges are the duplicate clusters.

A family (a group of identical or interchangeable texts) is processed as a single text, regardless
of its size. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.functions.scalars import named
from staycast.llm.batches import flatten_lists
from staycast.llm.columns import WORD_PATTERN, get_unused_column_name, sanitize_text
from staycast.llm.components import find_connected_components
from staycast.llm.neighbourhoods import (
    BOTH_SIDES,
    LEFT,
    RIGHT,
    find_cores,
    find_neighbourhoods,
    build_initial_regions,
)
from staycast.llm.shingles import SimilarityRule, profile_texts
from staycast.llm.voronoi import (
    NUM_PIVOTS,
    MAX_REMAINING_PAIR_FRACTION,
    BitSets,
    Region,
    find_links,
    split,
)
from staycast.operators.bounded import broadcast_if_small
from staycast.operators.skew import join_salted
from staycast.scratch import stored

_REGION_KEYS = ["centre", "path"]
_PASSTHROUGH_COLUMNS = ["centre", "node", "copies", "shingles", "earlier"]
_SIDE_LOAD_COLUMNS = ["left_load", "right_load"]
# Two hash buckets, each this fraction of the region size limit, almost always fit in one region.
_GROUP_LOAD_FRACTION = 0.4
# A long text counts as several towards a region's load, but _MIN_REGION_SIZE texts always fit.
_SHINGLES_PER_TEXT = 512
_MIN_REGION_SIZE = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _text_digest(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def _aggregate_families(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one profile per family, with its row count and its first row's id and digest."""
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    family_stats = rows.groupBy("family").agg(
        first_row.alias("first"), F.count("*").alias("copies")
    )
    surrogate_key = F.monotonically_increasing_id().alias("number")
    node = F.struct(
        "first.unnamed", F.col("first.doc_id").alias("first_id"), surrogate_key
    )
    families = (
        profiles.drop("digest").dropDuplicates(["family"]).join(family_stats, "family")
    )
    return families.withColumns({"node": node, "digest": F.col("first.digest")}).drop(
        "first"
    )


def _build_region(members: pa.Table) -> Region:
    sides = members["side"].to_numpy()
    if BOTH_SIDES in sides:
        return Region(np.arange(len(sides)))
    return Region(np.flatnonzero(sides == LEFT), np.flatnonzero(sides == RIGHT))


def _split_batch(radius: float, members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Assign a batch of region members to subregions and record the fraction of unpruned pairs."""
    region = _build_region(members)
    shingle_chunks = (
        members["shingles"].chunks + pivots.sort_by("slot")["shingles"].chunks
    )
    shingle_sets = BitSets(*flatten_lists(pa.chunked_array(shingle_chunks)))
    distances = shingle_sets.distances(
        region.rows, len(members) + np.arange(len(pivots))
    )
    subregions = split(
        region, distances, members["draw"].to_numpy()[region.rows], radius
    )
    unpruned = (sum(subregion.n_pairs for subregion in subregions.values()) + 1) / (
        region.n_pairs + 1
    )

    tables = []
    for name, subregion in subregions.items():
        for side, rows in zip(
            (BOTH_SIDES,) if subregion.right is None else (LEFT, RIGHT), subregion
        ):
            columns = {
                column: members[column].take(rows) for column in _PASSTHROUGH_COLUMNS
            }
            columns["path"] = pc.binary_join_element_wise(
                members["path"].take(rows), name, "/"
            )
            columns |= {
                "side": np.full(len(rows), side),
                "unpruned": np.full(len(rows), unpruned),
            }
            tables.append(pa.table(columns))
    return pa.concat_tables(tables).combine_chunks()


def _split_by_pivots(members: DataFrame, radius: float, max_region: int) -> DataFrame:
    """Split regions in batches based on their ``load``, replicating the pivots to each batch."""
    n_batches = F.ceil(F.col("load") / max_region)
    pivots = (
        members.groupBy(
            *_REGION_KEYS, "load", F.pmod("draw", F.lit(NUM_PIVOTS)).alias("slot")
        )
        .agg(F.min_by("shingles", F.struct("draw", "node")).alias("shingles"))
        .withColumn("batch", F.explode(F.sequence(F.lit(0), n_batches - 1)))
    )
    return (
        members.withColumn("batch", F.pmod(F.xxhash64("draw"), n_batches))
        .groupBy(*_REGION_KEYS, "batch")
        .cogroup(pivots.toDF(*pivots.columns).groupBy(*_REGION_KEYS, "batch"))
        .applyInArrow(
            lambda batch, batch_pivots: _split_batch(radius, batch, batch_pivots),
            members.select(*_PASSTHROUGH_COLUMNS, "path", "side", "unpruned").schema,
        )
    )


def _split_evenly(members: DataFrame, max_region: int) -> DataFrame:
    """Hash each side into buckets and create a region for each pair of buckets to compare."""
    side = F.col("side")
    n_left, n_right = (
        F.ceil(F.col(load) / (_GROUP_LOAD_FRACTION * max_region))
        for load in _SIDE_LOAD_COLUMNS
    )
    bucket = F.pmod("draw", F.when(side == RIGHT, n_right).otherwise(n_left))
    other_buckets = F.sequence(
        F.lit(0), F.when(side == RIGHT, n_left).otherwise(n_right) - 1
    )
    other_bucket = F.col("other")
    is_left = (side == LEFT) | ((side == BOTH_SIDES) & (bucket < other_bucket))
    is_right = (side == RIGHT) | ((side == BOTH_SIDES) & (bucket > other_bucket))
    name = F.when(is_right, F.concat_ws("-", other_bucket, bucket)).otherwise(
        F.concat_ws("-", bucket, other_bucket)
    )
    return members.withColumn("other", F.explode(other_buckets)).select(
        *_PASSTHROUGH_COLUMNS,
        F.concat_ws("/", "path", name).alias("path"),
        F.when(is_left, LEFT).when(is_right, RIGHT).otherwise(side).alias("side"),
        F.lit(1.0).alias("unpruned"),
    )


def _split_oversized_regions(
    members: DataFrame, radius: float, max_region: int
) -> DataFrame:
    """Split regions iteratively until each fits in a task.

    Falls back to hash bucketing once nearly all texts lie in the boundary windows or one side fits
    in a single bucket, since more pivots would only increase replication.
    """
    max_text_load = F.lit(max_region // _MIN_REGION_SIZE)
    text_load = F.least(F.ceil(F.size("shingles") / _SHINGLES_PER_TEXT), max_text_load)
    side_loads = [
        F.sum(F.when(F.col("side").isin(side, BOTH_SIDES), text_load)).alias(name)
        for name, side in zip(_SIDE_LOAD_COLUMNS, (LEFT, RIGHT))
    ]
    both_sides_large = F.least(*side_loads) > _GROUP_LOAD_FRACTION * max_region
    use_pivots = (
        both_sides_large & (F.avg("unpruned") <= MAX_REMAINING_PAIR_FRACTION)
    ).alias("pivots_pay")
    members = members.withColumn("unpruned", F.lit(0.0))
    completed = []
    while True:
        members = stored(members, "regions")
        loads = members.groupBy(*_REGION_KEYS).agg(
            F.sum(text_load).alias("load"), *side_loads, use_pivots
        )
        oversized = broadcast_if_small(loads.filter(F.col("load") > max_region))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(members.join(oversized, _REGION_KEYS, "left_anti"))
        # Drop regions with an empty side, which have no pairs to compare.
        members = members.join(
            oversized.dropna(subset=_SIDE_LOAD_COLUMNS), _REGION_KEYS
        )
        members = members.withColumn("draw", F.xxhash64("node", *_REGION_KEYS))
        pivot_regions = _split_by_pivots(
            members.filter("pivots_pay"), radius, max_region
        )
        members = pivot_regions.unionByName(
            _split_evenly(members.filter("NOT pivots_pay"), max_region)
        )


def _find_deduplicated_links(
    rule: SimilarityRule, members: pa.Table, shingle_sets: BitSets
) -> Iterator[tuple]:
    """Yield a region's links, excluding those covered by an earlier neighbourhood or a core."""
    earlier_sets = BitSets(*flatten_lists(members["earlier"]))
    for row, matches in find_links(shingle_sets, _build_region(members), rule):
        yield row, matches[earlier_sets.overlaps(row, matches)[0] == 0]


def _sort_by_node(members: pa.Table) -> pa.Table:
    nodes = pa.Table.from_struct_array(members["node"])
    sort_keys = [(name, "ascending") for name in nodes.column_names]
    return members.take(pc.sort_indices(nodes, sort_keys))


def _summarize_region(rule: SimilarityRule, members: pa.Table) -> pa.Table:
    members = _sort_by_node(members)
    copies = members["copies"].to_numpy()
    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    for row, matches in _find_deduplicated_links(
        rule, members, BitSets(*flatten_lists(members["shingles"]))
    ):
        link_counts[row] += copies[matches].sum()
        link_counts[matches] += copies[row]
        merge_mask = np.zeros(len(members), bool)
        merge_mask[roots[matches]] = merge_mask[roots[row]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    summary = {
        "node": members["node"],
        "root": members["node"].take(roots),
        "links": link_counts,
    }
    return pa.table(summary).filter(link_counts > 0)


def _summarize_cores(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("hub").agg(F.sum("copies").alias("total"))
    members = join_salted(cores, totals, "hub")
    return members.selectExpr("node", "hub AS root", "total - copies AS links")


def _list_region_pairs(rule: SimilarityRule, members: pa.Table) -> pa.Table:
    members = _sort_by_node(members)
    shingle_sets = BitSets(*flatten_lists(members["shingles"]))
    pairs = [np.empty((4, 0), np.int64)]
    for row, matches in _find_deduplicated_links(rule, members, shingle_sets):
        endpoints = np.minimum(row, matches), np.maximum(row, matches)
        pairs.append(np.stack([*endpoints, *shingle_sets.overlaps(row, matches)]))
    left, right, intersection_sizes, union_sizes = np.hstack(pairs)
    ids = pc.struct_field(members["node"], "first_id")
    column_names = ["left_id", "right_id", "n_common", "n_either"]
    return pa.table(
        [ids.take(left), ids.take(right), intersection_sizes, union_sizes], column_names
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus blocked into neighbourhoods, from which join results are computed on demand.

    ``rows`` maps each document to its family. ``texts`` holds one text per family, whose ``node``
    sorts by the family's smallest id. ``gathered`` maps each text to its neighbourhoods.
    """

    docs: DataFrame
    key: str
    text: str
    rule: SimilarityRule
    max_region: int
    rows: DataFrame
    texts: DataFrame
    gathered: DataFrame

    def cores(self, radius_fraction: float) -> DataFrame:
        """Return texts within ``radius_fraction * radius`` of a large neighbourhood's centre."""
        max_distance_pct = radius_fraction * (100 - self.rule.percent)
        min_members = self.max_region // _MIN_REGION_SIZE
        return stored(
            find_cores(self.texts, self.gathered, max_distance_pct, min_members),
            "cores",
        )

    def regions(self, cores: DataFrame | None = None) -> DataFrame:
        """Return task-sized regions that cover every link not contained in a core."""
        members = build_initial_regions(self.texts, self.gathered, cores)
        return _split_oversized_regions(members, self.rule.radius, self.max_region)

    def _classified_texts(self, core_share: float) -> DataFrame:
        """Add each text's component ``root`` and ``links`` count.

        ``links`` is only accurate when ``core_share`` is at most 0.5.
        """
        rule, cores = self.rule, self.cores(core_share)
        regions = self.regions(cores)
        output_template = regions.selectExpr("node", "node AS root", "copies AS links")
        summaries = regions.groupBy(*_REGION_KEYS).applyInArrow(
            lambda members: _summarize_region(rule, members), output_template.schema
        )
        if not cores.isEmpty():
            summaries = summaries.unionByName(_summarize_cores(cores))
        summaries = stored(summaries, "links")
        return (
            self.texts.drop("rare", "shingles")
            .join(
                summaries.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(
                find_connected_components(summaries.select("node", "root")),
                "node",
                "left",
            )
            .withColumn("root", F.coalesce("root", "node"))
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, n_links, text_id`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the
        other directly linked rows. ``text_id``, the family's smallest id, is used by ``pairs``.
        """
        has_words = F.col("n_shingles") > 0
        n_links = F.zeroifnull("links") + F.col("copies") - 1
        texts = self._classified_texts(core_share=0.5)
        return join_salted(self.rows.drop("digest"), texts, "family").select(
            "doc_id",
            "n_shingles",
            F.when(has_words, F.col("root.first_id"))
            .otherwise(F.col("doc_id"))
            .alias("component_id"),
            F.when(has_words, n_links).otherwise(0).alias("n_links"),
            F.col("node.first_id").alias("text_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of families once, as ``left_id, right_id, n_common, n_either``.

        A link applies to all members of both families. Members of the same family are also linked
        to each other if they contain words.
        """
        rule, regions = self.rule, self.regions()
        id_cols = [
            F.col("node.first_id").alias(name) for name in ("left_id", "right_id")
        ]
        size_cols = [F.col("copies").alias(name) for name in ("n_common", "n_either")]
        return regions.groupBy(*_REGION_KEYS).applyInArrow(
            lambda members: _list_region_pairs(rule, members),
            regions.select(*id_cols, *size_cols).schema,
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping each cluster's smallest id and all rows without words."""
        join_key = get_unused_column_name(self.docs, "identity")
        roots = self._classified_texts(core_share=1).filter("node = root")
        roots = roots.select(F.struct("node.first_id", "digest").alias(join_key))
        row_key = F.struct(
            named(self.key).alias("first_id"), _text_digest(self.text).alias("digest")
        )
        has_words = sanitize_text(self.text).rlike(WORD_PATTERN)
        # Deduplicate first so heavily repeated rows cannot cause skew. The join reuses the shuffle.
        distinct_docs = (
            self.docs.filter(has_words)
            .withColumn(join_key, row_key)
            .dropDuplicates([join_key])
        )
        representative_docs = distinct_docs.join(roots, join_key, "left_semi").drop(
            join_key
        )
        return representative_docs.union(self.docs.filter(~has_words))


def jaccard_join(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    key: str = "doc_id",
    text: str = "text",
    max_region: int = 2048,
) -> JaccardJoin:
    """Self-join documents on the exact Jaccard similarity of their shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text shorter than the
    shingle size forms a single shingle. A text that is null or has no words has no shingles and
    matches nothing, not even its duplicates. The similarity threshold is inclusive. Duplicate rows
    and rows with duplicate or null ids are treated as separate documents, but a cluster's id is
    null only if all of its ids are null. Other columns are ignored, and empty input produces empty
    results.

    Each task compares at most ``max_region`` texts, or fewer if they are long. This setting does
    not affect the results.
    """
    if max_region < _MIN_REGION_SIZE:
        raise ValueError(f"max_region must be at least {_MIN_REGION_SIZE}")
    digests = docs.select(named(key), _text_digest(text), F.octet_length(named(text)))
    digests = stored(digests.toDF("doc_id", "digest", "bytes"), "digests")
    (total_bytes,) = digests.agg(F.zeroifnull(F.sum("bytes"))).first()
    profiles = profile_texts(
        docs.select(sanitize_text(text).alias("text")), rule, total_bytes
    )
    with _eager_shuffle_cleanup(docs.sparkSession):
        profiles = stored(profiles, "profiles")

    rows = join_salted(
        digests.drop("bytes"), profiles.select("digest", "family"), "digest"
    )
    rows = stored(rows, "rows")
    texts = stored(_aggregate_families(rows, profiles), "families")
    neighbourhoods = stored(find_neighbourhoods(texts), "neighbourhoods")
    return JaccardJoin(docs, key, text, rule, max_region, rows, texts, neighbourhoods)
