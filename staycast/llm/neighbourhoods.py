"""Blocking for the Jaccard join: initial regions, and dense cores that skip pairwise comparison.

Texts sharing a rare shingle are grouped under the most central one, so linked texts always share a
neighbourhood. A large group of near-duplicates would produce a quadratic number of pairs in several
neighbourhoods. By the triangle inequality, however, texts within half the radius of a centre are
all linked to each other, and those within the full radius are at least in the same cluster. Such a
*core* needs one distance computation per text, so regions only compare pairs not within one core.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.operators.skew import join_salted

BOTH_SIDES, LEFT, RIGHT = range(3)


def find_neighbourhoods(texts: DataFrame) -> DataFrame:
    """Return the ``number`` and neighbourhood ``centres`` of each text with candidate matches."""
    blocking_keys = F.posexplode("rare").alias("place", "key")
    postings = texts.select(
        "node.number", "n_rarest", F.size("rare").alias("reach"), blocking_keys
    )
    centres = postings.groupBy("key").agg(
        F.max(F.struct("reach", "number"))["number"].alias("centre"),
        ((F.count("*") > 1) & F.bool_or(F.col("place") < F.col("n_rarest"))).alias(
            "may_link"
        ),
    )
    return (
        join_salted(postings.select("number", "key"), centres.filter("may_link"), "key")
        .groupBy("number")
        .agg(F.sort_array(F.collect_set("centre")).alias("centres"))
    )


def find_cores(
    texts: DataFrame,
    neighbourhoods: DataFrame,
    max_distance_pct: float,
    min_members: int,
) -> DataFrame:
    """Return ``node, copies, hub`` for texts within ``max_distance_pct`` percent of a centre.

    Each text is only compared with the centre of its largest neighbourhood, which must have at
    least ``min_members`` members. ``hub`` is that centre's node and identifies the core.
    """
    memberships = neighbourhoods.select("number", F.explode("centres").alias("centre"))
    large_neighbourhoods = (
        memberships.groupBy("centre").count().filter(F.col("count") >= min_members)
    )
    if large_neighbourhoods.isEmpty():
        return texts.selectExpr("node", "copies", "node AS hub").limit(0)
    largest = F.max(F.struct("count", "centre"))["centre"].alias("centre")
    assignments = (
        join_salted(memberships, large_neighbourhoods, "centre")
        .groupBy("number")
        .agg(largest)
    )
    members = texts.select("node.number", "node", "copies", "shingles").join(
        assignments, "number"
    )
    centres = texts.selectExpr(
        "node.number AS centre", "node AS hub", "shingles AS central"
    )
    candidates = join_salted(
        members, centres.join(large_neighbourhoods, "centre", "left_semi"), "centre"
    )
    intersection_size = F.size(F.array_intersect("shingles", "central")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("central")
    is_near = (200 - max_distance_pct) * intersection_size >= (
        100 - max_distance_pct
    ) * total_size
    return candidates.filter(is_near).select("node", "copies", "hub")


def _region_assignment(path: str, side: int) -> Column:
    return F.struct(F.lit(path).alias("path"), F.lit(side).cast("bigint").alias("side"))


def _split_around_cores(memberships: DataFrame) -> DataFrame:
    """Split neighbourhoods in which most members belong to a single core.

    The remaining members are joined with the core in one region and self-joined in another.
    """
    core_counts = memberships.groupBy("centre", "core").count()
    majority_cores = core_counts.groupBy("centre").agg(
        F.max(F.struct("count", "core")).alias("most"), F.sum("count").alias("total")
    )
    majority_cores = majority_cores.filter(
        "most.core IS NOT NULL AND 2 * most.count > total"
    )
    assignments = (
        F.when(F.isnull("most"), F.array(_region_assignment("", BOTH_SIDES)))
        .when(F.col("most.count") == F.col("total"), F.array())
        .when(
            F.col("most.core") == F.col("core"),
            F.array(_region_assignment("core", LEFT)),
        )
        .otherwise(
            F.array(
                _region_assignment("core", RIGHT), _region_assignment("", BOTH_SIDES)
            )
        )
    )
    return join_salted(memberships, majority_cores, "centre", "left").select(
        *memberships.columns, F.inline(assignments)
    )


def build_initial_regions(
    texts: DataFrame, neighbourhoods: DataFrame, cores: DataFrame | None
) -> DataFrame:
    """Return the members of each region, keyed by ``centre, path``, with their join ``side``.

    ``earlier`` lists a member's neighbourhoods that sort before the current one, plus its core id
    encoded as a negative number. Pairs that share an entry in ``earlier`` are skipped.
    """
    memberships = neighbourhoods.withColumn("centre", F.explode("centres"))
    earlier_centres = F.filter("centres", lambda other: other < F.col("centre"))
    memberships = memberships.select(
        "number", "centre", earlier_centres.alias("earlier")
    )
    if cores is None or cores.isEmpty():
        memberships = memberships.select(
            "*", F.inline(F.array(_region_assignment("", BOTH_SIDES)))
        )
    else:
        core_ids = cores.selectExpr("node.number", "-1 - hub.number AS core")
        memberships = _split_around_cores(memberships.join(core_ids, "number", "left"))
        memberships = memberships.withColumn(
            "earlier", F.array_compact(F.concat("earlier", F.array("core")))
        )
    return (
        texts.select("node.number", "node", "copies", "shingles")
        .join(memberships, "number")
        .select("centre", "node", "copies", "shingles", "earlier", "path", "side")
    )
