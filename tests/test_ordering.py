"""Tests that running totals and ranks match an in-memory sort regardless of partitioning."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycast.operators.distribution import quantile
from staycast.operators.ordering import (
    add_row_numbers,
    running_counts_near_quantiles,
    add_running_totals,
)
from tests.support import assert_rows_equal

SCHEMA = "g string, x int, n bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (rng.choice(["hot", "hot", "hot", "cold", None]), x, x % 7) for x in range(500)
    ]


def iter_sorted_groups(rows):
    for group_key in {row[0] for row in rows}:
        yield sorted(
            (row for row in rows if row[0] == group_key), key=lambda row: -row[1]
        )


@pytest.mark.parametrize("slice_bits", [0, 3, 16])
def test_running_totals_accumulate_across_slices(
    table, many_partitions, rows, slice_bits
):
    expected = []
    for group in iter_sorted_groups(rows):
        sums = list(accumulate(n for _, _, n in group))
        for i, (row, next_row) in enumerate(zip(group, [*group[1:], None])):
            expected.append((*row, i + 1, sums[i], sums[-1], next_row and next_row[1]))

    totals = add_running_totals(
        table(SCHEMA, rows), ["g"], [F.desc("x")], ["n"], slice_bits
    )
    assert_rows_equal(totals.withColumn("next_row", F.col("next_row.x")), expected)


def test_rows_are_numbered_across_partitions(table, many_partitions, rows):
    expected = [
        (*row, i)
        for group in iter_sorted_groups(rows)
        for i, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        add_row_numbers(table(SCHEMA, rows), ["g"], [F.desc("x")], "rank"), expected
    )


def test_skewed_group_is_distributed_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8000).withColumns({"g": F.lit("hot"), "tied": F.lit(0.5)})
    ranked_df = add_row_numbers(skewed_df, ["g"], ["tied", "id"], "rank")
    partition_sizes = ranked_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("size", [1, 2, 16, 17, 61])
def test_quartiles_use_only_neighbouring_slices(table, many_partitions, size):
    rows = [(0, value, 1 + value % 3) for value in range(size)]
    counts = table("g int, value int, n bigint", rows)
    probs = [0.25, 0.5, 0.75]
    candidates = running_counts_near_quantiles(counts, ["g"], probs, slice_bits=1)
    values = [value for _, value, n in rows for _ in range(n)]
    assert list(candidates.agg(*map(quantile, probs)).first()) == list(
        np.quantile(values, probs)
    )
    assert candidates.count() <= 18
