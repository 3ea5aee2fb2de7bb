"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from staycast.operators.skew import join_salted
from staycast.plans import dataset, deliveries, exploration, risk
from staycast.sources.tables import read_table
from tests.support import assert_rows_equal, physical_plan


@pytest.fixture(autouse=True)
def no_automatic_broadcast(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_each_source_is_partially_deduplicated_before_single_shuffle(spark, small_dir):
    plan = physical_plan(dataset.read_dataset(spark, small_dir))
    assert plan.count("Exchange") == 2
    assert len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)) == 2


def test_report_scan_prunes_unused_columns(spark, small_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(exploration.class_balance(spark, small_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    expected_columns = ["record_id", "exported_at", "employee_number", "attrition"]
    assert re.findall(r"(\w+):", read_schema) == expected_columns


def test_model_filter_is_pushed_down_to_prediction_log_scan(spark, small_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(risk.scored_employees(spark, small_dir))
    assert re.search(
        r"prediction_log.*PushedFilters.*EqualTo\(model_name,LogReg\)", plan
    )


def test_delivery_parsing_and_validation_avoid_shuffles_and_python_udfs(
    spark, small_dir
):
    files = read_table(spark, small_dir, "file_deliveries")
    for transform in (deliveries.hr_rows, deliveries.with_verdicts):
        assert not re.search("Exchange|Python", physical_plan(transform(files)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_hot_and_null_keys(
    spark, many_partitions, how
):
    remainder = F.col("id") % 3
    join_key = F.when(remainder == 0, 7).when(remainder == 1, F.col("id"))
    facts = spark.range(0, 9000, 1, 64).select(join_key.alias("k"))
    lookup = spark.range(6000).selectExpr("id AS k", "-id AS v")

    joined = join_salted(facts, lookup, "k", how)
    assert_rows_equal(joined, facts.join(lookup, "k", how).collect())
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 4


def test_half_percent_key_is_salted_at_high_partition_count(
    spark, many_partitions, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "600")
    facts = spark.range(120_000).selectExpr("if(id % 200 = 0, 0, id) AS k", "id")
    joined = join_salted(facts, spark.range(120_000).toDF("k"), "k")
    rows = joined.select("k", F.spark_partition_id()).collect()
    assert (
        len(rows) == 120_000
        and len({partition for key, partition in rows if key == 0}) >= 10
    )


def test_scored_employees_shuffles_each_join_side_once(spark, small_dir):
    plan = physical_plan(risk.scored_employees(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
