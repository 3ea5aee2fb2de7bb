"""Tests for keyed tables, JSON files, scratch directories and size limits."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from staycast.errors import StaycastError, TooLargeError
from staycast.operators.bounded import broadcast_if_small, collect_bounded
from staycast.scratch import new_folder
from staycast.sources.keyed_table import BatchFolders, KeyedTable
from staycast.sources.schemas import INT, schema_of
from tests.support import assert_rows_equal, physical_plan

SCHEMA = schema_of(k=INT, v=INT)


def test_reads_are_consistent_across_upserts_and_compaction(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], fan_in=2)
    assert keyed_table.read().isEmpty()
    snapshots = [{}]
    for batch_id in range(7):
        updates = {None if batch_id % 2 else 0: batch_id, batch_id % 5: batch_id}
        keyed_table.upsert(table(SCHEMA, updates.items()), batch_id)
        snapshots.append(snapshots[-1] | updates)

    for batch_id in (0, 2, 3, 4, 7):
        assert_rows_equal(
            keyed_table.read(before=batch_id), list(snapshots[batch_id].items())
        )
    assert_rows_equal(
        keyed_table.read(matching=table("k int", [(None,), (9,)])), [(None, 5)]
    )
    batch_dirs = {path.split("/")[-2] for path in keyed_table.read().inputFiles()}
    assert batch_dirs == {"batch=3", "batch=5", "batch=6"}


def test_key_lookup_scans_small_fraction_of_large_table(spark, set_conf, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    keyed_table.upsert(spark.range(2_000_000).selectExpr("int(id) AS k", "0 AS v"), 0)
    keyed_table.upsert(
        spark.range(0, 2_000_000, 80_000).selectExpr("int(id) AS k", "1 AS v"), 1
    )

    set_conf("spark.sql.adaptive.enabled", "false")
    df = keyed_table.read(
        matching=spark.range(0, 2_000_000, 40_000).selectExpr("int(id) AS k")
    )
    assert_rows_equal(
        df, [(k, int(k % 80_000 == 0)) for k in range(0, 2_000_000, 40_000)]
    )
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 0.03 * 2_000_000


def test_merge_shuffles_existing_rows_once_and_writes_only_batch_keys(
    spark, table, tmp_path, monkeypatch
):
    original_write, plans = BatchFolders.write, []

    def spy_write(folders, df, *args):
        plans.append(physical_plan(df))
        original_write(folders, df, *args)

    monkeypatch.setattr(BatchFolders, "write", spy_write)
    # A single-word bitmap produces false positives for keys that are not in the batch.
    monkeypatch.setattr("staycast.sources.keyed_table._BITMAP_WORDS", 1)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], fan_in=3)
    expected = {}
    for batch_id, step in enumerate((1, 2, 700, 3, 900)):
        rows = [
            (k or None, (k + v * batch_id) % 7)
            for k in range(0, 2000, step)
            for v in (1, 2)
        ]
        keyed_table.merge(table(SCHEMA, rows), [F.max("v").alias("v")], batch_id)
        for k, v in rows:
            expected[k] = max(v, expected.get(k, v))
        assert_rows_equal(keyed_table.read(), list(expected.items()))
    bitmap_exchange = "partitioning(_groupingexpression"
    assert {
        plan.count(" Exchange ") - plan.count(bitmap_exchange) for plan in plans
    } == {1}
    assert spark.read.parquet(f"{tmp_path}/batch=1").count() == 1000


def test_key_lookup_scans_small_fraction_of_merged_table(spark, set_conf, tmp_path):
    set_conf("spark.sql.adaptive.enabled", "false")
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    source_df = spark.range(1_000_000).selectExpr("int(id) AS k", "0 AS v")
    keyed_table.merge(source_df, [F.max("v").alias("v")], 0)
    df = keyed_table.read(
        matching=spark.range(0, 1_000_000, 400_000).selectExpr("int(id) AS k")
    )
    assert_rows_equal(df, [(0, 0), (400_000, 0), (800_000, 0)])
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 0.01 * 1_000_000


def test_partially_written_batch_is_not_visible_to_readers(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    keyed_table.upsert(table(SCHEMA, [(1, 1)]), 1)
    failing = spark.range(8).selectExpr(
        "int(id) AS k", "if(id < 7, 2, raise_error('lost')) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(failing, 2)
    assert_rows_equal(keyed_table.read(), [(1, 1)])
    assert keyed_table.next_batch() == 2


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder(session, "x").startswith("hdfs:///shared/x-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(StaycastError, match="spark.checkpoint.dir"):
        new_folder(mock_cluster_session({}), "x")


def test_broadcasts_only_within_row_limit(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size, expected in ((10, True), (11, False)):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(size), max_rows=10), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined)) == expected
        assert joined.count() == size


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(10), 10, "rows")) == 10
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(11), 10, "rows")
