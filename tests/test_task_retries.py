"""Results stay correct when tasks fail midway and are retried, as happens on executor loss."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from staycast.operators.ordering import add_row_numbers
from staycast.operators.skew import join_salted
from tests.support import assert_rows_equal

ROW_COUNT = 2000


@pytest.fixture
def flaky(spark):
    """Return ``id`` values below ``ROW_COUNT``. Each task fails halfway on its first attempt."""

    def fail_first_attempt(batches):
        arrow_table = pa.Table.from_batches(batches)
        yield from arrow_table.slice(0, len(arrow_table) // 2).to_batches()
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        yield from arrow_table.slice(len(arrow_table) // 2).to_batches()

    return spark.range(0, ROW_COUNT, 1, 4).mapInArrow(fail_first_attempt, "id bigint")


def test_row_numbers_have_no_gaps(flaky, many_partitions):
    ranked = add_row_numbers(
        flaky.withColumn("g", F.lit(0)), ["g"], [F.desc("id")], "rank"
    )
    assert_rows_equal(ranked, [(i, 0, ROW_COUNT - i) for i in range(ROW_COUNT)])


def test_salted_join_does_not_drop_or_duplicate_rows(spark, flaky):
    facts = flaky.withColumn("k", F.col("id") % 2)
    joined = join_salted(facts, spark.range(2).toDF("k"), "k")
    assert_rows_equal(joined, [(i % 2, i) for i in range(ROW_COUNT)])
