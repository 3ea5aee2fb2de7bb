"""Synthetic employee data with a known signal, for testing training on large tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staycast.domain import KEY, LABEL


def make_workforce_df(spark: SparkSession, num_rows: int = 21_000) -> DataFrame:
    """Build a 3-partition DataFrame with nulls and constant, collinear and 300-category columns."""
    rng = np.random.default_rng(8)
    pay = rng.normal(50, 10, num_rows)
    grade = rng.integers(6, size=num_rows)
    team = rng.integers(4, size=num_rows)
    attrition = pay + 8 * (team == 0) + 3 * grade + rng.normal(0, 6, num_rows) > 68
    columns = {
        KEY: np.arange(num_rows),
        LABEL: attrition.astype(np.int32),
        "pay": pay,
        "yearly": 12 * pay,
        "hours": np.full(num_rows, 76),
        "grade": pa.array(grade, mask=rng.random(num_rows) < 0.1),
        "team": pa.array([None, "", "None", "a"]).take(team),
        "desk": rng.integers(300, size=num_rows).astype(str),
    }
    df = spark.createDataFrame(pa.table(columns))
    return df.repartition(3, KEY).sortWithinPartitions(KEY).localCheckpoint()
