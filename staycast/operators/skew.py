"""Salted joins between a fact table with skewed keys and a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.bounded import collect_bounded, create_local_dataframe

SALTS_PER_PARTITION = 4


def _hot_key_salt_counts(facts: DataFrame, key: str) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one salt."""
    n_salts = SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = facts.groupBy(F.xxhash64(key).alias("_code")).count()
    total = counts.agg(F.sum("count")).scalar()
    salt_counts = counts.select(
        "_code", F.ceil(F.col("count") / total * n_salts).alias("_salts")
    )
    hot_keys = collect_bounded(salt_counts.filter("_salts > 1"), n_salts, "hot keys")
    return F.broadcast(
        create_local_dataframe(facts.sparkSession, hot_keys, salt_counts.schema)
    )


def join_salted(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting each hot key of ``facts`` into quarter-partition buckets.

    Use it when the facts cannot be pre-aggregated by key. A key's salt count is proportional to its
    row count. Lookup rows are replicated once per salt, adding only a few copies per partition.
    """
    hot_keys = _hot_key_salt_counts(facts, key)
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, F.xxhash64(key) == F.col("_code"), "left").drop(
            "_code"
        )

    # Unlike a random salt, a hash is deterministic across task retries.
    hashed = facts.withColumn("_salt", F.hash(F.spark_partition_id(), "*"))
    salted = add_salt_counts(hashed).withColumn("_salt", F.pmod("_salt", n_salts))
    replicated = add_salt_counts(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_salts")
