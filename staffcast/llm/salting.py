"""A salted many-to-one join for skewed join keys, without broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_lookup_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join `df` to `lookup`, which must have one row per key. Unmatched rows get nulls.

    The number of salts equals the number of shuffle partitions, and each lookup row is replicated
    only for the salts that occur with its key. `df` is read twice, so it should be materialized.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(n_salts)))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")
