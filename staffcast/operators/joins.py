"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from staffcast.functions.text import quote_identifier
from staffcast.limits import Limits
from staffcast.sources.scratch import checkpoint

_HOT_KEYS = 10_000
"""At most this many keys are salted, so every other key holds under 0.01% of the rows."""


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size, with at most one row per key."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        observation = Observation()
        metrics = F.expr("count(*) AS n_rows"), _total_bytes(df.schema).alias("n_bytes")
        checkpointed_df = checkpoint(df.observe(observation, *metrics))
        return cls(checkpointed_df, tuple(keys), **observation.get)

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= Limits.of(self.frame.sparkSession).broadcast_bytes

    @property
    def _has_small_parts(self) -> bool:
        spark = self.frame.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return self.n_bytes <= n_partitions * Limits.of(spark).broadcast_bytes

    def select(self, *columns: str) -> Lookup:
        """Return the lookup with only its join keys and the given columns."""
        return replace(self, frame=self.frame.select(*self.keys, *columns))

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        match_nulls: bool = False,
        share: str | None = None,
        hashed: bool = False,
    ) -> DataFrame:
        """Join `df` (the left side) with the lookup; `match_nulls` enables null-safe equality.

        A lookup measured to be within the broadcast limit is broadcast. Otherwise both sides are
        shuffled, with each hot key salted across tasks and its lookup row replicated per salt. A
        stream cannot be counted in advance, so its hot keys are identified from `share`, the
        lookup column holding each key's expected fraction of the rows.

        `hashed` requests a shuffle hash join to avoid sorting wide rows. It applies only if the
        lookup's average partition size is within the broadcast limit.
        """
        if self.is_small:
            return _join(df, F.broadcast(self.frame), self.keys, how, match_nulls)

        hot_keys_df = self._hot_keys(df, share)
        # Salting by source partition spreads exact duplicates and, unlike a random salt, is retry-safe.
        salt = F.expr("pmod(hash(spark_partition_id()), coalesce(_salts, 1))")
        all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
        salted_df, replicated_df = (
            _join(side, hot_keys_df, self.keys, "left", True)
            .withColumn("_salt", column)
            .drop("_salts")
            for side, column in ((df, salt), (self.frame, all_salts))
        )
        if hashed and self._has_small_parts:
            replicated_df = replicated_df.hint("shuffle_hash")
        return _join(
            salted_df, replicated_df, (*self.keys, "_salt"), how, match_nulls
        ).drop("_salt")

    def _hot_keys(self, df: DataFrame, share: str | None) -> DataFrame:
        max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if not df.isStreaming:
            key_stats_df = df.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
            n_salts = F.col("_rows") / Limits.of(df.sparkSession).group_rows
        elif share:
            key_stats_df = self.frame
            n_salts = F.col(share) * max_salts
        else:
            raise ValueError(
                "a stream's join with a large lookup needs the share of each key"
            )
        hot_keys_df = (
            key_stats_df.filter(n_salts > 1)
            .orderBy(n_salts.desc())
            .limit(_HOT_KEYS)
            .select(
                *self.keys, F.least(F.ceil(n_salts), F.lit(max_salts)).alias("_salts")
            )
        )
        return F.broadcast(checkpoint(hot_keys_df))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Build a single-use `Lookup` from `lookup_df` and join it to `df`."""
    return Lookup.of(lookup_df, keys).join(df, how, match_nulls)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Equi-join, preserving the left column order and appending the right's non-key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    conditions = [
        F.expr(f"{quote_identifier(key)} {operator} {quote_identifier(alias)}")
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _total_bytes(schema: StructType) -> Column:
    """Return an aggregate that estimates the in-memory size of the rows in bytes."""
    return F.expr(f"coalesce(sum({_struct_bytes(schema, '')}), 0)")


def _struct_bytes(schema: StructType, prefix: str) -> str:
    field_sizes = (
        _content_bytes(field.dataType, prefix + quote_identifier(field.name))
        for field in schema
    )
    return " + ".join([str(8 * (len(schema) + 1)), *filter(None, field_sizes)])


def _content_bytes(data_type: DataType, value: str) -> str | None:
    """Return SQL for a value's size beyond its fixed 8-byte slot, or None if it needs no more."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return _struct_bytes(data_type, f"{value}.")
    if isinstance(data_type, ArrayType):
        if item_size := _content_bytes(data_type.elementType, "item"):
            return f"coalesce(aggregate({value}, 0L, (total, item) -> total + 8 + {item_size}), 0)"
        return f"8L * coalesce(array_size({value}), 0)"
    return None
