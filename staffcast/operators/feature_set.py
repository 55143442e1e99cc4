"""Many numeric features packed into a single narrow DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.numbers import round_stably
from staffcast.functions.text import quote_identifier, string_literal
from staffcast.operators.records import RowExpansion

PART = "_part"
"""An optional context column that identifies the file split each row was read from."""

_MAX_INLINE_FEATURES = 32


@dataclass(frozen=True)
class FeatureSet:
    """Features packed into the array column `values`, alongside any key and label columns.

    Element i of a row is the feature named by the row's `stem` followed by `suffixes[i]`. A wide
    table has one empty stem and its column names as suffixes; a long table of series has a stem
    per series. In both cases query plans stay small regardless of the number of features.
    """

    frame: DataFrame
    stems: tuple[str, ...]
    suffixes: tuple[str, ...]
    most_rows: int | None = None
    """An upper bound on the row count per feature, if known."""
    vectors: DataFrame | None = None
    """The result of `to_vectors`, if it is available without aggregating `frame`."""
    expansion: RowExpansion | None = None
    """Lets a task generate the rows of `frame` locally, to avoid transferring them.

    Each generated batch has a single stem.
    """

    @classmethod
    def from_wide(
        cls, df: DataFrame, features: Sequence[str], context: Sequence[str] = ()
    ) -> FeatureSet:
        return cls(pack(df, features, context), ("",), tuple(features))

    @classmethod
    def from_long(
        cls,
        df: DataFrame,
        stems: Sequence[str],
        suffixes: Mapping[str, str],
        n_rows: int,
    ) -> FeatureSet:
        """Pack a long table. `df.feature` is the stem; `suffixes` maps value columns to suffixes."""
        context = [
            column for column in df.columns if column not in ("feature", *suffixes)
        ]
        packed_df = pack(df, list(suffixes), context, stem="feature")
        return cls(packed_df, tuple(stems), tuple(suffixes.values()), n_rows)

    @cached_property
    def n_rows(self) -> int:
        """The row count bound that operators use to size partitions. Computed lazily."""
        return self.frame.count() if self.most_rows is None else self.most_rows

    @property
    def names(self) -> list[str]:
        return [stem + suffix for stem in self.stems for suffix in self.suffixes]

    @property
    def context(self) -> list[str]:
        """The keys, labels and other columns that are not features."""
        return [
            column for column in self.frame.columns if column not in ("stem", "values")
        ]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FeatureSet:
        """Apply `func` to filter, persist or annotate the DataFrame. It must not add rows."""
        return replace(self, frame=func(self.frame), vectors=None, expansion=None)

    def with_context(
        self, column: Column, keep_columns: Sequence[str] = ()
    ) -> FeatureSet:
        """Add a column derived from the context, retaining at least `keep_columns`."""
        projected = self.transform(
            lambda df: df.select("stem", "values", column, *keep_columns)
        )
        if self.expansion is None:
            return projected
        source_df = self.expansion.source.select("*", column)
        return replace(projected, expansion=self.expansion._replace(source=source_df))

    def map_values(self, func: Callable[[Column], Column]) -> FeatureSet:
        """Apply `func` to every value. Spark lambdas lack codegen, so short arrays are unrolled."""
        if len(self.suffixes) > _MAX_INLINE_FEATURES:
            values = F.transform("values", func)
        else:
            values = F.array(
                *[func(F.col("values")[i]) for i in range(len(self.suffixes))]
            )
        return self.transform(lambda df: df.withColumn("values", values))

    def rounded(self, decimals: int = 6) -> FeatureSet:
        """Remove floating-point noise, which would count as distinct values and break ties."""
        return self.map_values(lambda value: round_stably(value, decimals))

    def with_suffixes(self, suffixes: Sequence[str]) -> FeatureSet:
        """Select the features with the given suffixes for every stem."""
        elements = ", ".join(
            f"values[{self.suffixes.index(suffix)}]" for suffix in suffixes
        )
        subset = self.transform(
            lambda df: df.withColumn("values", F.expr(f"array({elements})"))
        )
        return replace(subset, suffixes=tuple(suffixes))

    def to_long(self) -> DataFrame:
        """Unpivot to one row per observation and feature: the context, `feature_no` and `value`.

        Integer keys are far cheaper to group and join on than names; see `name_features`.
        """
        context = [quote_identifier(column) for column in self.context]
        stem_offset = f"({self._stem_number} - 1) * {len(self.suffixes)} AS _first"
        return (
            self.frame.selectExpr(*context, stem_offset, "values")
            .selectExpr(*context, "_first", "posexplode(values) AS (_at, value)")
            .selectExpr(*context, "_first + _at AS feature_no", "value")
        )

    def name_features(self, df: DataFrame) -> DataFrame:
        """Replace `feature_no`, an index into `names`, with a leading `feature` column."""
        width = len(self.suffixes)
        stem = f"{_string_array_literal(self.stems)}[int(feature_no DIV {width})]"
        suffix = f"{_string_array_literal(self.suffixes)}[feature_no % {width}]"
        return df.selectExpr(f"concat({stem}, {suffix}) AS feature", "*").drop(
            "feature_no"
        )

    def to_vectors(self) -> DataFrame:
        """Return one row per observation: the context, and `values` in the order of `names`.

        With multiple stems, the context columns must uniquely identify the observation.
        """
        if self.vectors is not None:
            return self.vectors
        if len(self.stems) == 1:
            return self.frame.drop("stem")
        ranked_values = f"struct({self._stem_number} AS rank, values)"
        vector = F.expr(
            f"flatten(sort_array(collect_list({ranked_values})).values) AS values"
        )
        # Spark uses sort-based aggregation here, which is fastest with a numeric leading key.
        hashed_df = self.frame.withColumn("_hash", F.xxhash64(F.lit(0), *self.context))
        return hashed_df.groupBy("_hash", *self.context).agg(vector).drop("_hash")

    def as_one_stem(self) -> FeatureSet:
        """Return the same features with one row per observation, as if built from a wide table."""
        df = self.to_vectors().withColumn("stem", F.lit(""))
        return FeatureSet(df, ("",), tuple(self.names), self.most_rows)

    def to_wide(
        self, is_integer: Callable[[str], bool] = lambda name: False
    ) -> DataFrame:
        """Return one row per observation and one column per feature."""
        columns = [
            f"CAST(values[{i}] AS {'int' if is_integer(name) else 'double'}) AS {quote_identifier(name)}"
            for i, name in enumerate(self.names)
        ]
        return self.to_vectors().selectExpr(
            *map(quote_identifier, self.context), *columns
        )

    @property
    def _stem_number(self) -> str:
        return f"int(array_position({_string_array_literal(self.stems)}, stem))"


def pack(
    df: DataFrame, features: Sequence[str], context: Sequence[str], stem: str = "''"
) -> DataFrame:
    """Pack feature columns into the `FeatureSet` layout. `stem` is a SQL expression."""
    values = ", ".join(f"double({quote_identifier(feature)})" for feature in features)
    return df.selectExpr(
        *map(quote_identifier, context), f"{stem} AS stem", f"array({values}) AS values"
    )


def _string_array_literal(strings: Sequence[str]) -> str:
    return f"array({', '.join(map(string_literal, strings))})"
