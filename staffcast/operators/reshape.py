"""Helpers for reshaping a table without changing its values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.text import quote_identifier, string_literal


def stack(columns: Sequence[str], name_col: str, value_col: str = "value") -> Column:
    """Return a generator expression that unpivots `columns` into (`name_col`, `value_col`) rows.

    The columns must share a type. Unlike `DataFrame.unpivot`, this preserves input partitioning.
    """
    pairs = ", ".join(
        f"struct({string_literal(c)} AS n, {quote_identifier(c)} AS v)" for c in columns
    )
    return F.expr(
        f"inline(array({pairs})) AS ({quote_identifier(name_col)}, {quote_identifier(value_col)})"
    )


def stack_records(
    records: Mapping[str | int, Sequence[Column]], key_col: str
) -> Column:
    """Return a generator expression with one row per entry: its key as `key_col`, then its columns.

    All entries must use the same column aliases.
    """
    structs = [
        F.struct(F.lit(key).alias(key_col), *columns)
        for key, columns in records.items()
    ]
    return F.inline(F.array(*structs))


def lower_case_names(df: DataFrame) -> DataFrame:
    names = [column.lower() for column in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide in lower case: {duplicates}")
    return df.toDF(*names)
