"""Helpers for monthly periods encoded as YYYYMM integers."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_period(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMM period."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def is_period(period: Column) -> Column:
    """Return whether the value has six digits and ends in 01 to 12; false for null."""
    is_valid = period.between(100_000, 999_999) & (period % 100).between(1, 12)
    return F.coalesce(is_valid, F.lit(False))


def month_index(period: Column) -> Column:
    """Convert a period to a sequential index, so differences are durations in months."""
    return F.floor(period / 100) * 12 + period % 100


def add_months(period: int, months: int) -> int:
    year, month = divmod(period // 100 * 12 + period % 100 - 1 + months, 12)
    return year * 100 + month + 1


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of months from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last or not all(
            1 <= p % 100 <= 12 for p in (self.first, self.last)
        ):
            raise ValueError(
                f"{self.first} to {self.last} is not a range of YYYYMM months"
            )

    @property
    def periods(self) -> list[int]:
        return [p for p in range(self.first, self.last + 1) if 1 <= p % 100 <= 12]

    def as_array(self) -> Column:
        return F.expr(f"array({', '.join(map(str, self.periods))})")

    def contains(self, period: Column) -> Column:
        """Build a membership predicate whose range check is pushed down for partition pruning."""
        return period.between(self.first, self.last) & (period % 100).between(1, 12)

    def month_set(self, period: Column) -> Column:
        """Aggregate periods into a bitset: an array of longs with one bit per calendar month.

        Unlike `collect_set`, it has a fixed size, so the aggregation uses whole-stage codegen.
        """
        word, bit = self._word_and_bit(period)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        word_indices = range(math.ceil(len(self.periods) / 64))
        return F.array(
            *[F.bit_or(F.when(word == i, mask).otherwise(0)) for i in word_indices]
        )

    def is_in_set(self, period: Column, month_set: Column | str) -> Column:
        """Return whether a `month_set` bitset contains the period. A null set counts as empty."""
        word, bit = self._word_and_bit(period)
        return F.bit_get(F.get(month_set, word), bit).eqNullSafe(1)

    def _word_and_bit(self, period: Column) -> tuple[Column, Column]:
        offset = (month_index(period) - month_index(F.lit(self.first))).cast("int")
        return F.when(
            self.contains(period), F.shiftright(offset, 6)
        ), offset.bitwiseAND(63)
