"""Sums of doubles that don't depend on the order of the rows.

Adding doubles rounds after every step, so the same rows in other partitions
give other last digits. Here each value is cut into two whole numbers, which
add up exactly: one counts steps of 2^-20, the other what is left in steps of
2^-44. All of it stays in generated code, unlike sums of decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COARSE = 2.0 ** 20
FINE = 2.0 ** 24
# From here on values are added as doubles, so that the whole numbers cannot
# overflow before a group has two billion rows.
LARGEST = 4096.0


def steady_sum(value: str | Column) -> Column:
    """The sum of ``value`` in a group, accurate to 2^-44 a row. Nulls don't
    count; NaN, infinite and large values are added as ``sum`` does."""
    c = F.col(value) if isinstance(value, str) else value
    usual = F.abs(c) < LARGEST
    steps = F.when(usual, c) * COARSE
    whole = F.floor(steps)
    rest = F.floor((steps - whole) * FINE + 0.5)
    total = F.sum(whole) / COARSE + F.sum(rest) / (COARSE * FINE)
    others = F.sum(F.when(~usual, c))
    return F.coalesce(total + others, total, others)


def steady_mean(value: str | Column) -> Column:
    """The mean of ``value``; null where it has none."""
    return steady_sum(value) / F.nullif(F.count(value), F.lit(0))


def root_mean_square(value: Column) -> Column:
    """For errors: the RMSE."""
    return F.sqrt(steady_mean(value * value))
