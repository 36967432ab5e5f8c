"""Exact quantiles of columns of any size, in bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that may be counted or listed on the driver.
MOST_VALUES = 50_000
ACCURACY = 10_000


def exact_quantiles(rows: DataFrame, column: str, quantiles: list[float],
                    most: int = MOST_VALUES) -> tuple[list[float], int]:
    """Linearly interpolated quantiles of ``column``, and how many values it has.
    Nulls don't count. Without values there are no quantiles.

    A column with few distinct values is counted by value. In any other, a sketch
    tells between which two values a rank lies, and exact counts confirm it; the
    stretch between them is narrowed again until its values can be listed."""
    values = rows.select(F.col(column).cast("double").alias("v")).where("v is not null")
    n, distinct = values.agg(F.count("v"), F.approx_count_distinct("v")).first()
    if not n:
        return [], 0
    places = [q * (n - 1) for q in quantiles]
    ranks = sorted({r for p in places for r in (math.floor(p), math.ceil(p))})
    if distinct <= most:
        counts, found, passed = sorted(tuple(r) for r in values.groupBy("v").count().collect()), {}, 0
        for value, count in counts:
            found |= {r: value for r in ranks if passed <= r < passed + count}
            passed += count
    else:
        found = {r: _value_at(values, r, n, most) for r in ranks}
    return [found[math.floor(p)] if p == math.floor(p) else
            (math.ceil(p) - p) * found[math.floor(p)] + (p - math.floor(p)) * found[math.ceil(p)]
            for p in places], n


def _value_at(values: DataFrame, rank: int, n: int, most: int) -> float:
    """The value with ``rank`` smaller or equal ones before it, among ``n``."""
    v = F.col("v")
    while n > most:
        near = [min(1.0, max(0.0, rank / n + step / ACCURACY)) for step in (-2, 2)]
        low, high = values.agg(F.percentile_approx("v", near, ACCURACY)).first()[0]
        stretches = [v < low, v == low, (v > low) & (v < high), (v == high) & F.lit(high > low), v > high]
        for stretch, count in zip(stretches, values.agg(*map(F.count_if, stretches)).first()):
            if rank < count:
                break
            rank -= count
        if stretch is stretches[1]:
            return low
        if stretch is stretches[3]:
            return high
        values, n = values.where(stretch), count
    return sorted(r[0] for r in values.collect())[rank]
