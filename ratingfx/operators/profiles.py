"""Grouped rating statistics: profiles, effect statistics, ranges, a
histogram, chart series and five-number summaries.

All are grouped aggregates with map-side partial aggregation, so a key that
holds a large share of the rows costs no more than any other."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.operators.split import QUANTILES


def group_profile(rows: DataFrame, key: str, rating: str = "rating") -> DataFrame:
    """Per key (NULL is a group): cnt (rows), avg, min and max rating."""
    return rows.groupBy(key).agg(
        F.count("*").cast("bigint").alias("cnt"), F.avg(rating).alias("avg"),
        F.min(rating).alias("min"), F.max(rating).alias("max"))


def effect_stats(rows: DataFrame, keys: list[str], mu: float, rating: str = "rating") -> DataFrame:
    """Per key: mean, count, sample sd, effect = mean - mu and the band mean ± sd."""
    agg = rows.groupBy(*keys).agg(
        F.avg(rating).alias("avg"), F.count("*").cast("bigint").alias("cnt"),
        F.stddev_samp(rating).alias("sd"))
    return agg.select(*keys, "avg", "cnt", "sd",
                      (F.col("avg") - F.lit(float(mu))).alias("effect"),
                      (F.col("avg") - F.col("sd")).alias("band_low"),
                      (F.col("avg") + F.col("sd")).alias("band_high"))


def value_ranges(rows: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Rows measure, min, max (as DOUBLE) for each labelled column, one pass."""
    aggs = []
    for i, col in enumerate(measures.values()):
        aggs += [F.min(col).cast("double").alias(f"_lo{i}"),
                 F.max(col).cast("double").alias(f"_hi{i}")]
    agg = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(label).alias("measure"), F.col(f"_lo{i}").alias("min"),
                 F.col(f"_hi{i}").alias("max"))
        for i, label in enumerate(measures)])
    return agg.select(F.explode(entries).alias("_e")).select("_e.*")


def histogram_width(n: int, low: float, high: float) -> tuple[Decimal, Decimal, int]:
    """Bin width, lower edge and bin count of the report's histogram rule.

    target = ceil(log2(n) + 1); r = (high - low) / target (1 if equal) written
    m * 10^e with 1 <= m < 10; the width is 10^e times 1, 2, 5 or 10 as m is
    at most 1.4, 2.8, 7 or more. Edges are multiples of the width."""
    target = math.ceil(math.log2(n) + 1)
    span = Decimal(repr(float(high))) - Decimal(repr(float(low)))
    r = Decimal(1) if span == 0 else span / Decimal(target)
    e = r.adjusted()
    m = r.scaleb(-e)
    step = 1 if m <= Decimal("1.4") else 2 if m <= Decimal("2.8") else 5 if m <= 7 else 10
    width = Decimal(step).scaleb(e)
    lo = (Decimal(repr(float(low))) / width).to_integral_value(rounding="ROUND_FLOOR") * width
    hi = (Decimal(repr(float(high))) / width).to_integral_value(rounding="ROUND_CEILING") * width
    if hi == lo:
        hi = lo + width
    return width, lo, int((hi - lo) / width)


def histogram(rows: DataFrame, column: str) -> DataFrame:
    """Counts of the non-null values of ``column`` per bin, empty bins included.

    Bin k covers (lo + (k-1)w, lo + kw]; bin 1 also includes lo. Only three
    scalars (count, min, max) reach the driver."""
    values = rows.select(F.col(column).alias("_x")).filter(F.col("_x").isNotNull())
    stats = values.agg(F.count("*").alias("n"), F.min("_x").alias("lo"),
                       F.max("_x").alias("hi")).first()
    spark = rows.sparkSession
    if not stats["n"]:
        return spark.createDataFrame([], "bin INT, low DOUBLE, high DOUBLE, count BIGINT")
    width, lo, bins = histogram_width(int(stats["n"]), stats["lo"], stats["hi"])
    dec = "decimal(38,12)"
    pos = (F.col("_x").cast(dec) - F.lit(lo).cast(dec)) / F.lit(width).cast(dec)
    binned = values.select(F.greatest(F.lit(1), F.ceil(pos)).cast("int").alias("bin")) \
        .groupBy("bin").agg(F.count("*").alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo).cast(dec) + (F.col("id") - 1) * F.lit(width).cast(dec)).cast("double")
        .alias("low"),
        (F.lit(lo).cast(dec) + F.col("id") * F.lit(width).cast(dec)).cast("double").alias("high"))
    out = edges.join(F.broadcast(binned), "bin", "left")
    return out.select("bin", "low", "high",
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def profile_series(rows: DataFrame, dimensions: dict[str, str], rating: str = "rating") -> DataFrame:
    """Profiles of several keys in one pass, as dimension, grp (BIGINT), cnt, avg.

    One grouping-sets aggregate reads the rows once; ``grouping_id`` tells
    the dimension apart from a NULL group of that dimension."""
    cols = list(dimensions.values())
    keyed = rows.select(*[F.col(c) for c in cols], rating)
    sets = [[c] for c in cols]
    agg = keyed.groupingSets(sets, *cols).agg(
        F.count("*").cast("bigint").alias("cnt"), F.avg(rating).alias("avg"),
        F.grouping_id(*cols).alias("_gid"))
    width = len(cols)
    label = F.lit(None).cast("string")
    grp = F.lit(None).cast("bigint")
    for i, (name, col) in enumerate(dimensions.items()):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
        grp = F.when(F.col("_gid") == gid, F.col(col).cast("bigint")).otherwise(grp)
    return agg.select(label.alias("dimension"), grp.alias("grp"), "cnt", "avg")


def five_numbers(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n and the 0/25/50/75/100% linearly interpolated quantiles."""
    agg = rows.groupBy(group).agg(F.count(value).cast("bigint").alias("n"),
                                  F.percentile(value, QUANTILES).alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(5)])


def approx_five_numbers(rows: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """As ``five_numbers`` from a quantile sketch: q0 and q4 stay the exact
    minimum and maximum, q1..q3 are values within 1/accuracy of rank."""
    agg = rows.groupBy(group).agg(
        F.count(value).cast("bigint").alias("n"), F.min(value).alias("q0"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max(value).alias("q4"))
    return agg.select(group, "n", "q0", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(3)],
                      "q4")


def item_bin(item: str = "item_id"):
    """Bins of three consecutive item ids centred on multiples of three."""
    return F.ceil((F.col(item) - F.lit(1.5)) / F.lit(3)).cast("bigint")
