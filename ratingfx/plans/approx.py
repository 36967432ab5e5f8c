"""Approximate statistics for very large rating sets: quantile breaks from a
sketch and distinct counts from HyperLogLog sketches. Both are single
aggregates with small, mergeable partial states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.operators.split import QUANTILES
from ratingfx.plans.common import rounded
from ratingfx.sources.tables import read_ratings

# Sketch accuracy: ranks are within n / QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10000
# log2 of the HLL sketch's register count: 2^16 registers give a relative
# standard error of about 1.04 / 2^8, 0.4%. The sketch is one binary value per
# partial aggregate, so a fine sketch costs no wide aggregation buffer.
SKETCH_LG_K = 16


def approx_quantile_breaks(rows: DataFrame, rating: str = "rating",
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows q, value for q = 0, 0.25, 0.5, 0.75, 1; q = 0 and 1 are exact."""
    rated = rows.filter(F.col(rating).isNotNull() & ~F.isnan(F.col(rating)))
    agg = rated.agg(F.min(rating).alias("_lo"), F.max(rating).alias("_hi"),
                    F.percentile_approx(rating, QUANTILES[1:-1], accuracy).alias("_mid"))
    values = F.array(F.col("_lo"), F.col("_mid")[0], F.col("_mid")[1], F.col("_mid")[2],
                     F.col("_hi"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("value"))).alias("_e")) \
        .select(F.col("_e.q").cast("double").alias("q"), F.col("_e.value").alias("value"))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile breaks of all non-null ratings."""
    return rounded(approx_quantile_breaks(read_ratings(spark, data_dir)))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate numbers of distinct users and items in ratings."""
    ratings = read_ratings(spark, data_dir)
    agg = ratings.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", SKETCH_LG_K)).alias("items"))
    entries = F.array(
        F.struct(F.lit("users").alias("measure"), F.col("users").cast("bigint").alias("approx_count")),
        F.struct(F.lit("items").alias("measure"), F.col("items").cast("bigint").alias("approx_count")))
    return agg.select(F.explode(entries).alias("_e")).select("_e.*")
