"""Profiling jobs over dev and train: profiles, effect statistics, ranges,
the release-year histogram, chart series and box statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.operators.effects import global_mean
from ratingfx.operators.profiles import (approx_five_numbers, effect_stats, five_numbers,
                                         group_profile, histogram, item_bin, profile_series,
                                         value_ranges)
from ratingfx.plans.common import rounded
from ratingfx.plans.prepare import prepared

# Chart dimensions: label -> column of the enriched rows.
SERIES_DIMENSIONS = {"item": "item_id", "user": "user_id", "year": "release_year", "age": "age"}


def _dev(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).dev_enriched


def _profile(spark, data_dir, key):
    prof = group_profile(_dev(spark, data_dir), key)
    return rounded(prof.select(key, "cnt", "avg", "min", "max"))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per item over dev."""
    return _profile(spark, data_dir, "item_id")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per user over dev."""
    return _profile(spark, data_dir, "user_id")


def year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per release year over dev."""
    return _profile(spark, data_dir, "release_year")


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, mean, minimum and maximum per age at rating over dev."""
    return _profile(spark, data_dir, "age")


def _effect_stats(spark, data_dir, keys):
    train = prepared(spark, data_dir).train
    _, mu = global_mean(train)
    stats = effect_stats(train, keys, mu)
    return rounded(stats.select(*keys, "avg", "cnt", "sd", "effect", "band_low", "band_high"))


def item_effect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and title on train: mean, count, sd, plain effect and band."""
    return _effect_stats(spark, data_dir, ["item_id", "title"])


def user_effect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user on train: mean, count, sd, plain effect and band."""
    return _effect_stats(spark, data_dir, ["user_id"])


def genre_effect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre id on train: mean, count, sd, plain effect and band."""
    return _effect_stats(spark, data_dir, ["genre_id"])


def year_effect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year on train: mean, count, sd, plain effect and band."""
    return _effect_stats(spark, data_dir, ["release_year"])


def age_effect_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age on train: mean, count, sd, plain effect and band."""
    return _effect_stats(spark, data_dir, ["age"])


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of rating, release year and age over dev."""
    ranges = value_ranges(_dev(spark, data_dir),
                          {"rating": "rating", "year": "release_year", "age": "age"})
    return rounded(ranges)


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per release-year bin over dev, empty bins included."""
    return rounded(histogram(_dev(spark, data_dir), "release_year"))


def count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points: rating count per group for item, user, year and age."""
    series = profile_series(_dev(spark, data_dir), SERIES_DIMENSIONS)
    return rounded(series.select("dimension", "grp", "cnt", "avg"))


def average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points: mean rating per group, with a quarter of each
    dimension's key range (four small rows, broadcast back)."""
    series = profile_series(_dev(spark, data_dir), SERIES_DIMENSIONS)
    quarter = series.groupBy("dimension").agg(
        ((F.max("grp") - F.min("grp")) / F.lit(4.0)).alias("quarter_range"))
    out = series.join(F.broadcast(quarter), "dimension", "left")
    return rounded(out.select("dimension", "grp", "avg", "cnt", "quarter_range"))


def _item_means(spark, data_dir):
    prof = group_profile(_dev(spark, data_dir), "item_id")
    return prof.select(item_bin("item_id").alias("bin"), "avg")


def binned_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of per-item mean ratings per bin of three item ids."""
    return rounded(five_numbers(_item_means(spark, data_dir), "bin", "avg"))


def approx_binned_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``binned_box_stats`` from quantile sketches, for very many items."""
    return approx_five_numbers(_item_means(spark, data_dir), "bin", "avg")
