"""Jobs over the raw tables: ingestion, catalogue lookups and row features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.functions.columns import age_at_rating, rating_year, release_year
from ratingfx.operators.joins import lookup_join, natural_left_join
from ratingfx.plans.common import rounded
from ratingfx.plans.prepare import JOINED_COLUMNS, attach_catalogue
from ratingfx.session import new_run_dir
from ratingfx.sources.lines import first_catalogue_rows, ingest_catalogue_lines, ingest_rating_lines
from ratingfx.sources.tables import (read_movie_lines, read_movies, read_rating_lines,
                                     read_ratings, read_text_files, read_users)


def ingested_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines, write valid typed ratings and quarantine the
    rest under a new run folder; returns every non-blank line parsed."""
    run = new_run_dir(spark, "rating-ingest")
    parsed = ingest_rating_lines(read_rating_lines(spark, data_dir),
                                 f"{run}/ratings", f"{run}/quarantine")
    return rounded(parsed)


def ingested_catalogue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw catalogue lines, write the valid catalogue and quarantine
    lines with a non-integer id; returns every line parsed."""
    run = new_run_dir(spark, "catalogue-ingest")
    return ingest_catalogue_lines(read_movie_lines(spark, data_dir),
                                  f"{run}/catalogue", f"{run}/quarantine")


def load_deliveries(spark: SparkSession, rating_files: str, catalogue_files: str, folder: str) -> DataFrame:
    """Loads delivered text files into the tables in ``folder`` and returns all
    ratings there with file, line, and the item's title and genres.

    Delivering files again, or running again after a stop, adds nothing twice.
    Invalid lines go to quarantine tables. Where an item has several catalogue
    lines, the first by file name and line number counts."""
    ingest_rating_lines(read_text_files(spark, rating_files), f"{folder}/ratings", f"{folder}/invalid-ratings")
    ingest_catalogue_lines(read_text_files(spark, catalogue_files), f"{folder}/catalogue",
                           f"{folder}/invalid-catalogue")
    catalogue = first_catalogue_rows(spark.read.parquet(f"{folder}/catalogue"))
    return attach_catalogue(spark.read.parquet(f"{folder}/ratings"), catalogue).select(
        "file_name", "line_no", *JOINED_COLUMNS)


def attached_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalogue title and genres (NULL when unknown)."""
    joined = attach_catalogue(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    return rounded(joined.select(*JOINED_COLUMNS))


def known_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with all that the catalogue and the users' table tell. The
    tables are matched on whatever columns they share."""
    rows = read_ratings(spark, data_dir)
    for table in (read_movies(spark, data_dir), read_users(spark, data_dir)):
        rows = natural_left_join(rows, table)
    return rows.select(*JOINED_COLUMNS, "birth_year", "occupation")


def release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalogue item, read from the end of its title."""
    movies = read_movies(spark, data_dir)
    return movies.select("item_id", "title", release_year("title").alias("release_year"))


def rating_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar year of every rating."""
    ratings = read_ratings(spark, data_dir)
    return ratings.select("user_id", "item_id", "ts", rating_year("ts").alias("rating_year"))


def item_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the item in years when each rating was given."""
    years = read_movies(spark, data_dir).select(
        "item_id", release_year("title").alias("release_year"))
    rows = lookup_join(read_ratings(spark, data_dir).select("user_id", "item_id", "ts"),
                       years, ["item_id"], how="left", null_safe=False)
    return rows.select("user_id", "item_id", "ts", rating_year("ts").alias("rating_year"),
                       "release_year", age_at_rating("ts", "release_year").alias("age"))


def unmatched_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item that has no catalogue row.

    Ratings are counted per item first (map-side combined, so a hot item
    costs nothing extra); only the per-item counts meet the catalogue."""
    counts = read_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count("*").alias("n_ratings"))
    known = read_movies(spark, data_dir).select("item_id")
    return counts.join(known, "item_id", "left_anti").select("item_id", "n_ratings")


def _incomplete(rating_col: str = "rating") -> F.Column:
    missing = [F.col(c).isNull() for c in JOINED_COLUMNS]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    return any_missing | F.isnan(F.col(rating_col))


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any joined rating row has a missing value (diagnostic only)."""
    joined = attach_catalogue(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    agg = joined.agg(F.count("*").alias("n_rows"),
                     F.count_if(F.coalesce(_incomplete(), F.lit(True))).alias("n_incomplete"))
    return agg.select(F.col("n_rows").cast("bigint"), F.col("n_incomplete").cast("bigint"),
                      (F.col("n_incomplete") == 0).alias("is_complete"))


def complete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined ratings with no missing value; empty strings are values."""
    joined = attach_catalogue(read_ratings(spark, data_dir), read_movies(spark, data_dir))
    kept = joined.filter(~F.coalesce(_incomplete(), F.lit(True)))
    return rounded(kept.select(*JOINED_COLUMNS))
