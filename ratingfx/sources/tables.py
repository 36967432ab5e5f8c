"""Typed readers for the rating tables.

Tables live as ``<data_dir>/<name>.parquet``. Each reader selects and casts
exactly the declared columns, so scans read only those columns and later
filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.operators.joins import lookup_join
from ratingfx.session import cut_lineage, spread

RATINGS_COLUMNS = {"user_id": "bigint", "item_id": "bigint", "rating": "double", "ts": "bigint"}
MOVIES_COLUMNS = {"item_id": "bigint", "title": "string", "genres": "string"}
USERS_COLUMNS = {"user_id": "bigint", "birth_year": "bigint", "occupation": "string"}
LINES_COLUMNS = {"file_name": "string", "line_no": "bigint", "value": "string"}

RATINGS_SCHEMA = "user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
LINES_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, columns: dict[str, str]) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events: user_id, item_id, rating, ts (epoch seconds)."""
    return _read(spark, data_dir, "ratings", RATINGS_COLUMNS)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film catalogue: item_id, title, genres."""
    return _read(spark, data_dir, "movies", MOVIES_COLUMNS)


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raters: user_id, birth_year, occupation."""
    return _read(spark, data_dir, "users", USERS_COLUMNS)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating file lines: file_name, line_no, value."""
    return spread(_read(spark, data_dir, "rating_lines", LINES_COLUMNS))


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalogue file lines: file_name, line_no, value."""
    return _read(spark, data_dir, "movie_lines", LINES_COLUMNS)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as file_name, line_no, value.

    A line ends at a line feed; a carriage return before it is dropped. Large
    files are read by many tasks, each a block. The lines of every block are
    counted first, and a line's number is its place in its block plus the lines
    of the blocks before. (Both passes read the same list of files, so Spark
    deals the blocks to tasks alike.)"""
    # Spark gives names as they stand in a URL, where a plus sign is itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), name.alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("value"))
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block")) - F.col("_n")
    shifts = cut_lineage(blocks.select("_file", "_block", (before - F.col("_first") + 1).alias("_shift")))
    return lookup_join(lines, shifts, ["_file", "_block"], how="inner", null_safe=False).select(
        "file_name", (F.col("_at") + F.col("_shift")).alias("line_no"), "value")
