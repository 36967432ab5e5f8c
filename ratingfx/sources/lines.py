"""Parsing and ingestion of raw ``::``-delimited line files.

Rating lines are ``userId::movieId::rating::timestamp``; catalogue lines are
``movieId::title::genres``. Parsing is pure column expressions, so it runs
inside generated code and is shared by the batch and streaming ingests.

Ingestion writes valid rows to a table and invalid lines, with their file
and line number, to a quarantine table. Before appending, lines whose
(file_name, line_no) already sit in either table are dropped, so rerunning
after a stop, or re-reading a file, never adds a line twice. Lines come from a
table or, by ``tables.read_text_files``, from the files themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.functions.columns import decimal_or_null, integer_or_null, trim_space
from ratingfx.operators.joins import lookup_join
from ratingfx.session import cut_lineage

RATING_FIELDS = 4
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0

PARSED_RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "ts", "valid"]
PARSED_CATALOGUE_COLUMNS = ["file_name", "line_no", "item_id", "title", "genres", "valid"]
KEY = ["file_name", "line_no"]
# Tables of lines are parted by file name into so many folders.
FILE_PARTS = 64
PART = "file_part"
# What Spark reports for a table that does not exist or has no files yet.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed fields and a validity flag for each non-blank rating line.

    Fields are split at every ``::`` and trimmed. Ids and the timestamp must
    be base-10 integers and the rating a plain decimal number; a line is
    valid with exactly four fields that all parse and a rating in [0.5, 5]."""
    nonblank = lines.filter(trim_space("value") != "")
    fields = F.split(F.col("value"), "::", -1)
    parsed = nonblank.select(
        "file_name", "line_no",
        F.size(fields).alias("_nfields"),
        integer_or_null(trim_space(F.get(fields, 0))).alias("user_id"),
        integer_or_null(trim_space(F.get(fields, 1))).alias("item_id"),
        decimal_or_null(trim_space(F.get(fields, 2))).alias("rating"),
        integer_or_null(trim_space(F.get(fields, 3))).alias("ts"),
    )
    valid = ((F.col("_nfields") == RATING_FIELDS)
             & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
             & F.col("rating").isNotNull() & F.col("ts").isNotNull()
             & (F.col("rating") >= LOWEST_RATING) & (F.col("rating") <= HIGHEST_RATING))
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))) \
        .select(*PARSED_RATING_COLUMNS)


def parse_catalogue_lines(lines: DataFrame) -> DataFrame:
    """Item id, title and genres for every catalogue line, blank ones included.

    The value is split at its first two ``::`` only, so a surplus field stays
    in genres and a missing field is the empty string. Nothing is trimmed or
    unquoted. ``valid`` is true when the id is a base-10 integer."""
    return _catalogue_fields(lines).select(*PARSED_CATALOGUE_COLUMNS)


def _catalogue_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "::", 3)
    return lines.select(
        "file_name", "line_no", "value",
        integer_or_null(F.get(parts, 0)).alias("item_id"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    ).withColumn("valid", F.col("item_id").isNotNull())


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before anything was written to it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def _parts(names: DataFrame) -> Column:
    """Selects the parts of the tables that hold the files ``names``. There are
    at most ``FILE_PARTS``; as a list they prune folders before the scan."""
    return F.col(PART).isin([r[0] for r in names.select(PART).distinct().collect()])


def _note_files(spark: SparkSession, names: DataFrame, ledger: str) -> DataFrame | None:
    """Adds ``names`` to the ledger of files and returns those that it already
    had, or None if there are none."""
    earlier = _written(spark, ledger)
    seen, new = None, names
    if earlier is not None:
        earlier = earlier.where(_parts(names)).select(PART, "file_name")
        seen = cut_lineage(names.join(earlier, [PART, "file_name"], "left_semi"))
        new = names.join(seen, [PART, "file_name"], "left_anti")
        if seen.isEmpty():
            seen = None
    new.select("file_name", PART).write.mode("append").partitionBy(PART).parquet(ledger)
    return seen


def written_lines(spark: SparkSession, files: DataFrame, paths: list[str]) -> DataFrame | None:
    """Keys of the lines of ``files`` that the tables at ``paths`` hold. Reads
    only the parts with these files."""
    parts = _parts(files)
    found = [t.where(parts).select(PART, *KEY) for t in (_written(spark, p) for p in paths) if t is not None]
    if not found:
        return None
    keys = reduce(DataFrame.unionByName, found)
    return lookup_join(keys, files, [PART, "file_name"], how="left_semi", null_safe=False)


def append_new_lines(parsed: DataFrame, table: str, quarantine: str,
                     table_columns: list[str], quarantine_columns: list[str]) -> None:
    """Append valid rows to ``table`` and invalid ones to ``quarantine``,
    skipping lines already present in either (idempotent on rerun).

    A ledger at ``<table>-files`` lists the files that were ever begun. It is
    written first, so after a stop it may name a file without lines but never
    lacks one with lines. Lines are compared with earlier ones only for files
    in the ledger; new files, the usual case, cost no look at the history. All
    three tables are parted by a hash of the file name, in column ``file_part``,
    and only the parts of the files at hand are read."""
    spark = parsed.sparkSession
    part = F.pmod(F.hash("file_name"), F.lit(FILE_PARTS))
    fresh = parsed.withColumn(PART, part)
    names = cut_lineage(fresh.select(PART, "file_name").distinct())
    seen = _note_files(spark, names, f"{table}-files")
    known = written_lines(spark, seen, [table, quarantine]) if seen is not None else None
    if known is not None:
        fresh = fresh.join(known, [PART, *KEY], "left_anti")
    for path, rows, columns in ((table, fresh.where("valid"), table_columns),
                                (quarantine, fresh.where("not valid"), quarantine_columns)):
        if _written(spark, path) is None:
            # A file without rows, so that an empty table can be read too.
            rows.select(*columns).limit(0).write.mode("append").parquet(f"{path}/{PART}=0")
        (rows.select(*columns, PART).sortWithinPartitions(PART, *KEY)
         .write.mode("append").partitionBy(PART).parquet(path))


def first_catalogue_rows(catalogue: DataFrame) -> DataFrame:
    """item_id, title, genres of each item's first line by file name and line
    number."""
    first = F.min_by(F.struct("title", "genres"), F.struct("file_name", "line_no"))
    return catalogue.groupBy("item_id").agg(first.alias("first")).select("item_id", "first.*")


def ingest_rating_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse rating lines, append valid typed ratings to ``table`` and invalid
    lines to ``quarantine``; returns the parsed lines."""
    parsed = parse_rating_lines(lines)
    append_new_lines(parsed, table, quarantine,
                     ["file_name", "line_no", "user_id", "item_id", "rating", "ts"],
                     ["file_name", "line_no", "user_id", "item_id", "rating", "ts"])
    return parsed


def ingest_catalogue_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse catalogue lines, append valid rows to ``table`` and lines whose id
    is not an integer to ``quarantine``; returns the parsed lines."""
    with_value = _catalogue_fields(lines)
    append_new_lines(with_value, table, quarantine,
                     ["file_name", "line_no", "item_id", "title", "genres"],
                     ["file_name", "line_no", "value"])
    return with_value.select(*PARSED_CATALOGUE_COLUMNS)
