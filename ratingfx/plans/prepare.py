"""Preparation of the modelling sets, written as tables.

1. Hold-out: ratings with a rating are split 90/10 (seed 1). A held-out row
   becomes validation only if its item and its user each occur among the
   rows that were not held out; every other row is dev, so no row is lost.
   The catalogue's title and genres are attached to every row.
2. Features: a genre dictionary numbers dev's distinct genre strings 1..K;
   dev and validation get genre_id, release_year and age at rating.
3. Train and test: enriched dev is split 80/20 (seed 2); held-out rows whose
   item or user does not occur in train are discarded.

Each step is written under the run folder and read back, which both keeps
the results and cuts the lineage before the next, multi-pass step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.functions.columns import age_at_rating, release_year
from ratingfx.operators.joins import lookup_join, presence_flag
from ratingfx.operators.numbering import dense_ids
from ratingfx.operators.split import stratified_holdout
from ratingfx.session import new_run_dir, table_state, write_table
from ratingfx.sources.tables import read_movies, read_ratings

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
JOINED_COLUMNS = RATING_COLUMNS + ["title", "genres"]
ENRICHED_COLUMNS = ["user_id", "item_id", "rating", "ts", "title", "genre_id",
                    "release_year", "age"]


def attach_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join of ratings to the catalogue on item_id: unknown items keep
    NULL title and genres, and every rating row is kept once."""
    catalogue = movies.select("item_id", "title", "genres")
    return lookup_join(ratings, catalogue, ["item_id"], how="left", null_safe=False)


def holdout_sets(ratings: DataFrame, movies: DataFrame, p: float = 0.1, seed: int = 1) -> DataFrame:
    """Dev and validation rows (column ``part``) with the hold-out flags.

    Extra columns: stratum, held_out, unseen_item, unseen_user (the last two
    are NULL for rows that were not held out)."""
    rated = ratings.select(*RATING_COLUMNS).filter(F.col("rating").isNotNull())
    flags = stratified_holdout(rated, p=p, seed=seed)
    kept = flags.filter(~F.col("held_out"))
    held = flags.filter(F.col("held_out"))
    held = presence_flag(held, kept, "item_id", "_item_seen")
    held = presence_flag(held, kept, "user_id", "_user_seen")
    held = held.select(
        *RATING_COLUMNS, "stratum", "held_out",
        (~F.col("_item_seen")).alias("unseen_item"), (~F.col("_user_seen")).alias("unseen_user"),
        F.when(F.col("_item_seen") & F.col("_user_seen"), F.lit("validation"))
        .otherwise(F.lit("dev")).alias("part"))
    kept = kept.select(*RATING_COLUMNS, "stratum", "held_out",
                       F.lit(None).cast("boolean").alias("unseen_item"),
                       F.lit(None).cast("boolean").alias("unseen_user"),
                       F.lit("dev").alias("part"))
    return attach_catalogue(kept.unionByName(held), movies)


def genre_dictionary(dev: DataFrame) -> DataFrame:
    """Distinct genre strings of dev (NULL is one value) numbered 1..K."""
    return dense_ids(dev, "genres", "genre_id")


def enrich(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add genre_id (null-safe exact match), release_year and age; drop genres."""
    encoded = lookup_join(rows, dictionary, ["genres"], how="left", null_safe=True)
    year = release_year("title")
    return encoded.withColumn("release_year", year) \
        .withColumn("age", age_at_rating("ts", year)).drop("genres")


def train_test(dev: DataFrame, p: float = 0.2, seed: int = 2) -> DataFrame:
    """Train and test rows (column ``part``) from enriched dev."""
    flags = stratified_holdout(dev.select(*ENRICHED_COLUMNS), p=p, seed=seed)
    train = flags.filter(~F.col("held_out"))
    held = flags.filter(F.col("held_out"))
    held = presence_flag(held, train, "item_id", "_item_seen")
    held = presence_flag(held, train, "user_id", "_user_seen")
    test = held.filter(F.col("_item_seen") & F.col("_user_seen"))
    return train.select(*ENRICHED_COLUMNS, F.lit("train").alias("part")).unionByName(
        test.select(*ENRICHED_COLUMNS, F.lit("test").alias("part")))


@dataclass
class PreparedSets:
    """The written tables of one preparation run."""
    folder: str
    holdout: DataFrame
    dictionary: DataFrame
    enriched: DataFrame
    splits: DataFrame

    @property
    def dev(self) -> DataFrame:
        return self.holdout.filter(F.col("part") == "dev").select(*JOINED_COLUMNS)

    @property
    def validation(self) -> DataFrame:
        return self.holdout.filter(F.col("part") == "validation").select(*JOINED_COLUMNS)

    @property
    def dev_enriched(self) -> DataFrame:
        return self.enriched.filter(F.col("part") == "dev").select(*ENRICHED_COLUMNS)

    @property
    def validation_enriched(self) -> DataFrame:
        return self.enriched.filter(F.col("part") == "validation").select(*ENRICHED_COLUMNS)

    @property
    def train(self) -> DataFrame:
        return self.splits.filter(F.col("part") == "train").select(*ENRICHED_COLUMNS)

    @property
    def test(self) -> DataFrame:
        return self.splits.filter(F.col("part") == "test").select(*ENRICHED_COLUMNS)


def prepare_sets(ratings: DataFrame, movies: DataFrame, folder: str) -> PreparedSets:
    """Run the three preparation steps, writing each table under ``folder``."""
    holdout = write_table(holdout_sets(ratings, movies), f"{folder}/holdout", ["part"])
    dev = holdout.filter(F.col("part") == "dev")
    dictionary = write_table(genre_dictionary(dev), f"{folder}/genre_dictionary")
    enriched = write_table(
        enrich(holdout.select(*JOINED_COLUMNS, "part"), dictionary), f"{folder}/enriched",
        ["part"])
    splits = write_table(
        train_test(enriched.filter(F.col("part") == "dev")), f"{folder}/train_test", ["part"])
    return PreparedSets(folder, holdout, dictionary, enriched, splits)


_PREPARED: dict[tuple, PreparedSets] = {}


def prepared(spark: SparkSession, data_dir: str) -> PreparedSets:
    """Prepared sets for the tables in ``data_dir``, built once per session.

    Later calls in the same application reuse the written tables, unless the
    input tables have changed in size or time since."""
    key = (spark.sparkContext.applicationId, data_dir,
           *(table_state(spark, f"{data_dir}/{name}.parquet") for name in ("ratings", "movies")))
    found = _PREPARED.get(key)
    if found is not None:
        return found
    folder = new_run_dir(spark, "prepared")
    sets = prepare_sets(read_ratings(spark, data_dir), read_movies(spark, data_dir), folder)
    _PREPARED[key] = sets
    return sets
