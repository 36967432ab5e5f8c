"""Recommendations, taste vectors, and a model straight from raw files."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.operators.effects import rmse_summary
from ratingfx.operators.joins import keyed_join, lookup_join
from ratingfx.operators.model import AdditiveEffects
from ratingfx.operators.numbering import dense_ids, ordered_positions
from ratingfx.plans.evaluation import rated_rows
from ratingfx.plans.models import FIXED_LAMBDA, KEY_COLUMNS
from ratingfx.plans.prepare import attach_catalogue, holdout_sets, prepared
from ratingfx.session import cut_lineage, new_run_dir, write_table
from ratingfx.sources.lines import first_catalogue_rows, ingest_catalogue_lines, ingest_rating_lines
from ratingfx.sources.tables import read_movie_lines, read_movies, read_rating_lines, read_ratings

# Effects of the final model where genres are not numbered.
RAW_DIMENSIONS = ["item", "user", "genres"]
# Length and penalty of the taste vectors, and the solver's turns. Chosen on
# rows held back from train: 0.05 overfits, and from 0.1 on hardly any taste is
# left. At this penalty the held-back error stays as it is without tastes.
TASTES = 4
TASTE_PENALTY = 0.08
TASTE_TURNS = 8


def best_unrated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films for each user that the final model predicts they would
    rate highest among those they have not rated.

    A user's own effect doesn't change the order of the films, so films are
    ranked once for everybody. A user who rated r of those in front of their
    last recommendation gets the first k + r films without these r."""
    model = AdditiveEffects(RAW_DIMENSIONS, FIXED_LAMBDA).fit(attach_catalogue(rated_rows(ratings), movies))
    items, users, genres = (t.df.select(t.column, F.col("e0").alias(f"b_{t.dimension}")) for t in model.tables)
    films = keyed_join(movies.join(items, "item_id"), genres, ["genres"], broadcast=model.tables[2].small)
    films = films.select("item_id", "title", (F.col("b_item") + F.col("b_genres")).alias("appeal"))
    films = cut_lineage(ordered_positions(films, [F.round("appeal", 6).desc(), F.col("item_id")], "place"))
    rated = lookup_join(ratings.select("user_id", "item_id").distinct(), films.select("item_id", "place"),
                        ["item_id"], how="inner", null_safe=False)
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    passed = cut_lineage(rated.withColumn("nth", nth).where(F.col("place") - F.col("nth") < k)
                         .select("user_id", "place"))
    reach = F.least(F.coalesce("r", F.lit(0)) + k, F.lit(films.count()))
    offered = (users.join(passed.groupBy("user_id").agg(F.count("*").alias("r")), "user_id", "left")
               .withColumn("reach", reach).where("reach > 0")
               .select("user_id", "b_user", F.explode(F.sequence(F.lit(1).cast("bigint"), "reach")).alias("place"))
               .join(passed, ["user_id", "place"], "left_anti"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return lookup_join(offered.withColumn("position", position), films, ["place"], null_safe=False).select(
        "user_id", "position", "item_id", "title",
        (F.lit(model.mu) + F.col("appeal") + F.col("b_user")).alias("prediction"))


def recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films for every user."""
    return best_unrated(read_ratings(spark, data_dir), read_movies(spark, data_dir))


def taste_predictions(train: DataFrame, test: DataFrame, folder: str) -> DataFrame:
    """Test predictions of item and user effects (``base``) and of these plus
    taste vectors that alternating least squares learns from what they leave.

    The vectors and the RMSE of both over train and test are written to
    ``folder``. A user or item without a vector has no taste: 0."""
    effects = AdditiveEffects(["item", "user"], FIXED_LAMBDA, prediction="base").fit(train)
    ids = {column: cut_lineage(dense_ids(train, column, f"{column}_no")) for column in ("user_id", "item_id")}

    def numbered(rows: DataFrame) -> DataFrame:
        rows = effects.transform(rows)
        for column, table in ids.items():
            rows = lookup_join(rows, table, [column], null_safe=False)
        return rows.withColumn("left", F.col("rating") - F.col("base"))

    fitting = cut_lineage(numbered(train).select("user_id_no", "item_id_no", "rating", "base", "left"))
    found = ALS(rank=TASTES, maxIter=TASTE_TURNS, regParam=TASTE_PENALTY, seed=1, userCol="user_id_no",
                itemCol="item_id_no", ratingCol="left", checkpointInterval=2).fit(fitting)
    vectors = {}
    for column, factors in (("user_id", found.userFactors), ("item_id", found.itemFactors)):
        vectors[column] = write_table(
            factors.withColumnRenamed("id", f"{column}_no").join(ids[column], f"{column}_no")
            .select(f"{column}_no", column, F.col("features").alias(f"{column}_taste")), f"{folder}/{column}")

    def scored(rows: DataFrame) -> DataFrame:
        for column, table in vectors.items():
            rows = lookup_join(rows, table.drop(column), [f"{column}_no"], null_safe=False)
        products = F.zip_with("user_id_taste", "item_id_taste", lambda x, y: x.cast("double") * y)
        taste = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
        return rows.withColumn("prediction", F.col("base") + F.coalesce(taste, F.lit(0.0)))

    result = cut_lineage(scored(numbered(test)).select(*KEY_COLUMNS, "base", "prediction"))
    report = [rmse_summary(rows, c).select(F.lit(part).alias("part"), F.lit(c).alias("model"), "n", "rmse")
              for part, rows in (("train", scored(fitting)), ("test", result)) for c in ("base", "prediction")]
    write_table(report[0].union(report[1]).union(report[2]).union(report[3]), f"{folder}/report")
    return result.select("user_id", "item_id", "ts", "rating", "base", "prediction")


def latent_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do taste vectors explain what item and user effects leave?"""
    sets = prepared(spark, data_dir)
    return taste_predictions(sets.train, sets.test, new_run_dir(spark, "taste-vectors"))


def model_of_lines(rating_lines: DataFrame, movie_lines: DataFrame, folder: str) -> DataFrame:
    """Ingests raw lines into tables in ``folder``, splits the ratings, fits and
    saves the final model and scores it on validation: n_lines, n_valid, n_dev,
    n_validation, rmse.

    Run again on the same lines it adds no row to the tables; each run's sets
    and model have a folder of their own. Where an item has several catalogue
    lines, the first by file name and line number counts."""
    spark = rating_lines.sparkSession
    parsed = ingest_rating_lines(rating_lines, f"{folder}/ratings", f"{folder}/invalid-ratings")
    ingest_catalogue_lines(movie_lines, f"{folder}/catalogue", f"{folder}/invalid-catalogue")
    n_lines = parsed.count()
    ratings = spark.read.parquet(f"{folder}/ratings")
    movies = first_catalogue_rows(spark.read.parquet(f"{folder}/catalogue"))
    run = new_run_dir(spark, "model-of-lines")
    sets = write_table(holdout_sets(ratings, movies), f"{run}/sets", ["part"])
    dev, validation = sets.where("part = 'dev'"), sets.where("part = 'validation'")
    n_dev, rmse = dev.count(), None
    if n_dev:
        model = AdditiveEffects(RAW_DIMENSIONS, FIXED_LAMBDA).fit(dev)
        model.save(f"{run}/model")
        rmse = rmse_summary(model.transform(validation)).first()["rmse"]
    return spark.createDataFrame([(n_lines, ratings.count(), n_dev, validation.count(), rmse)],
                                 "n_lines bigint, n_valid bigint, n_dev bigint, n_validation bigint, rmse double")


def model_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw rating and catalogue lines to a saved model and its score."""
    return model_of_lines(read_rating_lines(spark, data_dir), read_movie_lines(spark, data_dir),
                          new_run_dir(spark, "line-tables"))
