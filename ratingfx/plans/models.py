"""Model jobs: fit additive effect models on train, score them on test.

Single-effect models add one effect to the train mean; stacked models add
item, user, genre, year or age effects in order, each fitted on what the
earlier ones leave; penalised models shrink every effect towards zero. The
final model refits item, user and genre effects at λ = 5 on all of dev and
scores the untouched validation set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.operators.effects import (EffectFitter, global_mean, predict_grid, rmse_summary,
                                        score_frame)
from ratingfx.operators.joins import keyed_join
from ratingfx.operators.model import AdditiveEffects, AdditiveEffectsModel, effect_columns, model_dimensions
from ratingfx.operators.split import sample_exactly
from ratingfx.plans.common import rounded
from ratingfx.plans.prepare import prepared, train_test
from ratingfx.session import new_run_dir, write_table

FIXED_LAMBDA = 5.0
# Seed of the sample that a trial run takes.
TRIAL_SEED = 3
KEY_COLUMNS = ["user_id", "item_id", "ts", "rating"]

# Report labels of the single-effect models and their dimensions.
SINGLE_EFFECT_MODELS = {
    "Overall Avg": [], "Movie Avg": ["item"], "User Avg": ["user"],
    "Genre Avg": ["genre"], "Year Avg": ["year"], "Age Avg": ["age"],
}
# Report labels of the stacked models and their dimensions.
STACKED_MODELS = {
    "Overall Avg": [], "Movie Avg": ["item"], "User Adj": ["item", "user"],
    "Genre Adj": ["item", "user", "genre"], "Year Adj": ["item", "user", "genre", "year"],
    "Age Adj": ["item", "user", "genre", "age"],
}


def _fit_score(spark: SparkSession, data_dir: str, dims: list[str], lam: float,
               weights: list[float] | None = None) -> DataFrame:
    sets = prepared(spark, data_dir)
    model = AdditiveEffects(dims, lam).fit(sets.train)
    if weights:
        model = AdditiveEffectsModel(model.mu, model.tables, weights=weights)
    return rounded(rmse_summary(model.transform(sets.test)))


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on test of predicting the train mean for every row."""
    sets = prepared(spark, data_dir)
    _, mu = global_mean(sets.train)
    scored = sets.test.withColumn("prediction", F.lit(mu))
    return rounded(rmse_summary(scored))


def mean_model_test_mu(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of predicting test's own mean: the population sd of test ratings,
    as the original report computed its baseline."""
    test = prepared(spark, data_dir).test
    agg = test.agg(F.count("*").cast("bigint").alias("n"),
                   F.stddev_pop("rating").alias("rmse"))
    return rounded(agg.select("n", F.lit(0).cast("bigint").alias("n_missing"), "rmse"))


def item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an unpenalised item effect."""
    return _fit_score(spark, data_dir, ["item"], 0.0)


def user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an unpenalised user effect."""
    return _fit_score(spark, data_dir, ["user"], 0.0)


def genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an unpenalised genre effect."""
    return _fit_score(spark, data_dir, ["genre"], 0.0)


def year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an unpenalised release-year effect."""
    return _fit_score(spark, data_dir, ["year"], 0.0)


def age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus an unpenalised age effect; unseen ages give NULL predictions."""
    return _fit_score(spark, data_dir, ["age"], 0.0)


def stacked_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus stacked item and user effects, unpenalised."""
    return _fit_score(spark, data_dir, ["item", "user"], 0.0)


def stacked_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus stacked item, user and genre effects, unpenalised."""
    return _fit_score(spark, data_dir, ["item", "user", "genre"], 0.0)


def stacked_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus stacked item, user, genre and release-year effects."""
    return _fit_score(spark, data_dir, ["item", "user", "genre", "year"], 0.0)


def stacked_year_model_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked year model with the genre effect added twice, reproducing
    the original analysis."""
    return _fit_score(spark, data_dir, ["item", "user", "genre", "year"], 0.0,
                      weights=[1.0, 1.0, 2.0, 1.0])


def stacked_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus stacked item, user, genre and age effects (no year)."""
    return _fit_score(spark, data_dir, ["item", "user", "genre", "age"], 0.0)


def penalised_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus a penalised item effect at λ = 5."""
    return _fit_score(spark, data_dir, ["item"], FIXED_LAMBDA)


def penalised_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus penalised stacked item and user effects at λ = 5."""
    return _fit_score(spark, data_dir, ["item", "user"], FIXED_LAMBDA)


def penalised_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus penalised stacked item, user and genre effects at λ = 5."""
    return _fit_score(spark, data_dir, ["item", "user", "genre"], FIXED_LAMBDA)


def penalised_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus penalised stacked item, user, genre and year effects at λ = 5."""
    return _fit_score(spark, data_dir, ["item", "user", "genre", "year"], FIXED_LAMBDA)


def penalised_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plus penalised stacked item, user and age effects at λ = 5."""
    return _fit_score(spark, data_dir, ["item", "user", "age"], FIXED_LAMBDA)


def residual_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised stacked effect tables: item, then user, genre and year."""
    model = AdditiveEffects(["item", "user", "genre", "year"], 0.0) \
        .fit(prepared(spark, data_dir).train)
    return rounded(model.effects())


def penalised_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised stacked effect tables for item, user and genre at λ = 5."""
    model = AdditiveEffects(["item", "user", "genre"], FIXED_LAMBDA) \
        .fit(prepared(spark, data_dir).train)
    return rounded(model.effects())


def test_row_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's item, user, genre and year effects of the λ = 5 fit."""
    sets = prepared(spark, data_dir)
    model = AdditiveEffects(["item", "user", "genre", "year"], FIXED_LAMBDA).fit(sets.train)
    rows = sets.test
    for table in model.tables:
        name = f"b_{table.dimension}"
        lookup = table.df.select(table.column, F.col("e0").alias(name))
        rows = keyed_join(rows, lookup, [table.column], broadcast=table.small)
    return rounded(rows.select(*KEY_COLUMNS, "b_item", "b_user", "b_genre", "b_year"))


def fixed_lambda_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row test predictions of mean plus item and user effects at λ = 5.
    They are written next to a report of n, n_missing and RMSE."""
    sets = prepared(spark, data_dir)
    folder = new_run_dir(spark, "fixed-penalty")
    model = AdditiveEffects(["item", "user"], FIXED_LAMBDA).fit(sets.train)
    scored = write_table(model.transform(sets.test).select(*KEY_COLUMNS, "prediction"), f"{folder}/predictions")
    write_table(rmse_summary(scored), f"{folder}/report")
    return scored


def final_fit(spark: SparkSession, data_dir: str) -> AdditiveEffectsModel:
    """Item, user and genre effects at λ = 5 fitted on all of dev."""
    return AdditiveEffects(["item", "user", "genre"], FIXED_LAMBDA) \
        .fit(prepared(spark, data_dir).dev_enriched)


def final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's RMSE on the untouched validation set."""
    model = final_fit(spark, data_dir)
    scored = model.transform(prepared(spark, data_dir).validation_enriched)
    return rounded(rmse_summary(scored))


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row validation predictions of the final model, which is saved to a
    new folder first."""
    sets = prepared(spark, data_dir)
    model = final_fit(spark, data_dir)
    model.save(new_run_dir(spark, "final-model"))
    scored = model.transform(sets.validation_enriched)
    return scored.select(*KEY_COLUMNS, "prediction")


def _predictions(train: DataFrame, test: DataFrame, models: dict[str, list[str]],
                 lam: float) -> tuple[DataFrame, dict[str, str]]:
    """Test rows with a prediction column for every labelled model, fitted with
    shared stages, and the columns by label."""
    _, mu = global_mean(train)
    dims = [model_dimensions(names) for names in models.values()]
    fitter = EffectFitter(train.select("rating", *effect_columns(dims)), mu, 1, lambda d: [lam])
    scored = predict_grid(test, mu, {f"m{i}": fitter.path(d) for i, d in enumerate(dims)}, 1)
    return scored, {label: f"p_m{i}_0" for i, label in enumerate(models)}


def single_effect_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Test rows with the predictions of the single-effect models, and the
    prediction columns by model."""
    sets = prepared(spark, data_dir)
    return _predictions(sets.train, sets.test, SINGLE_EFFECT_MODELS, 0.0)


def _scoreboard(spark: SparkSession, data_dir: str, models: dict[str, list[str]],
                lam: float = 0.0) -> DataFrame:
    """Fit every labelled model and score them all in one pass."""
    sets = prepared(spark, data_dir)
    board = score_frame(*_predictions(sets.train, sets.test, models, lam))
    return rounded(board.select("model", "rmse"))


def single_effect_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the baseline and each single unpenalised effect model."""
    return _scoreboard(spark, data_dir, SINGLE_EFFECT_MODELS)


def stacked_effect_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the baseline, the item model and the stacked models."""
    return _scoreboard(spark, data_dir, STACKED_MODELS)


def trial_scores(dev: DataFrame, folder: str, n: int = 1000) -> DataFrame:
    """All unpenalised models tried on ``n`` rows of enriched dev: model,
    n_train, n_test, n_missing, rmse.

    The sample is split into train and test like dev itself, and both are
    written to ``folder``. Predictions are missing for films or users that the
    small train set lacks."""
    sets = write_table(train_test(sample_exactly(dev, n, TRIAL_SEED)), f"{folder}/sets", ["part"])
    train, test = (sets.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    n_train = train.count()
    models = SINGLE_EFFECT_MODELS | STACKED_MODELS
    if not n_train:
        return dev.sparkSession.createDataFrame(
            [(model, 0, 0, 0, None) for model in models],
            "model string, n_train bigint, n_test bigint, n_missing bigint, rmse double")
    return score_frame(*_predictions(train, test, models, 0.0)).select(
        "model", F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "n_missing", "rmse")


def trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models' errors on a thousand rows, before running them on all."""
    return trial_scores(prepared(spark, data_dir).dev_enriched, new_run_dir(spark, "trial"))


def ranked_single_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-effect models from best to worst test RMSE (six rows)."""
    board = single_effect_scoreboard(spark, data_dir)
    order = Window.orderBy(F.round("rmse", 6).asc_nulls_last(), F.col("model"))
    return board.withColumn("position", F.row_number().over(order).cast("int")) \
        .select("model", "rmse", "position")


def headline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much do penalised item and user effects improve on the mean?
    Test RMSE of the train mean and of mean + item + user effects at λ = 5."""
    return _scoreboard(spark, data_dir, {"Overall Avg": [], "Regularized Item+User": [
        "item", "user"]}, lam=FIXED_LAMBDA)
