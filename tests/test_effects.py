"""Effect models on a hand-sized catalogue and rating set whose expected
values were worked out with exact fractions."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratingfx.operators.effects import EffectFitter, global_mean, rmse_summary
from ratingfx.operators.model import AdditiveEffects, AdditiveEffectsModel
from ratingfx.plans.prepare import enrich, genre_dictionary
from ratingfx.sources.lines import parse_catalogue_lines

CATALOGUE = ["1::Alpha (1995)::Comedy|Drama", "2::Beta, The (Le Bêta) (1999)::Action",
             '3::"Gamma": 2001 (2001)::Comedy|Drama', "4::Delta (1995)::Drama|Comedy",
             "5::Epsilon (1999)::Action"]
TRAIN = [(1, 1, 5.0, 946684800), (1, 2, 3.0, 946684800), (1, 3, 4.5, 978307199),
         (2, 1, 4.0, 978307200), (2, 2, 2.0, 978307200), (2, 4, 0.5, 946684800),
         (3, 1, 3.5, 946684800), (3, 3, 4.0, 1009843200), (4, 2, 2.5, 978307200),
         (4, 3, 5.0, 1009843200)]
TEST = [(1, 4, 2.0, 978307200), (2, 3, 3.5, 1009843200), (3, 2, 3.0, 946684800),
        (4, 1, 4.5, 978307200)]
SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"


@pytest.fixture(scope="module")
def sets(spark):
    lines = spark.createDataFrame([("m.dat", i + 1, v) for i, v in enumerate(CATALOGUE)],
                                  "file_name string, line_no bigint, value string")
    movies = parse_catalogue_lines(lines).select("item_id", "title", "genres")
    train = spark.createDataFrame(TRAIN, SCHEMA).join(movies, "item_id", "left")
    test = spark.createDataFrame(TEST, SCHEMA).join(movies, "item_id", "left")
    dictionary = genre_dictionary(train)
    return enrich(train, dictionary).cache(), enrich(test, dictionary).cache()


def rmse(train, test, dims, lam, weights=None, mu=None):
    model = AdditiveEffects(dims, lam, mu=mu).fit(train)
    if weights:
        model = AdditiveEffectsModel(model.mu, model.tables, weights=weights)
    return rmse_summary(model.transform(test)).first()["rmse"]


def test_features(sets):
    train, _ = sets
    ages = [r.age for r in train.orderBy("user_id", "item_id").collect()]
    assert ages == [5, 1, -1, 6, 2, 5, 5, 1, 2, 1]
    assert global_mean(train) == (10, pytest.approx(3.4))


def test_penalised_effects_are_exact(sets):
    train, _ = sets
    model = AdditiveEffects(["item", "user"], 5.0).fit(train)
    got = {(r.dimension, r.key): r.effect for r in model.effects().collect()}
    expected = {("item", 1): Fraction(23, 80), ("item", 2): Fraction(-27, 80),
                ("item", 3): Fraction(33, 80), ("item", 4): Fraction(-29, 60),
                ("user", 1): Fraction(31, 128), ("user", 2): Fraction(-19, 48),
                ("user", 3): Fraction(0), ("user", 4): Fraction(5, 56)}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(float(v), abs=1e-12)


@pytest.mark.parametrize("dims, lam, expected", [
    ([], 0.0, 0.913783), (["item"], 0.0, 0.950146), (["user"], 0.0, 1.378153),
    (["genre"], 0.0, 0.897527), (["year"], 0.0, 1.045825), (["age"], 0.0, 1.172604),
    (["item", "user"], 0.0, 0.851424), (["item", "user", "genre"], 0.0, 0.852512),
    (["item", "user", "genre", "year"], 0.0, 0.819754),
    (["item", "user", "genre", "age"], 0.0, 0.836778), (["item"], 5.0, 0.632850),
    (["item", "user"], 5.0, 0.684988), (["item", "user", "genre"], 5.0, 0.479767),
    (["item", "user", "genre", "year"], 5.0, 0.490862),
    (["item", "user", "genre", "year"], 1.0, 0.420868), (["item", "user", "age"], 5.0, 0.712835),
])
def test_golden_rmse(sets, dims, lam, expected):
    train, test = sets
    if not dims:
        _, mu = global_mean(train)
        got = rmse_summary(test.withColumn("prediction", F.lit(mu))).first()["rmse"]
    else:
        got = rmse(train, test, dims, lam)
    assert got == pytest.approx(expected, abs=5e-7)


def test_original_variants(sets):
    train, test = sets
    assert rmse(train, test, ["item", "user", "genre", "year"], 0.0, weights=[1, 1, 2, 1]) == \
        pytest.approx(0.847830, abs=5e-7)
    assert rmse(train, test, ["item", "user", "genre", "year"],
                {"item": 1.0, "user": 1.0, "genre": 1.0, "year": 5.0}) == \
        pytest.approx(0.413077, abs=5e-7)
    _, test_mu = global_mean(test)
    assert rmse(train, test, ["item"], 5.0, mu=test_mu) == pytest.approx(0.611730, abs=5e-7)


def test_unseen_key_gives_null_score(spark, sets):
    train, test = sets
    extra = test.limit(1).withColumn("age", F.lit(99))
    summary = rmse_summary(AdditiveEffects(["age"], 0.0).fit(train).transform(test.unionByName(
        extra))).first()
    assert summary["n_missing"] == 1 and summary["rmse"] is None


def test_no_effect_depends_on_mu_at_zero_penalty(sets):
    train, test = sets
    a = rmse(train, test, ["item", "user"], 0.0)
    b = rmse(train, test, ["item", "user"], 0.0, mu=1.0)
    assert a == pytest.approx(b, abs=1e-12)


def test_first_stage_shrinks_with_penalty(sets):
    train, _ = sets
    plain = {r.key: r.effect for r in AdditiveEffects(["item"], 0.0).fit(train).effects().collect()}
    shrunk = {r.key: r.effect for r in AdditiveEffects(["item"], 5.0).fit(train).effects().collect()}
    assert all(abs(shrunk[k]) < abs(plain[k]) for k in plain if plain[k] != 0)


def _dense_joint_effects(mu, lam):
    """Item and user effects of the penalised least squares, by a dense solve."""
    items = sorted({r[1] for r in TRAIN})
    users = sorted({r[0] for r in TRAIN})
    index = {("item", k): i for i, k in enumerate(items)}
    index |= {("user", k): len(items) + i for i, k in enumerate(users)}
    a = np.eye(len(index)) * lam
    b = np.zeros(len(index))
    for u, i, r, _ in TRAIN:
        x, y = index[("item", i)], index[("user", u)]
        a[x, x] += 1
        a[y, y] += 1
        a[x, y] += 1
        a[y, x] += 1
        b[x] += r - mu
        b[y] += r - mu
    exact = np.linalg.solve(a, b)
    return {k: exact[i] for k, i in index.items()}


def test_final_predictions_can_be_called_twice(spark, data_root):
    import os
    from ratingfx.plans.models import final_predictions
    small = os.path.join(data_root, "sf0.001")
    first, second = final_predictions(spark, small), final_predictions(spark, small)
    assert first.count() == second.count() > 0


def test_effect_tables_too_large_to_send_give_the_same_effects(spark):
    import random

    draw = random.Random(2)
    rows = [(draw.randrange(60), draw.choice([*range(40), None]), draw.randrange(5), draw.randrange(1, 11) / 2)
            for _ in range(2_000)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, genre_id int, rating double")
    dims, found = [("user", "user_id"), ("item", "item_id"), ("genre", "genre_id")], []
    for most in (10 ** 6, 20, 1):
        tables = EffectFitter(table, 3.0, 2, lambda d: [0.0, 5.0], broadcast_rows=most).path(dims)
        assert [t.small for t in tables] == [most > 60, most > 60, most > 1]
        found.append([sorted(t.df.collect(), key=str) for t in tables])
    for other in found[1:]:
        for a, b in zip(sum(found[0], []), sum(other, [])):
            assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=1e-9)


def test_rows_in_buckets_are_not_shuffled_to_meet_a_large_effect_table(spark):
    rows = spark.range(5_000).selectExpr("id % 700 user_id", "id % 90 item_id", "id % 5 + 1.0D rating")
    fitter = EffectFitter(rows, 3.0, 1, lambda d: [5.0], broadcast_rows=1)
    (users,) = fitter.path([("user", "user_id")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fitter._shares("item_id", users)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    # Only the effects are dealt out anew.
    assert plan.count("Exchange hashpartitioning") == 1


def test_many_penalties_send_two_numbers_a_value_for_the_first_effect(sets):
    train, test = sets
    lams = [0.0, 1.0, 2.5, 5.0]
    fitter = EffectFitter(train.select("rating", "item_id", "user_id"), 3.0, len(lams), lambda d: lams)
    table = fitter.path([("item", "item_id"), ("user", "user_id")])[0]
    sent, effects = table.lookup("_t")
    assert len(sent.columns) == 3
    found = {r[0]: r[1:] for r in sent.select("item_id", *effects).collect()}
    assert found == {r[0]: r[1:] for r in table.df.drop("n").collect()}
    assert found[3] == tuple(4.5 / (3 + lam) for lam in lams)
