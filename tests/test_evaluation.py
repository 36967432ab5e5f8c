"""Evaluation and recommendation jobs against plain-Python versions on small
made-up ratings, with repeated rows, unknown items and missing ratings."""

import math
import random
from collections import defaultdict

import pytest

from ratingfx.operators.model import AdditiveEffects, AdditiveEffectsModel
from ratingfx.plans.recommend import best_unrated, model_of_lines

# A little more than a year, so that multiples fall into successive years.
YEAR = 366 * 86400


def effects(rows, keys, lam=5.0):
    """Mean and stacked effects of ``keys`` over (key values..., rating) rows."""
    mu = sum(r[-1] for r in rows) / len(rows)
    left, tables = [r[-1] - mu for r in rows], []
    for k in keys:
        sums = defaultdict(list)
        for r, x in zip(rows, left):
            sums[r[k]].append(x)
        table = {v: sum(x) / (len(x) + lam) for v, x in sums.items()}
        tables.append(table)
        left = [x - table[r[k]] for r, x in zip(rows, left)]
    return mu, tables


@pytest.fixture(scope="module")
def ratings():
    draw = random.Random(5)
    rows = [(draw.randrange(12), draw.randrange(30), draw.randrange(1, 11) / 2, draw.randrange(4) * YEAR + 99)
            for _ in range(160)]
    return rows + rows[:3] + [(1, 2, None, 99), (2, 29, float("nan"), 99), (3, 777, 4.0, None)]


@pytest.fixture(scope="module")
def table(spark, ratings):
    return spark.createDataFrame(ratings, "user_id long, item_id long, rating double, ts long")


def test_recommendations(spark, table, ratings):
    films = [(i, f"film {i}", ["a", "b", None][i % 3]) for i in range(40)]
    movies = spark.createDataFrame(films, "item_id long, title string, genres string")
    genre = {i: g for i, _, g in films}
    rows = [(u, i, genre.get(i), r) for u, i, r, _ in ratings if r and r == r]
    mu, (items, users, genres) = effects(rows, [1, 0, 2])
    for k in (1, 4, 100):
        got = {(r.user_id, r.position): (r.item_id, r.prediction) for r in best_unrated(table, movies, k).collect()}
        expected = {}
        for user in users:
            rated = {i for u, i, _, _ in ratings if u == user}
            free = [i for i in items if i in genre and i not in rated]
            free.sort(key=lambda i: (-round(items[i] + genres[genre[i]], 6), i))
            for at, i in enumerate(free[:k], 1):
                expected[user, at] = (i, pytest.approx(mu + items[i] + genres[genre[i]] + users[user]))
        assert got == expected


def test_saved_model_predicts_the_same(spark, table, scratch):
    rows = table.where("rating > 0 and not isnan(rating)")
    model = AdditiveEffects(["item", "user"], 5.0).fit(rows)
    model.save(f"{scratch}/model")
    again = AdditiveEffectsModel.load(f"{scratch}/model")
    assert sorted(again.transform(rows).collect()) == sorted(model.transform(rows).collect())


def test_model_of_lines_can_be_run_again(spark, scratch):
    lines = [("r.dat", n + 1, f"{n % 6}::{n % 5}::{n % 9 / 2 + 0.5}::{n}") for n in range(90)]
    schema = "file_name string, line_no long, value string"
    ratings = spark.createDataFrame(lines + [("r.dat", 91, "x::1::4::1"), ("r.dat", 92, " ")], schema)
    films = spark.createDataFrame([("m.dat", n + 1, f"{n % 5}::Film {n} (1999)::Drama") for n in range(7)], schema)
    first = model_of_lines(ratings, films, f"{scratch}/lines").collect()
    assert first[0][:2] == (91, 90) and first[0].n_dev + first[0].n_validation == 90 and first[0].rmse > 0
    assert model_of_lines(ratings, films, f"{scratch}/lines").collect() == first


@pytest.fixture(scope="module")
def enriched(spark):
    """Invented fitting and test rows; the test has an item and a user of its own."""
    draw = random.Random(11)
    make = lambda items, users: (draw.randrange(users), int(draw.random() ** 3 * items), draw.randrange(3),
                                 draw.choice([1979, 1980, 1999, None]), draw.randrange(-1, 3), draw.randrange(1, 11) / 2)
    fit, test = [make(30, 12) for _ in range(400)], [make(32, 13) for _ in range(150)]
    schema = "user_id long, item_id long, genre_id int, release_year int, age int, rating double"
    return fit, test, spark.createDataFrame(fit, schema), spark.createDataFrame(test, schema)
