import math
import random

import pytest
from pyspark.sql import functions as F

from ratingfx.functions.sums import root_mean_square, steady_mean, steady_sum
from ratingfx.operators.effects import rmse_summary
from ratingfx.operators.model import AdditiveEffects

RNG = random.Random(4)


def test_sum_does_not_depend_on_the_order_of_rows(spark):
    values = [RNG.gauss(0, 3) for _ in range(20_000)] + [-0.1, 1e-15, 4095.9]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    columns = [steady_sum("x"), steady_mean("x"), root_mean_square(F.col("x"))]
    found = {tuple(rows.repartition(n).agg(*columns).first()) for n in (1, 3, 16)}
    assert len(found) == 1
    total, mean, root = found.pop()
    assert total == pytest.approx(math.fsum(values), abs=1e-9) and mean == total / len(values)
    assert root == pytest.approx(math.sqrt(math.fsum(v * v for v in values) / len(values)), abs=1e-12)


@pytest.mark.parametrize("values, total", [
    ([], None), ([None, None], None), ([None, 2.5], 2.5), ([1e300, 1.0, None], 1e300), ([5000.0, -1.5], 4998.5),
    ([float("inf"), 1.0], float("inf")), ([float("nan"), 1.0], float("nan"))])
def test_sum_of_odd_values(spark, values, total):
    got = spark.createDataFrame([(v,) for v in values], "x double").agg(steady_sum("x"), steady_mean("x")).first()
    assert got[0] == total or total != total and got[0] != got[0]
    assert (got[1] is None) == (total is None)


def test_model_and_score_are_the_same_in_any_partitioning(spark):
    rows = [(RNG.randrange(40), RNG.randrange(60), RNG.randrange(1, 11) / 2) for _ in range(3_000)]
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    scores = set()
    for n in (1, 2, 7):
        dealt = table.repartition(n)
        model = AdditiveEffects(["item", "user"], 5.0).fit(dealt)
        scores.add(rmse_summary(model.transform(dealt)).first()["rmse"])
    assert len(scores) == 1
