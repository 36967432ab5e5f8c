"""The rating model with Spark's tuning tools and pipelines."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from ratingfx.operators.model import AdditiveEffects


@pytest.fixture(scope="module")
def ratings(spark):
    # Invented: many items with two or three noisy ratings, so shrinking pays.
    draw = random.Random(8)
    rows = [(u, draw.randrange(150), 3.0 + draw.gauss(0, 1)) for u in range(20) for _ in range(20)]
    return spark.createDataFrame(rows, "user_id long, item_id long, stars double")


def test_cross_validation_chooses_the_penalty(ratings):
    model = AdditiveEffects(["item"], rating="stars", unknown=0.0)
    grid = ParamGridBuilder().addGrid(model.lam, [0.0, 50.0]).build()
    scorer = RegressionEvaluator(labelCol="stars", metricName="rmse")
    found = CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=scorer, numFolds=3, seed=1).fit(ratings)
    assert found.avgMetrics[1] < found.avgMetrics[0]
    best = AdditiveEffects(["item"], 50.0, rating="stars", unknown=0.0).fit(ratings)
    same = lambda m: sorted(tuple(r) for r in m.transform(ratings).collect())
    assert same(found.bestModel) == same(best)


def test_saved_pipeline_predicts_the_same(spark, ratings, scratch):
    whole = SQLTransformer(statement="SELECT *, user_id % 3 AS club FROM __THIS__")
    steps = Pipeline(stages=[whole, AdditiveEffects(["item", "club"], {"item": 2.0, "club": 1.0}, rating="stars",
                                                    prediction="expected")])
    steps.save(f"{scratch}/steps")
    model = Pipeline.load(f"{scratch}/steps").fit(ratings)
    model.save(f"{scratch}/model")
    new = spark.createDataFrame([(1, 5), (2, 9999)], "user_id long, item_id long")
    rows = [sorted(tuple(r) for r in m.transform(t).collect()) for t in (ratings, new)
            for m in (model, PipelineModel.load(f"{scratch}/model"), steps.fit(ratings))]
    assert rows[0] == rows[1] == rows[2] and rows[3] == rows[4] == rows[5]
    assert [r[-1] is None for r in rows[3]] == [False, True]
