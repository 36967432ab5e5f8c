import random

import numpy as np
import pytest

from ratingfx.operators.quantiles import exact_quantiles

Q = [0.0, 0.25, 0.5, 0.75, 1.0]
RNG = random.Random(12)
CONTINUOUS = [RNG.gauss(0, 1) * 10.0 ** RNG.randrange(-200, 200) for _ in range(30_001)]


@pytest.mark.parametrize("values", [
    CONTINUOUS, [7.5] * 20_000 + CONTINUOUS[:20_000], [RNG.randrange(1, 11) / 2 for _ in range(999)], [2.0], [1.0, 2.0]])
def test_quantiles_are_exact(spark, values):
    table = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    for most in (100, 10 ** 6):
        got, n = exact_quantiles(table, "x", Q, most)
        assert n == len(values) and got == pytest.approx(np.percentile(values, [100 * q for q in Q]).tolist(), rel=1e-12)


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", Q) == ([], 0)
