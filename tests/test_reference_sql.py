"""Every job against the DuckDB statement of what it returns, on the
smallest tables."""

import math

import duckdb
import pytest

from ratingfx.plans import approx
from ratingfx.plans.reference_sql import QUERIES


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in ["ratings", "movies", "users", "rating_lines", "movie_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{data_root}/sf0.001/{t}.parquet')")
    return con


def test_approximate_jobs_are_within_bounds(spark, data_root, duck):
    data = f"{data_root}/sf0.001"
    counts = {r.measure: r.approx_count for r in approx.approx_distinct_counts(spark, data).collect()}
    users, items = duck.sql("SELECT count(DISTINCT user_id), count(DISTINCT item_id) "
                            "FROM ratings").fetchall()[0]
    assert abs(counts["users"] - users) <= 0.02 * users
    assert abs(counts["items"] - items) <= 0.02 * items
    values = sorted(r[0] for r in duck.sql(
        "SELECT rating FROM ratings WHERE rating IS NOT NULL").fetchall())
    n = len(values)
    for row in approx.approx_rating_quartiles(spark, data).collect():
        if row.q in (0.0, 1.0):
            assert row.value == (values[0] if row.q == 0.0 else values[-1])
            continue
        ranks = [i for i, v in enumerate(values) if v == row.value]
        assert min(abs(i - row.q * n) for i in ranks) <= max(1, 0.01 * n)
