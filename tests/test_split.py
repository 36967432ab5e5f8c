import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from ratingfx.functions.columns import split_hash
from ratingfx.operators import split as split_module
from ratingfx.operators.numbering import dense_ids
from ratingfx.operators.split import sample_exactly, stratified_holdout
from ratingfx.plans.models import single_effect_scoreboard, stacked_effect_scoreboard, trial_scores
from ratingfx.plans.prepare import prepared

SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"


def brute_force(rows, p, seed):
    """The hold-out rule applied row by row in plain Python."""
    rated = [r for r in rows if r[2] is not None]
    q = np.percentile([r[2] for r in rated], [0, 25, 50, 75, 100])
    distinct = sorted(set(float(x) for x in q))
    interior = distinct[1:-1]

    def key(r):
        ts = "" if r[3] is None else str(r[3])
        text = f"{seed}:{r[0]}:{r[1]}:{ts}:{int(round(r[2] * 1000))}"
        return hashlib.md5(text.encode()).hexdigest()

    out = []
    strata = {}
    for r in rated:
        strata.setdefault(sum(b < r[2] for b in interior), []).append(r)
    for s, members in strata.items():
        members.sort(key=key)
        k = math.ceil(len(members) * p)
        out += [(*r, s, i < k) for i, r in enumerate(members)]
    return Counter(out)


def spark_split(spark, rows, p, seed, partitions=3):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = stratified_holdout(df, p=p, seed=seed).collect()
    return Counter(tuple(r) for r in got)


def odd_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 40), rnd.randint(1, 60), rnd.choice([0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 5.0]),
             rnd.choice([None, rnd.randint(800000000, 1200000000)])) for _ in range(n)]
    rows += [rows[0]] * 5 + [(1, 2, None, 5)] * 3 + [(9, 9, 4.0, None)] * 4
    return rows


@pytest.mark.parametrize("bucket_rows", [1 << 16, 4])
def test_matches_brute_force(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(split_module, "BUCKET_ROWS", bucket_rows)
    rows = odd_rows()
    for p, seed in [(0.1, 1), (0.2, 2), (0.5, 3)]:
        assert spark_split(spark, rows, p, seed) == brute_force(rows, p, seed)


@pytest.mark.parametrize("bucket_rows", [1 << 16, 2])
def test_hot_copy_group_is_split_exactly(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(split_module, "BUCKET_ROWS", bucket_rows)
    rows = [(1, 7, 4.0, 100)] * 300 + [(u, 7, 4.0, 100 + u) for u in range(2, 12)]
    got = spark_split(spark, rows, 0.5, 1, partitions=5)
    assert got == brute_force(rows, 0.5, 1)
    assert sum(c for r, c in got.items() if r[-1]) == 155


def test_partitioning_does_not_matter(spark):
    rows = odd_rows(300, 11)
    assert spark_split(spark, rows, 0.1, 1, 1) == spark_split(spark, rows, 0.1, 1, 9)


def test_quota_per_stratum_and_no_row_lost(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    flags = stratified_holdout(ratings, p=0.1, seed=1)
    counts = {(r.stratum, r.held_out): r["count"]
              for r in flags.groupBy("stratum", "held_out").count().collect()}
    strata = {s for s, _ in counts}
    for s in strata:
        n = counts.get((s, True), 0) + counts.get((s, False), 0)
        assert counts.get((s, True), 0) == math.ceil(n * 0.1)
    assert flags.count() == ratings.filter("rating is not null").count()


def test_dense_ids(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("c|d",), ("d|c",), (None,)],
                               "genres string")
    got = {r.genres: r.genre_id for r in dense_ids(df, "genres", "genre_id").collect()}
    assert sorted(got.values()) == list(range(1, 6))
    assert got[None] == 1
    order = sorted((hashlib.md5(g.encode()).hexdigest(), g) for g in got if g is not None)
    assert [got[g] for _, g in order] == [2, 3, 4, 5]


def test_warm_and_cold_rows_partition_the_rows(spark):
    from ratingfx.operators.joins import append_rows, cold_rows, natural_left_join, warm_rows
    fitted = spark.createDataFrame([(1, 10, 3.0, 1), (2, 20, 4.0, 2)], SCHEMA)
    rows = spark.createDataFrame([(1, 20, 5.0, 3), (1, 30, 1.0, 4), (3, 10, 2.0, 5),
                                  (1, 20, 5.0, 3)], SCHEMA)
    warm = warm_rows(rows, fitted)
    cold = cold_rows(rows, fitted)
    assert sorted(tuple(r) for r in warm.collect()) == [(1, 20, 5.0, 3), (1, 20, 5.0, 3)]
    flags = {(r.user_id, r.item_id): (r.unseen_item, r.unseen_user) for r in cold.collect()}
    assert flags == {(1, 30): (True, False), (3, 10): (False, True)}
    assert append_rows(warm, cold.drop("unseen_item", "unseen_user")).count() == rows.count()
    names = spark.createDataFrame([(10, "a"), (20, None)], "item_id bigint, name string")
    joined = natural_left_join(rows, names)
    assert joined.count() == 4 and joined.filter("name = 'a'").count() == 1


def test_sample_takes_exactly_n_rows(spark):
    # Made-up ratings; one row occurs 300 times and lies across the sample's end for some n.
    rows = [(u, u % 7, 3.0, u) for u in range(500)] + [(1, 1, 4.0, None)] * 300
    table = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    digest = lambda r: hashlib.md5(f"5:{r[0]}:{r[1]}:{'' if r[3] is None else r[3]}:{round(1000 * r[2])}".encode()).hexdigest()
    ordered = sorted(rows, key=digest)
    for n in (0, 1, 250, 500, 799, 800, 5_000):
        got = [tuple(r) for r in sample_exactly(table.repartition(3), n, 5).collect()]
        assert sorted(got, key=digest) == ordered[:n]
    assert sample_exactly(table.limit(0), 10, 5).count() == 0


def test_trial_on_all_rows_equals_the_usual_scores(spark, scratch, data_root):
    sets = prepared(spark, f"{data_root}/sf0.001")
    whole = {r.model: r for r in trial_scores(sets.dev_enriched, f"{scratch}/whole", 10 ** 9).collect()}
    usual = {r.model: r.rmse for board in (single_effect_scoreboard, stacked_effect_scoreboard)
             for r in board(spark, f"{data_root}/sf0.001").collect()}
    assert {m: round(r.rmse, 5) for m, r in whole.items()} == {m: round(e, 5) for m, e in usual.items()}
    assert {(r.n_train, r.n_test) for r in whole.values()} == {(sets.train.count(), sets.test.count())}
    small = trial_scores(sets.dev_enriched, f"{scratch}/small", 1000).collect()
    assert len(small) == 10 and all((r.rmse is None) == (r.n_missing > 0) for r in small)
    kept = spark.read.parquet(f"{scratch}/small/sets").groupBy("part").count().collect()
    assert {r["part"]: r["count"] for r in kept} == {"train": small[0].n_train, "test": small[0].n_test}
    assert len(trial_scores(sets.dev_enriched.limit(0), f"{scratch}/none").collect()) == 10


def test_the_last_pass_hashes_a_row_once(spark, monkeypatch):
    plans, write = [], split_module.cut_lineage

    def written(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df)

    monkeypatch.setattr(split_module, "cut_lineage", written)
    monkeypatch.setattr(split_module, "BUCKET_ROWS", 16)
    rows = [(u, i, float(1 + (u * i) % 5), u + i) for u in range(20) for i in range(20)]
    flags = stratified_holdout(spark.createDataFrame(rows, SCHEMA), 0.1, 1)
    assert flags.count() == len(rows)
    assert plans[-1].count("md5(") == 1


def test_ratings_between_thousandths_are_hashed_as_rounded(spark):
    rows = [(1, 2, r, 3) for r in (3.5, 3.0005, 2.9994999, -1.0005, 0.0)]
    whole = [3500, 3001, 2999, -1001, 0]
    found = spark.createDataFrame(rows, SCHEMA).select("rating", split_hash(1).alias("h")).collect()
    expected = {r[2]: hashlib.md5(f"1:1:2:3:{w}".encode()).hexdigest() for r, w in zip(rows, whole)}
    assert {r["rating"]: r["h"] for r in found} == expected
