"""The broadcast size check and null-safe lookups."""

from pyspark.sql import functions as F

from ratingfx.operators import joins


def test_row_width_estimate(spark):
    df = spark.createDataFrame([(1, 2.0, "x", True)], "k bigint, v double, s string, b boolean")
    assert joins.row_bytes(df) == joins.ROW_OVERHEAD + 8 + 8 + joins.STRING_BYTES + 1


def test_wide_tables_get_a_smaller_row_bound(spark, monkeypatch):
    narrow = spark.range(100).select(F.col("id").alias("k"))
    wide = spark.range(100).select("id", *[F.lit(0.5).alias(f"e{g}") for g in range(19)])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100 * joins.row_bytes(narrow))
    assert joins.fits_broadcast(narrow)
    assert not joins.fits_broadcast(wide)
    assert not joins.fits_broadcast(narrow, max_rows=99)


def test_lookup_join_matches_null_keys_and_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id bigint, g string")
    table = spark.createDataFrame([("a", 10), (None, 20)], "g string, v int")
    got = {(r.id, r.g, r.v) for r in joins.lookup_join(rows, table, ["g"]).collect()}
    assert got == {(1, "a", 10), (2, None, 20), (3, "z", None)}
