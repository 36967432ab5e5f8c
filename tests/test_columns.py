from pyspark.sql import functions as F

from ratingfx.functions.columns import (age_at_rating, decimal_or_null, integer_or_null,
                                        rating_year, release_year)


def test_release_year_is_positional(spark):
    titles = ["Alpha (1995)", "Beta, The (Le Bêta) (1999)", '"Gamma": 2001 (2001)',
              "No year", "Space after (1995) ", "abcd", "(1990)", "Ночной Поезд (1991)",
              "年 (2003)", "Odd (19x5)", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(release_year("title")).collect()]
    assert got == [1995, 1999, 2001, None, None, None, 1990, 1991, 2003, None, None]


def test_rating_year_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(978307199,), (978307200,), (None,), (-1,)], "ts bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(rating_year("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [2000, 2001, None, 1969]


def test_age_keeps_negative_values(spark):
    df = spark.createDataFrame([(946684800, 2001), (946684800, None)], "ts bigint, y int")
    got = [r[0] for r in df.select(age_at_rating("ts", "y")).collect()]
    assert got == [-1, None]


def test_number_parsing(spark):
    texts = ["12", "+7", "-3", " 4", "4.5", "1.0e9", "", "x", "99999999999999999999", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(integer_or_null("t").alias("i"), decimal_or_null("t").alias("d")).collect()
    assert [r.i for r in rows] == [12, 7, -3, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [12.0, 7.0, -3.0, None, 4.5, None, None, None,
                                   99999999999999999999.0, 0.5]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("A (1999)", 978307200)], "title string, ts bigint")
    plan = df.select(release_year("title"), rating_year("ts"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert df.select(F.lit(1)).count() == 1


def test_numbers_end_where_the_text_ends(spark):
    from ratingfx.functions.columns import decimal_or_null, integer_or_null
    rows = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "v string")
    got = [tuple(r) for r in rows.select(integer_or_null("v"), decimal_or_null("v")).collect()]
    assert got == [(None, None), (None, None), (12, 12.0)]
