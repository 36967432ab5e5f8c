"""DuckDB SQL stating what the jobs return, over the tables registered as
views under their names (ratings, movies, rating_lines, movie_lines).

The statements are written plainly, one window per stratum and one query
per model, as a single-machine cross-check of the distributed jobs. Reported
doubles are rounded as the jobs round them (``round(x + 1e-9, 6) + 0.0``).
The genre dictionary numbers strings by (NULL first, md5, string), the rule
the jobs use.
"""

from __future__ import annotations

LAMBDA = 5.0
GRID = [1.0 + 0.5 * i for i in range(19)]
COLUMNS = {"item": "item_id", "user": "user_id", "genre": "genre_id", "year": "release_year",
           "age": "age"}


def _r(expr: str) -> str:
    return f"(round(({expr}) + 1e-9, 6) + 0.0)"


def _release_year(t: str) -> str:
    four = f"substr({t}, length({t}) - 4, 4)"
    return (f"CASE WHEN length({t}) >= 5 AND regexp_full_match({four}, '[0-9]{{4}}') "
            f"THEN CAST({four} AS INTEGER) END")


def _rating_year(ts: str) -> str:
    return f"year(DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER))"


def _split(name: str, source: str, p: float, seed: int) -> str:
    """CTEs defining ``name``: the rows of ``source`` plus stratum and held_out."""
    return f"""
{name}_q AS (SELECT quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM {source}),
{name}_b AS (SELECT DISTINCT unnest(q) AS b FROM {name}_q),
{name}_i AS (SELECT b FROM {name}_b
             WHERE b > (SELECT min(b) FROM {name}_b) AND b < (SELECT max(b) FROM {name}_b)),
{name}_h AS (
  SELECT s.*,
    CAST((SELECT count(*) FROM {name}_i WHERE {name}_i.b < s.rating) AS INTEGER) AS stratum,
    md5(concat_ws(':', '{seed}', CAST(s.user_id AS VARCHAR), CAST(s.item_id AS VARCHAR),
        coalesce(CAST(s.ts AS VARCHAR), ''),
        CAST(CAST(round(1000 * s.rating) AS BIGINT) AS VARCHAR))) AS _h
  FROM {source} s),
{name} AS (
  SELECT * EXCLUDE (_h, _rn, _cnt), _rn <= ceil(_cnt * CAST({p} AS DOUBLE)) AS held_out
  FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY _h) AS _rn,
               count(*) OVER (PARTITION BY stratum) AS _cnt FROM {name}_h))"""


RATED = """
rated AS (SELECT user_id, item_id, rating, ts FROM ratings
          WHERE rating IS NOT NULL AND NOT isnan(rating))"""

# Dev and validation, the genre dictionary, enriched rows, train and test.
PREPARED_CTES = "WITH" + RATED + "," + _split("hs", "rated", 0.1, 1) + f""",
hs_items AS (SELECT DISTINCT item_id FROM hs WHERE NOT held_out),
hs_users AS (SELECT DISTINCT user_id FROM hs WHERE NOT held_out),
holdout AS (
  SELECT s.user_id, s.item_id, s.rating, s.ts, m.title, m.genres, s.stratum, s.held_out,
    CASE WHEN s.held_out THEN s.item_id NOT IN (SELECT item_id FROM hs_items) END AS unseen_item,
    CASE WHEN s.held_out THEN s.user_id NOT IN (SELECT user_id FROM hs_users) END AS unseen_user,
    CASE WHEN s.held_out AND s.item_id IN (SELECT item_id FROM hs_items)
              AND s.user_id IN (SELECT user_id FROM hs_users) THEN 'validation' ELSE 'dev' END
      AS part
  FROM hs s LEFT JOIN movies m ON s.item_id = m.item_id),
gdict AS (
  SELECT genres, CAST(row_number() OVER (ORDER BY genres IS NOT NULL, md5(genres), genres)
                      AS INTEGER) AS genre_id
  FROM (SELECT DISTINCT genres FROM holdout WHERE part = 'dev')),
enriched AS (
  SELECT h.user_id, h.item_id, h.rating, h.ts, h.title, g.genre_id,
    {_release_year('h.title')} AS release_year,
    {_rating_year('h.ts')} - ({_release_year('h.title')}) AS age, h.part
  FROM holdout h LEFT JOIN gdict g ON h.genres IS NOT DISTINCT FROM g.genres),
dev AS (SELECT * EXCLUDE (part) FROM enriched WHERE part = 'dev'),
validation AS (SELECT * EXCLUDE (part) FROM enriched WHERE part = 'validation'),""" + \
    _split("tt", "dev", 0.2, 2) + """,
tt_items AS (SELECT DISTINCT item_id FROM tt WHERE NOT held_out),
tt_users AS (SELECT DISTINCT user_id FROM tt WHERE NOT held_out),
splits AS (
  SELECT * EXCLUDE (stratum, held_out),
         CASE WHEN held_out THEN 'test' ELSE 'train' END AS part
  FROM tt WHERE NOT held_out OR (item_id IN (SELECT item_id FROM tt_items)
                                 AND user_id IN (SELECT user_id FROM tt_users))),
train AS (SELECT * EXCLUDE (part) FROM splits WHERE part = 'train'),
test AS (SELECT * EXCLUDE (part) FROM splits WHERE part = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train)"""


def _effects(dims: list[str], fit: str = "train", lams: dict[str, str] | None = None,
             tag: str = "f", grid: bool = False, mu: str = "mu") -> str:
    """CTEs ``{tag}_e1..{tag}_eK`` with columns [lam,] k, n, e for the stacked fit.

    With ``grid`` every row carries ``lam`` from the ``grid`` CTE and a
    stage's penalty is the expression in ``lams`` (default ``lam``)."""
    lams = lams or {}
    by_lam = "lam, " if grid else ""
    src = f"(SELECT f.*, {mu}.mu AS _mu{', g.lam' if grid else ''} FROM {fit} f CROSS JOIN {mu}" \
          + (" CROSS JOIN grid g)" if grid else ")")
    ctes = [f"{tag}_r0 AS (SELECT *, rating - _mu AS _res FROM {src})"]
    for k, d in enumerate(dims, start=1):
        col = COLUMNS[d]
        lam = lams.get(d, "lam" if grid else str(LAMBDA))
        prev = f"{tag}_r{k - 1}"
        ctes.append(
            f"{tag}_e{k} AS (SELECT {by_lam}{col} AS k, count(*) AS n, "
            f"sum(_res) / (count(*) + {lam}) AS e FROM {prev} GROUP BY {by_lam}{col})")
        lam_match = f"{prev}.lam = {tag}_e{k}.lam AND " if grid else ""
        ctes.append(
            f"{tag}_r{k} AS (SELECT {prev}.* REPLACE ({prev}._res - {tag}_e{k}.e AS _res) "
            f"FROM {prev} LEFT JOIN {tag}_e{k} ON {lam_match}"
            f"{prev}.{col} IS NOT DISTINCT FROM {tag}_e{k}.k)")
    return ",\n".join(ctes)


def _predicted(dims: list[str], rows: str = "test", tag: str = "f", grid: bool = False,
               weights: list[float] | None = None, mu: str = "mu") -> str:
    """SELECT of the scored rows with column ``pred`` (and ``lam`` with a grid)."""
    weights = weights or [1.0] * len(dims)
    terms = [f"{mu}.mu"]
    joins = [f"FROM {rows} t CROSS JOIN {mu}" + (" CROSS JOIN grid g" if grid else "")]
    for k, (d, w) in enumerate(zip(dims, weights), start=1):
        col = COLUMNS[d]
        terms.append(f"{w} * {tag}_e{k}.e" if w != 1.0 else f"{tag}_e{k}.e")
        lam_match = f"{tag}_e{k}.lam = g.lam AND " if grid else ""
        joins.append(f"LEFT JOIN {tag}_e{k} ON {lam_match}t.{col} IS NOT DISTINCT FROM "
                     f"{tag}_e{k}.k")
    lam = "g.lam, " if grid else ""
    return f"SELECT {lam}t.*, {' + '.join(terms)} AS pred " + " ".join(joins)


def _score(scored: str) -> str:
    return f"""SELECT CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE pred IS NULL) AS BIGINT) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 AND count(*) > 0
       THEN {_r('sqrt(avg((pred - rating) * (pred - rating)))')} END AS rmse
FROM ({scored})"""


def _model_sql(dims: list[str], lam: float, weights: list[float] | None = None) -> str:
    if not dims:
        return PREPARED_CTES + "\n" + _score("SELECT t.*, mu.mu AS pred FROM test t CROSS JOIN mu")
    effects = _effects(dims, lams={d: str(lam) for d in dims})
    return PREPARED_CTES + ",\n" + effects + "\n" + _score(_predicted(dims, weights=weights))


def _effects_long_sql(dims: list[str], lam: float) -> str:
    effects = _effects(dims, lams={d: str(lam) for d in dims})
    parts = [f"SELECT '{d}' AS dimension, CAST(k AS BIGINT) AS key, CAST(n AS BIGINT) AS n, "
             f"{_r('e')} AS effect FROM f_e{k}" for k, d in enumerate(dims, start=1)]
    return PREPARED_CTES + ",\n" + effects + "\n" + " UNION ALL ".join(parts)


def _profile_sql(col: str) -> str:
    return PREPARED_CTES + f"""
SELECT {col}, CAST(count(*) AS BIGINT) AS cnt, {_r('avg(rating)')} AS avg,
       {_r('min(rating)')} AS min, {_r('max(rating)')} AS max
FROM dev GROUP BY {col}"""


def _effect_stats_sql(keys: list[str]) -> str:
    k = ", ".join(keys)
    return PREPARED_CTES + f"""
SELECT {k}, {_r('avg(rating)')} AS avg, CAST(count(*) AS BIGINT) AS cnt,
  {_r('stddev_samp(rating)')} AS sd, {_r('avg(rating) - any_value(mu.mu)')} AS effect,
  {_r('avg(rating) - stddev_samp(rating)')} AS band_low,
  {_r('avg(rating) + stddev_samp(rating)')} AS band_high
FROM train CROSS JOIN mu GROUP BY {k}"""


SWEEP_MODELS = {
    "item": ["item"], "item_user": ["item", "user"],
    "item_user_genre": ["item", "user", "genre"],
    "item_user_genre_year": ["item", "user", "genre", "year"],
    "item_user_age": ["item", "user", "age"],
}


def _sweep_sql(fixed: dict[str, str], models: dict[str, list[str]] | None = None,
               fit: str = "train", rows: str = "test", mu: str = "mu", exact: bool = False) -> str:
    """The sweep's rows; with ``exact`` the scores are not rounded, so that the
    best penalty can be chosen from them."""
    grid = ", ".join(str(g) for g in GRID)
    rmse = "sqrt(avg((pred - rating) * (pred - rating)))"
    ctes = [PREPARED_CTES, f"grid AS (SELECT CAST(unnest([{grid}]) AS DOUBLE) AS lam)"]
    if mu != "mu":
        ctes.append(f"{mu} AS (SELECT avg(rating) AS mu FROM {fit})")
    selects = []
    for i, (name, dims) in enumerate((models or SWEEP_MODELS).items()):
        tag = f"s{i}"
        ctes.append(_effects(dims, fit=fit, tag=tag, grid=True, lams=fixed, mu=mu))
        scored = _predicted(dims, rows=rows, tag=tag, grid=True, mu=mu)
        selects.append(f"""SELECT lam, '{name}' AS model,
  CAST(count(*) FILTER (WHERE pred IS NULL) AS BIGINT) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0
       THEN {rmse if exact else _r(rmse)} END AS rmse
FROM ({scored}) GROUP BY lam""")
    return ",\n".join(ctes) + "\n" + " UNION ALL ".join(selects)


def _scoreboard_sql(models: dict[str, list[str]]) -> str:
    selects = []
    ctes = [PREPARED_CTES]
    for i, (label, dims) in enumerate(models.items()):
        tag = f"b{i}"
        if dims:
            ctes.append(_effects(dims, tag=tag, lams={d: "0.0" for d in dims}))
            scored = _predicted(dims, tag=tag)
        else:
            scored = "SELECT t.*, mu.mu AS pred FROM test t CROSS JOIN mu"
        selects.append(f"""SELECT '{label}' AS model,
  CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 AND count(*) > 0
       THEN {_r('sqrt(avg((pred - rating) * (pred - rating)))')} END AS rmse
FROM ({scored})""")
    return ",\n".join(ctes) + "\n" + " UNION ALL ".join(selects)


SINGLE_MODELS = {"Overall Avg": [], "Movie Avg": ["item"], "User Avg": ["user"],
                 "Genre Avg": ["genre"], "Year Avg": ["year"], "Age Avg": ["age"]}
STACKED_MODELS = {"Overall Avg": [], "Movie Avg": ["item"], "User Adj": ["item", "user"],
                  "Genre Adj": ["item", "user", "genre"],
                  "Year Adj": ["item", "user", "genre", "year"],
                  "Age Adj": ["item", "user", "genre", "age"]}

RATING_LINE_FIELDS = """
  SELECT file_name, line_no, string_split(value, '::') AS f FROM rating_lines
  WHERE regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> ''"""


def _int_field(e: str) -> str:
    t = f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _decimal_field(e: str) -> str:
    t = f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


INGEST_RATING_FILES_SQL = f"""
WITH p AS (
  SELECT file_name, line_no, len(f) AS nf, {_int_field('f[1]')} AS user_id,
    {_int_field('f[2]')} AS item_id, {_decimal_field('f[3]')} AS rating,
    {_int_field('f[4]')} AS ts
  FROM ({RATING_LINE_FIELDS}))
SELECT file_name, line_no, user_id, item_id, {_r('rating')} AS rating, ts,
  coalesce(nf = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
           AND ts IS NOT NULL AND rating >= 0.5 AND rating <= 5.0, false) AS valid
FROM p"""

INGEST_CATALOGUE_FILES_SQL = """
WITH p AS (
  SELECT file_name, line_no, value, instr(value, '::') AS i1 FROM movie_lines),
q AS (
  SELECT *, CASE WHEN i1 > 0 THEN substr(value, 1, i1 - 1) ELSE value END AS f1,
         CASE WHEN i1 > 0 THEN substr(value, i1 + 2) END AS rest FROM p),
r AS (
  SELECT *, CASE WHEN rest IS NOT NULL THEN instr(rest, '::') END AS i2 FROM q)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS item_id,
  CASE WHEN rest IS NULL THEN '' WHEN i2 > 0 THEN substr(rest, 1, i2 - 1) ELSE rest END AS title,
  CASE WHEN rest IS NULL OR i2 = 0 THEN '' ELSE substr(rest, i2 + 2) END AS genres,
  regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AS valid
FROM r"""

NATURAL_LEFT_JOIN_SQL = """
SELECT user_id, item_id, rating, ts, title, genres, birth_year, occupation
FROM ratings LEFT JOIN movies USING (item_id) LEFT JOIN users USING (user_id)"""

ATTACH_CATALOGUE_SQL = f"""
SELECT r.user_id, r.item_id, {_r('r.rating')} AS rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id"""

RELEASE_YEAR_SQL = f"SELECT item_id, title, {_release_year('title')} AS release_year FROM movies"

RATING_YEAR_SQL = f"SELECT user_id, item_id, ts, {_rating_year('ts')} AS rating_year FROM ratings"

ITEM_AGE_SQL = f"""
SELECT r.user_id, r.item_id, r.ts, {_rating_year('r.ts')} AS rating_year,
  {_release_year('m.title')} AS release_year,
  {_rating_year('r.ts')} - ({_release_year('m.title')}) AS age
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id"""

UNMATCHED_ITEM_RATINGS_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS n_ratings FROM ratings
WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id"""

_INCOMPLETE = ("(r.user_id IS NULL OR r.item_id IS NULL OR r.rating IS NULL OR r.ts IS NULL "
               "OR m.title IS NULL OR m.genres IS NULL OR isnan(r.rating))")

COMPLETENESS_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE {_INCOMPLETE}) AS BIGINT) AS n_incomplete,
  count(*) FILTER (WHERE {_INCOMPLETE}) = 0 AS is_complete
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id"""

DROP_INCOMPLETE_SQL = f"""
SELECT r.user_id, r.item_id, {_r('r.rating')} AS rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE NOT coalesce({_INCOMPLETE}, true)"""

STRATIFIED_SPLIT_SQL = "WITH" + RATED + "," + _split("s", "rated", 0.1, 1) + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, stratum, held_out FROM s"""

PREPARE_HOLDOUT_SETS_SQL = PREPARED_CTES + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, title, genres, part FROM holdout"""

COLD_ROWS_SQL = PREPARED_CTES + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, unseen_item, unseen_user
FROM holdout WHERE held_out AND part = 'dev'"""

DISTINCT_GENRES_SQL = PREPARED_CTES + "\nSELECT DISTINCT genres FROM holdout WHERE part = 'dev'"

GENRE_DICTIONARY_SQL = PREPARED_CTES + "\nSELECT genres, genre_id FROM gdict"

ENCODE_GENRES_SQL = PREPARED_CTES + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, part, genre_id FROM enriched"""

ENRICH_FEATURES_SQL = PREPARED_CTES + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, title, genre_id, release_year, age, part
FROM enriched"""

TRAIN_TEST_SPLIT_SQL = PREPARED_CTES + f"""
SELECT user_id, item_id, {_r('rating')} AS rating, ts, title, genre_id, release_year, age, part
FROM splits"""

GLOBAL_MEAN_SQL = PREPARED_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS n, {_r('avg(rating)')} AS mu FROM train"""

PROFILE_ITEM_SQL = _profile_sql("item_id")
PROFILE_USER_SQL = _profile_sql("user_id")
PROFILE_YEAR_SQL = _profile_sql("release_year")
PROFILE_AGE_SQL = _profile_sql("age")

EFFECT_STATS_ITEM_SQL = _effect_stats_sql(["item_id", "title"])
EFFECT_STATS_USER_SQL = _effect_stats_sql(["user_id"])
EFFECT_STATS_GENRE_SQL = _effect_stats_sql(["genre_id"])
EFFECT_STATS_YEAR_SQL = _effect_stats_sql(["release_year"])
EFFECT_STATS_AGE_SQL = _effect_stats_sql(["age"])

MEASURE_RANGES_SQL = PREPARED_CTES + f"""
SELECT 'rating' AS measure, {_r('min(rating)')} AS min, {_r('max(rating)')} AS max FROM dev
UNION ALL SELECT 'year', {_r('CAST(min(release_year) AS DOUBLE)')},
  {_r('CAST(max(release_year) AS DOUBLE)')} FROM dev
UNION ALL SELECT 'age', {_r('CAST(min(age) AS DOUBLE)')}, {_r('CAST(max(age) AS DOUBLE)')}
FROM dev"""

_SERIES = PREPARED_CTES + """,
series AS (
  SELECT 'item' AS dimension, CAST(item_id AS BIGINT) AS grp, count(*) AS cnt, avg(rating) AS avg
  FROM dev GROUP BY item_id
  UNION ALL SELECT 'user', CAST(user_id AS BIGINT), count(*), avg(rating) FROM dev GROUP BY user_id
  UNION ALL SELECT 'year', CAST(release_year AS BIGINT), count(*), avg(rating) FROM dev
    GROUP BY release_year
  UNION ALL SELECT 'age', CAST(age AS BIGINT), count(*), avg(rating) FROM dev GROUP BY age)"""

COUNT_SERIES_SQL = _SERIES + f"""
SELECT dimension, grp, CAST(cnt AS BIGINT) AS cnt, {_r('avg')} AS avg FROM series"""

AVERAGE_SERIES_SQL = _SERIES + f"""
SELECT s.dimension, s.grp, {_r('s.avg')} AS avg, CAST(s.cnt AS BIGINT) AS cnt,
  {_r('q.quarter_range')} AS quarter_range
FROM series s JOIN (SELECT dimension, (max(grp) - min(grp)) / 4.0 AS quarter_range
                    FROM series GROUP BY dimension) q USING (dimension)"""

BINNED_BOX_STATS_SQL = PREPARED_CTES + f""",
means AS (SELECT item_id, avg(rating) AS avg FROM dev GROUP BY item_id),
binned AS (SELECT CAST(ceil((item_id - 1.5) / 3) AS BIGINT) AS bin, avg FROM means)
SELECT bin, CAST(count(*) AS BIGINT) AS n,
  {_r('quantile_cont(avg, 0.0)')} AS q0, {_r('quantile_cont(avg, 0.25)')} AS q1,
  {_r('quantile_cont(avg, 0.5)')} AS q2, {_r('quantile_cont(avg, 0.75)')} AS q3,
  {_r('quantile_cont(avg, 1.0)')} AS q4
FROM binned GROUP BY bin"""

YEAR_HISTOGRAM_SQL = PREPARED_CTES + f""",
ys AS (SELECT CAST(release_year AS DOUBLE) AS y FROM dev WHERE release_year IS NOT NULL),
st AS (SELECT count(*) AS n, min(y) AS lo, max(y) AS hi FROM ys),
tg AS (SELECT *, ceil(log2(n) + 1) AS target FROM st),
rr AS (SELECT *, CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / target END AS r FROM tg),
ee AS (SELECT *, floor(log10(r)) AS e FROM rr),
mm AS (SELECT *, r / power(10, e) AS m FROM ee),
ww AS (SELECT *, power(10, e) * CASE WHEN m <= 1.4 THEN 1 WHEN m <= 2.8 THEN 2
                                     WHEN m <= 7 THEN 5 ELSE 10 END AS w FROM mm),
edges AS (SELECT w, floor(lo / w) * w AS blo,
                 CASE WHEN ceil(hi / w) * w = floor(lo / w) * w THEN floor(lo / w) * w + w
                      ELSE ceil(hi / w) * w END AS bhi FROM ww),
bins AS (SELECT CAST(k AS INTEGER) AS bin, blo + (k - 1) * w AS low, blo + k * w AS high
         FROM edges, range(1, CAST(round((bhi - blo) / w) AS BIGINT) + 1) t(k)),
counts AS (SELECT CAST(greatest(1, ceil((y - blo) / w)) AS INTEGER) AS bin, count(*) AS c
           FROM ys, edges GROUP BY 1)
SELECT b.bin, {_r('b.low')} AS low, {_r('b.high')} AS high,
  CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM bins b LEFT JOIN counts c USING (bin)"""

MODEL_MEAN_SQL = _model_sql([], 0.0)
MODEL_MEAN_TEST_MU_SQL = PREPARED_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS n, CAST(0 AS BIGINT) AS n_missing,
  {_r('stddev_pop(rating)')} AS rmse FROM test"""
MODEL_ITEM_SQL = _model_sql(["item"], 0.0)
MODEL_USER_SQL = _model_sql(["user"], 0.0)
MODEL_GENRE_SQL = _model_sql(["genre"], 0.0)
MODEL_YEAR_SQL = _model_sql(["year"], 0.0)
MODEL_AGE_SQL = _model_sql(["age"], 0.0)
STACKED_USER_SQL = _model_sql(["item", "user"], 0.0)
STACKED_GENRE_SQL = _model_sql(["item", "user", "genre"], 0.0)
STACKED_YEAR_SQL = _model_sql(["item", "user", "genre", "year"], 0.0)
STACKED_YEAR_AS_WRITTEN_SQL = _model_sql(["item", "user", "genre", "year"], 0.0,
                                         weights=[1.0, 1.0, 2.0, 1.0])
STACKED_AGE_SQL = _model_sql(["item", "user", "genre", "age"], 0.0)
REGULARIZED_ITEM_SQL = _model_sql(["item"], LAMBDA)
REGULARIZED_USER_SQL = _model_sql(["item", "user"], LAMBDA)
REGULARIZED_GENRE_SQL = _model_sql(["item", "user", "genre"], LAMBDA)
REGULARIZED_YEAR_SQL = _model_sql(["item", "user", "genre", "year"], LAMBDA)
REGULARIZED_AGE_SQL = _model_sql(["item", "user", "age"], LAMBDA)

RESIDUAL_EFFECTS_SQL = _effects_long_sql(["item", "user", "genre", "year"], 0.0)
REGULARIZED_EFFECTS_SQL = _effects_long_sql(["item", "user", "genre"], LAMBDA)

ATTACH_EFFECTS_SQL = PREPARED_CTES + ",\n" + _effects(["item", "user", "genre", "year"]) + f"""
SELECT t.user_id, t.item_id, t.ts, {_r('t.rating')} AS rating, {_r('e1.e')} AS b_item,
  {_r('e2.e')} AS b_user, {_r('e3.e')} AS b_genre, {_r('e4.e')} AS b_year
FROM test t
LEFT JOIN f_e1 e1 ON t.item_id IS NOT DISTINCT FROM e1.k
LEFT JOIN f_e2 e2 ON t.user_id IS NOT DISTINCT FROM e2.k
LEFT JOIN f_e3 e3 ON t.genre_id IS NOT DISTINCT FROM e3.k
LEFT JOIN f_e4 e4 ON t.release_year IS NOT DISTINCT FROM e4.k"""

FIXED_LAMBDA_MODEL_SQL = PREPARED_CTES + ",\n" + _effects(["item", "user"]) + f"""
SELECT user_id, item_id, ts, {_r('rating')} AS rating, pred AS prediction
FROM ({_predicted(["item", "user"])})"""

_FINAL = PREPARED_CTES + """,
dev_mu AS (SELECT avg(rating) AS mu FROM dev),
""" + _effects(["item", "user", "genre"], fit="dev", mu="dev_mu")

FINAL_MODEL_SQL = _FINAL + "\n" + _score(
    _predicted(["item", "user", "genre"], rows="validation", mu="dev_mu"))

FINAL_PREDICTIONS_SQL = _FINAL + f"""
SELECT user_id, item_id, ts, {_r('rating')} AS rating, pred AS prediction
FROM ({_predicted(["item", "user", "genre"], rows="validation", mu="dev_mu")})"""

SINGLE_EFFECT_SCOREBOARD_SQL = _scoreboard_sql(SINGLE_MODELS)
STACKED_EFFECT_SCOREBOARD_SQL = _scoreboard_sql(STACKED_MODELS)
RANK_MODELS_SQL = f"""
SELECT model, rmse, CAST(row_number() OVER (ORDER BY round(rmse, 6) ASC NULLS LAST, model)
                         AS INTEGER) AS position
FROM ({SINGLE_EFFECT_SCOREBOARD_SQL})"""

LAMBDA_SWEEP_SQL = _sweep_sql({})
LAMBDA_SWEEP_AS_WRITTEN_SQL = _sweep_sql({"year": "5.0", "age": "5.0"})
BEST_LAMBDA_SQL = f"""
WITH s AS ({_sweep_sql({}, exact=True)})
SELECT m.model, b.lam, b.rmse FROM (SELECT DISTINCT model FROM s) m LEFT JOIN (
  SELECT model, arg_min(lam, (rmse, lam)) AS lam, min(rmse) AS rmse
  FROM s WHERE rmse IS NOT NULL GROUP BY model) b USING (model)"""

LAMBDA_SWEEP_VALIDATION_SQL = _sweep_sql({}, fit="dev", rows="validation", mu="dev_mu")

# The λ that item, user and genre effects score best with on test, refitted
# on dev and scored on validation. The sweep is nested; its grid is the
# inner one, and the outer ``grid`` holds the one chosen penalty.
_FINAL_DIMS = ["item", "user", "genre"]
FINAL_MODEL_BEST_LAMBDA_SQL = PREPARED_CTES + f""",
sweep AS ({_sweep_sql({}, models={"item_user_genre": _FINAL_DIMS}, exact=True)}),
grid AS (SELECT arg_min(lam, (rmse, lam)) AS lam FROM sweep WHERE rmse IS NOT NULL),
dev_mu AS (SELECT avg(rating) AS mu FROM dev),
""" + _effects(_FINAL_DIMS, fit="dev", tag="fb", grid=True, mu="dev_mu") + f"""
SELECT lam, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE pred IS NULL) AS BIGINT) AS n_missing,
  CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 AND count(*) > 0
       THEN {_r('sqrt(avg((pred - rating) * (pred - rating)))')} END AS rmse
FROM ({_predicted(_FINAL_DIMS, rows="validation", tag="fb", grid=True, mu="dev_mu")})
GROUP BY lam"""

STREAMING_GENRE_PROFILE_SQL = f"""
SELECT m.genres, CAST(count(r.rating) AS BIGINT) AS cnt, {_r('avg(r.rating)')} AS avg,
  {_r('min(r.rating)')} AS min, {_r('max(r.rating)')} AS max
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.rating IS NOT NULL GROUP BY m.genres"""

STREAMING_CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""

STREAMING_ITEM_PROFILE_SQL = f"""
SELECT item_id, CAST(count(rating) AS BIGINT) AS cnt, {_r('avg(rating)')} AS avg,
  {_r('min(rating)')} AS min, {_r('max(rating)')} AS max
FROM ratings WHERE rating IS NOT NULL GROUP BY item_id"""

STREAMING_USER_PROFILE_SQL = f"""
SELECT user_id, CAST(count(rating) AS BIGINT) AS cnt, {_r('avg(rating)')} AS avg,
  {_r('min(rating)')} AS min, {_r('max(rating)')} AS max
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"""

STREAMING_EFFECT_REFRESH_SQL = f"""
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
m AS (SELECT avg(rating) AS mu FROM r),
bi AS (SELECT item_id, count(*) AS n, sum(rating - m.mu) / (count(*) + {LAMBDA}) AS b
       FROM r CROSS JOIN m GROUP BY item_id),
bu AS (SELECT user_id, count(*) AS n, sum(rating - m.mu - bi.b) / (count(*) + {LAMBDA}) AS b
       FROM r CROSS JOIN m JOIN bi USING (item_id) GROUP BY user_id)
SELECT 'item' AS dimension, CAST(item_id AS BIGINT) AS key, CAST(n AS BIGINT) AS n,
  {_r('b')} AS effect FROM bi
UNION ALL SELECT 'user', CAST(user_id AS BIGINT), CAST(n AS BIGINT), {_r('b')} FROM bu"""

# Query name -> SQL, for every job whose result SQL can state exactly.
QUERIES: dict[str, str] = {
    "ingest_rating_files": INGEST_RATING_FILES_SQL,
    "ingest_catalogue_files": INGEST_CATALOGUE_FILES_SQL,
    "natural_left_join": NATURAL_LEFT_JOIN_SQL,
    "attach_catalogue": ATTACH_CATALOGUE_SQL,
    "release_year": RELEASE_YEAR_SQL,
    "rating_year": RATING_YEAR_SQL,
    "item_age": ITEM_AGE_SQL,
    "unmatched_item_ratings": UNMATCHED_ITEM_RATINGS_SQL,
    "completeness_check": COMPLETENESS_CHECK_SQL,
    "drop_incomplete": DROP_INCOMPLETE_SQL,
    "profile_item": PROFILE_ITEM_SQL,
    "profile_user": PROFILE_USER_SQL,
    "profile_year": PROFILE_YEAR_SQL,
    "profile_age": PROFILE_AGE_SQL,
    "effect_stats_item": EFFECT_STATS_ITEM_SQL,
    "effect_stats_user": EFFECT_STATS_USER_SQL,
    "effect_stats_genre": EFFECT_STATS_GENRE_SQL,
    "effect_stats_year": EFFECT_STATS_YEAR_SQL,
    "effect_stats_age": EFFECT_STATS_AGE_SQL,
    "measure_ranges": MEASURE_RANGES_SQL,
    "year_histogram": YEAR_HISTOGRAM_SQL,
    "count_series": COUNT_SERIES_SQL,
    "average_series": AVERAGE_SERIES_SQL,
    "binned_box_stats": BINNED_BOX_STATS_SQL,
    "model_mean": MODEL_MEAN_SQL,
    "model_mean_test_mu": MODEL_MEAN_TEST_MU_SQL,
    "model_item": MODEL_ITEM_SQL,
    "model_user": MODEL_USER_SQL,
    "model_genre": MODEL_GENRE_SQL,
    "model_year": MODEL_YEAR_SQL,
    "model_age": MODEL_AGE_SQL,
    "stacked_user": STACKED_USER_SQL,
    "stacked_genre": STACKED_GENRE_SQL,
    "stacked_year": STACKED_YEAR_SQL,
    "stacked_year_as_written": STACKED_YEAR_AS_WRITTEN_SQL,
    "stacked_age": STACKED_AGE_SQL,
    "regularized_item": REGULARIZED_ITEM_SQL,
    "regularized_user": REGULARIZED_USER_SQL,
    "regularized_genre": REGULARIZED_GENRE_SQL,
    "regularized_year": REGULARIZED_YEAR_SQL,
    "regularized_age": REGULARIZED_AGE_SQL,
    "residual_effects": RESIDUAL_EFFECTS_SQL,
    "regularized_effects": REGULARIZED_EFFECTS_SQL,
    "attach_effects": ATTACH_EFFECTS_SQL,
    "fixed_lambda_model": FIXED_LAMBDA_MODEL_SQL,
    "final_model": FINAL_MODEL_SQL,
    "final_predictions": FINAL_PREDICTIONS_SQL,
    "single_effect_scoreboard": SINGLE_EFFECT_SCOREBOARD_SQL,
    "stacked_effect_scoreboard": STACKED_EFFECT_SCOREBOARD_SQL,
    "rank_models": RANK_MODELS_SQL,
}
