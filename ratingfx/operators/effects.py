"""Stacked additive effects, fitted for one or many penalties at once.

For ordered dimensions d1..dK and penalty λ (one per dimension allowed):

    b_k(v)     = sum over rows with d_k = v of (rating - mu - b_1 - ... - b_(k-1)) / (n_v + λ)
    prediction = mu + b_1(d_1) + ... + b_K(d_K)

λ = 0 gives plain mean residuals. NULL keys form one group and match each
other. A prediction is NULL when any lookup misses; nothing is clipped.

Many penalties are fitted in the same passes: every effect table carries one
column per grid point (``e0``, ``e1``, ...), each stage is one grouped
aggregate and each table is joined once. Models that share a prefix of
dimensions share its tables (see ``EffectFitter``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingfx.functions.sums import root_mean_square, steady_mean, steady_sum
from ratingfx.operators.joins import BROADCAST_ROWS, fits_broadcast, keyed_join
from ratingfx.session import cut_lineage, in_buckets


def global_mean(rows: DataFrame, rating: str = "rating") -> tuple[int, float | None]:
    """Row count and mean rating: the base of every effect model."""
    r = rows.agg(F.count("*").alias("n"), steady_mean(rating).alias("mu")).first()
    return int(r["n"]), (float(r["mu"]) if r["mu"] is not None else None)


# Estimated bytes up to which effects are sent to every task. Each later effect and
# the predictions need them again, and they pass through the driver each time.
SENT_BYTES = 64 << 20


@dataclass
class EffectTable:
    """Effects of one dimension: columns ``<column>, n, e0..e{G-1}``.

    The effects of a first dimension differ by their penalties only. Then ``sums``
    holds ``<column>, n, total``, from which a join works them out: it moves
    two numbers a value for any number of penalties."""
    dimension: str
    column: str
    df: DataFrame
    grid_size: int
    small: bool = False
    sums: DataFrame | None = None
    penalties: list[float] | None = None

    def effect(self, g: int = 0) -> str:
        return f"e{g}"

    def lookup(self, tag: str) -> tuple[DataFrame, list[Column]]:
        """What to join onto rows by the key, in columns that begin with ``tag``,
        and each grid point's effect in the joined rows."""
        if self.sums is None:
            names = [f"{tag}_{g}" for g in range(self.grid_size)]
            return (self.df.select(self.column, *[F.col(f"e{g}").alias(name) for g, name in enumerate(names)]),
                    [F.col(name) for name in names])
        table = self.sums.select(self.column, F.col("n").alias(f"{tag}_n"), F.col("total").alias(f"{tag}_s"))
        return table, _shrunk(f"{tag}_s", f"{tag}_n", self.penalties)


def _shrunk(total: str, n: str, penalties: list[float]) -> list[Column]:
    return [F.col(total) / (F.col(n) + F.lit(lam)) for lam in penalties]


class EffectFitter:
    """Fits stacked effect tables on ``rows`` for a grid of penalties. ``rows``
    should have no columns but the rating and the effects' keys.

    ``penalties(dimension)`` returns the list of λ per grid point for that
    dimension's stage, so a stage can follow the grid or stay fixed. Tables
    are memoised by the dimension path, so fitting ``item, user, genre`` and
    ``item, user, age`` computes the item and user stages once.

    What earlier effects leave is summed by value. Small effect tables are sent
    to every task, so one pass over the rows subtracts them all. A table too
    large for that is summed apart, over rows stored in buckets of its key:
    they meet its effects where they lie, whatever the number of penalties, and
    its share is subtracted from the sums. So rows are never shuffled or kept
    with a column per penalty.
    """

    def __init__(self, rows: DataFrame, mu: float, grid_size: int, penalties,
                 rating: str = "rating", broadcast_rows: int = BROADCAST_ROWS):
        self.rows = rows
        self.mu = float(mu)
        self.grid_size = int(grid_size)
        self.penalties = penalties
        self.rating = rating
        self.broadcast_rows = broadcast_rows
        self._tables: dict[tuple, EffectTable] = {}
        self._buckets: dict[str, DataFrame] = {}

    def path(self, dims: list[tuple[str, str]]) -> list[EffectTable]:
        """Tables for ``dims`` = [(dimension label, column), ...] in order."""
        tables: list[EffectTable] = []
        for k in range(1, len(dims) + 1):
            key = tuple(dims[:k])
            if key not in self._tables:
                self._tables[key] = self._fit(*dims[k - 1], tables)
            tables = [*tables, self._tables[key]]
        return tables

    def _fit(self, dimension: str, column: str, earlier: list[EffectTable]) -> EffectTable:
        lams = [float(x) for x in self.penalties(dimension)]
        if len(lams) != self.grid_size:
            raise ValueError("one penalty per grid point is required")
        sums = self._left(column, [t for t in earlier if t.small])
        for table in earlier:
            if not table.small:
                sums = self._subtracted(sums, column, table)
        if self.grid_size > 1 and not earlier:
            sums = cut_lineage(sums.select(column, "n", F.col("_s0").alias("total")))
            effects = sums.select(column, "n", *[e.alias(f"e{g}") for g, e in enumerate(_shrunk("total", "n", lams))])
            return EffectTable(dimension, column, effects, self.grid_size, self._small(sums), sums, lams)
        effects = cut_lineage(sums.select(
            column, "n", *[(F.col(f"_s{g}") / (F.col("n") + F.lit(lam))).alias(f"e{g}")
                           for g, lam in enumerate(lams)]))
        return EffectTable(dimension, column, effects, self.grid_size, self._small(effects))

    def _small(self, table: DataFrame) -> bool:
        return fits_broadcast(table, self.broadcast_rows, SENT_BYTES)

    def _left(self, column: str, tables: list[EffectTable]) -> DataFrame:
        """Per value of ``column``: rows and what the mean and ``tables`` leave."""
        grid = range(self.grid_size)
        left = [F.col(self.rating) - F.lit(self.mu)] * self.grid_size
        rows = self.rows
        for k, table in enumerate(tables):
            lookup, effects = table.lookup(f"_t{k}")
            rows = keyed_join(rows, lookup, [table.column], broadcast=True)
            left = [left[g] - effects[g] for g in grid]
        return rows.groupBy(column).agg(
            F.count("*").alias("n"), *[steady_sum(left[g]).alias(f"_s{g}") for g in grid])

    def _subtracted(self, sums: DataFrame, column: str, table: EffectTable) -> DataFrame:
        """``sums`` less the effects of a large ``table``."""
        grid = range(self.grid_size)
        joined = self._shares(column, table).groupBy(column).agg(
            *[steady_sum(f"e{g}").alias(f"_x{g}") for g in grid])
        return keyed_join(sums, joined, [column]).select(
            column, "n", *[(F.col(f"_s{g}") - F.col(f"_x{g}")).alias(f"_s{g}") for g in grid])

    def _shares(self, column: str, table: EffectTable) -> DataFrame:
        """Every row's value of ``column`` and effects of ``table``. (Spark uses
        buckets only for plain equality, so that is taken if no key is null.)"""
        if table.column not in self._buckets:
            self._buckets[table.column] = in_buckets(self.rows.drop(self.rating), table.column)
        rows = self._buckets[table.column].select(column, table.column)
        nulls = not table.df.where(F.col(table.column).isNull()).isEmpty()
        return keyed_join(rows, table.df.drop("n"), [table.column], how="inner", null_safe=nulls)


def attach_effects(rows: DataFrame, tables: list[EffectTable], names: list[str] | None = None,
                   g: int = 0) -> DataFrame:
    """Look up each row's effect of every table (NULL when the key is absent)."""
    out = rows
    for k, table in enumerate(tables):
        name = names[k] if names else f"b_{table.dimension}"
        lookup = table.df.select(table.column, F.col(table.effect(g)).alias(name))
        out = keyed_join(out, lookup, [table.column], how="left", broadcast=table.small)
    return out


def predict_grid(rows: DataFrame, mu: float, models: dict[str, list[EffectTable]],
                 grid_size: int, weights: dict[str, list[float]] | None = None,
                 unknown: float | None = None) -> DataFrame:
    """Add ``p_<model>_<g>`` prediction columns for every model and grid point.

    Each distinct table is joined once even when several models use it. A value
    that a table lacks has the effect ``unknown``; if that is None, so is the
    prediction."""
    out = rows
    joined: dict[int, list[Column]] = {}
    for tables in models.values():
        for table in tables:
            if id(table) in joined:
                continue
            lookup, joined[id(table)] = table.lookup(f"_t{len(joined)}")
            out = keyed_join(out, lookup, [table.column], how="left", broadcast=table.small)
    preds = []
    for name, tables in models.items():
        w = (weights or {}).get(name) or [1.0] * len(tables)
        for g in range(grid_size):
            expr: Column = F.lit(float(mu))
            for table, weight in zip(tables, w):
                term = joined[id(table)][g]
                if unknown is not None:
                    term = F.coalesce(term, F.lit(unknown))
                expr = expr + (term if weight == 1.0 else term * F.lit(float(weight)))
            preds.append(expr.alias(f"p_{name}_{g}"))
    return out.select(*rows.columns, *preds)


def rmse_summary(rows: DataFrame, prediction: str = "prediction", rating: str = "rating") -> DataFrame:
    """One row n, n_missing, rmse; rmse is NULL when any prediction is NULL."""
    err = F.col(prediction) - F.col(rating)
    agg = rows.agg(F.count("*").alias("n"),
                   F.count_if(F.col(prediction).isNull()).alias("n_missing"),
                   root_mean_square(err).alias("_rmse"))
    return agg.select(
        F.col("n").cast("bigint"), F.col("n_missing").cast("bigint"),
        F.when((F.col("n_missing") == 0) & (F.col("n") > 0), F.col("_rmse")).alias("rmse"))


def score_frame(rows: DataFrame, predictions: dict[str, str], rating: str = "rating",
                label: str = "model") -> DataFrame:
    """One row per labelled prediction column: label, n, n_missing, rmse.

    All columns are scored in one aggregate; the result is unpivoted in Spark."""
    aggs = [F.count("*").alias("_n")]
    names = list(predictions)
    for i, name in enumerate(names):
        c = F.col(predictions[name])
        err = c - F.col(rating)
        aggs.append(F.count_if(c.isNull()).alias(f"_m{i}"))
        aggs.append(root_mean_square(err).alias(f"_s{i}"))
    agg = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(name).alias(label), F.col("_n").alias("n"),
                 F.col(f"_m{i}").alias("n_missing"), F.col(f"_s{i}").alias("rmse"))
        for i, name in enumerate(names)])
    out = agg.select(F.explode(entries).alias("_e")).select("_e.*")
    return out.select(
        label, F.col("n").cast("bigint"), F.col("n_missing").cast("bigint"),
        F.when((F.col("n_missing") == 0) & (F.col("n") > 0), F.col("rmse")).alias("rmse"))
