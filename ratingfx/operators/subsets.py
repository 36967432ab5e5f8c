"""Stacked effects fitted on several subsets of the same rows at once.

A back test fits one model per year and a learning curve one per share of the
data. Fitting them one after the other reads the rows again for each; here
every stage is one grouped aggregate with a column per subset, and scoring
joins each effect table once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingfx.functions.sums import steady_sum
from ratingfx.operators.effects import EffectTable
from ratingfx.operators.joins import fits_broadcast, keyed_join
from ratingfx.session import cut_lineage


def fit_subsets(rows: DataFrame, members: list[Column], mus: list[float | None],
                columns: list[str], lam: float) -> list[EffectTable]:
    """Effects of ``columns``, in this order, for each subset: ``members[k]``
    tells which rows it is fitted on and ``mus[k]`` is its mean rating. A value
    without fitting rows in a subset has a NULL effect there."""
    subsets = range(len(members))
    left = rows.select(*columns, *[
        F.when(members[k], F.col("rating") - F.lit(mus[k]).cast("double")).alias(f"_r{k}")
        for k in subsets])
    tables = []
    for column in columns:
        effects = cut_lineage(left.groupBy(column).agg(*[
            (steady_sum(f"_r{k}") / (F.count(f"_r{k}") + F.lit(float(lam)))).alias(f"e{k}")
            for k in subsets]))
        table = EffectTable(column, column, effects, len(members), fits_broadcast(effects))
        tables.append(table)
        left = keyed_join(left, effects, [column], broadcast=table.small).select(*columns, *[
            (F.col(f"_r{k}") - F.col(f"e{k}")).alias(f"_r{k}") for k in subsets])
    return tables


def subset_predictions(rows: DataFrame, mus: list[float | None], tables: list[EffectTable],
                       unknown: float | None = None) -> DataFrame:
    """``rows`` with an array ``predictions``, one per subset. A value without
    an effect counts as ``unknown``; if that is None, so is the prediction."""
    out = rows
    for i, table in enumerate(tables):
        effects = F.array(*[F.col(f"e{k}") for k in range(table.grid_size)]).alias(f"_e{i}")
        out = keyed_join(out, table.df.select(table.column, effects), [table.column],
                         broadcast=table.small)
    predictions = []
    for k, mu in enumerate(mus):
        value = F.lit(mu).cast("double")
        for i in range(len(tables)):
            value = value + F.coalesce(F.get(f"_e{i}", F.lit(k)), F.lit(unknown).cast("double"))
        predictions.append(value)
    return out.select(*rows.columns, F.array(*predictions).alias("predictions"))
