"""An estimator and model pair for stacked additive effects.

``AdditiveEffects(dimensions, lam).fit(train)`` returns an
``AdditiveEffectsModel`` whose ``transform`` adds a ``prediction`` column.
Both declare their settings as ``pyspark.ml`` parameters and have its readers
and writers, so they can stand in a ``Pipeline`` and ``CrossValidator`` can
choose the penalty."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.operators.effects import EffectFitter, EffectTable, global_mean, predict_grid
from ratingfx.operators.joins import fits_broadcast

# Dimension label -> column of the enriched rating rows.
DIMENSIONS = {"item": "item_id", "user": "user_id", "genre": "genre_id",
              "year": "release_year", "age": "age"}


def model_dimensions(labels: list[str]) -> list[tuple[str, str]]:
    return [(d, DIMENSIONS.get(d, d)) for d in labels]


def effect_columns(models: Iterable[list[tuple[str, str]]]) -> list[str]:
    """The columns that ``models`` have effects of, each once."""
    return list(dict.fromkeys(column for dims in models for _, column in dims))


class _Predicting(HasPredictionCol):
    unknown = Param(Params._dummy(), "unknown", "effect of a value that the fitted rows lack; without it such rows "
                    "have no prediction", TypeConverters.toFloat)

    def _set_given(self, **values: float | None) -> None:
        self._set(**{name: value for name, value in values.items() if value is not None})

    def _unknown(self) -> float | None:
        return self.getOrDefault(self.unknown) if self.isDefined(self.unknown) else None


class AdditiveEffects(Estimator, _Predicting, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Global mean plus stacked effects of ``dimensions`` in order.

    ``lam`` is one penalty or a mapping from dimension to penalty; ``mu``
    fixes the base instead of taking the mean rating of the fitting rows."""

    dimensions = Param(Params._dummy(), "dimensions", "names of the effects, in order", TypeConverters.toListString)
    lam = Param(Params._dummy(), "lam", "penalty, or penalties by dimension")
    mu = Param(Params._dummy(), "mu", "base of all predictions instead of the mean rating", TypeConverters.toFloat)

    def __init__(self, dimensions: list[str] | None = None, lam: float | dict = 0.0, mu: float | None = None,
                 rating: str = "rating", prediction: str = "prediction", unknown: float | None = None):
        super().__init__()
        self._set(dimensions=dimensions or [], lam=lam, labelCol=rating, predictionCol=prediction)
        self._set_given(mu=mu, unknown=unknown)

    def _penalty(self, dimension: str) -> list[float]:
        lam = self.getOrDefault(self.lam)
        return [float(lam.get(dimension, 0.0) if isinstance(lam, dict) else lam)]

    def _fit(self, dataset: DataFrame) -> "AdditiveEffectsModel":
        rating = self.getLabelCol()
        rows = dataset.filter(F.col(rating).isNotNull())
        mu = self.getOrDefault(self.mu) if self.isDefined(self.mu) else global_mean(rows, rating)[1]
        dims = model_dimensions(self.getOrDefault(self.dimensions))
        tables = EffectFitter(rows.select(rating, *effect_columns([dims])), mu, 1, self._penalty, rating=rating).path(dims)
        return AdditiveEffectsModel(mu, tables, self.getPredictionCol(), unknown=self._unknown())._resetUid(self.uid)


class AdditiveEffectsModel(Model, _Predicting, MLWritable, MLReadable):
    """A fitted mean and effect tables; ``transform`` adds the prediction."""

    def __init__(self, mu: float, tables: list[EffectTable], prediction: str = "prediction",
                 weights: list[float] | None = None, unknown: float | None = None):
        super().__init__()
        self.mu = mu
        self.tables = tables
        self.weights = weights
        self._set(predictionCol=prediction)
        self._set_given(unknown=unknown)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = {"m": self.weights} if self.weights else None
        out = predict_grid(dataset, self.mu, {"m": self.tables}, 1, weights, self._unknown())
        return out.withColumnRenamed("p_m_0", self.getPredictionCol())

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def effects(self) -> DataFrame:
        """All effects in long form: dimension, key (BIGINT), n, effect."""
        parts = [t.df.select(F.lit(t.dimension).alias("dimension"),
                             F.col(t.column).cast("bigint").alias("key"),
                             F.col("n").cast("bigint").alias("n"),
                             F.col("e0").alias("effect"))
                 for t in self.tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class _ModelWriter(MLWriter):
    """Effects are saved as Parquet tables, all else as metadata."""

    def __init__(self, model: AdditiveEffectsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        tables = self.model.tables
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {
            "mu": self.model.mu, "weights": self.model.weights,
            "effects": [[t.dimension, t.column] for t in tables]})
        for k, table in enumerate(tables):
            table.df.write.parquet(f"{path}/effects-{k}")


class _ModelReader(MLReader):
    def load(self, path: str) -> AdditiveEffectsModel:
        found = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = []
        for k, (dimension, column) in enumerate(found["effects"]):
            df = self.sparkSession.read.parquet(f"{path}/effects-{k}")
            tables.append(EffectTable(dimension, column, df, 1, fits_broadcast(df)))
        model = AdditiveEffectsModel(found["mu"], tables, weights=found["weights"])
        DefaultParamsReader.getAndSetParams(model, found)
        return model._resetUid(found["uid"])
