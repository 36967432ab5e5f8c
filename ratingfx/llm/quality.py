"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength, a linear function of
its features, such that in a pair of a good and a bad document the good one
wins with a probability that grows with the difference of strengths. It is
fitted by logistic loss on the differences of features over pairs in which
every labelled document takes part. The strength that separates good from bad
is then the quantile that leaves the labelled share of good documents above it.

Features describe the form of the whole text: the shares of letters, digits,
spaces and each punctuation mark, and how long, repetitive, capitalised and
decorated its words and lines are."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together, sent
from ratingfx.llm.logistic import id_remainder, sigmoid
from ratingfx.llm.words import in_blocks, words_of
from ratingfx.operators.numbering import ordered_positions
from ratingfx.operators.quantiles import exact_quantiles
from ratingfx.session import cut_lineage, self_cleaning

# Partners from the rarer class that each document of the other class meets, at
# least. With few documents there are more, to come to about so many pairs.
PARTNERS = 2
PAIRS = 200_000

# Kinds of bytes: every ASCII punctuation mark for itself, then lower-case,
# capital, digit, space, line break, other control, and non-ASCII.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, len(_MARKS) + 5, np.int64)
_KIND[_MARKS] = np.arange(len(_MARKS))
_KIND[97:123], _KIND[65:91], _KIND[48:58] = (len(_MARKS) + k for k in range(3))
_KIND[32], _KIND[10], _KIND[128:] = (len(_MARKS) + k for k in (3, 4, 6))
KINDS = len(_MARKS) + 7


def _share(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of ``values`` over each text's words; 0 for a text without any."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.diff(first))


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of features per text; a null or empty text has zeros."""
    words = words_of(texts, lower=False)
    n = len(texts)
    sizes = np.array([len((t or "").encode("utf-8", "replace")) for t in texts])
    owner = np.repeat(np.arange(n), sizes + 1)
    kinds = _KIND[words.data[1:1 + len(owner)]]
    counts = np.bincount(owner * KINDS + kinds, minlength=n * KINDS).reshape(n, KINDS).astype(float)
    counts[:, len(_MARKS) + 4] -= 1  # the break that ends each text in the block
    shares = np.sqrt(np.maximum(counts, 0) / np.maximum(1, sizes)[:, None])

    first, codes = words.first, words.codes
    number = np.repeat(np.arange(n), np.diff(first))
    length = (words.ends - words.starts).astype(float)
    last, initial = words.data[words.ends - 1], words.data[words.starts]
    letter = lambda b: ((b | 32) >= 97) & ((b | 32) <= 122) | (b >= 128)
    capital = lambda b: (b >= 65) & (b <= 90)
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    same = np.zeros(len(codes))
    same[1:] = (codes[1:] == codes[:-1]) & (number[1:] == number[:-1])
    order = np.lexsort((codes, number))
    again = np.zeros(len(codes))
    again[order[1:]] = (codes[order[1:]] == codes[order[:-1]]) & (number[order[1:]] == number[order[:-1]])
    pair_codes = codes.copy()
    pair_codes[:-1] = codes[:-1] * np.uint64(3) + codes[1:]
    order = np.lexsort((pair_codes, number))
    pair_again = np.zeros(len(codes))
    pair_again[order[1:]] = ((pair_codes[order[1:]] == pair_codes[order[:-1]])
                             & (number[order[1:]] == number[order[:-1]]))
    n_words = np.diff(first)
    columns = [_share(x, first) for x in (
        length / 10, (length / 10) ** 2, ~letter(last), ~letter(initial), capital(initial),
        capital(initial) & capital(second), same, again, pair_again)]
    return np.column_stack([shares, *columns, np.log1p(n_words) / 5, (np.log1p(n_words) / 5) ** 2])


@dataclass
class QualityModel:
    """``threshold`` is the strength of a document that is as likely good as
    bad; ``slope`` turns strengths into probabilities."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        strength = (text_features(texts) - self.center) / self.scale @ self.weights
        return sigmoid(self.slope * (strength - self.threshold))


def _pairs(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """(x, y, side): features of pairs of a good and a bad row, in which every
    row takes part. The good one is x where ``side`` is 1, and y where it is 0."""
    few, many = sorted((n_good, n_bad))
    partners = min(few, max(PARTNERS, math.ceil(PAIRS / many)))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good, bad = (ordered_positions(rows.where(F.col("good") == F.lit(kind)).select("doc_id", "x"), order, "place")
                 for kind in (True, False))
    larger, smaller = (good, bad) if n_good >= n_bad else (bad, good)
    turns = larger.select("x", (F.col("place") * partners).alias("_first"),
                          F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("_turn"))
    meeting = F.col("_first") + F.col("_turn")
    met = turns.select("x", (meeting % few + 1).alias("place"), F.pmod(F.xxhash64(meeting), F.lit(2)).alias("_swap"))
    x, y, swap = F.col("x"), F.col("y"), F.col("_swap") == 1
    first_is_good = F.lit(n_good >= n_bad)
    # Each pair is seen from one side or the other, so both outcomes occur.
    return met.join(smaller.select("place", F.col("x").alias("y")), "place").select(
        F.when(swap, y).otherwise(x).alias("x"), F.when(swap, x).otherwise(y).alias("y"),
        (swap != first_is_good).cast("double").alias("side"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _fit_pairwise(rows: DataFrame) -> QualityModel:
    """Fits the model on all ``rows`` (doc_id, x, good). With examples of one
    class only, every document gets that class's score."""
    vector = array_to_vector("x")
    n, n_good = rows.agg(F.count("*"), F.count_if("good")).first()
    width = text_features([""]).shape[1]
    if n_good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0 if not n else (-1.0 if n_good else 1.0), 1.0)
    stats = rows.agg(Summarizer.mean(vector).alias("mean"), Summarizer.std(vector).alias("std")).first()
    center, scale = stats["mean"].toArray(), stats["std"].toArray() + 1e-3

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = (_matrix(batch.column(0)) - _matrix(batch.column(1))) / scale
            yield pa.RecordBatch.from_arrays([_lists(gap), batch.column(2)], ["gap", "side"])

    pairs = cut_lineage(_pairs(rows, n_good, n - n_good).mapInArrow(gaps, "gap array<float>, side double"))
    weights = LogisticRegression(labelCol="side", regParam=1e-3, fitIntercept=False, standardization=False).fit(
        pairs.select(array_to_vector("gap").alias("features"), "side")).coefficients.toArray()

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strength = (_matrix(batch.column(0)) - center) / scale @ weights
            yield pa.RecordBatch.from_arrays([pa.array(strength), batch.column(1)], ["strength", "good"])

    strong = cut_lineage(rows.select("x", F.col("good").cast("double")).mapInArrow(strengths, "strength double, good double"))
    threshold = exact_quantiles(strong, "strength", [1 - n_good / n])[0][0]
    slope = LogisticRegression(labelCol="good", regParam=1 / n, standardization=False).fit(strong.select(
        array_to_vector(F.array(F.col("strength") - threshold)).alias("features"), "good")).coefficients[0]
    return QualityModel(center, scale, weights, threshold, max(float(slope), 1e-3))


def _lists(x: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(x.astype(np.float32).ravel()))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), _lists(text_features(batch.column(1).to_pylist())), batch.column(2)], ["doc_id", "x", "good"])


@self_cleaning
def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model on all documents (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``quality``) marks."""
    few_rows_together(docs)
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") > 0).alias("good"))
    marked = docs.select("doc_id", "text").join(sent(known), "doc_id")
    return _fit_pairwise(cut_lineage(marked.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "good").mapInArrow(
        _features, "doc_id long, x array<float>, good boolean")))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is good, from 0 to 1."""
    few_rows_together(docs)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(batch.column(1).to_pylist()))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels;
    ``held_out`` marks the documents whose labels were not used."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(3) == 1
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return quality_scores(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
