"""Scores documents by a gated recurrent language model.

Word counts over all training documents give the vocabulary, the frequencies
that the model starts from, and the shares of rare words. The recurrent model
then learns from every training document once: in each of a few rounds, tasks
train on their documents from the same weights, by truncated backpropagation,
and the weights are averaged. To score, the state is carried from window to
window through the complete document. Rare words are counted per document and
looked up in the counts by a join, so the vocabulary is never cut."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.gated_model import BUCKETS, FREQUENT, GatedModel
from ratingfx.llm.logistic import id_remainder
from ratingfx.llm.words import Words, in_blocks, words_of
from ratingfx.session import cut_lineage, self_cleaning

END = 0
END_CODE = 0
ROUNDS = 4
# Tasks that train at the same time, at most; each returns one set of weights.
TRAINERS = 256
TOKENS_TOGETHER = 400_000
FLUSH_WORDS = 300_000


def _buckets(words: Words) -> np.ndarray:
    """Each word's bucket, by its first two bytes."""
    second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    return (words.data[words.starts].astype(np.int64) * 31 + second) % BUCKETS


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(parts):
        codes, first, which = np.unique(np.concatenate([p[0] for p in parts]),
                                        return_index=True, return_inverse=True)
        buckets = np.concatenate([p[1] for p in parts])[first]
        return codes, buckets, np.bincount(which, np.concatenate([p[2] for p in parts])).astype(np.int64)

    def rows(parts):
        codes, buckets, n = summed(parts)
        return pa.RecordBatch.from_arrays(
            [pa.array(codes.view(np.int64)), pa.array(buckets.astype(np.int32)), pa.array(n)],
            ["code", "bucket", "n"])

    parts: list = []
    for batch in in_blocks(batches):
        words = words_of(batch.column(0).to_pylist())
        codes, first, n = np.unique(words.codes, return_index=True, return_counts=True)
        parts.append((np.append(codes, np.uint64(END_CODE)), np.append(_buckets(words)[first], -1),
                      np.append(n, batch.num_rows)))
        if len(parts) > 8:
            parts = [summed(parts)]
            if len(parts[0][0]) > FLUSH_WORDS:
                yield rows(parts)
                parts = []
    if parts:
        yield rows(parts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(code, bucket, n) of every distinct word of the texts, and of the end."""
    return docs.select("text").mapInArrow(_counted, "code long, bucket int, n long").groupBy("code").agg(
        F.first("bucket").alias("bucket"), F.sum("n").alias("n"))


def _numbered(words: Words, known: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Word numbers: those of frequent words, else ``FREQUENT`` plus bucket."""
    if not len(known):
        return FREQUENT + _buckets(words)
    at = np.minimum(np.searchsorted(known, words.codes), len(known) - 1)
    return np.where(known[at] == words.codes, numbers[at], FREQUENT + _buckets(words))


def _trainer(model: GatedModel, known: np.ndarray, numbers: np.ndarray) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.unpacked(model.packed())
        squares = [np.zeros_like(p) for p in own.parts()]
        texts, waiting, seen = [], 0, 0
        for batch in in_blocks(batches):
            words = words_of(batch.column(0).to_pylist())
            ids = _numbered(words, known, numbers)
            texts += [np.append(t, END) for t in np.split(ids, words.first[1:-1])]
            waiting += len(ids)
            if waiting > TOKENS_TOGETHER:
                own.run(texts, END, squares)
                texts, waiting, seen = [], 0, seen + waiting
        if texts:
            own.run(texts, END, squares)
            seen += waiting + 1
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([seen]), pa.array([own.packed()], pa.list_(pa.float32()))], ["n", "weights"])
    return train


@self_cleaning
def trained(model: GatedModel, docs: DataFrame, known: np.ndarray, numbers: np.ndarray) -> GatedModel:
    """The model after one pass over all texts, in ``ROUNDS`` rounds."""
    for turn in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn)
        results = cut_lineage(part.select("text").coalesce(TRAINERS).mapInArrow(
            _trainer(model, known, numbers), "n long, weights array<float>"))
        total, sums = 0, 0.0
        for row in results.toLocalIterator():
            total += row["n"]
            sums = sums + np.array(row["weights"]) * row["n"]
        if total:
            model = model.unpacked(sums / total)
    return model


@self_cleaning
def language_model_scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens,
    base_score, score.

    ``docs`` has ``doc_id`` (unique) and ``text``; the model learns from the
    rows where ``learn_from`` holds. Tokens are the text's words and one end,
    so null and empty texts have one token. ``base_score`` is the log10
    probability under smoothed word counts, ``score`` that of the model. Where
    nothing can be learned from, all words count as unseen."""
    few_rows_together(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", learn_from.alias("learn"))
    learning = docs.where("learn")
    counts = cut_lineage(word_counts(learning))
    per_bucket = {r["bucket"]: (r["n"], r["words"]) for r in counts.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    n_train = sum(n for n, _ in per_bucket.values())
    n_words = sum(words for _, words in per_bucket.values())
    top = counts.where(F.col("bucket") >= 0).orderBy(F.desc("n"), "code").limit(FREQUENT - 1).collect()

    mass = np.array([per_bucket.get(b, (0, 0)) for b in range(BUCKETS)], float)
    for row in top:
        mass[row["bucket"]] -= [row["n"], 1]
    frequent = np.array([per_bucket.get(-1, (0, 0))[0], *(r["n"] for r in top)], float)
    codes = np.array([r["code"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(codes)
    known, numbers = codes[order], order + 1
    model = GatedModel.initial(frequent, mass[:, 0])
    if n_train:
        model = trained(model, learning, known, numbers)
    counted = np.concatenate([np.log10(np.concatenate([frequent, np.zeros(FREQUENT - len(frequent))]) + 1),
                              np.zeros(BUCKETS)])
    seen = np.concatenate([np.arange(FREQUENT) < len(frequent), np.zeros(BUCKETS, bool)]) & (n_train > 0)
    shares = np.concatenate([np.zeros(FREQUENT), np.log10(mass.sum(1) + 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(docs_, texts, rare):
            log10 = model.run(texts, END) / np.log(10)
            each = lambda table: np.array([table[t].sum() for t in texts], float)
            offsets = pa.array(np.cumsum([0, *(len(c) for c, _ in rare)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([r[k] for r in rare])))
                     for k in range(2)]
            return pa.RecordBatch.from_arrays(
                [pa.array(docs_, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(each(seen).astype(np.int64)), pa.array(each(counted)),
                 pa.array(log10 - each(shares)), *lists],
                ["doc_id", "n_tokens", "n_frequent", "counted", "model", "rare", "times"])

        docs_, texts, rare, waiting = [], [], [], 0
        for batch in in_blocks(batches):
            words = words_of(batch.column(1).to_pylist())
            ids = _numbered(words, known, numbers)
            docs_ += batch.column(0).to_pylist()
            for a, b in zip(words.first[:-1], words.first[1:]):
                texts.append(np.append(ids[a:b], END))
                found, n = np.unique(words.codes[a:b][ids[a:b] >= FREQUENT], return_counts=True)
                rare.append((found.view(np.int64), n.astype(np.int32)))
            waiting += len(ids)
            if waiting > TOKENS_TOGETHER:
                yield rows(docs_, texts, rare)
                docs_, texts, rare, waiting = [], [], [], 0
        if docs_:
            yield rows(docs_, texts, rare)

    scored = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_frequent long, counted double, model double, "
               "rare array<long>, times array<int>"))
    words = scored.select("doc_id", F.explode(F.arrays_zip("rare", "times")).alias("word")).select(
        "doc_id", F.col("word.rare").alias("code"), F.col("word.times").alias("times"))
    looked_up = (words.join(counts.select("code", "n"), "code")
                 .groupBy("doc_id").agg(F.sum("times").alias("n_rare"),
                                        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_counted")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.drop("rare", "times").join(looked_up, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + zero("n_rare")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("counted") + zero("rare_counted")
         - F.col("n_tokens") * float(np.log10(n_train + n_words + 1))).alias("base_score"),
        (F.col("model") + zero("rare_counted")).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them; ``held_out``
    marks the others."""
    held_out = id_remainder(7) == 2
    scores = language_model_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
