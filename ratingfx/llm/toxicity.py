"""Toxic documents, found by abusive terms in any spelling.

The lexicon is learned from labelled documents: word beginnings (or whole
words) that occur almost only in toxic ones. Its terms form a trie, and a
Levenshtein automaton of one edit runs over trie and word together, so that a
misspelled term is found in one pass over its letters, however many terms
there are. The joint automaton's states are built when first needed.

Each hit is weighed by how clearly its term, spelled exactly or with an edit,
marks toxic documents, and by the words around it: terms inside quotation
marks count as quoted, all others as abuse. A logistic model turns the two
sums and the density of hits into a score."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together, without
from ratingfx.llm.logistic import fit_logistic, id_remainder, labelled_sample, sigmoid
from ratingfx.llm.words import in_blocks, words_of
from ratingfx.session import cut_lineage, self_cleaning

# Labelled documents that lexicon and weights are learned from, at most.
TRAIN_DOCUMENTS = 20_000
TOXIC_SCORE = 0.3
SHORTEST, LONGEST = 4, 12
# Terms must be this long to be found with an edit.
FUZZY_LENGTH = 5
# Number of toxic documents
MIN_DOCUMENTS = 4
# and share of the toxic documents that have a term, at least.
MIN_SHARE = 0.005
MAX_TERMS = 5_000
# Words before and after a hit in which quotation marks are looked for.
CONTEXT = 12
END = "$"
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
CLOSING = "\"”“»›«"


def log_odds(toxic: float, clean: float, n_toxic: float, n_clean: float) -> float:
    """How much likelier a toxic document has the term than a clean one."""
    return float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)))


class TermAutomaton:
    """Finds the terms that begin (or, with a final ``$``, are) a word, with
    at most one edit. A state stands for a set of (trie node, edits so far)
    and is built when a word first leads to it."""

    MOST_STATES = 20_000

    def __init__(self, terms: list[str]) -> None:
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends[node] = number
        self._restart()

    def _restart(self) -> None:
        start = frozenset([(0, 0)])
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[str, int]] = [{}]
        self.hits: list[tuple[int, int] | None] = [None]

    def _after(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            below = self.children[node]
            if letter in below:
                after.add((below[letter], edits))
            if edits:
                continue
            if letter != END:
                after.add((node, 1))  # a letter too many
            for wanted, child in below.items():
                if wanted == END:
                    continue
                if letter != END:
                    after.add((child, 1))  # another letter
                elif child in self.ends:
                    after.add((child, 1))  # the last letter missing
                if letter in self.children[child]:
                    after.add((self.children[child][letter], 1))  # a letter missing
        return frozenset(after)

    def _build(self, state: int, letter: str) -> int:
        after = self._after(self.states[state], letter)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
            ended = [(edits, self.ends[node]) for node, edits in after if node in self.ends and (
                edits == 0 or len(self.terms[self.ends[node]].rstrip(END)) >= FUZZY_LENGTH)]
            self.hits.append(min(ended, default=None))
        self.steps[state][letter] = number
        return number

    def find(self, word: str) -> tuple[int, int] | None:
        """(edits, term number) of the closest term, if there is one."""
        if len(self.states) > self.MOST_STATES:
            self._restart()
        state, best = 0, None
        for letter in word + END:
            following = self.steps[state].get(letter)
            state = self._build(state, letter) if following is None else following
            if not self.states[state]:
                break
            hit = self.hits[state]
            if hit and (best is None or hit < best):
                best = hit
                if hit[0] == 0:
                    break
        return best


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word beginning, toxic and clean."""
    for batch in in_blocks(batches):
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen = {EDGES.sub("", w) + END for w in set((text or "").lower().split())}
            (toxic if label else clean).update(
                {w[:n] for w in seen for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        if toxic:
            yield pa.RecordBatch.from_arrays(
                [pa.array(toxic.keys(), pa.string()), pa.array(toxic.values(), pa.int64()),
                 pa.array([0] * len(toxic), pa.int64())], ["term", "toxic", "clean"])
        if clean:
            yield pa.RecordBatch.from_arrays(
                [pa.array(clean.keys(), pa.string()), pa.array([0] * len(clean), pa.int64()),
                 pa.array(clean.values(), pa.int64())], ["term", "toxic", "clean"])


def _lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The shortest word beginnings that mark toxic documents, each made as
    long as nearly all its toxic documents allow."""
    counts = (sample.select("text", "label").mapInArrow(
        _term_counts, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SHARE * n_toxic))
               & (F.col("toxic") * n_clean > 20 * (F.col("clean") + 0.5) * n_toxic))
        .orderBy(F.desc("toxic"), "term").limit(MAX_TERMS).collect())
    toxic = {r["term"]: r["toxic"] for r in counts}
    terms = set()
    for term in toxic:
        if any(term[:n] in toxic for n in range(SHORTEST, len(term))):
            continue
        while True:
            longer = [t for t in toxic if len(t) == len(term) + 1 and t.startswith(term)
                      and toxic[t] >= 0.95 * toxic[term]]
            if not longer:
                break
            term = longer[0]
        terms.add(term)
    return sorted(terms)


def _hits(texts: list[str | None], automaton: TermAutomaton) -> Iterator[tuple[int, int, int, bool, int]]:
    """(text, term, edits, quoted, words of the text) of every hit."""
    words = words_of(texts)
    _, at, which = np.unique(words.codes, return_index=True, return_inverse=True)
    found = [automaton.find(EDGES.sub("", words.text_of(j).lower())) for j in at]
    marked = np.array([f is not None for f in found], bool)
    for j in np.flatnonzero(marked[which]) if len(at) else ():
        i = int(np.searchsorted(words.first, j, side="right")) - 1
        low, high = words.first[i], words.first[i + 1]
        before = words.data[words.starts[max(low, j - CONTEXT)]:words.starts[j] + 3].tobytes()
        after = words.data[words.ends[j] - 1:words.ends[min(high - 1, j + CONTEXT)]].tobytes()
        edits, term = found[which[j]]
        yield i, term, edits, _quoted(before, after), int(high - low)


def _quoted(before: bytes, after: bytes) -> bool:
    """Is a quotation open before the word and closed after it?"""
    left, right = before.decode("utf-8", "ignore"), after.decode("utf-8", "ignore")
    plain = left.count('"')
    opened = plain % 2 == 1 or max(map(left.rfind, "“„«‹")) > max(map(left.rfind, "”»›"))
    return opened and any(mark in right for mark in CLOSING)


@dataclass
class ToxicityModel:
    """``evidence[e][t]`` is the log-odds of term t found with e edits."""

    terms: list[str]
    evidence: list[list[float]]
    weights: np.ndarray
    intercept: float

    def features(self, texts: list[str | None], automaton: TermAutomaton) -> np.ndarray:
        sums = np.zeros((len(texts), 3))
        for i, term, edits, quoted, n in _hits(texts, automaton):
            evidence = max(0.0, self.evidence[edits][term])
            sums[i, int(quoted)] += evidence
            sums[i, 2] += 0 if quoted else evidence / n
        return np.log1p(sums * [1, 1, 100])


def _evidence_counts(terms: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in in_blocks(batches):
            labels = batch.column(1).to_pylist()
            seen = {(i, term, edits) for i, term, edits, _, _ in _hits(batch.column(0).to_pylist(), automaton)}
            counts = Counter((term, edits, int(labels[i])) for i, term, edits in seen)
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([k[j] for k in counts], pa.int64()) for j in range(3)),
                     pa.array(counts.values(), pa.int64())], ["term", "edits", "label", "n"])
    return count


def _training_features(model: ToxicityModel):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(model.terms)
        for batch in in_blocks(batches):
            x = model.features(batch.column(0).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c) for c in x.T), batch.column(1)], ["abuse", "quoted", "density", "label"])
    return compute


@self_cleaning
def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Learns lexicon and weights from at most about ``rows`` documents
    (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks."""
    few_rows_together(docs)
    sample = labelled_sample(docs, labels, "toxic", rows).select(
        "text", (F.col("label") > 0).cast("int").alias("label")).dropDuplicates(["text"])
    sample = cut_lineage(sample)
    size = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    terms = _lexicon(sample, max(1, n_toxic), max(1, n_clean))
    counts = {(r["term"], r["edits"], r["label"]): r["n"] for r in sample.mapInArrow(
        _evidence_counts(terms), "term long, edits long, label long, n long")
        .groupBy("term", "edits", "label").agg(F.sum("n").alias("n")).collect()}
    evidence = [[log_odds(counts.get((t, 0, 1), 0), counts.get((t, 0, 0), 0), n_toxic, n_clean)
                 for t in range(len(terms))]]
    # Misspellings are rare: they start from half the evidence of the term.
    evidence.append([evidence[0][t] / 2 if counts.get((t, 1, 0), 0) + counts.get((t, 1, 1), 0) < MIN_DOCUMENTS
                     else log_odds(counts.get((t, 1, 1), 0), counts.get((t, 1, 0), 0), n_toxic, n_clean)
                     for t in range(len(terms))])
    model = ToxicityModel(terms, evidence, np.zeros(3), 0.0)
    rows_ = sample.mapInArrow(_training_features(model),
                              "abuse double, quoted double, density double, label int").toPandas()
    model.weights, model.intercept = fit_logistic(
        rows_[["abuse", "quoted", "density"]].to_numpy(), rows_["label"].to_numpy(float))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1. Null
    and empty texts get the score of a text without any term."""
    few_rows_together(docs)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(model.terms)
        for batch in in_blocks(batches):
            x = model.features(batch.column(1).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sigmoid(x @ model.weights + model.intercept))],
                ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    toxic = toxicity_scores(docs, model).where(F.col("score") >= threshold)
    return without(docs, toxic)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels;
    ``held_out`` marks the documents whose labels were not used."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(4) == 2
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return toxicity_scores(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
