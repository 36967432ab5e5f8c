"""Compresses vectors: cuts each into parts and codes a part by the number of
the nearest entry in its codebook.

Codebooks are learned in rounds of assigning all parts and moving each entry to
the mean of its parts. Components are integers, so the result is exact and does
not depend on how the rows are spread.

Most parts keep their entry from one round to the next, and bounds show it
without measuring distances. When a part is measured, it notes the distances to
its own and its second nearest entry, and the round. Later, an entry can be
nearer or farther by no more than it has moved since that round, as the crow
flies. The codebooks of all rounds are kept to measure this net displacement,
which is shorter than the sum of the single moves. Only parts whose own entry
might no longer be the nearest are measured again.

Entries' sums change only by the parts that changed sides, so a round sends no
more than these differences on, added up within each task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import sent
from ratingfx.session import cut_lineage, drop_earlier_steps, self_cleaning

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Squared distances of larger components would not fit into 64 bits.
LARGEST = 1 << 27

STATE = np.dtype([("code", "u1"), ("round", "u1"), ("own", "f4"), ("second", "f4")])
TABLE = "vector binary, state binary, changes array<long>"
TABLE_ROWS = pa.schema([("vector", pa.binary()), ("state", pa.binary()), ("changes", pa.list_(pa.int64()))])
# More than single precision can be wrong by.
SLACK = 1 + 1e-5


def usable(vector: Column) -> Column:
    """True for vectors that hold numbers, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _integers(vectors: pa.ListArray, parts: int) -> np.ndarray:
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return flat.astype(np.int64).reshape(len(vectors), parts, -1)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` to each entry."""
    found = np.zeros((len(x), len(entries)), np.int64)
    for place in range(x.shape[1]):
        found += (x[:, place, None] - entries[:, place]) ** 2
    return found


def _reassign(x: np.ndarray, state: np.ndarray, books: list[np.ndarray]) -> int:
    """Brings the ``state`` of the parts ``x`` up to the last of ``books``.
    Returns how many parts had to be measured."""
    now, measured = len(books) - 1, 0
    moved = np.sqrt([((books[now] - old) ** 2).sum(-1) for old in books])
    for part in range(x.shape[1]):
        own = state[:, part]
        drift = moved[own["round"], part]
        mine = np.take_along_axis(drift, own["code"][:, None].astype(np.int64), 1)[:, 0]
        others = np.where(np.arange(drift.shape[1]) == own["code"][:, None], 0, drift).max(1)
        scan = np.flatnonzero(~((own["own"] + mine + others) * SLACK < own["second"]))
        measured += len(scan)
        distances = _distances(x[scan, part], books[now][part])
        code, rows = distances.argmin(1), np.arange(len(scan))
        nearest = distances[rows, code]
        distances[rows, code] = np.iinfo(np.int64).max
        own["code"][scan], own["round"][scan] = code, now
        own["own"][scan], own["second"][scan] = np.sqrt(nearest), np.sqrt(distances.min(1))
    return measured


def _changes(x: np.ndarray, before: np.ndarray | None, after: np.ndarray, entries: int) -> np.ndarray:
    """What entries gain and lose, by part and entry: components' sums, then the
    number of parts."""
    n, parts, width = x.shape
    total = np.zeros((parts, entries, width + 1), np.int64)
    for part in range(parts):
        rows = np.arange(n) if before is None else np.flatnonzero(before[:, part] != after[:, part])
        moved = np.column_stack([x[rows, part], np.ones(len(rows), np.int64)])
        for entry in range(entries):
            total[part, entry] += moved[after[rows, part] == entry].sum(0)
            if before is not None:
                total[part, entry] -= moved[before[rows, part] == entry].sum(0)
    return total


def _round(books: list[np.ndarray]):
    parts, entries, width = books[0].shape

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if len(books) == 1:
                x, before = _integers(batch.column(0), parts), None
                state = np.zeros((n, parts), STATE)
                state["own"] = np.inf
            else:
                x = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").astype(np.int64)
                x = x.reshape(n, parts, width)
                state = np.frombuffer(b"".join(batch.column(1).to_pylist()), STATE).reshape(n, parts).copy()
                before = state["code"].copy()
            _reassign(x, state, books)
            total += _changes(x, before, state["code"], entries)
            yield pa.RecordBatch.from_arrays(
                [_rows(x.astype("<i4")), _rows(state), pa.nulls(n, TABLE_ROWS.field(2).type)], schema=TABLE_ROWS)
        yield pa.RecordBatch.from_pylist([{"changes": total.ravel()}], schema=TABLE_ROWS)
    return turn


def _rows(values: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    content, n = values.tobytes(), len(values)
    offsets = np.arange(n + 1, dtype=np.int32) * (len(content) // n if n else 0)
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(content)])


@dataclass
class Codebooks:
    """``entries[part, code]`` are the integer components of an entry."""

    entries: np.ndarray

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: DataFrame, vector: str = "embedding") -> DataFrame:
        """Adds ``code``, two hex digits for each part, and ``error``, the
        squared distance in units of 1 / ``SCALE``, to the rows whose vector is
        usable and as long as those of the codebooks. Columns that have these
        names are replaced."""
        parts, _, width = self.entries.shape
        books = self.entries

        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, error = _integers(batch.column(1), parts), np.zeros(batch.num_rows, np.int64)
                codes = np.empty((len(x), parts), np.uint8)
                for part in range(parts):
                    distances = _distances(x[:, part], books[part])
                    codes[:, part] = distances.argmin(1)
                    error += distances.min(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)],
                    ["row", "code", "error"])

        others = [c for c in vectors.columns if c not in ("code", "error", vector)]
        rows = (vectors.where(usable(F.col(vector)) & (F.size(vector) == parts * width))
                .select(F.struct(*others).alias("row"), vector))
        return (rows.mapInArrow(code, f"row {rows.schema['row'].dataType.simpleString()}, code string, error long")
                .select("row.*", "code", "error"))


@self_cleaning
def fit_codebooks(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors``, a table with ``vec_id`` and the column
    ``vector``; None if no vector is usable.

    They start as the parts of the vectors with the smallest ``vec_id``. Vectors
    with null or non-finite components take no part, nor do those of another
    length than the first. With fewer vectors than ``entries`` there are fewer
    entries. Repeated rows count as often as they occur; an entry that no part
    is nearest to stays where it is."""
    kept = vectors.where(usable(F.col(vector)))
    first = [r[0] for r in kept.orderBy("vec_id", vector).select(vector).limit(entries).collect()]
    if not first:
        return None
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = [v for v in first if len(v) == length]
    start = _integers(pa.array(first, pa.list_(pa.float64())), parts)
    books = [start.transpose(1, 0, 2).copy()]
    total = np.zeros((parts, len(first), length // parts + 1), np.int64)
    rows = kept.where(F.size(vector) == length).select(vector)
    for _ in range(rounds):
        table = cut_lineage(rows.mapInArrow(_round(list(books)), TABLE))
        changes = (table.where("changes is not null").select(F.posexplode("changes"))
                   .groupBy("pos").agg(F.sum("col").alias("change")).where("change != 0"))
        for row in changes.collect():
            total.flat[row["pos"]] += row["change"]
        sums, counts = total[..., :-1], total[..., -1:]
        books.append(np.where(counts > 0, sums // np.maximum(counts, 1), books[-1]))
        drop_earlier_steps()
        rows = table.where("vector is not null").select("vector", "state")
    return Codebooks(books[-1])


@self_cleaning
def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code and error of every usable embedding, with the error summed over
    all embeddings of its label and the digest of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = cut_lineage(books.encode(vectors))
    totals = cut_lineage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(sent(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
