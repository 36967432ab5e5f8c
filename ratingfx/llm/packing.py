"""Packs tokenized documents into as few training sequences as possible.

Every document is cut into pieces of at most one sequence. How many pieces
there are of each length decides the packing: a configuration is a multiset of
lengths that fits into one sequence, and the linear program asks for the
fewest configurations that hold all pieces. It is solved by multiplicative
weights: lengths that are still short of cover gain price, and a knapsack by
dynamic programming finds the configurations worth most at those prices.
Rounding takes whole configurations: always the best priced one around the
longest open length, as often as the counts allow.

The histogram has one row per length, so the plan's size depends on the
sequence length and not on the corpus. Pieces then find their places
independently of each other, by their number among the pieces of their
length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.tokens import WordTokens, default_tokenizer
from ratingfx.llm.words import in_blocks
from ratingfx.session import cut_lineage, self_cleaning

SEQUENCE = 2048
END_ID = 0
# Pieces of one length that are numbered in one task, about.
NUMBERED_TOGETHER = 50_000
ROUNDS = 40


def _pieces(tokenizer_path: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = WordTokens(tokenizer_path), END_ID.to_bytes(4, "little")
        for batch in in_blocks(batches):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1).to_pylist())):
                ids += end
                size = len(ids) // 4
                rows += [(doc, k, a, min(length, size - a), zlib.crc32(ids[4 * a:4 * (a + length)]))
                         for k, a in enumerate(range(0, size, length))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def _knapsack(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value for each capacity, and a length to take for it (0: leave
    one place empty). ``price[l]`` is the price of length l, or -1."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = price[1:room + 1] + best[room - 1::-1]
        at = int(values.argmax())
        best[room], take[room] = (values[at], at + 1) if values[at] > best[room - 1] else (best[room - 1], 0)
    return best, take


def length_prices(counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Prices of the lengths in the configuration linear program."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths < capacity]
    price = np.full(capacity + 1, -1.0)
    price[lengths] = lengths / capacity
    cover = np.zeros(capacity + 1)
    for turn in range(1, rounds + 1 if len(lengths) else 1):
        _, take = _knapsack(price, capacity)
        room = capacity - lengths
        weight = counts[lengths] / rounds
        np.add.at(cover, lengths, weight)
        # Each length buys the best configuration around it.
        while room.any():
            taken = take[room]
            np.add.at(cover, taken, np.where(taken > 0, weight, 0))
            room = np.where(taken > 0, room - taken, np.maximum(room - 1, 0))
        share = cover[lengths] / counts[lengths] * rounds / turn
        price[lengths] *= np.exp(-0.05 * (share / np.average(share, weights=counts[lengths]) - 1).clip(-1, 1))
        price[lengths] /= (price[lengths] * capacity / lengths).max()
    return price


@dataclass
class Plan:
    """Places for the pieces of each length: piece number ``slot`` or more of
    ``length`` go to sequences from ``sequence`` on, ``each`` to a sequence,
    from ``offset`` on."""

    length: np.ndarray
    slot: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = 1 << 44
        row = np.searchsorted(self.length * size + self.slot, length * size + number, side="right") - 1
        further = number - self.slot[row]
        return (self.sequence[row] + further // self.each[row],
                self.offset[row] + further % self.each[row] * length)


def packing_plan(counts: np.ndarray) -> Plan:
    """A packing of ``counts[l]`` pieces of each length l into sequences of
    ``len(counts) - 1`` places."""
    capacity = len(counts) - 1
    left, used = counts.astype(np.int64).copy(), np.zeros(len(counts), np.int64)
    price = length_prices(left)
    rows, sequences, fresh = [], 0, 0
    take = None
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            config, room = {longest: 1}, capacity - longest
            while room:
                length = int(take[room]) if take is not None and fresh >= room else -1
                if length < 0 or length and not left[length]:
                    open_price = np.where(left[:room + 1] > 0, price[:room + 1], -1.0)
                    _, take = _knapsack(open_price, room)
                    fresh, length = room, int(take[room])
                if length == 0:
                    room -= 1
                    continue
                left[length] -= 1
                config[length] = config.get(length, 0) + 1
                room -= length
            times = 1 + min(int(left[k]) // n for k, n in config.items())
            offset = 0
            for k, n in config.items():
                left[k] -= n * (times - 1)
                rows.append((k, int(used[k]), sequences, n, offset))
                used[k] += n * times
                offset += n * k
            sequences += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return Plan(*table.T, sequences)


@self_cleaning
def packed(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE) -> DataFrame:
    """One row per piece of each document: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Each document ends with id 0, so a null or empty text is one piece of one
    id. Sequences have no gaps and are numbered from 0."""
    few_rows_together(docs)
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer_path, length),
        "doc_id long, piece int, start long, length long, ids_crc32 long"))
    counts = np.zeros(length + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = packing_plan(counts)

    groups = F.element_at(F.array(*map(F.lit, (counts[1:] // NUMBERED_TOGETHER + 1).tolist())),
                          F.col("length").cast("int"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    sizes = dealt.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
    numbered = (dealt.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")))
        .join(sizes.drop("count"), ["length", "part"])
        .withColumn("number", F.col("before") + F.col("nth") - 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
