"""Near-duplicate documents by shared words.

Two documents are linked when their sets of five-word shingles have a
Jaccard similarity of at least 0.75; linked documents form groups, of which
the smallest id is kept.

Documents with equal sets are first reduced to one representative. Each
representative has a signature of 64 minimum hashes, and a pair above the
similarity threshold agrees in about three quarters of them. A list holds the
documents with one value. Two documents that agree in ``MATCHES`` coordinates
must meet in a list even if each is posted only under the rarest of its values,
all but ``MATCHES - 1``. Values that only one document has count among the
rarest but need no list, so a document without relatives is in no list at all.

The members of a list are first compared with its most typical one, and those
outside that group with their own most typical one, which joins most of a family
at the cost of a pair per member. Then every member of a list is compared with
every other that is not in its group yet. Short lists do so pair by pair. The
documents of long lists are dealt into chunks, and two chunks that meet in a list
are compared as a whole, once, by counting the shingles that each pair shares. No
list is too long for that: a task only ever holds two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.llm.components import connected_components
from ratingfx.llm.documents import both_sides, few_rows_together, only
from ratingfx.llm.words import in_blocks, mixed, shingle_codes, words_of
from ratingfx.session import cut_lineage, self_cleaning

COORDINATES = 64
# A pair at similarity 0.75 agrees in 48 of 64 coordinates with a deviation
# of 3.5; fewer than 33 happen once in 100,000 pairs.
MATCHES = 33
SIMILAR_PERCENT = 75
# Members of a list that are compared pair by pair, at most.
SHORT = 16
# Documents and shingles of a chunk, about.
CHUNK_DOCS = 512
CHUNK_SHINGLES = 1 << 18
# Shingles that are counted at a time when chunks are compared.
COUNTED = 1 << 13
SIGNED = "doc_id long, n_shingles long, digest_a long, digest_b long, signature array<long>"

_FACTORS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(7919)) | np.uint64(1)


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    codes, first = shingle_codes(words_of(texts))
    for i in range(len(texts)):
        yield np.unique(codes[first[i]:first[i + 1]])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        size = batch.num_rows
        n, digests = np.zeros(size, np.int64), np.zeros((2, size), np.uint64)
        least = np.zeros((size, COORDINATES), np.uint64)
        for i, codes in enumerate(_sets(batch.column(1).to_pylist())):
            n[i] = len(codes)
            if len(codes):
                digests[:, i] = codes.sum(dtype=np.uint64), mixed(codes).sum(dtype=np.uint64)
                least[i] = np.min([(codes[at:at + 4096, None] * _FACTORS).min(0)
                                   for at in range(0, len(codes), 4096)], axis=0)
        ends = pa.array(np.arange(size + 1, dtype=np.int32) * COORDINATES)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), *(pa.array(d.view(np.int64)) for d in digests),
             pa.ListArray.from_arrays(ends, pa.array(least.view(np.int64).ravel()))],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "signature"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, codes): the full shingle set of each text."""
    for batch in in_blocks(batches):
        sets = list(_sets(batch.column(1).to_pylist()))
        ends = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))],
            ["doc_id", "codes"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (doc_id, hub, text, text) whose full sets are similar enough."""
    for batch in in_blocks(batches, "x"):
        size = batch.num_rows
        sets = list(_sets(batch.column(2).to_pylist() + batch.column(3).to_pylist()))
        linked = np.zeros(size, bool)
        for i, (x, y) in enumerate(zip(sets[:size], sets[size:])):
            common = np.intersect1d(x, y, assume_unique=True).size
            linked[i] = common * 100 >= (len(x) + len(y) - common) * SIMILAR_PERCENT
        yield batch.select([0, 1]).filter(pa.array(linked))


def _places(codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each code stands in the sorted ``among``; -1 if it does not."""
    at = np.minimum(np.searchsorted(among, codes), len(among) - 1)
    return np.where(among[at] == codes, at, -1)


def _common(x: pa.ListArray, y: pa.ListArray) -> np.ndarray:
    """How many codes each set of ``x`` shares with each of ``y``."""
    sides = [(s.flatten().to_numpy(), np.repeat(np.arange(len(s)), s.value_lengths().to_numpy())) for s in (x, y)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    common = np.zeros((len(x), len(y)), np.int64)
    if not len(shared):
        return common
    sides = [(_places(codes, shared), rows) for codes, rows in sides]
    for begin in range(0, len(shared), COUNTED):
        has = []
        for size, (places, rows) in zip(common.shape, sides):
            now = (places >= begin) & (places < begin + COUNTED)
            has.append(np.zeros((size, min(COUNTED, len(shared) - begin)), np.float32))
            has[-1][rows[now], places[now] - begin] = 1
        common += (has[0] @ has[1].T).astype(np.int64)
    return common


def _linked_in_chunks(table: pa.Table) -> pa.Table:
    """(a, b) of similar documents in the chunks ``low`` and ``high``, one pair
    for any two groups."""
    table = table.combine_chunks()
    chunk, low, high = (table.column(c).to_numpy() for c in ("chunk", "low", "high"))
    x, y = table.filter(pa.array(chunk == low)), table.filter(pa.array(chunk == high))
    sets = [side.column("codes").combine_chunks() for side in (x, y)]
    (ids, own), (others, other) = ((s.column("doc_id").to_numpy(), s.column("own").to_numpy()) for s in (x, y))
    common = _common(*sets)
    n, m = (s.value_lengths().to_numpy().astype(np.int64) for s in sets)
    linked = common * 100 >= (n[:, None] + m - common) * SIMILAR_PERCENT
    i, j = np.nonzero(linked & (own[:, None] != other))
    first = np.unique(np.stack([own[i], other[j]]), axis=1, return_index=True)[1]
    return pa.table({"a": ids[i[first]], "b": others[j[first]]})


def _with_hub(members: DataFrame) -> DataFrame:
    """(value, doc_id, weight, n, hub): the members of lists with their number
    and the most typical of them. Lists of one member are left out."""
    hubs = members.groupBy("value").agg(
        F.count("*").alias("n"), F.max(F.struct("weight", "doc_id")).alias("top")).where("n > 1")
    return members.join(hubs, "value").select(
        "value", "doc_id", "weight", "n", F.col("top.doc_id").alias("hub"))


def _lists(signatures: DataFrame) -> DataFrame:
    """The lists under each document's rarest values; see ``_with_hub``.
    ``weight`` is larger the more documents share the document's values."""
    values = signatures.select("doc_id", F.explode("signature").alias("value"))
    sizes = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # At most one entry per coordinate is collected.
    shared = values.join(sizes, "value").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("shared"), F.sum(F.log2("n")).alias("weight"))
    rarest = F.slice("shared", 1, F.size("shared") - (MATCHES - 1))
    return _with_hub(cut_lineage(shared.where(F.size("shared") >= MATCHES).select(
        "doc_id", "weight", F.explode(rarest).alias("list")).select("list.value", "doc_id", "weight")))


def _close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """(doc_id, hub, agree) of the pairs that agree in ``MATCHES`` coordinates."""
    agree = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    return both_sides(pairs, sketches, "sketch", "hub").select(
        "doc_id", "hub", agree.alias("agree")).where(F.col("agree") >= MATCHES)


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b) of the pairs whose full sets are similar enough. Texts are moved
    rather than sets, which are larger."""
    texts = both_sides(pairs.select("doc_id", "hub"), docs, "text", "hub").select("doc_id", "hub", "x", "y")
    return texts.mapInArrow(_similar, "doc_id long, hub long").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))


class _Groups:
    """The groups found so far, and the pairs whose texts were compared."""

    def __init__(self, docs: DataFrame, sketches: DataFrame) -> None:
        spark = docs.sparkSession
        self.docs, self.sketches = docs, sketches
        self.links = spark.createDataFrame([], "a long, b long")
        self.components = spark.createDataFrame([], "id long, component long")
        self.compared = spark.createDataFrame([], "doc_id long, hub long")

    def of(self, table: DataFrame, column: str, name: str) -> DataFrame:
        """``table`` with the group of the document in ``column``."""
        known = self.components.select(F.col("id").alias(column), F.col("component").alias(name))
        return table.join(known, column, "left").withColumn(name, F.coalesce(name, column))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are not in one group."""
        return self.of(self.of(pairs, "doc_id", "own"), "hub", "other").where("own <> other").drop("own", "other")

    def link(self, pairs: DataFrame) -> None:
        """Links the similar ones among ``pairs``.

        For every document, the pair that agrees best is confirmed first. Pairs
        that are in one group by then need no confirmation, so most are never
        looked at."""
        ordered = pairs.select(F.least("doc_id", "hub").alias("hub"), F.greatest("doc_id", "hub").alias("doc_id"))
        fresh = cut_lineage(self.apart(ordered.distinct()).join(self.compared, ["doc_id", "hub"], "left_anti"))
        best = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("agree"), "hub"))
        close = cut_lineage(_close(fresh, self.sketches).withColumn("place", best).select("doc_id", "hub", "place"))
        self._confirm(close.where("place = 1"))
        self._confirm(cut_lineage(self.apart(close.where("place > 1"))))

    def _confirm(self, pairs: DataFrame) -> None:
        """Compares the texts of all ``pairs`` and links the similar ones."""
        if not pairs.isEmpty():
            self.compared = self.compared.union(pairs.select("doc_id", "hub"))
            self._add(cut_lineage(_confirmed(pairs, self.docs)))

    def _add(self, found: DataFrame) -> None:
        if not found.isEmpty():
            self.links = self.links.union(found)
            self.components = connected_components(self.links)

    def link_lists(self, lists: DataFrame) -> None:
        """Links the similar ones among the members of each list."""
        self.link(lists.select("doc_id", "hub").where("doc_id <> hub"))
        members = self.of(lists, "doc_id", "own")
        short = members.where(F.col("n") <= SHORT).select("value", "doc_id", "own")
        others = short.select("value", F.col("doc_id").alias("hub"), F.col("own").alias("other"))
        every = short.join(others, "value").where("own <> other and doc_id > hub").select("doc_id", "hub")
        rest = self.of(members.where(F.col("n") > SHORT), "hub", "other").where("own <> other")
        typical = _with_hub(rest.select("value", "doc_id", "weight")).select("doc_id", "hub").where("doc_id <> hub")
        self.link(cut_lineage(every.union(typical)))
        self._link_chunks(lists.where(F.col("n") > SHORT))

    def _link_chunks(self, lists: DataFrame) -> None:
        """Compares all members of each list that are not in one group."""
        members = self.of(self.of(lists.select("value", "doc_id", "n", "hub"), "doc_id", "own"), "hub", "main")
        apart = members.where("own <> main").select("value").distinct()
        members = cut_lineage(members.join(apart, "value", "left_semi"))
        if members.isEmpty():
            return
        # A document's chunk is one of its longest list, where it meets most of
        # its family. The hub's group has chunks of its own: they hold no others,
        # so they need no comparison among themselves.
        home = cut_lineage(members.groupBy("doc_id", "own").agg(F.max(F.struct("n", "value", "main")).alias("home"))
                           .select("doc_id", "own", "home.value", (F.col("own") == F.col("home.main")).alias("main")))
        sets = cut_lineage(only(self.docs, home.select("doc_id")).mapInArrow(_shingled, "doc_id long, codes array<long>")
                           .join(home, "doc_id"))
        parts = sets.groupBy("value", "main").agg(F.ceil(F.greatest(
            F.count("*") / CHUNK_DOCS, F.sum(F.size("codes")) / CHUNK_SHINGLES)).alias("parts"))
        chunk = F.xxhash64("value", "main", F.pmod(F.xxhash64("doc_id"), "parts"))
        placed = cut_lineage(home.join(parts, ["value", "main"]).select("doc_id", "own", chunk.alias("chunk")))
        groups = placed.groupBy("chunk").agg(F.min("own").alias("least"), F.max("own").alias("most"))
        met = members.select("value", "doc_id").join(placed, "doc_id").select("value", "chunk").distinct().join(groups, "chunk")
        low, high = (met.select("value", F.struct("chunk", "least", "most").alias(side)) for side in ("x", "y"))
        pairs = cut_lineage(low.join(high, "value").where(
            "x.chunk <= y.chunk and least(x.least, y.least) < greatest(x.most, y.most)").select(
            F.col("x.chunk").alias("low"), F.col("y.chunk").alias("high")).distinct())
        sides = pairs.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("chunk"))
        held = sets.select("doc_id", "codes").join(placed, "doc_id").join(sides, "chunk")
        self._add(cut_lineage(held.groupBy("low", "high").applyInArrow(_linked_in_chunks, "a long, b long")))


@self_cleaning
def linked_groups(docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """(id, component) of every representative that is linked to another."""
    lists = cut_lineage(_lists(signatures))
    listed = cut_lineage(lists.select("doc_id").distinct())
    # 16 bits of each coordinate are enough to compare two signatures.
    bits = F.transform("signature", lambda value: (value.bitwiseAND(0xFFFF) - 0x8000).cast("short"))
    groups = _Groups(docs, cut_lineage(only(signatures, listed).select("doc_id", bits.alias("sketch"))))
    groups.link_lists(lists)
    return groups.components


@self_cleaning
def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs the columns ``doc_id`` (unique) and ``text``; others are
    ignored. A text that is null or has no words has no shingles, and is kept
    in a group of its own; one of fewer than five words counts as one
    shingle. ``component_id`` is the smallest id that can be reached over
    links, and ``kept`` marks the document that has it."""
    few_rows_together(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = cut_lineage(docs.mapInArrow(_signed, SIGNED))
    same = ["n_shingles", "digest_a", "digest_b"]
    filled = signed.where("n_shingles > 0")
    first = cut_lineage(filled.groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    signatures = only(signed, first.select(F.col("first_id").alias("doc_id")))
    groups = linked_groups(docs, signatures)
    classes = first.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component"))
    found = signed.drop("signature").join(classes, same, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
