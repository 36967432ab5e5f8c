"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are grouped into lists around k-means centres; a query looks into the
lists whose centres are nearest. Within a list the vectors are kept rotated
by a random orthogonal matrix and are read a block of dimensions at a time.
After a rotation every part of the dimensions holds about its share of a
distance, so a candidate whose partial distance is already too large for that
share is given up early, by a test that errs rarely. Survivors are measured in
full, on the original vectors.

Equal vectors are one entry of the index with their smallest ids, and one
query; lists are cut into chunks of bounded size. So neither a very common
vector nor a crowded list makes a large task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingfx.session import cut_lineage, self_cleaning

NEIGHBOURS = 10
QUERY_EVERY = 100
# Vectors that the centres are fitted on, at most; every vector is indexed.
FIT_VECTORS = 20_000
MOST_LISTS = 1024
# Share of near neighbours, measured on the fitting sample, that the lists a
# query looks into must hold.
HELD = 0.98
CHUNK = 2048
DIMENSION_BLOCK = 16
# Deviations that a partial distance may exceed its share by.
CAUTION = 3.0
SEED = 11
SAME = ["key", "check"]


def usable_vectors(table: DataFrame, id_: str, vector: str) -> DataFrame:
    """(id, vector, key, check) of vectors with finite components, not all
    zero, and the table's most common length."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = (table.select(F.col(id_).cast("long").alias("id"), x.alias("vector"))
            .where("id is not null and size(vector) > 0").where(~bad)
            .where(F.exists("vector", lambda v: v != 0))
            .withColumn("vector", F.transform("vector", lambda v: v + F.lit(0.0))))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (length["n"] if length else 0)).select(
        "id", "vector", F.xxhash64("vector").alias("key"), F.hash("vector").alias("check"))


def fit_centres(sample: np.ndarray, lists: int, turns: int = 12) -> np.ndarray:
    """Centres of ``lists`` groups by k-means."""
    rng = np.random.default_rng(SEED)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(turns):
        own = nearest_centres(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        n = np.bincount(own, minlength=lists)
        centres = np.where(n[:, None] > 0, sums / np.maximum(1, n)[:, None], centres)
    return centres


def nearest_centres(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    distance = (centres ** 2).sum(1) - 2 * x @ centres.T
    if n == 1:
        return distance.argmin(1)[:, None]
    n = min(n, len(centres))
    return np.argpartition(distance, n - 1, axis=1)[:, :n]


def needed_probes(sample: np.ndarray, centres: np.ndarray, wanted: int, held: float) -> int:
    """How many lists a query must look into to find the share ``held`` of its
    neighbours, by exact search for some vectors within the sample."""
    own = nearest_centres(sample, centres, 1)[:, 0]
    ranks = []
    for x in sample[:400]:
        near = np.argsort(((sample - x) ** 2).sum(1))[1:wanted + 1]
        place = np.empty(len(centres), np.int64)
        place[np.argsort(((centres - x) ** 2).sum(1))] = np.arange(len(centres))
        ranks.append(place[own[near]])
    return int(np.quantile(np.concatenate(ranks), held)) + 1


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def scan(query: np.ndarray, turned_query: np.ndarray, originals: np.ndarray, turned: np.ndarray,
         wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``wanted`` nearest vectors and their exact distances.
    ``turned`` has a row per dimension."""
    size, width = len(originals), len(turned)
    exact = lambda rows: np.sqrt(((originals[rows] - query) ** 2).sum(1))
    head = np.arange(min(size, 4 * wanted))
    found, scores = head, exact(head)
    for begin in range(len(head), size, 512):
        alive = np.arange(begin, min(size, begin + 512))
        bound = np.partition(scores, wanted - 1)[wanted - 1] ** 2 if len(scores) >= wanted else np.inf
        partial = np.zeros(len(alive))
        for d in range(0, width, DIMENSION_BLOCK):
            block = turned[d:d + DIMENSION_BLOCK, alive] - turned_query[d:d + DIMENSION_BLOCK, None]
            partial += (block ** 2).sum(0)
            seen = min(width, d + DIMENSION_BLOCK)
            slack = (1 + CAUTION / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
            near = partial <= bound * seen / width * slack
            alive, partial = alive[near], partial[near]
            if not len(alive):
                break
        if len(alive):
            found = np.concatenate([found, alive])
            scores = np.concatenate([scores, exact(alive)])
            if len(found) > 8 * wanted:
                best = np.flatnonzero(scores <= np.partition(scores, wanted - 1)[wanted - 1])
                found, scores = found[best], scores[best]
    return found, scores


@self_cleaning
def nearest_neighbours(table: DataFrame, id_: str = "vec_id", vector: str = "embedding",
                       every: int = QUERY_EVERY, wanted: int = NEIGHBOURS,
                       held: float = HELD) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``wanted`` nearest other rows of
    every row whose id is divisible by ``every``, by Euclidean distance.

    Ids are unique. Vectors that are null, zero, of unusual length, or hold
    null or non-finite components are neither queries nor candidates; ties go
    to the smaller id. A query in a small, remote group looks into further lists
    until they hold enough vectors, so it has ``wanted`` rows unless the table
    has fewer others. With no usable vectors the result is empty."""
    spark, keep = table.sparkSession, wanted + 1
    rows = cut_lineage(usable_vectors(table, id_, vector))
    # The smallest ids of each distinct vector, first within parts of the rows.
    part = F.pmod(F.xxhash64("id"), F.lit(64)).alias("part")
    nth = lambda *by: F.row_number().over(Window.partitionBy(*SAME, *by).orderBy("id"))
    first = (rows.select("id", *SAME, part).withColumn("n", nth("part")).where(F.col("n") <= keep)
             .withColumn("n", nth()).where(F.col("n") <= keep))
    copies = first.groupBy(*SAME).agg(F.sort_array(F.collect_list("id")).alias("ids"))
    entries = cut_lineage(copies.join(rows.select("id", "vector"), F.col("ids")[0] == F.col("id")))
    total = entries.count()
    if total == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    share = min(1.0, FIT_VECTORS / total)
    drawn = entries.where(F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = np.array([r[0] for r in drawn.select("vector").limit(2 * FIT_VECTORS).toLocalIterator()])
    lists = int(min(MOST_LISTS, np.sqrt(total), len(sample))) or 1
    if not len(sample):
        sample = np.array([entries.first()["vector"]])
    centres = fit_centres(sample, lists)
    probes = needed_probes(sample, centres, wanted, held)
    rotation = np.linalg.qr(np.random.default_rng(SEED).standard_normal((sample.shape[1],) * 2))[0]

    def placed(table: DataFrame, n: int, sizes: np.ndarray | None = None) -> DataFrame:
        """The ``n`` nearest lists of each row; more where these hold fewer than
        ``keep`` vectors by ``sizes``."""
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _matrix(batch.column(1), batch.num_rows)
                    near = list(nearest_centres(x, centres, n).astype(np.int32))
                    if sizes is not None:
                        for k in [k for k, own in enumerate(near) if sizes[own].sum() < keep]:
                            order = ((centres - x[k]) ** 2).sum(1).argsort().astype(np.int32)
                            near[k] = order[:max(n, np.searchsorted(sizes[order].cumsum(), keep) + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(near, pa.list_(pa.int32()))], ["id", "lists"])
        near = table.select("id", "vector").mapInArrow(assign, "id long, lists array<int>")
        return near.select("id", F.explode("lists").alias("list"))

    def chunked(members: DataFrame, content: list[str], name: str) -> DataFrame:
        """The members of each list in chunks of about ``CHUNK`` rows."""
        sizes = members.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
        return (members.join(sizes, "list").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))
                .groupBy("list", "chunk").agg(F.collect_list(F.struct(*content)).alias(name)).drop("chunk"))

    asking = rows.where(F.col("id") % every == 0).select(F.col("id").alias("query_id"), *SAME)
    queries = entries.join(asking.select(*SAME).distinct(), SAME, "left_semi")
    own = cut_lineage(placed(entries, 1))
    sizes = np.zeros(lists, np.int64)
    for row in own.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    units = chunked(own.join(entries, "id"), ["ids", "vector"], "members").join(
        chunked(placed(queries, probes, sizes).join(queries, "id"), ["id", "vector"], "queries"), "list")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                members, asked = batch.column(0)[k].values, batch.column(1)[k].values
                ids = members.field("ids")
                originals = _matrix(members.field("vector"), len(members))
                turned = np.ascontiguousarray((originals @ rotation).T)
                vectors = _matrix(asked.field("vector"), len(asked))
                out = []
                for query, x, y in zip(asked.field("id").to_pylist(), vectors, vectors @ rotation):
                    found, scores = scan(x, y, originals, turned, keep)
                    best = sorted((s, i) for j, s in zip(found, scores) for i in ids[int(j)].as_py())
                    out += [(query, i, s) for s, i in best[:keep]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["id", "vec_id", "score"])

    nearest = lambda by, n: F.row_number().over(Window.partitionBy(by).orderBy("score", "vec_id")) <= n
    hits = (units.select("members", "queries").mapInArrow(search, "id long, vec_id long, score double")
            .withColumn("near", nearest("id", keep)).where("near").drop("near"))
    named = hits.join(entries.select("id", *SAME), "id").drop("id")
    return (asking.join(named, SAME).where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
            .where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
