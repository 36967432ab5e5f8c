"""Finds benchmark passages in training documents by winnowing.

Both sides are cut into words. For every run of 13 words the smallest hash of
its 5-word grams is kept as a fingerprint, so two texts that share 13
consecutive words always share a fingerprint. The fingerprints of documents
and benchmark items are joined; only documents with a hit are looked at again,
where each hit is extended: their full 13-word windows are joined with those
of the benchmark, and every word inside a matching window counts as hit. Items
of fewer than 13 words have one window, the whole item, which is looked up by
its own length.

Everything is made of column expressions and joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import sent
from ratingfx.operators.joins import fits_broadcast
from ratingfx.session import cut_lineage, self_cleaning

WINDOW = 13
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str | Column) -> Column:
    """The words of a text: letters a-z (A-Z count as them), digits and
    everything outside ASCII. A null text has none."""
    text = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                       UPPER, LOWER)
    return F.array_remove(F.split(text, SEPARATORS), "")


def _each(n: Column, f) -> Column:
    """An array of f(i) for i from 1 to n; empty where n < 1."""
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), f)).otherwise(F.array())


def _fingerprints(texts: DataFrame) -> DataFrame:
    """(id, fingerprint): for each run of 13 words the smallest hash of the
    nine 5-word grams in it. The runs that begin near the end of a text are
    shorter; what they add does no harm."""
    grams = F.transform("words", lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, GRAM))))
    least = lambda step: lambda x, i: F.least(x, F.get("hashes", i + step), F.get("hashes", i + 2 * step))
    return (texts.select("id", grams.alias("hashes"))
            .select("id", F.transform("hashes", least(1)).alias("hashes"))
            .select("id", F.explode(F.array_distinct(F.transform("hashes", least(3)))).alias(
                "fingerprint")))


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """(id, width, start, key, check) for every run of ``width`` words; the
    two hashes together stand for its words."""
    run = lambda i: F.slice("words", i, width)
    return (texts.where(F.size("words") >= width)
            .select("id", F.posexplode(_each(
                F.size("words") - (width - 1),
                lambda i: F.struct(F.xxhash64(run(i)).alias("key"), F.hash(run(i)).alias("check"))
            )).alias("start", "run"))
            .select("id", F.lit(width).alias("width"), "start", "run.key", "run.check"))


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if fits_broadcast(table) else table


@self_cleaning
def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, least_share: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated.

    ``docs`` has ``doc_id`` (unique) and ``text``; ``benchmark`` has
    ``item_id`` and ``text``; other columns are ignored. ``n_hit`` counts the
    document's words inside any occurrence of a benchmark window, ``n_items``
    the items with such a window; a document is contaminated when at least one
    word in ``least_share`` is hit. Null or empty texts have no words and are
    never hit; repeated items count once per id, and an item without an id
    causes hits but is not listed."""
    texts = docs.select(F.col("doc_id").alias("id"), words("text").alias("words"))
    items = cut_lineage(benchmark.select(F.col("item_id").alias("id"), words("text").alias("words"))
                        .where(F.size("words") > 0))
    short = [r[0] for r in items.select(F.size("words").alias("n")).where(F.col("n") < WINDOW)
             .distinct().collect()]

    prints = cut_lineage(_fingerprints(items).select("fingerprint").distinct())
    hit = cut_lineage(_fingerprints(texts).join(_small(prints), "fingerprint", "left_semi")
                      .select("id").distinct())
    suspects = texts.join(sent(hit), "id", "left_semi")

    found = []
    for width in [WINDOW, *sorted(short)]:
        own = items.where(F.size("words") == width) if width < WINDOW else items
        keyed = cut_lineage(_windows(own, width).groupBy("key", "check").agg(
            F.collect_set("id").alias("items")))
        where = suspects if width == WINDOW else texts
        found.append(_windows(where, width).join(_small(keyed), ["key", "check"])
                     .select("id", "width", "start", "items"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)

    covered = F.flatten(F.transform("spans", lambda s: F.sequence(
        s["start"], s["start"] + s["width"] - 1)))
    per_doc = matches.groupBy("id").agg(
        F.collect_set(F.struct("start", "width")).alias("spans"),
        F.collect_set("items").alias("items")).select(
            "id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten("items")).alias("items"))

    listed = F.coalesce("items", F.array().cast(per_doc.schema["items"].dataType))
    named = F.concat_ws(",", F.sort_array(F.transform(listed, lambda x: x.cast("string"))))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (texts.select("id", F.size("words").cast("long").alias("n_words")).join(per_doc, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                    F.size(listed).cast("long").alias("n_items"),
                    F.sha2(named, 256).alias("items_sha256"),
                    ((n_hit > 0) & (n_hit * least_share >= F.col("n_words"))).alias("contaminated")))


def document_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark overlap of all documents."""
    return benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
