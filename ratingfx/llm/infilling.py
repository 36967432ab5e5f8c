"""Rewrites documents so that a model learns to fill in a missing middle.

A text is cut into units, a word with the white space before it, and at two
drawn places into prefix, middle and suffix. The middle then goes to the end,
behind markers. All of it is done for whole batches by Arrow's compute
functions: units become one flat array with the number of their text and their
place in it, and each part is put together again from the units in its range.

The draws depend on the seed and ``doc_id`` alone, so a document is cut alike in
every run and on every cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.words import in_blocks

SEED = 42
# Per cent of documents that are rewritten, and of those with the suffix first.
RATE = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
# A byte that no UTF-8 text holds.
CUT = b"\xff"


def _part(units: pa.Array, text: pa.Array, ordinal: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
    """For each text, its units from ``begin`` to ``end`` as one binary value."""
    inside = pc.and_(pc.greater_equal(ordinal, pc.take(begin, text)), pc.less(ordinal, pc.take(end, text)))
    sizes = pc.cumulative_sum(pc.subtract(end, begin))
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cast(sizes, pa.int32())])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, inside)), b"")


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        text = pc.fill_null(batch.column("text"), "")
        marked = pc.replace_substring_regex(pc.cast(text, pa.binary()), UNIT, rb"\1" + CUT)
        lists = pc.split_pattern(marked, CUT)
        # The last cut leaves an empty unit, which joins the suffix.
        length = pc.list_value_length(lists)
        n = pc.cast(pc.subtract(length, 1), pa.int64())
        units, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
        ordinal = pc.subtract(pa.array(range(len(units)), pa.int64()),
                              pc.take(pc.cast(lists.offsets, pa.int64()), owner))

        def place(draw: str) -> pa.Array:
            return _remainder(batch.column(draw), pc.add(n, 1))

        one, two = place("h1"), place("h2")
        first, second = pc.min_element_wise(one, two), pc.max_element_wise(one, two)
        none, end = pc.subtract(n, n), pc.add(n, 1)
        prefix, middle, suffix = (
            pc.cast(_part(units, owner, ordinal, a, b), pa.string())
            for a, b in ((none, first), (first, second), (second, end)))

        plain = batch.column("plain")
        spm = batch.column("suffix_first")
        head = pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, ""),
                          pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, ""))
        output = pc.if_else(plain, text, pc.binary_join_element_wise(head, MIDDLE, middle, ""))
        form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
        chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.cast(pc.utf8_length(p), pa.int64()))
                 for p in (prefix, middle)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n, form, *chars, output],
                                         ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def fill_in_middle(docs: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: doc_id, n (its units), form, prefix_chars,
    middle_chars and output, the text to train on.

    ``form`` is ``plain`` (the text as it was), ``psm`` (prefix, suffix, middle)
    or ``spm`` (suffix, prefix, middle). ``rate`` per cent of the documents are
    rewritten, ``suffix_first`` per cent of them as ``spm``. Texts that are null
    or empty or hold a marker stay plain; a null text counts as empty. ``docs``
    has ``doc_id`` and ``text``; other columns are ignored, and repeated rows are
    all rewritten alike. A null ``doc_id`` is drawn for like an empty one."""
    few_rows_together(docs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= text.contains(marker)
    return (docs.select("doc_id", "text", digest.alias("digest"))
            .select("doc_id", "text", draws[0].alias("h1"), draws[1].alias("h2"),
                    ((text == "") | marked | (draws[2] % 100 >= rate)).alias("plain"),
                    (draws[3] % 100 < suffix_first).alias("suffix_first"))
            .mapInArrow(_rewrite, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                                  "prefix_chars long, middle_chars long, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rewritten, with digests of the output and of the text that
    it gives back."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
