"""Conversations rebuilt from messages that quote each other.

Mail and forum replies repeat what they answer in lines marked with ``>``, one
mark per level. Each message is split by these levels; every line quoted at
the first level is normalised, hashed and joined to the latest earlier message
that wrote it. The message that most of the quoted text comes from is what
was replied to. Following the replies up to their first message gives the
conversations, each message without its quotes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingfx.llm.documents import few_rows_together
from ratingfx.llm.words import in_blocks
from ratingfx.session import cut_lineage, self_cleaning

MARKS = re.compile(r"^(?:[ \t]*>)+")
SPACE = re.compile(r"\s+")
# Periods of about equally many messages, in which the writers of a line are
# looked for separately, so that a very common line is spread over tasks.
PERIODS = 64


def split_levels(text: str | None) -> list[tuple[int, str]]:
    """(quote level, line without its marks) of every line. A line ending in
    a colon right above a quote only introduces it and is left out."""
    lines = []
    for line in (text or "").splitlines():
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end():].removeprefix(" ") if marks else line
        if level and lines and lines[-1][0] == level - 1 and lines[-1][1].rstrip().endswith(":"):
            lines.pop()
        lines.append((level, rest))
    return lines


def line_code(line: str) -> int | None:
    """A hash of the line regardless of case and spacing; None if empty."""
    plain = SPACE.sub(" ", line).strip().lower()
    if not plain:
        return None
    return int.from_bytes(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=8).digest(),
                          "little", signed=True)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        texts, written, quoted, sizes = [], [], [], []
        for text in batch.column(1).to_pylist():
            lines = split_levels(text)
            texts.append("\n".join(line for level, line in lines if level == 0).strip())
            coded = {k: {c: len(line) for level, line in lines if level == k
                         if (c := line_code(line)) is not None} for k in (0, 1)}
            written.append(list(coded[0]))
            quoted.append(list(coded[1]))
            sizes.append(list(coded[1].values()))
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (written, quoted, sizes)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *lists],
                                         ["message_id", "text", "written", "quoted", "sizes"])


def _replies(parsed: DataFrame) -> DataFrame:
    """(message_id, reply_to): whom each quoting message answers."""
    cuts = parsed.select(F.percentile_approx("sent", [k / PERIODS for k in range(1, PERIODS)], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    period = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c < F.col("sent"))) \
        if cuts else F.lit(0)
    dated = parsed.withColumn("period", period)
    writers = dated.select(F.explode("written").alias("line"), "period", "sent",
                           F.struct("sent", "message_id").alias("writer"),
                           F.lit(None).cast("long").alias("message_id"), F.lit(0).cast("long").alias("size"))
    quotes = dated.select(F.explode(F.arrays_zip("quoted", "sizes")).alias("q"), "period", "sent", "message_id").select(
        F.col("q.quoted").alias("line"), "period", "sent",
        F.lit(None).cast(writers.schema["writer"].dataType).alias("writer"), "message_id",
        F.col("q.sizes").alias("size"))
    lines = writers.unionByName(quotes)
    earlier = Window.partitionBy("line").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy("line", "period").agg(F.max("writer").alias("last"))
              .withColumn("before", F.max("last").over(earlier)).drop("last"))
    # Of messages sent at the same time, none answers another.
    within = Window.partitionBy("line", "period").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    found = (lines.withColumn("here", F.max("writer").over(within)).where("message_id is not null")
             .join(before, ["line", "period"])
             .select("message_id", "size", F.coalesce("here", "before").alias("writer")).where("writer is not null"))
    return (found.groupBy("message_id", "writer").agg(F.sum("size").alias("size"))
            .groupBy("message_id").agg(F.max(F.struct("size", "writer")).alias("best"))
            .select("message_id", F.col("best.writer.message_id").alias("reply_to")))


@self_cleaning
def reply_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation_id, depth, message_id, reply_to,
    role, text.

    ``messages`` has ``message_id`` (unique), ``sent`` (any whole number that
    grows with time), ``role`` and ``text``; other columns are ignored. The
    conversation is named after its first message, ``depth`` counts the
    replies from there, so sorting by depth puts each message after the one it
    answers. A message that quotes nothing known begins a conversation; a null
    or empty text stays as an empty message."""
    few_rows_together(messages)
    sent = messages.select("message_id", F.coalesce(F.col("sent").cast("long"), F.lit(0)).alias("sent"), "role")
    parsed = cut_lineage(messages.select("message_id", "text").mapInArrow(
        _parsed, "message_id long, text string, written array<long>, quoted array<long>, sizes array<long>")
        .join(sent, "message_id"))
    replies = cut_lineage(_replies(parsed))
    up = parsed.select("message_id").join(replies, "message_id", "left").select(
        "message_id", F.coalesce("reply_to", "message_id").alias("top"),
        F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    before = None
    while True:
        up = cut_lineage(up)
        total = up.agg(F.sum("depth")).first()[0]
        if total == before:
            break
        before = total
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        up = up.join(above, "top").select("message_id", F.col("next").alias("top"),
                                          (F.col("depth") + F.col("more")).alias("depth"))
    return (parsed.select("message_id", "role", "text").join(up, "message_id").join(replies, "message_id", "left")
            .select(F.col("top").alias("conversation_id"), "depth", "message_id", "reply_to", "role", "text"))
