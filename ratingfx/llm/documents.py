"""Joins between documents and what was found about some of them.

A table of ids is sent to every task when it is small, so that the texts stay
where they are; a larger one is joined by shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.operators.joins import fits_broadcast
from ratingfx.session import cut_lineage

SENT_ROWS = 400_000
# Rows that a task hands to Python at a time.
ROWS_TOGETHER = 1_000


def few_rows_together(table: DataFrame) -> None:
    """Lowers the session's Arrow batch size to ``ROWS_TOGETHER``: the usual
    10,000 rows are a lot of memory where each is a whole text."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(table.sparkSession.conf.get(key)) <= ROWS_TOGETHER:
        table.sparkSession.conf.set(key, str(ROWS_TOGETHER))


def sent(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it has at most ``SENT_ROWS`` rows.
    It should be written already, as it is counted here."""
    return F.broadcast(table) if fits_broadcast(table, SENT_ROWS) else table


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return docs.join(sent(ids), "doc_id", "left_semi").select(*docs.columns)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``."""
    return docs.join(sent(cut_lineage(ids.select("doc_id"))), "doc_id", "left_anti").select(*docs.columns)


def both_sides(pairs: DataFrame, table: DataFrame, content: str, other: str) -> DataFrame:
    """(doc_id, other, x, y): the ``content`` in ``table`` of both documents of
    each pair. Only rows that pairs name are shuffled if the pairs are few."""
    few = sent(pairs)
    x = table.join(few, "doc_id").select("doc_id", other, F.col(content).alias("x"))
    y = (table.withColumnRenamed("doc_id", other).join(few, other)
         .select("doc_id", other, F.col(content).alias("y")))
    return x.join(y, ["doc_id", other])
