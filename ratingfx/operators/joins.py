"""Joins with a checked broadcast and null-safe keys.

A side is broadcast only after ``has_at_most`` has proved it small, in rows
and in estimated bytes (a table with one column per penalty is wide); beyond
that bound the join is left to a shuffle, where adaptive execution splits
partitions of hot keys. Keys compare null-safely wherever a NULL key forms
a group of its own (genre, year and age may be NULL)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.session import has_at_most

# Rows up to which a lookup table is broadcast to every task.
BROADCAST_ROWS = 2_000_000
# Estimated bytes up to which a lookup table is broadcast.
BROADCAST_BYTES = 256 << 20
# Bytes per value of fixed-width types; strings are assumed to average
# STRING_BYTES, other types OTHER_BYTES; each row adds ROW_OVERHEAD.
FIXED_BYTES = {"bigint": 8, "double": 8, "int": 4, "float": 4, "smallint": 2, "tinyint": 1,
               "boolean": 1, "date": 4, "timestamp": 8}
STRING_BYTES = 32
OTHER_BYTES = 16
ROW_OVERHEAD = 16


def row_bytes(df: DataFrame) -> int:
    """Estimated bytes of one row of ``df`` in a broadcast hash table."""
    total = ROW_OVERHEAD
    for f in df.schema.fields:
        name = f.dataType.simpleString()
        total += FIXED_BYTES.get(name, STRING_BYTES if name == "string" else OTHER_BYTES)
    return total


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int | None = None) -> bool:
    """True when ``df`` may be broadcast: at most ``max_rows`` rows and at
    most ``max_bytes`` (``BROADCAST_BYTES``) by the schema's width estimate.
    Reads at most the bound plus one row."""
    bound = max(1, min(int(max_rows), (max_bytes or BROADCAST_BYTES) // row_bytes(df)))
    return has_at_most(df, bound)


def lookup_join(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
                null_safe: bool = True, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``table`` onto ``rows`` by ``keys``; the result keeps the key
    columns of ``rows`` once. ``table`` should be materialised (it is
    counted up to ``broadcast_rows + 1`` rows to decide the strategy)."""
    small = fits_broadcast(table, broadcast_rows)
    return keyed_join(rows, table, keys, how=how, null_safe=null_safe, broadcast=small)


def keyed_join(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left",
               null_safe: bool = True, broadcast: bool = False) -> DataFrame:
    if not null_safe:
        right = F.broadcast(table) if broadcast else table
        return rows.join(right, keys, how)
    renamed = table.select(
        *[F.col(c).alias(f"__key_{c}") if c in keys else F.col(c) for c in table.columns])
    right = F.broadcast(renamed) if broadcast else renamed
    cond = reduce(lambda a, b: a & b,
                  [rows[k].eqNullSafe(right[f"__key_{k}"]) for k in keys])
    joined = rows.join(right, cond, how)
    return joined.drop(*[f"__key_{k}" for k in keys])


def presence_flag(rows: DataFrame, values: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: does ``rows[key]`` occur among ``values[key]``?

    ``values`` is reduced to distinct keys first (with map-side combining),
    then joined once; this replaces a semi-join plus an anti-join."""
    seen = values.select(key).distinct().withColumn(flag, F.lit(True))
    out = rows.join(seen, key, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def natural_left_join(rows: DataFrame, other: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left join on every column name the two frames share."""
    shared = [c for c in rows.columns if c in other.columns]
    if not shared:
        raise ValueError("the frames share no column")
    return lookup_join(rows, other, shared, how="left", null_safe=null_safe)


def warm_rows(rows: DataFrame, fitted: DataFrame, item: str = "item_id",
              user: str = "user_id") -> DataFrame:
    """Rows whose item and whose user each occur in ``fitted`` (two separate
    tests, not the pair): the rows a model fitted on ``fitted`` can score."""
    flagged = presence_flag(presence_flag(rows, fitted, item, "_item_seen"), fitted, user,
                            "_user_seen")
    return flagged.filter(F.col("_item_seen") & F.col("_user_seen")) \
        .drop("_item_seen", "_user_seen")


def cold_rows(rows: DataFrame, fitted: DataFrame, item: str = "item_id",
              user: str = "user_id") -> DataFrame:
    """The complement of ``warm_rows``, flagged ``unseen_item``/``unseen_user``."""
    flagged = presence_flag(presence_flag(rows, fitted, item, "_item_seen"), fitted, user,
                            "_user_seen")
    cold = flagged.filter(~(F.col("_item_seen") & F.col("_user_seen")))
    return cold.withColumn("unseen_item", ~F.col("_item_seen")) \
        .withColumn("unseen_user", ~F.col("_user_seen")).drop("_item_seen", "_user_seen")


def append_rows(rows: DataFrame, more: DataFrame) -> DataFrame:
    """All rows of both frames, duplicates kept, columns matched by name."""
    return rows.unionByName(more)
