"""Exact, seeded, stratified hold-out.

Rows are stratified by rating quartile: the breaks are the distinct values
of the 0, 25, 50, 75 and 100% linearly interpolated quantiles, strata are
right-closed and the first includes the minimum. A stratum of n rows holds
out exactly ceil(n * p) rows: the first in ascending order of
``split_hash`` (md5 of ``seed:user:item:ts:r``). Identical rows are
interchangeable, so the result is a multiset that does not depend on
partitioning or row order.

Plan, in four passes over the input and without sorting a stratum in one task:

1. The quantile breaks are found exactly, for continuous ratings too (see
   ``exact_quantiles``).
2. Rows are counted per (stratum, hash bucket), the bucket being the top
   bits of the hash, sized so that a bucket holds about 65 thousand rows.
   Running counts on this bounded table locate, per stratum, the bucket in
   which the quota is reached, and how many of its rows are still needed.
3. Only rows of those boundary buckets are written apart and grouped by their
   full value, so a group of copies (which may be huge) collapses to one row
   with its count before the small ranking window runs.
4. Every row is decided by comparing its bucket with the boundary; boundary
   rows look up their group's decision through a broadcast join. At most
   one group of copies per stratum is split between held-out and kept;
   those copies are regenerated from their value and count with a
   distributed ``range`` so exactly the quota is held out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingfx.functions.columns import split_hash
from ratingfx.operators.joins import fits_broadcast, keyed_join
from ratingfx.operators.quantiles import exact_quantiles
from ratingfx.session import cut_lineage, spread

QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# Expected rows per hash bucket; the boundary ranking works on about this many.
BUCKET_ROWS = 1 << 16
# Upper bound on bucket bits: at most 4 * 2^22 histogram rows.
MAX_BUCKET_BITS = 22
# Hash prefix (hex characters) read as the bucket source: 24 bits.
PREFIX_HEX = 6
# Rows of the boundary-group table that may still be broadcast.
GROUP_BROADCAST_ROWS = 4_000_000
# Rows per task when regenerating split copies.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Quota:
    stratum: int
    bucket: int
    needed: int


def stratum_column(breaks: list[float], rating: str = "rating") -> Column:
    """Number of interior breaks strictly below the rating (0 to 3)."""
    distinct = sorted(set(float(b) for b in breaks))
    interior = distinct[1:-1]
    parts = [(F.lit(b) < F.col(rating)).cast("int") for b in interior]
    return reduce(lambda a, b: a + b, parts, F.lit(0)).cast("int")


def _bucket_bits(n: int) -> int:
    if n <= BUCKET_ROWS:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / BUCKET_ROWS)))


def _by_stratum(values: dict[int, object], default) -> Column:
    expr = F.lit(default)
    for s, v in values.items():
        expr = F.when(F.col("_stratum") == s, F.lit(v)).otherwise(expr)
    return expr


def stratified_holdout(df: DataFrame, p: float = 0.1, seed: int = 1, rating: str = "rating",
                       breaks: list[float] | None = None, user: str = "user_id",
                       item: str = "item_id", ts: str = "ts") -> DataFrame:
    """Flag an exact, stratified, seeded hold-out of a share ``p``.

    Returns the non-null, non-NaN rating rows of ``df`` with every input
    column plus ``stratum`` (INT) and ``held_out`` (BOOLEAN), written once
    under the shared folder (so later passes over the flags are cheap)."""
    p = float(p)
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    clean = _dealt_out(df.filter(F.col(rating).isNotNull() & ~F.isnan(F.col(rating))))
    if breaks is None:
        breaks, n = exact_quantiles(clean, rating, QUANTILES)
    else:
        n = clean.count()
    if n == 0:
        return clean.withColumn("stratum", F.lit(None).cast("int")) \
            .withColumn("held_out", F.lit(None).cast("boolean"))

    h = split_hash(seed, user=user, item=item, ts=ts, rating=rating)
    return _first_of_strata(clean, n, stratum_column(breaks, rating), h, F.ceil(F.col("_n") * F.lit(p)))


def _dealt_out(rows: DataFrame) -> DataFrame:
    """Rows in enough partitions for all cores. Those of a few files are dealt
    out once, not in each pass."""
    dealt = spread(rows)
    return rows if dealt is rows else cut_lineage(dealt)


def sample_exactly(rows: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows, or all if there are fewer: the first by ``split_hash``.

    Only counts decide where the sample ends, so ``n`` may be very large. The
    same rows and seed give the same sample on any cluster."""
    total = rows.count()
    if n >= total:
        return rows
    flags = _first_of_strata(rows, total, F.lit(0), split_hash(seed), F.least(F.col("_n"), F.lit(n)))
    return flags.where("held_out").select(*rows.columns)


def _first_of_strata(clean: DataFrame, n: int, stratum: Column, h: Column, quota: Column) -> DataFrame:
    """Flags the first ``quota`` rows of each stratum in the order of ``h``.
    ``quota`` is an expression of the stratum's row count, ``_n``."""
    columns = clean.columns
    bits = _bucket_bits(n)
    prefix = F.conv(F.substring(h, 1, PREFIX_HEX), 16, 10).cast("bigint")
    # Every pass hashes the rows again, which is cheaper than keeping them all. It
    # does so once a row: unlike a plain column, a generated one is not worked out
    # again in every condition that names it.
    place = F.struct(stratum.alias("_stratum"), F.shiftright(prefix, 4 * PREFIX_HEX - bits).alias("_bucket"))
    keyed = clean.select("*", F.inline(F.array(place)))

    quotas = _boundary_quotas(keyed, quota)
    boundary = {q.stratum: q.bucket for q in quotas}
    # Rows outside the boundary buckets are decided by their bucket alone.
    before = F.col("_bucket") < _by_stratum(boundary, -1)
    if quotas:
        in_boundary = _in_boundary(quotas)
        edge = cut_lineage(keyed.filter(in_boundary).withColumn("_h", h))
        groups, split_groups = _boundary_groups(edge, quotas, columns)
        rest = keyed.filter(~in_boundary).withColumn("held_out", before)
        edge = keyed_join(edge, groups.select("_stratum", "_h", *columns, "_take", "_copies"),
                          ["_stratum", "_h", *columns], how="left",
                          broadcast=fits_broadcast(groups, GROUP_BROADCAST_ROWS))
        # Groups split between the two sides get NULL and are regenerated below.
        edge = edge.withColumn("held_out", F.when(F.col("_take") == F.col("_copies"), True)
                               .when(F.col("_take") == 0, False))
        flagged = rest.select(*columns, "_stratum", "held_out").unionByName(
            edge.filter(F.col("held_out").isNotNull())
            .select(*columns, "_stratum", "held_out"))
    else:
        split_groups = []
        flagged = keyed.withColumn("held_out", before)
    out = flagged.select(*columns, F.col("_stratum").alias("stratum"), "held_out")

    spark = clean.sparkSession
    schema = out.schema
    for row in split_groups:
        copies, take = int(row["_copies"]), int(row["_take"])
        parts = max(1, copies // ROWS_PER_TASK)
        values = [F.lit(row[c]).cast(schema[c].dataType).alias(c) for c in columns]
        regenerated = spark.range(0, copies, 1, parts).select(
            *values, F.lit(int(row["_stratum"])).alias("stratum"),
            (F.col("id") < take).alias("held_out"))
        out = out.unionByName(regenerated)
    return cut_lineage(out)


def _boundary_quotas(keyed: DataFrame, quota: Column) -> list[Quota]:
    """Per stratum, the bucket in which the quota is reached and how many rows
    of it are still needed. Works on the bounded histogram."""
    hist = keyed.groupBy("_stratum", "_bucket").agg(F.count("*").alias("_cnt"))
    ordered = Window.partitionBy("_stratum").orderBy("_bucket")
    hist = (hist.withColumn("_cum", F.sum("_cnt").over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_n", F.sum("_cnt").over(Window.partitionBy("_stratum")))
            .withColumn("_k", quota))
    edge = hist.filter((F.col("_k") > 0) & (F.col("_cum") - F.col("_cnt") < F.col("_k"))
                       & (F.col("_cum") >= F.col("_k")))
    rows = edge.select("_stratum", "_bucket",
                       (F.col("_k") - (F.col("_cum") - F.col("_cnt"))).alias("_needed")).collect()
    return [Quota(int(r["_stratum"]), int(r["_bucket"]), int(r["_needed"])) for r in rows]


def _in_boundary(quotas: list[Quota]) -> Column:
    return reduce(lambda a, b: a | b, [
        (F.col("_stratum") == q.stratum) & (F.col("_bucket") == q.bucket) for q in quotas])


def _boundary_groups(edge: DataFrame, quotas: list[Quota], columns: list[str]):
    """Decisions for the groups of identical rows in ``edge``, the boundary buckets."""
    needed = _by_stratum({q.stratum: q.needed for q in quotas}, 0)
    groups = edge.groupBy("_stratum", "_h", *columns).agg(F.count("*").alias("_copies"))
    order = Window.partitionBy("_stratum").orderBy(
        "_h", *[F.col(c).asc_nulls_first() for c in columns])
    groups = groups.withColumn(
        "_before", F.coalesce(F.sum("_copies").over(
            order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    take = F.least(F.col("_copies"), F.greatest(F.lit(0), needed - F.col("_before")))
    groups = cut_lineage(groups.withColumn("_take", take.cast("bigint")))
    split_groups = groups.filter((F.col("_take") > 0) & (F.col("_take") < F.col("_copies"))) \
        .collect()
    return groups, split_groups
