"""Dense numbering of distinct values without a single-task sort.

Numbering K values 1..K with one window over all of them would sort them in
one task. Instead values are hashed into at most 4,097 buckets (NULL gets
its own), the bucket sizes give running offsets on that bounded table, and
each value is ranked within its bucket. The resulting order is NULL first,
then ascending md5 of the value, then the value itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingfx.session import cut_lineage


def dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """One row per distinct ``column`` value (NULL included) with ids 1..K."""
    distinct = values.select(column).distinct()
    h = F.md5(F.col(column).cast("string"))
    bucket = F.when(F.col(column).isNull(), F.lit(-1)).otherwise(
        F.conv(F.substring(h, 1, 3), 16, 10).cast("int"))
    tagged = distinct.withColumn("_h", h).withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count("*").alias("_size"))
    # At most 4,097 rows: a global window over them is cheap.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", column)))
    numbered = ranked.join(F.broadcast(offsets), "_bucket")
    return numbered.select(column, (F.col("_offset") + F.col("_rank")).cast("int").alias(id_column))


def ordered_positions(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their position (from 1) in ``order``, which has no ties.

    Rows are dealt out by range, so each task ranks one stretch of the order;
    the stretches' sizes give the positions at which they begin."""
    dealt = cut_lineage(rows.repartitionByRange(*order).withColumn("_stretch", F.spark_partition_id()))
    before = F.sum("_size").over(Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1))
    begins = dealt.groupBy("_stretch").agg(F.count("*").alias("_size")).select(
        "_stretch", F.coalesce(before, F.lit(0)).alias("_begin"))
    rank = F.row_number().over(Window.partitionBy("_stretch").orderBy(*order))
    return dealt.withColumn("_rank", rank).join(F.broadcast(begins), "_stretch").select(
        *rows.columns, (F.col("_begin") + F.col("_rank")).alias(name))
