"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

REPORT_DIGITS = 6
# Added before rounding so that a value on a rounding tie resolves the same
# way whatever the summation order that produced its last bits.
TIE_NUDGE = 1e-9


def rounded(df: DataFrame, digits: int = REPORT_DIGITS) -> DataFrame:
    """Round every DOUBLE column of a report to ``digits`` decimals.

    Sums taken in a different order differ in their last bits; rounding the
    reported figures makes a job's output identical from run to run and
    cluster to cluster. Adding 0.0 turns -0.0 into 0.0."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DoubleType):
            value = F.round(F.col(f.name) + F.lit(TIE_NUDGE), digits) + F.lit(0.0)
            cols.append(value.alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
