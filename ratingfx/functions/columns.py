"""Scalar column functions used across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Base-10 integer: optional sign, then digits only. (In these patterns ``\z`` is
# the very end; ``$`` would also match before a final line break.)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction; no exponent, no surrounding space.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Four ASCII digits.
YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Trim leading and trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def integer_or_null(c: str | Column) -> Column:
    """The text as a BIGINT when it is a base-10 integer that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_or_null(c: str | Column) -> Column:
    """The text as a DOUBLE when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def release_year(title: str | Column = "title") -> Column:
    """The four characters just before the title's last one, as an INT.

    Titles end in `` (YYYY)``. The rule is positional (no trimming, no
    search), so a title with a space after the year, without a year or
    shorter than five characters gives NULL. Lengths count code points."""
    t = _col(title)
    four = F.substring(t, F.length(t) - 4, F.lit(4))
    return F.when((F.length(t) >= 5) & four.rlike(YEAR_PATTERN), four.cast("int"))


def rating_year(ts: str | Column = "ts") -> Column:
    """UTC calendar year of epoch seconds, whatever the session time zone."""
    days = F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")
    return F.year(F.date_from_unix_date(days))


def age_at_rating(ts: str | Column = "ts", year: str | Column = "release_year") -> Column:
    """Rating year minus release year; negative ages are kept."""
    return rating_year(ts) - _col(year)


def split_hash(seed: int, user: str = "user_id", item: str = "item_id", ts: str = "ts",
               rating: str = "rating") -> Column:
    """Lower-case hex md5 of ``seed:user:item:ts:r`` with r = round(1000 * rating).

    The hash orders rows for the seeded hold-out. It depends only on the
    row's values, so the split is the same on any cluster and partitioning."""
    thousandths = _col(rating) * 1000
    # ``round`` goes through decimals, which is slow; most ratings don't need it.
    whole = F.when(F.rint(thousandths) == thousandths, thousandths).otherwise(F.round(thousandths))
    text = F.concat_ws(
        ":",
        F.lit(str(int(seed))),
        _col(user).cast("string"),
        _col(item).cast("string"),
        F.coalesce(_col(ts).cast("string"), F.lit("")),
        whole.cast("bigint").cast("string"),
    )
    return F.md5(text)
