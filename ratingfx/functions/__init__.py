"""Column expressions: feature extraction, line parsing and split hashing.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM."""

from ratingfx.functions.columns import (
    age_at_rating,
    decimal_or_null,
    integer_or_null,
    rating_year,
    release_year,
    split_hash,
    trim_space,
)
