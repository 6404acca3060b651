"""Rating-scale rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star scale: half steps from 0.5 to 5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_valid_rating(col: str | Column = "rating") -> Column:
    """True when the rating is one of 0.5, 1, ..., 5; false for null or off-scale values.

    Written as ``IS NOT NULL AND IN (...)`` so that both predicates reach the parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & c.isin(VALID_RATINGS)


def rating_half_steps(col: str | Column = "rating") -> Column:
    """The rating doubled, as an integer (4.5 -> 9); used in the draw hash."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 2).cast("int")
