"""Genre flags by substring match on the genre combination."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four headline genres flagged per rating, with their output column names.
HEADLINE_GENRES = {"drama": "Drama", "comedy": "Comedy", "romance": "Romance", "thriller": "Thriller"}


def genre_flag(genres: str | Column, genre: str) -> Column:
    """1 when the genre text contains ``genre`` anywhere (case-sensitive), else 0."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.when(g.contains(genre), F.lit(1)).otherwise(F.lit(0)).cast("int")


def split_genres(genres: str | Column) -> Column:
    """Pieces of a pipe-delimited combination, empty pieces kept."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, r"\|", -1)
