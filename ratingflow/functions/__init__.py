"""Column expressions shared by the operators; all run inside the JVM."""

from ratingflow.functions.ratings import VALID_RATINGS, is_valid_rating, rating_half_steps
from ratingflow.functions.time import rated_at, utc_year, nearest_sunday_week
from ratingflow.functions.titles import (
    NO_GENRES,
    TITLE_PATTERN,
    trim_unicode,
    title_name,
    title_year_text,
    title_has_year_group,
    release_year,
    clean_genres,
)
from ratingflow.functions.genres import HEADLINE_GENRES, genre_flag
from ratingflow.functions.hashing import draw_hash

__all__ = [
    "VALID_RATINGS",
    "is_valid_rating",
    "rating_half_steps",
    "rated_at",
    "utc_year",
    "nearest_sunday_week",
    "NO_GENRES",
    "TITLE_PATTERN",
    "trim_unicode",
    "title_name",
    "title_year_text",
    "title_has_year_group",
    "release_year",
    "clean_genres",
    "HEADLINE_GENRES",
    "genre_flag",
    "draw_hash",
]
