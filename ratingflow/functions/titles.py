"""Catalog title and genre cleaning.

A catalog title reads ``Name (year)``. The year group is the last bracket group at
the very end, holding only digits, spaces and hyphens (possibly nothing), so inner
bracket groups such as ``Name (Other Name) (1966)`` stay in the name. A range such
as ``1994-1998`` or ``2007-`` gives its start year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre text that the catalog uses for "no genre"; it becomes null in features.
NO_GENRES = "(no genres listed)"

# Name, one space, then a final bracket group of digits, spaces and hyphens.
TITLE_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)$"

# Leading or trailing white space, Unicode-aware (tabs, line breaks, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_unicode(col: str | Column) -> Column:
    """Strip all white space at both ends; ``F.trim`` only strips spaces."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def title_has_year_group(title: str | Column = "title") -> Column:
    """True when the trimmed title ends with a year bracket group."""
    return trim_unicode(title).rlike(TITLE_PATTERN)


def title_name(title: str | Column = "title") -> Column:
    """The film name: text before the final year group, else the trimmed title."""
    t = trim_unicode(title)
    return F.when(t.rlike(TITLE_PATTERN), F.regexp_extract(t, TITLE_PATTERN, 1)).otherwise(t)


def title_year_text(title: str | Column = "title") -> Column:
    """The text inside the final year group, or null when there is none."""
    t = trim_unicode(title)
    return F.when(t.rlike(TITLE_PATTERN), F.regexp_extract(t, TITLE_PATTERN, 2))


def release_year(title: str | Column = "title") -> Column:
    """The release year: the group's text, or its part before '-' when longer than 4."""
    yt = title_year_text(title)
    start = F.when(F.length(yt) > 4, F.substring_index(yt, "-", 1)).otherwise(yt)
    return start.try_cast("int")


def clean_genres(genres: str | Column = "genres") -> Column:
    """Genre combination with the no-genre sentinel turned into null."""
    return F.nullif(_c(genres), F.lit(NO_GENRES))
