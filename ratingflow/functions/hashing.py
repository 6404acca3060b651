"""Seeded row hash that orders rows for a reproducible draw."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.ratings import rating_half_steps


def draw_hash(seed: int | str, user: str = "user_id", item: str = "item_id", ts: str = "ts",
              rating: str = "rating") -> Column:
    """Lowercase hex MD5 of ``seed|user|item|ts|rating*2``.

    The hash depends only on the row's content, so the draw does not depend on
    partitioning, file order or the engine; identical rows hash alike.
    """
    text = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col(user).cast("string"),
        F.col(item).cast("string"),
        F.col(ts).cast("string"),
        rating_half_steps(rating).cast("string"),
    )
    return F.md5(text)


def hex_prefix_int(hash_col: str | Column, start: int, width: int = 4) -> Column:
    """Hex digits ``start .. start+width-1`` (1-based) of a hash as an integer."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(h, start, width), 16, 10).cast("int")
