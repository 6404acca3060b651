"""Parsing and validation of the raw ``::``-delimited drops.

Rating feed lines read ``user::item::rating::timestamp``. A line is valid only with
exactly four fields which, trimmed of white space, are: user and item ids of digits
that fit a signed 64-bit integer, a plain decimal rating on the half-step scale
(``4`` and ``4.0`` both read 4.0), and a timestamp of digits. Invalid lines are kept
verbatim in a quarantine table; a valid line repeating the four values of a valid
line with a smaller ``line_id`` is a replay and is dropped.

Catalog drop lines read ``id::title::genres``: a final carriage return is removed,
the line is cut at its first two ``::`` (any further ``::`` stays in the genres),
and the trimmed id must be digits. Title and genres are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.ratings import VALID_RATINGS

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_DIGITS = r"^[0-9]+$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_FINAL_CR = "\r\\z"

TYPED_FEED_COLUMNS = ["line_id", "arrived_at", "user_id", "item_id", "rating", "ts"]
REJECTED_FEED_COLUMNS = ["line_id", "batch", "arrived_at", "line"]


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _id(text: Column) -> Column:
    """Digits that fit a signed 64-bit integer, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with typed fields and ``valid``; the raw columns are kept."""
    parts = F.split(F.col("line"), "::", -1)
    fields = [_trim(F.get(parts, i)) for i in range(4)]
    user, item, rating_text, ts_text = fields
    rating = F.when(rating_text.rlike(_DECIMAL), rating_text.try_cast("double"))
    parsed = lines.withColumns({
        "user_id": _id(user),
        "item_id": _id(item),
        "rating": F.when(rating.isin(VALID_RATINGS), rating),
        "ts": _id(ts_text),
    })
    valid = (
        (F.size(parts) == 4)
        & F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("ts").isNotNull()
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Lines of an archived history file with typed fields and ``valid``.

    A history is loaded as it is: ratings outside the scale stay, and ``NA`` is a missing one.
    """
    parts = F.split(F.col("line"), "::", -1)
    user, item, rating, ts = (_trim(F.get(parts, i)) for i in range(4))
    parsed = lines.withColumns({
        "user_id": _id(user),
        "item_id": _id(item),
        "rating": F.when(rating.rlike(_DECIMAL), rating.try_cast("double")),
        "ts": _id(ts),
    })
    told = F.col("rating").isNotNull() | (rating == "NA")
    valid = (F.size(parts) == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & told & F.col("ts").isNotNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def drop_replays(valid_rows: DataFrame, carry: tuple[str, ...] = ("arrived_at",)) -> DataFrame:
    """Keep, for each (user, item, rating, ts), the line with the smallest line_id.

    One aggregation with map-side combining: a value repeated by a third of the feed
    still costs one partial row per task, not one huge group. ``carry`` names the
    columns taken from the kept line.
    """
    first = valid_rows.groupBy("user_id", "item_id", "rating", "ts").agg(
        F.min(F.struct("line_id", *carry)).alias("first")
    )
    return first.select(F.col("first.line_id").alias("line_id"),
                        *[F.col(f"first.{c}").alias(c) for c in carry],
                        "user_id", "item_id", "rating", "ts")


def typed_ratings(lines: DataFrame) -> DataFrame:
    """Valid feed lines as typed ratings, replays dropped."""
    parsed = parse_rating_lines(lines)
    return drop_replays(parsed.where(F.col("valid")))


def rejected_ratings(lines: DataFrame) -> DataFrame:
    """Invalid feed lines, verbatim with their delivery details."""
    return parse_rating_lines(lines).where(~F.col("valid")).select(*REJECTED_FEED_COLUMNS)


def event_lateness(arrived_at: str = "arrived_at", ts: str = "ts", late_after_seconds: int = 2 * 86400
                   ) -> tuple[Column, Column]:
    """(late, future) flags: arrival more than the limit after the event; event after arrival."""
    arrival = F.unix_micros(F.col(arrived_at))
    # Decimal: a valid line may carry a time in microseconds, too large for a product of longs.
    event = F.col(ts).cast("decimal(20,0)") * F.lit(1_000_000)
    late = arrival > event + F.lit(late_after_seconds * 1_000_000)
    future = event > arrival
    return late, future


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per delivery batch: lines, valid, rejected, replays, late and future events."""
    parsed = parse_rating_lines(lines)
    kept = drop_replays(parsed.where(F.col("valid")), carry=("arrived_at", "batch"))
    late, future = event_lateness()
    kept_per_batch = (
        kept.groupBy("batch")
        .agg(F.count(F.lit(1)).alias("n_valid"), F.count_if(late).alias("n_late"),
             F.count_if(future).alias("n_future"))
    )
    per_batch = parsed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("valid")).alias("n_rejected"),
        F.count_if(F.col("valid")).alias("_n_ok"),
    )
    out = per_batch.join(kept_per_batch, "batch", "left").fillna(0, ["n_valid", "n_late", "n_future"])
    return out.select(
        "batch", "n_lines", "n_valid", "n_rejected",
        (F.col("_n_ok") - F.col("n_valid")).alias("n_replays"), "n_late", "n_future",
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Every catalog line with ``item_id``, ``title``, ``genres`` and ``valid``."""
    text = F.regexp_replace(F.col("line"), _FINAL_CR, "")
    parts = F.split(text, "::", 3)
    item = _id(_trim(F.get(parts, 0)))
    return lines.withColumns({
        "item_id": item,
        "title": F.coalesce(F.get(parts, 1), F.lit("")),
        "genres": F.coalesce(F.get(parts, 2), F.lit("")),
        "valid": item.isNotNull(),
    })


def typed_movies(lines: DataFrame) -> DataFrame:
    """Valid catalog lines as ``(line_no, item_id, title, genres)``."""
    return parse_movie_lines(lines).where(F.col("valid")).select("line_no", "item_id", "title", "genres")


def rejected_movies(lines: DataFrame) -> DataFrame:
    """Catalog lines without a numeric id, verbatim."""
    return parse_movie_lines(lines).where(~F.col("valid")).select("line_no", "line")
