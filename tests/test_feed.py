"""Raw line parsing, replays, catalog upserts, history appends and schema checks.

Every feed and catalog line below is made up for the tests, including the
deliberately malformed ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ratingflow.sources import feed
from ratingflow.sources.catalog import upsert_catalog
from ratingflow.sources.tables import SchemaMismatch, check_columns
from ratingflow.streaming.history import new_ratings

T0 = dt.datetime(2009, 1, 5, 0, 0, 0)
LINES_SCHEMA = "line_id bigint, batch string, arrived_at timestamp, line string"


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, "feed-2009010500", T0, t) for i, t in enumerate(texts)], LINES_SCHEMA)


def test_rating_line_validation(spark):
    texts = [
        "1::2::4::1231110394",        # valid, whole star
        "1::3::4.5::1231110394",      # valid, half star
        " 5 :: 6 :: 3.0 ::123\r",     # valid after trimming each field
        "1::2::4.0::1231110394",      # replay of line 1 (4 reads as 4.0)
        "1::2::4,5::1231110394",      # decimal comma
        "1::2::five::1231110394",     # word
        "1::2::4.25::1231110394",     # off the half-step scale
        "1::2::0::1231110394",
        "1::2::5.5::1231110394",
        "1::2::-1::1231110394",
        "1::2::4::1231110394.0",      # fractional timestamp
        "1\t2\t4\t1231110394",        # tab separated
        "",
        "1::2::4",                    # three fields
        "1::2::4::5::6",              # five fields
        "u1::2::4::1231110394",       # prefixed user
        "99999999999999999999::2::4::1",  # id beyond 64 bits
    ]
    lines = _lines(spark, texts)
    typed = {r["line_id"]: (r["user_id"], r["item_id"], r["rating"], r["ts"]) for r in feed.typed_ratings(lines).collect()}
    assert typed == {1: (1, 2, 4.0, 1231110394), 2: (1, 3, 4.5, 1231110394), 3: (5, 6, 3.0, 123)}
    rejected = {r["line_id"]: r["line"] for r in feed.rejected_ratings(lines).collect()}
    assert set(rejected) == set(range(5, 18))
    assert rejected[12] == "1\t2\t4\t1231110394"
    quality = feed.feed_quality(lines).first()
    assert (quality["n_lines"], quality["n_valid"], quality["n_rejected"], quality["n_replays"]) == (17, 3, 13, 1)


def test_replay_keeps_smallest_line_id_whatever_the_order(spark):
    rows = [(9, "b", T0 + dt.timedelta(hours=3), "1::2::4::100"), (4, "a", T0, "1::2::4::100")]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    kept = feed.typed_ratings(lines).collect()
    assert [(r["line_id"], r["arrived_at"]) for r in kept] == [(4, T0)]


def test_late_and_future_flags(spark):
    event = int(dt.datetime(2009, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    arrival = dt.datetime(2009, 1, 3, 0, 0, 1)
    lines = spark.createDataFrame(
        [(1, "x", arrival, f"1::2::4::{event}"), (2, "x", arrival, f"1::3::4::{event + 10 * 86400}"),
         (3, "x", arrival, f"1::4::4::{event + 86400}")], LINES_SCHEMA)
    row = feed.feed_quality(lines).first()
    assert (row["n_late"], row["n_future"]) == (1, 1)


def test_movie_line_parsing(spark):
    texts = ["3::A::B (2000)::Comedy", '2::"Quoted" Film (1989)::Drama', " 12 ::Title (2001)::Horror\r",
             "abc::X (1990)::Drama", "123.0::Y (1991)::Drama", "", "7", "8::Only Title"]
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")
    typed = {r["line_no"]: (r["item_id"], r["title"], r["genres"]) for r in feed.typed_movies(lines).collect()}
    assert typed == {
        1: (3, "A", "B (2000)::Comedy"),
        2: (2, '"Quoted" Film (1989)', "Drama"),
        3: (12, "Title (2001)", "Horror"),
        7: (7, "", ""),
        8: (8, "Only Title", ""),
    }
    assert sorted(r["line_no"] for r in feed.rejected_movies(lines).collect()) == [4, 5, 6]


def test_catalog_upsert_is_idempotent(spark):
    movies = spark.createDataFrame([(1, "Old (1990)", "Drama"), (2, "Kept (1991)", None)],
                                   "item_id bigint, title string, genres string")
    drop = spark.createDataFrame([(1, 1, "First (1990)", "Drama"), (5, 1, "Latest (1990)", "(no genres listed)"),
                                  (3, 9, "New (2008)", "")], "line_no bigint, item_id bigint, title string, genres string")
    once = upsert_catalog(movies, drop)
    twice = upsert_catalog(once, drop)
    expected = [(1, "Latest (1990)", "(no genres listed)"), (2, "Kept (1991)", None), (9, "New (2008)", "")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_append_adds_each_rating_once(spark):
    history = spark.createDataFrame([(1, 2, 4.0, 100), (1, 2, 4.0, 100), (1, 3, None, 5)], "user_id bigint, item_id bigint, rating double, ts bigint")
    feed_rows = spark.createDataFrame([(1, 2, 4.0, 100), (1, 2, 5.0, 200), (8, 9, 3.0, 1)],
                                      "user_id bigint, item_id bigint, rating double, ts bigint")
    added = new_ratings(history, feed_rows)
    assert sorted(tuple(r) for r in added.collect()) == [(1, 2, 5.0, 200), (8, 9, 3.0, 1)]
    merged = history.unionByName(added)
    assert new_ratings(merged, feed_rows).count() == 0


def test_schema_check_names_the_column(spark):
    bad = spark.createDataFrame([(1, 2, 4, 100)], "user_id bigint, item_id bigint, rating int, ts bigint")
    with pytest.raises(SchemaMismatch, match="rating"):
        check_columns(bad, {"user_id": bad.schema["user_id"].dataType,
                            "rating": spark.createDataFrame([(1.0,)], "r double").schema["r"].dataType}, "ratings")
    missing = spark.createDataFrame([(1,)], "user_id bigint")
    from ratingflow.sources.tables import RATINGS_COLUMNS

    with pytest.raises(SchemaMismatch, match="item_id"):
        check_columns(missing, RATINGS_COLUMNS, "ratings")


def test_text_files_round_trip(spark, small_tables, scratch):
    from ratingflow.sources.tables import read_ratings
    from ratingflow.sources.text import read_items_text, read_ratings_text, write_ratings_text

    ratings = read_ratings(spark, small_tables).where("rating IN (0.5,1,1.5,2,2.5,3,3.5,4,4.5,5)")
    write_ratings_text(ratings, f"{scratch}/ratings")
    typed, rejected = read_ratings_text(spark, f"{scratch}/ratings")
    key = lambda t: tuple(str(x) for x in t)
    assert sorted((tuple(r) for r in typed.collect()), key=key) == sorted((tuple(r) for r in ratings.collect()), key=key)
    assert rejected.count() == 0

    with open(f"{scratch}/items.dat", "w", encoding="utf-8") as fh:  # a made-up catalog drop
        fh.write("3::A::B (2000)::Comedy\n9::Older (1990)::Drama\nbad::X (1999)::Drama\n9::Newer (1990)::Drama\n")
    items, bad = read_items_text(spark, f"{scratch}/items.dat")
    rows = sorted(((r["item_id"], r["title"], r["genres"], r["line_no"]) for r in items.collect()),
                  key=lambda t: (t[0], t[3]))
    assert [r[:3] for r in rows] == [(3, "A", "B (2000)::Comedy"), (9, "Older (1990)", "Drama"),
                                     (9, "Newer (1990)", "Drama")]
    assert rows[2][3] > rows[1][3]
    assert [r["line"] for r in bad.collect()] == ["bad::X (1999)::Drama"]
