"""Ingest, catalog maintenance, streaming and nightly refit jobs.

Every job takes ``(spark, tables_dir)``, writes its tables into a fresh run folder
under the shared checkpoint folder, and returns a DataFrame reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.time import utc_year
from ratingflow.operators.effects import AdditiveModel, fit_additive, write_settings
from ratingflow.operators.features import feature_rows, film_dimension, valid_ratings
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.operators.latest import latest_ratings
from ratingflow.operators.nearest import snap
from ratingflow.plans.modelling import effects_rows_sql, fit_sql
from ratingflow.plans.profiling import VALID_RATING_LIST, WEEK_OF_TS, WHITE_SPACE_CLASS, films_sql
from ratingflow.sources import feed
from ratingflow.sources.catalog import latest_films, upsert_catalog as merge_catalog
from ratingflow.sources.tables import (
    read_movie_lines, read_movies, read_rating_lines, read_ratings, read_table, table_path,
)
from ratingflow.sources.text import read_lines
from ratingflow.streaming import feed as feed_stream
from ratingflow.streaming import history as history_stream
from ratingflow.streaming import scoring
from ratingflow.workspace import input_version, job_dir, memoized, run_dir, write_table

# Penalty of the nightly model: the tuned value of the film, user and age model.
NIGHTLY_LAMBDA = 5.5
NIGHTLY_EFFECTS = [("item", "item_id"), ("user", "user_id"), ("age", "age")]


# ------------------------------------------------------------------- batch
def _write_parsed(lines: DataFrame, path: str) -> DataFrame:
    """Write parsed lines by their validity. Only rejected ones keep their text: the others' values tell it all."""
    return write_table(lines.withColumn("line", F.when(~F.col("valid"), F.col("line"))), path, partition_by=["valid"])


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings from the raw feed: validated, replays dropped; bad lines quarantined."""

    def build():
        out = run_dir(spark, "ingest_rating_lines")
        lines = read_rating_lines(spark, tables_dir)
        # Parse every line once; both outputs read the parsed table split by validity.
        parsed = _write_parsed(feed.parse_rating_lines(lines), f"{out}/parsed")
        write_table(parsed.where(~F.col("valid")).select(*feed.REJECTED_FEED_COLUMNS), f"{out}/rejected")
        return write_table(feed.drop_replays(parsed.where(F.col("valid"))), f"{out}/ratings")

    return memoized(spark, ("ingest_rating_lines", input_version(spark, tables_dir)), build)


def rejected_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's quarantine: invalid lines verbatim with their delivery details."""
    out = run_dir(spark, "rejected_rating_lines")
    return write_table(feed.rejected_ratings(read_rating_lines(spark, tables_dir)), f"{out}/rejected")


def feed_quality_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery file: valid, rejected, replayed, late and future lines."""
    return feed.feed_quality(read_rating_lines(spark, tables_dir))


def ingest_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed film rows from the raw catalog drop; lines without a numeric id quarantined."""

    def build():
        out = run_dir(spark, "ingest_movie_lines")
        lines = read_movie_lines(spark, tables_dir)
        parsed = _write_parsed(feed.parse_movie_lines(lines), f"{out}/parsed")
        write_table(parsed.where(~F.col("valid")).select("line_no", "line"), f"{out}/rejected")
        return write_table(parsed.where(F.col("valid")).select("line_no", "item_id", "title", "genres"),
                           f"{out}/movies")

    return memoized(spark, ("ingest_movie_lines", input_version(spark, tables_dir)), build)


def rejected_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog drop's quarantine: unreadable lines verbatim."""
    out = run_dir(spark, "rejected_movie_lines")
    return write_table(feed.rejected_movies(read_movie_lines(spark, tables_dir)), f"{out}/rejected")


def upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with the drop applied: the latest line per id replaces or inserts a film."""

    def build():
        out = run_dir(spark, "upsert_catalog")
        merged = merge_catalog(read_movies(spark, tables_dir), ingest_movie_lines(spark, tables_dir))
        return write_table(merged, f"{out}/movies")

    return memoized(spark, ("upsert_catalog", input_version(spark, tables_dir)), build)


def read_ratings_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of the archived history file, repeated lines kept; bad lines quarantined."""
    out = run_dir(spark, "read_ratings_text")
    lines = read_table(spark, tables_dir, "history_lines")
    parsed = _write_parsed(feed.parse_history_lines(lines), f"{out}/parsed")
    write_table(parsed.where(~F.col("valid")).select("line_no", "line"), f"{out}/rejected")
    return write_table(parsed.where(F.col("valid")).select("user_id", "item_id", "rating", "ts"), f"{out}/ratings")


def read_items_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The films of the archived catalog file, the later line winning; bad lines quarantined."""
    out = run_dir(spark, "read_items_text")
    lines = read_table(spark, tables_dir, "catalog_lines")
    parsed = _write_parsed(feed.parse_movie_lines(lines), f"{out}/parsed")
    write_table(parsed.where(~F.col("valid")).select("line_no", "line"), f"{out}/rejected")
    return write_table(latest_films(parsed.where(F.col("valid"))), f"{out}/movies")


def load_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """The films of a catalog delivered as text files: the later file, then the later line wins.

    Files count in the order of their paths. Lines without a numeric id are quarantined with their
    file and place. One row per film, with where its title and genres come from.
    """
    out = run_dir(spark, "load_catalog_files")
    parsed = _write_parsed(feed.parse_movie_lines(read_lines(spark, path)), f"{out}/parsed")
    write_table(parsed.where(~F.col("valid")).select("file_no", "position", "line"), f"{out}/rejected")
    last = F.max(F.struct("file_no", "position", "title", "genres")).alias("last")
    films = parsed.where(F.col("valid")).groupBy("item_id").agg(last)
    return write_table(films.select("item_id", *(f"last.{c}" for c in ("title", "genres", "file_no", "position"))), f"{out}/movies")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per account and film from history, archived file and feed together: the latest.

    Of ratings given at the same instant the highest counts. Copies count once, so the result
    doesn't depend on the order of the sources or on how often one is read.
    """
    sources = [read_ratings(spark, tables_dir), read_ratings_text(spark, tables_dir), ingest_rating_lines(spark, tables_dir)]
    every = None
    for source in sources:
        rows = valid_ratings(source).select("user_id", "item_id", "rating", "ts")
        every = rows if every is None else every.unionByName(rows)
    return write_table(latest_ratings(every), run_dir(spark, "current_ratings"))


def append_rating_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating history with the validated feed merged in, each rating once."""

    def build():
        out = job_dir(spark, "append_rating_feed", tables_dir, "rating_lines", "ratings")
        history = read_ratings(spark, tables_dir)
        history_stream.append_feed_stream(spark, history, table_path(tables_dir, "rating_lines"), out)
        return history_stream.merged_history(spark, history, out)

    return memoized(spark, ("append_rating_feed", input_version(spark, tables_dir)), build)


# --------------------------------------------------------------- streaming

def stream_rating_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ingested as a stream: valid rows once each, bad lines quarantined."""
    out = job_dir(spark, "stream_rating_feed", tables_dir, "rating_lines")
    feed_stream.ingest_feed_stream(spark, table_path(tables_dir, "rating_lines"), out)
    return feed_stream.ingested_rows(spark, out)


def stream_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film rating count and mean, maintained over the feed stream."""
    out = job_dir(spark, "stream_item_stats", tables_dir, "rating_lines")
    feed_stream.item_stats_stream(spark, table_path(tables_dir, "rating_lines"), out)
    return feed_stream.item_stats(spark, out)


def stream_late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ratings per event week: all, late (over 2 days) and future-dated."""
    out = job_dir(spark, "stream_late_ratings", tables_dir, "rating_lines")
    feed_stream.lateness_stream(spark, table_path(tables_dir, "rating_lines"), out)
    return feed_stream.weekly_lateness(spark, out)


def stream_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error, by day of arrival, of the model fitted on the history before the feed began."""
    out = job_dir(spark, "stream_model_error", tables_dir, "rating_lines", "ratings", "movies")
    movies = read_movies(spark, tables_dir)
    model = scoring.model_before_feed(feature_rows(read_ratings(spark, tables_dir), movies), NIGHTLY_EFFECTS, NIGHTLY_LAMBDA, out)
    scoring.score_feed_stream(spark, model, film_dimension(movies), table_path(tables_dir, "rating_lines"), out)
    return scoring.daily_error(spark, out)


# ------------------------------------------------------------------ refit

def nightly_model(spark: SparkSession, tables_dir: str) -> AdditiveModel:
    """Film, user and age model refitted on the merged history and updated catalog."""

    def build():
        history = append_rating_feed(spark, tables_dir)
        catalog = upsert_catalog(spark, tables_dir)
        out = run_dir(spark, "nightly_refit")
        # Written with their ages, so the catalog is joined once; an account's rows are together.
        train = feature_rows(history, catalog).select("user_id", "item_id", "age", "rating")
        train = write_table(train.hint("rebalance", "user_id"), f"{out}/train")
        model = fit_additive(train, NIGHTLY_EFFECTS, NIGHTLY_LAMBDA, out)
        write_settings(model, out)
        return model

    return memoized(spark, ("nightly_model", input_version(spark, tables_dir)), build)


def nightly_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refitted model's tables in long form: mu, then film, user and age effects."""
    return nightly_model(spark, tables_dir).effects()


def score_new_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the refitted model for every new feed rating, unseen keys included."""
    model = nightly_model(spark, tables_dir)
    rows = ingest_rating_lines(spark, tables_dir)
    films = broadcast_if_small(film_dimension(upsert_catalog(spark, tables_dir)).select("item_id", "release_year"))
    aged = rows.join(films, "item_id", "left").withColumn(
        "age", (utc_year("ts") - F.col("release_year")).cast("int")
    )
    fitted_ages = model.effect_table("age").select("age")
    snapped = snap(aged, fitted_ages, "age")
    scored = model.predict(snapped, {"age": "snapped_age"})
    return scored.select("line_id", "user_id", "item_id", "rating", "prediction")


# ----------------------------------------------------------- reference SQL
# DuckDB statements stating what the jobs above return.

_TRIM = "regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"


def _trimmed(x: str) -> str:
    return _TRIM.format(x=x, ws=WHITE_SPACE_CLASS)


FEED_PARSE_SQL = f"""
parts AS (
  SELECT *, string_split(line, '::') AS f FROM rating_lines
), fields AS (
  SELECT *, {_trimmed("f[1]")} AS u, {_trimmed("f[2]")} AS i, {_trimmed("f[3]")} AS r, {_trimmed("f[4]")} AS t
  FROM parts
), parsed AS (
  SELECT line_id, batch, arrived_at, line,
         CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(r, '[0-9]+(\\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) IN {VALID_RATING_LIST}
              THEN TRY_CAST(r AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts,
         len(f) AS n_fields
  FROM fields
), checked AS (
  SELECT *, coalesce(n_fields = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
                     AND rating IS NOT NULL AND ts IS NOT NULL, false) AS valid
  FROM parsed
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, ts ORDER BY line_id) AS copy_no
    FROM checked WHERE valid
  ) WHERE copy_no = 1
)"""

INGEST_RATING_LINES_SQL = f"WITH {FEED_PARSE_SQL.strip()} SELECT line_id, arrived_at, user_id, item_id, rating, ts FROM kept"
STREAM_RATING_FEED_SQL = INGEST_RATING_LINES_SQL

REJECTED_RATING_LINES_SQL = f"WITH {FEED_PARSE_SQL.strip()} SELECT line_id, batch, arrived_at, line FROM checked WHERE NOT valid"

_LATE = "epoch_us(arrived_at) > (ts + 172800) * 1000000"
_FUTURE = "ts * 1000000 > epoch_us(arrived_at)"

FEED_QUALITY_BY_BATCH_SQL = f"""WITH {FEED_PARSE_SQL.strip()}
SELECT c.batch, count(*) AS n_lines,
       count(k.line_id) AS n_valid,
       count(*) FILTER (WHERE NOT c.valid) AS n_rejected,
       count(*) FILTER (WHERE c.valid) - count(k.line_id) AS n_replays,
       count(*) FILTER (WHERE k.line_id IS NOT NULL AND {_LATE.replace('arrived_at', 'k.arrived_at').replace('ts', 'k.ts')}) AS n_late,
       count(*) FILTER (WHERE k.line_id IS NOT NULL AND {_FUTURE.replace('arrived_at', 'k.arrived_at').replace('ts', 'k.ts')}) AS n_future
FROM checked c LEFT JOIN kept k USING (line_id)
GROUP BY c.batch"""

STREAM_ITEM_STATS_SQL = f"""WITH {FEED_PARSE_SQL.strip()}
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM kept GROUP BY item_id"""

STREAM_LATE_RATINGS_SQL = f"""WITH {FEED_PARSE_SQL.strip()}
SELECT {WEEK_OF_TS} AS week, count(*) AS n,
       count(*) FILTER (WHERE {_LATE}) AS n_late, count(*) FILTER (WHERE {_FUTURE}) AS n_future
FROM kept GROUP BY 1"""

APPEND_RATING_FEED_SQL = f"""WITH {FEED_PARSE_SQL.strip()}
SELECT user_id, item_id, rating, ts FROM ratings
UNION ALL
SELECT DISTINCT k.user_id, k.item_id, k.rating, k.ts FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = k.user_id AND r.item_id = k.item_id
                  AND r.rating = k.rating AND r.ts = k.ts)"""

MOVIE_PARSE_SQL = f"""
clean AS (
  SELECT line_no, line, regexp_replace(line, '\\r$', '') AS s FROM movie_lines
), cut AS (
  SELECT *, strpos(s, '::') AS p1 FROM clean
), cut2 AS (
  SELECT *, CASE WHEN p1 = 0 THEN s ELSE substr(s, 1, p1 - 1) END AS id_text,
            CASE WHEN p1 = 0 THEN NULL ELSE substr(s, p1 + 2) END AS rest
  FROM cut
), movie_parsed AS (
  SELECT line_no, line,
         CASE WHEN regexp_full_match({_trimmed("id_text")}, '[0-9]+')
              THEN TRY_CAST({_trimmed("id_text")} AS BIGINT) END AS item_id,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN ''
              ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM cut2
)"""

INGEST_MOVIE_LINES_SQL = f"WITH {MOVIE_PARSE_SQL.strip()} SELECT line_no, item_id, title, genres FROM movie_parsed WHERE item_id IS NOT NULL"

REJECTED_MOVIE_LINES_SQL = f"WITH {MOVIE_PARSE_SQL.strip()} SELECT line_no, line FROM movie_parsed WHERE item_id IS NULL"

UPSERT_CATALOG_SQL = f"""WITH {MOVIE_PARSE_SQL.strip()}, latest AS (
  SELECT item_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) AS rn
    FROM movie_parsed WHERE item_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT item_id, title, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM latest)
UNION ALL SELECT item_id, title, genres FROM latest"""

def _fit_sql_on(history: str, catalog: str) -> str:
    """CTEs of the film, user and age model fitted on the table ``history``."""
    return f"""{films_sql(catalog).strip()},
train AS (
  SELECT h.user_id, h.item_id, h.rating,
         CAST(year(DATE '1970-01-01' + CAST(floor(h.ts / 86400) AS INTEGER)) - f.release_year AS INTEGER) AS age
  FROM {history} h LEFT JOIN film_years f USING (item_id)
  WHERE h.rating IN {VALID_RATING_LIST}
),
lams AS (SELECT CAST(5.5 AS DOUBLE) AS lam),
{fit_sql(["item", "user", "age"])}"""


NIGHTLY_TRAIN_SQL = f"""{FEED_PARSE_SQL.strip()}, {MOVIE_PARSE_SQL.strip()},
history AS ({APPEND_RATING_FEED_SQL.replace("WITH " + FEED_PARSE_SQL.strip(), "")}),
catalog AS ({UPSERT_CATALOG_SQL.replace("WITH " + MOVIE_PARSE_SQL.strip() + ",", "WITH")}),
{_fit_sql_on("history", "catalog")}"""

NIGHTLY_REFIT_SQL = f"WITH {NIGHTLY_TRAIN_SQL} {effects_rows_sql(['item', 'user', 'age'])}"

# CTEs ending in ``scored``: the feed's ratings with the fitted model's predictions.
_SCORED_FEED_SQL = """new_rows AS (
  SELECT k.line_id, k.arrived_at, k.user_id, k.item_id, k.rating,
         CAST(year(DATE '1970-01-01' + CAST(floor(k.ts / 86400) AS INTEGER)) - f.release_year AS INTEGER) AS age
  FROM kept k LEFT JOIN film_years f USING (item_id)
),
fitted_ages AS (SELECT DISTINCT k AS age FROM e3 WHERE k IS NOT NULL),
snap AS (SELECT a.age, first(t.age ORDER BY abs(t.age - a.age), t.age) AS snapped_age
         FROM (SELECT DISTINCT age FROM new_rows WHERE age IS NOT NULL) a CROSS JOIN fitted_ages t GROUP BY a.age),
scored AS (
  SELECT n.*, e1.k IS NULL AS new_item, e2.k IS NULL AS new_user,
         mu.mu + coalesce(e1.b, 0) + coalesce(e2.b, 0) + coalesce(e3.b, 0) AS prediction
  FROM new_rows n LEFT JOIN snap USING (age) CROSS JOIN mu
  LEFT JOIN e1 ON e1.k = n.item_id
  LEFT JOIN e2 ON e2.k = n.user_id
  LEFT JOIN e3 ON e3.k IS NOT DISTINCT FROM snap.snapped_age
)"""

SCORE_NEW_RATINGS_SQL = f"""WITH {NIGHTLY_TRAIN_SQL}, {_SCORED_FEED_SQL}
SELECT line_id, user_id, item_id, rating, prediction FROM scored"""

STREAM_MODEL_ERROR_SQL = f"""WITH {FEED_PARSE_SQL.strip()}, {_fit_sql_on("ratings", "movies")}, {_SCORED_FEED_SQL}
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(arrived_at) / 86400000000) AS INTEGER) AS day, count(*) AS n,
       count(*) FILTER (WHERE new_user) AS n_new_user, count(*) FILTER (WHERE new_item) AS n_new_item,
       avg(prediction - rating) AS bias, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM scored GROUP BY 1"""
