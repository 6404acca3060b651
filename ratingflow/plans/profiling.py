"""Exploration and data-quality jobs over the rating history and the catalog.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; parameters have the
defaults of the project's exploration (e.g. a support of 100 ratings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.ratings import is_valid_rating
from ratingflow.operators import features as feat
from ratingflow.operators import profile as prof
from ratingflow.operators.histograms import fixed_count_histogram, fixed_width_histogram, normal_density
from ratingflow.sources.tables import read_movies, read_ratings, read_table
from ratingflow.workspace import run_dir, write_table


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, tables_dir), read_movies(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ratings(spark, tables_dir).where(is_valid_rating("rating"))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.prepare_features(*_tables(spark, tables_dir))


# ------------------------------------------------------------------ loading

def enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its film's title and genres; null for films the catalog lacks."""
    return feat.enrich(*_tables(spark, tables_dir))


def load_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched history, after checking both tables' schemas from file metadata."""
    ratings = read_table(spark, tables_dir, "ratings")
    movies = read_table(spark, tables_dir, "movies")
    return feat.enrich(ratings, movies)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table, written: valid ratings with release year, rating year, age, genres."""
    return write_table(_features(spark, tables_dir), run_dir(spark, "features"))


def parse_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles split into film name and release year."""
    return feat.parse_titles(read_movies(spark, tables_dir))


def unparsed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog titles without a year, with an unreadable year, or with a year range."""
    return feat.title_problems(read_movies(spark, tables_dir))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rating's instant, UTC year and nearest-Sunday week."""
    return feat.time_features(read_ratings(spark, tables_dir))


def genre_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline-genre flags of each rating."""
    return feat.genre_flags(*_tables(spark, tables_dir))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rating and single genre of its film."""
    return feat.explode_genres(*_tables(spark, tables_dir))


# ------------------------------------------------------------------ profile

def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, distinct users, films and genre combinations."""
    return prof.dataset_profile(*_tables(spark, tables_dir))


def rating_value_counts(spark: SparkSession, tables_dir: str, values: list[float] | None = None) -> DataFrame:
    """Ratings equal to each of the given star values (default 0 and 3)."""
    return prof.value_counts(read_ratings(spark, tables_dir), values if values is not None else [0.0, 3.0])


def rating_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of valid ratings."""
    return prof.rating_moments(read_ratings(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact outlier check of rating, release year and rating year."""
    return prof.numeric_summary(_features(spark, tables_dir), ["rating", "release_year", "rating_year"])


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier check with approximate quartiles, for very large histories."""
    return prof.numeric_summary(_features(spark, tables_dir), ["rating", "release_year", "rating_year"],
                                approx=True)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per user."""
    return prof.counts_by(read_ratings(spark, tables_dir), "user_id")


def item_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per film, known to the catalog or not."""
    return prof.counts_by(read_ratings(spark, tables_dir), "item_id")


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each rating value."""
    return prof.rating_distribution(read_ratings(spark, tables_dir))


def top_rating_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most used rating values, ties at the cut kept."""
    return prof.top_values(read_ratings(spark, tables_dir), 5)


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated film ranked by number of ratings."""
    return prof.item_popularity(*_tables(spark, tables_dir))


def most_rated_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most rated films."""
    return prof.most_rated(*_tables(spark, tables_dir), 10)


def item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (film, title) pairs among rated films."""
    return prof.item_titles(*_tables(spark, tables_dir))


def item_lookup(spark: SparkSession, tables_dir: str, item: int | None = None) -> DataFrame:
    """One film's id and title once per rating (default: the most rated film)."""
    return prof.item_lookup(*_tables(spark, tables_dir), item)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first six enriched rows by user, time, film and rating."""
    ratings, movies = _tables(spark, tables_dir)
    return prof.preview(ratings, movies, 6)


def mean_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and mean rating per film age when rated."""
    return prof.mean_by(_features(spark, tables_dir), "age").select("age", "n", "mean_rating")


def mean_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and mean valid rating of every user."""
    return prof.mean_by(_valid(spark, tables_dir), "user_id")


def mean_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and mean valid rating of every film."""
    return prof.mean_by(_valid(spark, tables_dir), "item_id")


def active_user_means(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Mean rating of users with at least ``min_count`` valid ratings."""
    return prof.mean_by(_valid(spark, tables_dir), "user_id", min_count)


def active_item_means(spark: SparkSession, tables_dir: str, min_count: int = 100) -> DataFrame:
    """Mean rating of films with at least ``min_count`` valid ratings."""
    return prof.mean_by(_valid(spark, tables_dir), "item_id", min_count)


def mean_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and mean valid rating per rating week."""
    return prof.mean_by_week(read_ratings(spark, tables_dir))


def whole_star_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of valid ratings given as whole stars."""
    return prof.whole_star_share(read_ratings(spark, tables_dir))


def top_genre_combos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten genre combinations with the highest mean rating."""
    return prof.top_genre_combos(_features(spark, tables_dir), 10)


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per single genre."""
    return prof.genre_counts(*_tables(spark, tables_dir))


def distinct_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct single genres among modelling rows."""
    return prof.distinct_genres(*_tables(spark, tables_dir))


def genre_flag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the headline-genre flags."""
    return prof.genre_flag_totals(*_tables(spark, tables_dir))


def mean_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n and mean valid rating per single genre."""
    return prof.mean_by_genre(*_tables(spark, tables_dir))


def quiz_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quick profiling questions, answered in one row."""
    return prof.quiz_answers(*_tables(spark, tables_dir))


# ------------------------------------------------------------------ quality

def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film missing from the catalog: its ratings, users and time span."""
    return prof.orphan_ratings(*_tables(spark, tables_dir))


def duplicate_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user, film) pairs rated more than once: exact copies versus re-ratings."""
    return prof.duplicate_ratings(read_ratings(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate distinct users, films and pairs."""
    return prof.approx_distinct_counts(read_ratings(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Films holding at least ``support`` of all ratings, with counts."""
    return prof.heavy_items(read_ratings(spark, tables_dir), support)


# --------------------------------------------------------------- histograms

def histogram_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width histograms of rating (0.5) and film age (5)."""
    rating = fixed_width_histogram(_valid(spark, tables_dir), "rating", 0.5)
    age = fixed_width_histogram(_features(spark, tables_dir), "age", 5.0)
    return (
        rating.select(F.lit("rating").alias("variable"), "*")
        .unionByName(age.select(F.lit("age").alias("variable"), "*"))
    )


def histogram_bins(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of release years over ratings with a fixed number of bins."""
    return fixed_count_histogram(_features(spark, tables_dir), "release_year", bins)


def histogram_log(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Log10 histograms of ratings per user and per film."""
    ratings = read_ratings(spark, tables_dir)
    out = None
    for variable, key in (("user", "user_id"), ("item", "item_id")):
        logs = prof.counts_by(ratings, key).select(F.log10(F.col("n")).alias("x"))
        h = fixed_count_histogram(logs, "x", bins).select(F.lit(variable).alias("variable"), "*")
        out = h if out is None else out.unionByName(h)
    return out


def group_mean_histograms(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Histograms of the mean ratings by film age, of active users and of often rated films."""
    out = None
    for variable, job in (("age", mean_by_age), ("user", active_user_means), ("item", active_item_means)):
        means = job(spark, tables_dir).select(F.col("mean_rating").alias("x"))
        h = fixed_count_histogram(means, "x", bins, tolerance=1e-9).select(F.lit(variable).alias("variable"), "*")
        out = h if out is None else out.unionByName(h)
    return out


def rating_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating histogram as densities beside the fitted normal density."""
    ratings = read_ratings(spark, tables_dir)
    moments = prof.rating_moments(ratings).first()
    hist = fixed_width_histogram(ratings.where(is_valid_rating("rating")), "rating", 0.5)
    return hist.select(
        "centre", "n", "density",
        normal_density(F.col("centre"), moments["mean"], moments["sd"]).alias("normal"),
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views by name, each stating
# independently what the job above of the same name returns.

# The star scale, white space as Unicode defines it, and the final year group.
VALID_RATING_LIST = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
YEAR_GROUP_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)$"

def films_sql(source: str = "movies") -> str:
    """CTEs ``films`` and ``film_years``: parsed titles of the catalog ``source``."""
    return f"""
films AS (
  SELECT item_id, title, genres, trimmed,
         CASE WHEN regexp_matches(trimmed, '{YEAR_GROUP_PATTERN}')
              THEN regexp_extract(trimmed, '{YEAR_GROUP_PATTERN}', 1) ELSE trimmed END AS name,
         CASE WHEN regexp_matches(trimmed, '{YEAR_GROUP_PATTERN}')
              THEN regexp_extract(trimmed, '{YEAR_GROUP_PATTERN}', 2) END AS year_text,
         CASE WHEN genres = '(no genres listed)' THEN NULL ELSE genres END AS genres_clean
  FROM (SELECT *, regexp_replace(title, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g') AS trimmed
        FROM {source})
), film_years AS (
  SELECT *, TRY_CAST(CASE WHEN length(year_text) > 4 THEN split_part(year_text, '-', 1) ELSE year_text END
                     AS INTEGER) AS release_year
  FROM films
)"""


FILMS_SQL = films_sql("movies")

FEATURES_SQL = f"""
{FILMS_SQL}, features AS (
  SELECT r.user_id, r.item_id, r.rating, f.release_year, f.genres_clean AS genres,
         CAST(year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         CAST(year(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER)) - f.release_year AS INTEGER) AS age
  FROM ratings r LEFT JOIN film_years f USING (item_id)
  WHERE r.rating IN {VALID_RATING_LIST}
)"""

WEEK_OF_TS = "(DATE '1970-01-01' + CAST(floor((ts + 43200) / 604800) * 7 + 3 AS INTEGER))"

ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m USING (item_id)
"""

LOAD_RATINGS_TABLE_SQL = ENRICH_RATINGS_SQL

PARSE_TITLES_SQL = f"WITH {FILMS_SQL.strip()}, y AS (SELECT * FROM film_years) SELECT item_id, name, release_year FROM y"

UNPARSED_TITLES_SQL = f"""
WITH {FILMS_SQL.strip()}
SELECT item_id, title, year_text,
       CASE WHEN year_text IS NULL THEN 'no_year'
            WHEN release_year IS NULL THEN 'bad_year'
            ELSE 'range' END AS problem
FROM film_years
WHERE year_text IS NULL OR release_year IS NULL OR length(year_text) > 4
"""

PREPARE_FEATURES_SQL = f"WITH {FEATURES_SQL.strip()} SELECT * FROM features"

TIME_FEATURES_SQL = f"""
SELECT user_id, item_id, ts, make_timestamp(ts * 1000000) AS rated_at,
       CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       {WEEK_OF_TS} AS week
FROM ratings
"""

GENRE_FLAGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts,
       CASE WHEN contains(m.genres, 'Drama') THEN 1 ELSE 0 END AS drama,
       CASE WHEN contains(m.genres, 'Comedy') THEN 1 ELSE 0 END AS comedy,
       CASE WHEN contains(m.genres, 'Romance') THEN 1 ELSE 0 END AS romance,
       CASE WHEN contains(m.genres, 'Thriller') THEN 1 ELSE 0 END AS thriller
FROM ratings r LEFT JOIN movies m USING (item_id)
"""

EXPLODE_GENRES_SQL = """
WITH base AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts,
         CASE WHEN m.genres = '(no genres listed)' THEN NULL ELSE m.genres END AS g
  FROM ratings r LEFT JOIN movies m USING (item_id)
)
SELECT user_id, item_id, rating, ts, CAST(p AS INTEGER) AS position, string_split(g, '|')[p] AS genre
FROM base, LATERAL (SELECT unnest(range(1, len(string_split(g, '|')) + 1)) AS p)
WHERE g IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, ts, 1, NULL FROM base WHERE g IS NULL
"""

DATASET_PROFILE_SQL = """
WITH e AS (SELECT r.*, m.genres FROM ratings r LEFT JOIN movies m USING (item_id))
SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genre_combos
FROM e
"""

RATING_VALUE_COUNTS_SQL = """
SELECT v.value, count(r.rating) AS n
FROM (VALUES (0.0), (3.0)) v(value) LEFT JOIN ratings r ON r.rating = v.value
GROUP BY v.value
"""

RATING_MOMENTS_SQL = f"""
SELECT count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS sd
FROM ratings WHERE rating IN {VALID_RATING_LIST}
"""

NUMERIC_SUMMARY_SQL = f"""
WITH {FEATURES_SQL.strip()}, long AS (
  SELECT 'rating' AS variable, CAST(rating AS DOUBLE) AS x FROM features
  UNION ALL SELECT 'release_year', CAST(release_year AS DOUBLE) FROM features
  UNION ALL SELECT 'rating_year', CAST(rating_year AS DOUBLE) FROM features
)
SELECT variable, count(x) AS n, count(*) - count(x) AS n_null, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM long GROUP BY variable
"""

USER_ACTIVITY_SQL = "SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id"
ITEM_ACTIVITY_SQL = "SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id"

RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY rating
"""

TOP_RATING_VALUES_SQL = """
SELECT rating, n FROM (
  SELECT rating, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS r
  FROM ratings WHERE rating IS NOT NULL GROUP BY rating
) WHERE r <= 5
"""

ITEM_POPULARITY_SQL = """
SELECT item_id, title, n, row_number() OVER (ORDER BY n DESC, item_id) AS rank FROM (
  SELECT r.item_id, m.title, count(*) AS n FROM ratings r LEFT JOIN movies m USING (item_id)
  GROUP BY r.item_id, m.title
)
"""

MOST_RATED_ITEMS_SQL = f"SELECT rank, item_id, title, n FROM ({ITEM_POPULARITY_SQL}) WHERE rank <= 10"

ITEM_TITLES_SQL = """
SELECT DISTINCT r.item_id, m.title FROM ratings r LEFT JOIN movies m USING (item_id)
"""

ITEM_LOOKUP_SQL = """
WITH top AS (SELECT item_id FROM ratings GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
SELECT r.item_id, m.title FROM ratings r JOIN top USING (item_id) LEFT JOIN movies m USING (item_id)
"""

PREVIEW_ROWS_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.ts, m.title, m.genres
FROM ratings r LEFT JOIN movies m USING (item_id)
ORDER BY r.user_id NULLS LAST, r.ts NULLS LAST, r.item_id NULLS LAST, r.rating NULLS LAST
LIMIT 6
"""

MEAN_BY_AGE_SQL = f"WITH {FEATURES_SQL.strip()} SELECT age, count(*) AS n, avg(rating) AS mean_rating FROM features GROUP BY age"

MEAN_BY_USER_SQL = f"""
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings
WHERE rating IN {VALID_RATING_LIST} GROUP BY user_id
"""

MEAN_BY_ITEM_SQL = f"""
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM ratings
WHERE rating IN {VALID_RATING_LIST} GROUP BY item_id
"""

ACTIVE_USER_MEANS_SQL = f"SELECT * FROM ({MEAN_BY_USER_SQL}) WHERE n >= 100"
ACTIVE_ITEM_MEANS_SQL = f"SELECT * FROM ({MEAN_BY_ITEM_SQL}) WHERE n >= 100"

MEAN_BY_WEEK_SQL = f"""
SELECT {WEEK_OF_TS} AS week, count(*) AS n, avg(rating) AS mean_rating
FROM ratings WHERE rating IN {VALID_RATING_LIST} GROUP BY 1
"""

WHOLE_STAR_SHARE_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE rating % 1 = 0) AS n_whole,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE rating % 1 = 0) / count(*) END AS share
FROM ratings WHERE rating IN {VALID_RATING_LIST}
"""

GENRE_COUNTS_SQL = f"SELECT genre, count(*) AS n FROM ({EXPLODE_GENRES_SQL}) GROUP BY genre"

DISTINCT_GENRES_SQL = f"""
WITH {FEATURES_SQL.strip()}, singles AS (
  SELECT unnest(string_split(genres, '|')) AS genre FROM features WHERE genres IS NOT NULL
  UNION ALL SELECT NULL FROM features WHERE genres IS NULL
)
SELECT count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS n_genres,
       bool_or(genre IS NULL) AS has_null
FROM singles
"""

GENRE_FLAG_TOTALS_SQL = f"""
SELECT sum(drama) AS drama, sum(comedy) AS comedy, sum(romance) AS romance, sum(thriller) AS thriller
FROM ({GENRE_FLAGS_SQL})
"""

MEAN_BY_GENRE_SQL = f"""
WITH {FEATURES_SQL.strip()}, singles AS (
  SELECT unnest(string_split(genres, '|')) AS genre, rating FROM features WHERE genres IS NOT NULL
  UNION ALL SELECT NULL, rating FROM features WHERE genres IS NULL
)
SELECT genre, count(*) AS n, avg(rating) AS mean_rating FROM singles GROUP BY genre
"""

TOP_GENRE_COMBOS_SQL = f"""
WITH {FEATURES_SQL.strip()}, g AS (
  SELECT genres, avg(rating) AS mean_rating, median(rating) AS median_rating, count(*) AS n
  FROM features GROUP BY genres
)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n DESC, genres ASC NULLS LAST) AS INTEGER) AS rank,
       genres, mean_rating, median_rating, n
FROM g ORDER BY rank LIMIT 10
"""

ORPHAN_RATINGS_SQL = """
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id
"""

DUPLICATE_RATING_REPORT_SQL = """
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT (rating, ts)) AS n_distinct,
       count(*) - count(DISTINCT (rating, ts)) AS n_copies, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id, item_id HAVING count(*) > 1
"""

QUIZ_ANSWERS_SQL = f"""
WITH e AS (SELECT r.*, m.genres FROM ratings r LEFT JOIN movies m USING (item_id)),
singles AS (SELECT unnest(string_split(genres, '|')) AS genre FROM e
            WHERE genres IS NOT NULL AND genres <> '(no genres listed)'),
tg AS (SELECT genre, count(*) AS n FROM singles GROUP BY genre ORDER BY n DESC, genre LIMIT 1),
ti AS (SELECT item_id, count(*) AS n FROM e GROUP BY item_id ORDER BY n DESC, item_id LIMIT 1),
tr AS (SELECT list(rating ORDER BY n DESC, rating DESC) AS top_ratings FROM ({TOP_RATING_VALUES_SQL}))
SELECT (SELECT count(*) FROM e) AS n_rows, 6 AS n_columns,
       (SELECT count(*) FROM e WHERE rating = 0) AS n_zero,
       (SELECT count(*) FROM e WHERE rating = 3) AS n_three,
       (SELECT count(DISTINCT item_id) FROM e) AS n_items,
       (SELECT count(DISTINCT user_id) FROM e) AS n_users,
       (SELECT genre FROM tg) AS top_genre, (SELECT n FROM tg) AS top_genre_n,
       (SELECT item_id FROM ti) AS top_item_id, (SELECT n FROM ti) AS top_item_n,
       (SELECT top_ratings FROM tr) AS top_ratings
"""

APPROX_TOP_ITEMS_SQL = """
SELECT item_id, count(*) AS n_est FROM ratings GROUP BY item_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ratings)
"""

HISTOGRAM_WIDTH_SQL = f"""
WITH {FEATURES_SQL.strip()},
vals AS (
  SELECT 'rating' AS variable, rating AS x, 0.5 AS w FROM ratings WHERE rating IN {VALID_RATING_LIST}
  UNION ALL SELECT 'age', CAST(age AS DOUBLE), 5.0 FROM features WHERE age IS NOT NULL
),
binned AS (SELECT variable, w, CAST(ceil(x / w - 0.5) AS BIGINT) AS bin FROM vals),
counts AS (SELECT variable, w, bin, count(*) AS n FROM binned GROUP BY variable, w, bin),
span AS (SELECT variable, w, min(bin) AS lo, max(bin) AS hi, sum(n) AS total FROM counts GROUP BY variable, w),
grid AS (SELECT variable, w, total, unnest(range(lo, hi + 1)) AS bin FROM span)
SELECT g.variable, g.bin, g.bin * g.w AS centre, (g.bin - 0.5) * g.w AS lo, (g.bin + 0.5) * g.w AS hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (g.total * g.w) AS density
FROM grid g LEFT JOIN counts c USING (variable, bin)
"""


def bins_sql(values_sql: str, bins: int, variable: str | None = None) -> str:
    """Fixed-bin-count histogram over ``values_sql`` (a query with a column ``x``)."""
    var = f"'{variable}' AS variable, " if variable else ""
    return f"""
    SELECT {var}bin, centre, lo, hi, n, density FROM (
      WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
      s AS (SELECT min(x) AS mn, max(x) AS mx, count(*) AS total, (max(x) - min(x)) / ({bins} - 1) AS w FROM v),
      c AS (SELECT CAST(ceil((v.x - s.mn) / s.w - 0.5) AS BIGINT) AS bin, count(*) AS n
            FROM v, s WHERE s.mx > s.mn GROUP BY 1),
      g AS (SELECT unnest(range(0, {bins})) AS bin FROM s WHERE s.mx > s.mn)
      SELECT g.bin, s.mn + g.bin * s.w AS centre, s.mn + g.bin * s.w - s.w / 2 AS lo,
             s.mn + g.bin * s.w + s.w / 2 AS hi, coalesce(c.n, 0) AS n,
             coalesce(c.n, 0) / (s.total * s.w) AS density
      FROM g CROSS JOIN s LEFT JOIN c USING (bin)
      UNION ALL
      SELECT 0, mn, mn, mn, total, CAST(NULL AS DOUBLE) FROM s WHERE total > 0 AND mx = mn
    )"""


HISTOGRAM_BINS_SQL = f"""
WITH {FEATURES_SQL.strip()}
{bins_sql("SELECT release_year AS x FROM features", 30)}
"""

HISTOGRAM_LOG_SQL = (
    bins_sql("SELECT log10(count(*)) AS x FROM ratings GROUP BY user_id", 30, "user")
    + " UNION ALL "
    + bins_sql("SELECT log10(count(*)) AS x FROM ratings GROUP BY item_id", 30, "item")
)

RATING_DENSITY_SQL = f"""
WITH v AS (SELECT rating FROM ratings WHERE rating IN {VALID_RATING_LIST}),
m AS (SELECT avg(rating) AS mean, stddev_samp(rating) AS sd, count(*) AS total FROM v),
c AS (SELECT CAST(ceil(rating / 0.5 - 0.5) AS BIGINT) AS bin, count(*) AS n FROM v GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(bin) FROM c), (SELECT max(bin) FROM c) + 1)) AS bin)
SELECT g.bin * 0.5 AS centre, coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (m.total * 0.5) AS density,
       CASE WHEN m.sd IS NULL OR m.sd = 0 THEN NULL
            ELSE exp(-pow(g.bin * 0.5 - m.mean, 2) / (2 * m.sd * m.sd)) / (m.sd * sqrt(2 * pi())) END AS normal
FROM g CROSS JOIN m LEFT JOIN c USING (bin)
"""
