"""The literate report's tables and chart datasets, produced in one run.

Each table is written under one run folder; the job returns an index with one row
per table: its name, what it holds, its row count and where it was written. The
hold-out, the fits and the sweep are shared by all tables that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.plans import modelling, profiling
from ratingflow.workspace import run_dir, write_table

# Report sections in order: (table name, job, what it holds).
REPORT_TABLES = [
    ("preview", profiling.preview_rows, "first rows of the enriched history"),
    ("profile", profiling.dataset_profile, "rows, columns, users, films, genre combinations"),
    ("summary", profiling.numeric_summary, "outlier check of rating, release and rating year"),
    ("rating_density", profiling.rating_density, "rating histogram with the fitted normal"),
    ("release_years", profiling.histogram_bins, "release-year histogram"),
    ("widths", profiling.histogram_width, "rating and age histograms"),
    ("mean_by_age", profiling.mean_by_age, "mean rating per film age"),
    ("activity", profiling.histogram_log, "log histograms of user and film activity"),
    ("active_users", profiling.active_user_means, "mean rating of active users"),
    ("active_items", profiling.active_item_means, "mean rating of often rated films"),
    ("group_means", profiling.group_mean_histograms, "histograms of mean ratings by age, user and film"),
    ("genre_combos", profiling.top_genre_combos, "best genre combinations"),
    ("distinct_genres", profiling.distinct_genres, "number of single genres"),
    ("top_item_effects", modelling.top_item_effects, "largest film effects with support"),
    ("tuning_curve", modelling.sweep_item_user_age, "RMSE per penalty"),
    ("leaderboard", modelling.main_model_report, "test RMSE of every model"),
]


def project_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report table and return the index of what was written."""
    out = run_dir(spark, "project_report")
    index = []
    for name, job, about in REPORT_TABLES:
        path = f"{out}/{name}"
        written = write_table(job(spark, tables_dir), path)
        index.append((len(index) + 1, name, about, written.count(), path))
    return spark.createDataFrame(index, "section int, table_name string, about string, n_rows bigint, path string")
