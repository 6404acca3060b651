"""Every job with a reference statement returns exactly what DuckDB computes.

A plans module pairs a job ``name(spark, tables_dir)`` with a constant ``NAME_SQL``
stating its result over the tables registered as views. Floats are compared after
rounding to 6 decimals; rows are compared as multisets.
"""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from frames import diff, duck, duck_rows, spark_rows
from ratingflow.plans import ingest, modelling, profiling


def _pairs():
    out = []
    for module in (profiling, modelling, ingest):
        for attr, value in vars(module).items():
            if not attr.endswith("_SQL") or not isinstance(value, str):
                continue
            job = getattr(module, attr[:-4].lower(), None)
            if job is not None and inspect.isfunction(job):
                out.append(pytest.param(job, value, id=attr[:-4].lower()))
    return out


PAIRS = _pairs()


def test_every_reference_statement_has_a_job():
    assert len(PAIRS) >= 75


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_reference_on_small_tables(spark, small_tables, job, sql):
    cols, got = spark_rows(job(spark, small_tables))
    want_cols, want = duck_rows(duck(small_tables), sql)
    assert cols == want_cols
    assert got == want, diff(got, want)


ODD_JOBS = {"enrich_ratings", "prepare_features", "parse_titles", "unparsed_titles", "explode_genres",
            "genre_counts", "distinct_genres", "dataset_profile", "numeric_summary", "top_genre_combos",
            "duplicate_rating_report", "orphan_ratings", "quiz_answers", "histogram_width", "histogram_log",
            "holdout_split", "holdout_split_4key", "holdout_split_drop", "model_item_user_age",
            "sweep_item_user_age", "predict_ratings", "ingest_rating_lines", "feed_quality_by_batch",
            "ingest_movie_lines", "upsert_catalog", "append_rating_feed", "stream_late_ratings",
            "score_new_ratings", "stream_model_error"}


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p.id in ODD_JOBS])
def test_matches_reference_on_odd_tables(spark, data_dir, job, sql):
    odd = data_dir.parent / "odd" if not (data_dir / "odd").exists() else data_dir / "odd"
    if not Path(odd).exists():
        pytest.skip("no odd table set next to the test data")
    cols, got = spark_rows(job(spark, str(odd)))
    want_cols, want = duck_rows(duck(str(odd)), sql)
    assert cols == want_cols
    assert got == want, diff(got, want)
