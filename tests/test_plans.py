"""Physical-plan checks: no Python UDFs, pushed-down filters, pruned columns."""

from __future__ import annotations

import pytest

from ratingflow.plans import ingest, modelling, profiling

JOBS = [
    profiling.enrich_ratings, profiling.prepare_features, profiling.numeric_summary, profiling.genre_counts,
    profiling.mean_by_genre, profiling.item_popularity, profiling.duplicate_rating_report,
    profiling.histogram_width, modelling.holdout_split, modelling.model_item_user_age,
    modelling.predict_ratings, ingest.ingest_rating_lines, ingest.feed_quality_by_batch,
    ingest.score_new_ratings,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    plan = _plan(profiling.mean_by_user(spark, small_tables))
    assert "PushedFilters: [IsNotNull(rating), In(rating" in plan
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan


def test_catalog_is_broadcast_not_shuffled(spark, small_tables):
    plan = _plan(profiling.enrich_ratings(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_global_rank_does_not_window_the_whole_table(spark, small_tables):
    plan = _plan(profiling.item_popularity(spark, small_tables))
    # The rows are ordered and written before; what the window reads is one column of part numbers.
    below = plan[plan.index("Window"):]
    assert "ReadSchema: struct<_part:int>" in below
    assert "title" not in below
    assert "Window [row_number()" not in plan


def test_models_dont_join_the_catalog_to_all_ratings(spark, small_tables):
    assert "Join" not in _plan(modelling.model_mean(spark, small_tables))
