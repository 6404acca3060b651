"""Results that must not depend on partitions, input size, reruns or replaced files."""

from __future__ import annotations

import random
import re
import shutil
from bisect import bisect_left
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingflow.operators.effects import fit_additive
from ratingflow.operators.latest import latest_ratings
from ratingflow.operators.nearest import nearest_key_map
from ratingflow.operators.ranking import global_row_number
from ratingflow.plans import ingest, profiling
from ratingflow.sources.feed import event_lateness
from ratingflow.functions.time import nearest_sunday_week, utc_year
from ratingflow.sources.text import read_lines
from ratingflow.streaming.batches import read_batches, write_batch
from ratingflow.streaming.history import history_by_period, new_ratings, same_periods
from ratingflow.workspace import session_conf


@pytest.mark.parametrize("partitions", [8, 50])
def test_ranks_follow_the_order(spark, partitions):
    rows = spark.range(60_000).select("id", (F.xxhash64("id") % 500).alias("n"), F.repeat(F.lit("title"), 20).alias("title"))
    ranked = global_row_number(rows, [F.desc("n"), F.asc("id")], partitions=partitions).collect()
    ordered = sorted(ranked, key=lambda r: (-r["n"], r["id"]))
    assert [r["rank"] for r in ordered] == list(range(1, 60_001))


def test_nearest_keys_of_a_large_domain(spark):
    rng = random.Random(0)
    reference = sorted({rng.randrange(10**9) for _ in range(30_000)})
    probe = [rng.randrange(10**9) for _ in range(60_000)]
    frames = [spark.createDataFrame([(k,) for k in keys], "k long") for keys in (probe, reference)]
    for key, found in nearest_key_map(*frames, "k", "near", partitions=8).collect():
        i = bisect_left(reference, key)
        assert found == min(reference[max(i - 1, 0) : i + 1], key=lambda r: (abs(r - key), r))


def test_large_grid_and_equal_means(spark, scratch):
    rows = [(item, 5.0) for item in (1, 3, 5, 7) for _ in range(item)] + [(9, 2.5)] * 3 + [(10, 3.0)]
    train = spark.createDataFrame(rows, "item_id long, rating double")
    grid = [i / 10 for i in range(100)]
    whole = fit_additive(train, [("item", "item_id")], grid, f"{scratch}/grid")
    one = fit_additive(train, [("item", "item_id")], 7.7, f"{scratch}/one").effect_table("item").collect()
    assert {r.item_id: r.b for r in whole.effect_table("item", 77).collect()} == {r.item_id: r.b for r in one}
    plain = {r.item_id: r.b for r in whole.effect_table("item", 0).collect()}
    assert len({plain[i] for i in (1, 3, 5, 7)}) == 1


def test_only_finished_attempts_count(spark, scratch):
    for n in (1000, 1000):
        write_batch(spark.range(n).repartition(4), f"{scratch}/t", 0)
    first = min(Path(scratch, "t/batch_id=0").iterdir())
    (first / "_SUCCESS").rename(first / "_stopped")  # made up: a write that was cut short
    next(first.glob("part-*")).rename(first / "_lost")
    assert read_batches(spark, f"{scratch}/t", "id bigint").count() == 1000


def test_times_in_microseconds(spark):
    row = spark.sql("SELECT 1234567890123456L AS ts, timestamp'2009-01-05' AS arrived_at")
    late, future = event_lateness()
    assert row.select(late, future, utc_year("ts"), nearest_sunday_week("ts")).first()[:] == (False, True, None, None)


def test_replaced_and_repeated_feeds(spark, small_tables, data_dir, scratch):
    tables = Path(scratch, "tables")
    tables.mkdir()
    for name in ("ratings", "movies", "movie_lines", "rating_lines"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tables / f"{name}.parquet")
    first = [ingest.ingest_rating_lines(spark, str(tables)).count(), ingest.stream_rating_feed(spark, str(tables)).count()]
    again = ingest.stream_rating_feed(spark, str(tables)).count()  # resumes: nothing new, nothing twice
    assert first[0] == first[1] == again
    shutil.copyfile(data_dir / "sf0.01" / "rating_lines.parquet", tables / "rating_lines.parquet")
    new = [ingest.ingest_rating_lines(spark, str(tables)).count(), ingest.stream_rating_feed(spark, str(tables)).count()]
    assert new[0] == new[1] > 5 * first[0]


def test_text_archives(spark, small_tables):
    """Both archive loaders against plain Python."""
    history = [r.line for r in spark.read.parquet(f"{small_tables}/history_lines.parquet").collect()]
    expected = []
    for line in history:
        fields = [f.strip() for f in line.split("::")]
        ids = len(fields) == 4 and all(re.fullmatch("[0-9]+", fields[i]) for i in (0, 1, 3))
        if ids and re.fullmatch(r"[0-9]+(\.[0-9]+)?|NA", fields[2]):
            rating = None if fields[2] == "NA" else float(fields[2])
            expected.append((int(fields[0]), int(fields[1]), rating, int(fields[3])))
    found = [tuple(r) for r in ingest.read_ratings_text(spark, small_tables).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert len(found) < len(history)

    films = {}
    for r in sorted(spark.read.parquet(f"{small_tables}/catalog_lines.parquet").collect()):
        fields = [*r.line.removesuffix("\r").split("::", 2), "", ""]
        if re.fullmatch("[0-9]+", fields[0].strip()):
            films[int(fields[0])] = fields[1], fields[2]
    assert {r.item_id: (r.title, r.genres) for r in ingest.read_items_text(spark, small_tables).collect()} == films


def test_histograms_of_group_means(spark, small_tables):
    found = profiling.group_mean_histograms(spark, small_tables).collect()
    for variable, job in (("age", profiling.mean_by_age), ("user", profiling.active_user_means), ("item", profiling.active_item_means)):
        means = [r.mean_rating for r in job(spark, small_tables).collect()]
        rows = sorted((r for r in found if r.variable == variable), key=lambda r: r.bin)
        assert sum(r.n for r in rows) == len(means)
        for r in rows if len(rows) > 1 else []:
            assert r.n == sum(r.lo + 1e-9 < m <= r.hi + 1e-9 or (r.bin == 0 and m <= r.lo + 1e-9) for m in means)


def test_lines_of_several_files_keep_their_order(spark, scratch):
    folder = Path(scratch, "files")
    folder.mkdir()
    files = {f"part-{i:03}": [f"{i}::{k}\r" if k % 7 else "" for k in range(n)] for i, n in enumerate([3, 4000, 1, 900])}
    for name, lines in reversed(files.items()):
        (folder / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    expected = [(f, p, line) for f, lines in enumerate(files.values(), 1) for p, line in enumerate(lines, 1)]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):  # several tasks for each long file
        found = sorted(map(tuple, read_lines(spark, str(folder)).collect()))
    assert found == [(n, *row) for n, row in enumerate(expected, 1)]


def test_current_ratings(spark, small_tables):
    seen = {}
    for rows in (spark.read.parquet(f"{small_tables}/ratings.parquet"), ingest.read_ratings_text(spark, small_tables), ingest.ingest_rating_lines(spark, small_tables)):
        for r in rows.select("user_id", "item_id", "ts", "rating").collect():
            if r.rating and r.rating in [i / 2 for i in range(1, 11)]:
                seen.setdefault((r.user_id, r.item_id), set()).add((r.ts, r.rating))
    expected = {(*key, max(x)[1], max(x)[0], min(x)[0], len(x)) for key, x in seen.items()}
    found = ingest.current_ratings(spark, small_tables)
    assert found.columns == ["user_id", "item_id", "rating", "ts", "first_ts", "n_ratings"]
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


@pytest.mark.parametrize("copies", [0, 5000])
def test_ratings_of_a_pair_are_shuffled_once(spark, copies):
    rows = [(u, i, u % 10 / 2 + 0.5, t) for u in range(40) for i in range(40) for t in range((u + i) % 3 + 1)]
    expected = {(u, i, u % 10 / 2 + 0.5, (u + i) % 3, 0, (u + i) % 3 + 1) for u in range(40) for i in range(40)}
    rows += rows[:1] * copies
    latest = latest_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long"))
    shuffles = latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles == (2 if copies else 1)  # a pair with most of the rows loses its copies first
    assert sorted(map(tuple, latest.collect())) == sorted(expected)


def test_a_batch_reads_only_its_periods(spark, scratch):
    day = 86400
    history = spark.range(1000).selectExpr("id AS user_id", "1L AS item_id", "4D AS rating", f"id * {day} AS ts")
    kept = history_by_period(history, f"{scratch}/job")
    assert history_by_period(history.limit(0), f"{scratch}/job").count() == kept.count() == 1000  # written once
    batch = spark.createDataFrame([(5, 1, 4.0, 5 * day), (7, 1, 4.0, 95 * day)], "user_id long, item_id long, rating double, ts long")
    part = same_periods(kept, batch)
    assert sorted({r.period for r in part.collect()}) == [0, 3] and part.count() == 60
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan)
    assert [r.user_id for r in new_ratings(part.drop("period"), batch).collect()] == [7]
