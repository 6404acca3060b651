"""The corpus pipeline on the small tables: each stage works on what the one before it kept."""

from __future__ import annotations

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates


def test_stages(spark, small_tables, scratch):
    columns = None
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns, before = docs.schema, docs.count()
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, small_tables).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        if number < len(STAGES) - 1:
            assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
            assert 0 < docs.count() <= before
            before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_no_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, small_tables).count() == 0


def test_repeated_rows_come_out_once(spark, small_tables):
    """Texts made up for the test: rows given twice, copies without an id, and an id with two texts."""
    text = lambda name, change="": " ".join(f"{name}{i}" for i in range(100)) + change
    rows = [
        (1, text("twice")), (1, text("twice")),
        (None, text("unnamed")), (None, text("unnamed")),
        (None, text("half")), (3, text("half", " more")), (2, text("half")),
        (4, text("one")), (4, text("other")),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = drop_near_duplicates(spark, docs, small_tables)
    expected = sorted([(1, text("twice")), (None, text("unnamed")), (2, text("half")), (4, text("one")), (4, text("other"))], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == expected
    assert sorted(((r.doc_id, r.text) for r in cut_repeated_passages(spark, kept, small_tables).collect()), key=str) == expected
