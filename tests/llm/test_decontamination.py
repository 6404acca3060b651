"""Benchmark items in documents against a plain edit-distance table, on texts made up for the test."""

from __future__ import annotations

import random
import re

from ratingflow.llm.decontamination import ERROR_RATE, MIN_CHANGED_WORDS, MIN_LEAK_BYTES, benchmark_matches, without_benchmark


def plain(text):
    text = re.sub("([\u4e00-\u9fff])", r" \1 ", text or "")
    return re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", " ", text.lower()).split()


def best_distance(item, words):
    column = list(range(len(item) + 1))
    best = column[-1]
    for w in words:
        new = [0]
        for i, x in enumerate(item):
            new.append(min(column[i] + (x != w), column[i + 1] + 1, new[i] + 1))
        column = new
        best = min(best, column[-1])
    return best


def test_matches_edit_distance_table(spark, documents):
    rng = random.Random(11)
    word = lambda: rng.choice(["Été", "tree", "river", "it's", "x", "日本"]) + str(rng.randrange(60))
    items = [" ".join(word() for _ in range(n)) for n in (8, 9, 14, 20, 33, 70, 140)]
    items += [None, "", "the", "river7", "short enough to be left", "Which short questions are searched?"]
    texts = [None, "", "..."]
    for i in range(150):
        words = [word() for _ in range(rng.randrange(60))]
        if i % 2:
            leak = rng.choice(items[:7]).upper().split()
            for _ in range(rng.randrange(int(len(leak) * ERROR_RATE) + 3)):
                at = rng.randrange(len(leak))
                leak[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
            words[rng.randrange(len(words) + 1) : 0] = [w + rng.choice(["", ",", "%%%"]) for w in leak]
        if i % 7 == 0:
            words[rng.randrange(len(words) + 1) : 0] = rng.choice(items[-4:]).split()
        texts.append(" ".join(words))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(texts)
    budget = lambda item: int(len(item) * ERROR_RATE) if len(item) >= MIN_CHANGED_WORDS else 0
    leak = lambda item: len(item) >= MIN_CHANGED_WORDS or len("".join(item).encode()) >= MIN_LEAK_BYTES
    expected = {}
    for i, item in enumerate(map(plain, items)):
        for d, text in enumerate(map(plain, texts)):
            if item and (edits := best_distance(item, text)) <= budget(item):
                expected[d, i] = edits
    found = benchmark_matches(docs, benchmark).collect()
    assert len(expected) > 40
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected
    assert len(found) == len(expected)
    left = {r.doc_id for r in without_benchmark(docs, benchmark).collect()}
    assert left == set(range(len(texts))) - {d for d, i in expected if leak(plain(items[i]))}


def test_short_items_and_scripts_without_spaces(spark, documents):
    """Items and texts are made up for the test."""
    items = ["What is the capital of France?", "水的化学式是什么？", "日本で一番高い山は何ですか", "yes"]
    texts = ["Quiz: what is the capital of France", "问题：水的化学式是什么", "問い「日本で一番高い山は何ですよ」", "Yes, it is.", "yesterday 水"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(0, 0, 1), (1, 1, 2), (2, 2, 2), (3, 3, 0)]
    assert {r.doc_id for r in without_benchmark(documents(texts), benchmark).collect()} == {3, 4}


def test_no_rows(spark, documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(documents(["some text"]), empty).count() == 0
    assert without_benchmark(documents(["some text"]), empty).count() == 1
    assert benchmark_matches(documents([None]).where("false"), empty).count() == 0
