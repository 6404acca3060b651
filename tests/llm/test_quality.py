"""Document measures against plain Python, and host verdicts, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ratingflow.llm.quality import beta_prior, judge_documents


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    count = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if count[w] > 1 for j in range(i, i + 3)}
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures(documents):
    texts = [
        None, "", " \n\t", "one", "two words", "a a a", "a a a a a", "a b c a b c", "x a b c y a b c a b c",
        "# one <b>\n# one <b>\n\n \nété 日本語\tend\r\n", "same line\nsame line\nsame line \nother", "p q " * 3000,
        " ".join(f"w{i % 97}" for i in range(5000)), "a b c d " + " ".join(map(str, range(300))) + " b c d",
    ]
    docs = documents(texts).selectExpr("*", "'h' AS source", "1 AS kept")
    rows = judge_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(texts[r.doc_id])
        assert r.part == "part of the row"


def test_hosts_are_judged_by_their_record(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    rows = [(clean, f"good{i % 9}") for i in range(180)]
    rows += [("short", "bad")] * 60 + [(clean, "bad")] * 5  # mostly failures: its clean texts go too
    rows += [("short", "small"), (clean, "small"), (clean, None), (None, None)]
    kept = {
        (r.source, r.text): r.kept
        for r in judge_documents(spark.createDataFrame(rows, "text string, source string")).collect()
    }
    assert not kept["bad", clean] and not kept["small", "short"] and not kept[None, None]
    assert kept["good0", clean] and kept["small", clean] and kept[None, clean]


def test_prior():
    assert beta_prior(0, 0.0, 0.0, 0.0, 0.0) == (0.0, 1.0)
    # Two equal hosts with equal rates: nothing but chance, so the strongest prior.
    mean, strength = beta_prior(2, 200.0, 20.0, 2 * 10 * 10 / 100, 2 * 100.0**2)
    assert (mean, strength) == (pytest.approx(0.1), 1e6)
    # Rates 0 and 1 differ as much as they can: the weakest.
    assert beta_prior(2, 200.0, 100.0, 100.0, 2 * 100.0**2)[1] == 1.0


def test_no_rows(documents):
    assert judge_documents(documents([None]).where("false"), host="part").count() == 0
