"""The jobs over whole tables: every result column against a plain calculation.

All texts and pages are made up for the test: odd rows, copies, passages that several documents
share, a text of two megabytes and the tokenizer's special strings.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratingflow.llm import decontamination, html, near_duplicates, packing, quality, sharding, substring, suffixes, warc
from test_quality import expected as measures


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def made_texts():
    rng = random.Random(6)

    def words(n):
        return [rng.choice(["tree", "été", "river", "日本", "stone"]) + str(rng.randrange(10**6)) for _ in range(n)]

    shared = words(90)
    texts = [None, "", " \n ", "word", "before <|startoftext|> and <|endoftext|> after", "a b c " * 400]
    for i in range(60):
        text = words(rng.randrange(20, 200))
        if i % 4 == 0:
            text[5:5] = shared[: rng.randrange(30, 90)]
        texts.append(" ".join(text))
    return texts + texts[10:14] + ["\n".join(words(170_000))]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    item = " ".join(texts[20].split()[3:18])
    spark.createDataFrame([(7, item), (8, "nothing like this anywhere " * 5)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def covered(items, window):
    """Places covered by a window of ``items`` (a list per document) that starts anywhere else, too."""
    count = Counter(hash(tuple(d[i : i + window]) if isinstance(d, list) else d[i : i + window]) for d in items for i in range(len(d) - window + 1))
    for d in items:
        gone, until = np.zeros(len(d), bool), 0
        for i in range(len(d) - window + 1):
            if count[hash(tuple(d[i : i + window]) if isinstance(d, list) else d[i : i + window])] > 1:
                gone[max(i, until) : i + window] = True
                until = i + window
        yield gone


def test_repeated_passages(spark, tables, texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = [
        (i, len(w), int(gone.sum()), sha256(" ".join(x for x, g in zip(w, gone) if not g).encode()))
        for i, (w, gone) in enumerate(zip(words, covered(words, 35)))
    ]
    assert sum(r[2] > 0 for r in want) > 15
    assert sorted(tuple(r)[:4] for r in substring.repeated_passages(spark, tables).collect()) == want


def test_repeated_bytes(spark, tables, texts):
    data = [(t or "").encode() for t in texts]
    want = []
    for i, (d, gone) in enumerate(zip(data, covered(data, 400))):
        spans = int(np.count_nonzero(np.diff(np.concatenate(([False], gone)).astype(int)) == 1))
        want.append((i, len(d), int(gone.sum()), spans, sha256(np.frombuffer(d, np.uint8)[~gone].tobytes())))
    assert sum(r[2] > 0 for r in want) > 10
    assert sorted(tuple(r)[:5] for r in suffixes.repeated_bytes(spark, tables).collect()) == want


def test_document_quality(spark, tables, texts):
    for r in quality.document_quality(spark, tables).collect():
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert not (r.kept and r.base_failed)


def test_packed_sequences(spark, tables, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    want = {
        (doc, k, k * 4096, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        for doc, all_ids in enumerate(ids) for k in range(-(-len(all_ids) // 4096)) for part in [all_ids[k * 4096 : (k + 1) * 4096]]
    }
    rows = packing.packed_sequences(spark, tables).collect()
    assert len(rows) == len(want)
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096


def test_document_shards(spark, tables, texts):
    rows = sharding.document_shards(spark, tables).collect()
    data = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [(i, len(d) + 1, zlib.crc32(d)) for i, d in enumerate(data)]
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_and_benchmark_items(spark, tables, texts):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, tables).collect()}
    assert sorted(classes) == list(range(len(texts)))
    assert all(classes[66 + i] == classes[10 + i] == 10 + i for i in range(4))
    leaks = decontamination.benchmark_leaks(spark, tables).select("doc_id", "item_id").distinct().collect()
    assert [tuple(r) for r in leaks] == [(20, 7)]


def test_pages(spark, tmp_path):
    rng = random.Random(8)
    rows, want = [], {}
    for i in range(60):
        parts = [" ".join(rng.choice(["tree", "river", "R&amp;D", "stone"]) for _ in range(rng.randrange(12, 50))) for _ in range(4)]
        menu = "".join(f'<li><a href="/{k}">Menu {k}</a></li>' for k in range(8))
        body = "".join(f"<p>{p}</p>\n" for p in parts)
        page = f"<html><head><title>T</title></head><body><nav><ul>{menu}</ul></nav><article>{body}</article><footer>Imprint</footer></body></html>"
        rows.append((i, f"u{i}", page))
        want[i] = " ".join(parts).replace("&amp;", "&")
    rows += [(60, "null", None), (61, "empty", ""), (62, "copy", rows[3][2]), (63, "copy", rows[3][2])]
    want |= {60: "", 61: "", 62: want[3], 63: want[3]}
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {tuple(r)[:4] for r in html.page_texts(spark, str(tmp_path)).collect()} == {(i, u, want[i], len(want[i])) for i, u, _ in rows}

    first = {}
    for i, _, page in rows:
        first.setdefault(page or "", i)
    expected = set()
    for i, _, page in rows:
        data, response = (page or "").encode(), first[page or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.add((i, len(data), digest, *(("response", None) if response == i else ("revisit", response))))
    assert {tuple(r)[:5] for r in warc.archived_pages(spark, str(tmp_path)).collect()} == expected
