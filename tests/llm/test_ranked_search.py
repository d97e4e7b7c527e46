"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import ranked_search
from tidewater.llm.ranked_search import benchmark_matches, ranked_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def expected(docs, items, k=20):
    words = [(i, Counter(split(t))) for i, t in docs if i is not None and split(t)]
    n_docs, length = len(words), sum(sum(c.values()) for _, c in words)
    held = Counter(t for _, c in words for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in words:
            m = 100 - 25 + 25 * sum(counts.values()) * n_docs // length
            score = sum(weight[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in split(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_terms():
    for text in ("", "Hello, WORLD! x1-y2", "Ñandú ÉCOLE été", "a\x00b\x7fc\x1cd\u0085e f g", "日本 語_x"):
        assert [t.decode() for t in terms(text.encode())] == split(text)


@pytest.mark.parametrize("entries,item_bytes", [(2_000_000, 8 << 20), (60, 40)])
def test_equals_brute_force(spark, monkeypatch, entries, item_bytes):
    monkeypatch.setattr(ranked_search, "ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=n))
    docs = [(k, text(rng.choice([3, 20, 60]))) for k in range(400)]
    docs += [(1000 + k, docs[5][1]) for k in range(50)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2"), (2003, text(20000))]
    items = [(k, text(12)) for k in range(9)] + [(20, docs[5][1]), (21, None), (22, "unheard of"), (23, "w0 w0 W0")]
    documents = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item_id string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items + items[:2]], "item_id long, text string, doc_id int")
    got = [tuple(r) for r in ranked_documents(documents, asked).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(docs, items)


def test_table_and_empty_tables(spark, sf_small):
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {tuple(r) for r in benchmark_matches(spark, sf_small).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []
