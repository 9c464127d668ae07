"""The ranked documents equal those of a direct calculation. All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from talentflow.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> Counter:
    return Counter(WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def direct(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(doc_id, words(text)) for doc_id, text in documents]
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    found = []
    for item_id, text in set(queries):
        scores = []
        for doc_id, c in counted:
            m = 100 - 75 + 75 * c.total() * n // max(1, total)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w, times in words(text).items() if w in c)
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeéß界", k=rng.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(min(rng.choices(vocabulary, k=3), key=vocabulary.index) for _ in range(n))
    rows = [(i, prose(rng.randint(0, 200)).title()) for i in range(300)]
    rows += [(1000 + i, rows[5][1]) for i in range(20)] + [(2000, None), (2001, ""), (2002, "-- !!"), (2003, "word " * 5000), (2004, prose(20000))]
    return rows


@pytest.mark.parametrize("block, bits", [(1024, 12), (16, 1)])
def test_equals_direct_calculation(spark, monkeypatch, texts, block, bits):
    """Also with signatures too short to exclude much."""
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "BITS_PER_ENTRY", bits)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4000)
    queries = [(i, texts[i * 7][1]) for i in range(20)] + [(50, None), (51, "..."), (52, "WORD word Word"), (53, "unseen"), (53, "unseen"), (None, texts[9][1])]
    documents = spark.createDataFrame([(*r, 5, "x") for r in texts], "doc_id long, text string, rank int, query string").repartition(4)
    items = spark.createDataFrame([(*q, 1.0) for q in queries], "item_id long, text string, score double")
    found = lexical_search.best_documents(lexical_search.signature_index(documents), documents, items, 10)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(
        direct(texts, [q for q in queries if q[0] is not None], 10) + direct(texts, [q for q in queries if q[0] is None], 10), key=key)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    for docs, asked in ((documents.limit(0), items), (documents, items.limit(0))):
        assert lexical_search.best_documents(lexical_search.signature_index(docs), docs, asked, 3).count() == 0
