"""The largest inner products equal those of a direct calculation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from talentflow.llm import inner_products

SCHEMA = "vec_id long, embedding array<float>, ids string, score double"


def whole(vector) -> list[int] | None:
    if not vector or any(x is None or not math.isfinite(x) or abs(x) * 256 >= 2**24 for x in vector):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in vector]


def odd_vectors() -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 12)]) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1]) for i in range(60)]  # ties
    rows += [(500, None), (501, []), (502, [None] * 12), (503, [float("nan")] * 12), (504, [float("inf")] * 12), (505, [0.0] * 12),
             (506, [1e30] * 12), (507, [60000.0] * 12), (508, [-3.0] * 12), (509, [0.5, 0.25]), (510, [0.5, -0.25]), (550, [1.0])]
    return rows


@pytest.mark.parametrize("k", [1, 5, 1000])
def test_equals_direct_calculation(spark, monkeypatch, k):
    monkeypatch.setattr(inner_products, "BLOCK", 70)
    monkeypatch.setattr(inner_products, "QUERY_BYTES", 700)
    rows = odd_vectors()
    numbers = {i: n for i, v in rows if (n := whole(v)) is not None}
    want = []
    for query in (i for i in numbers if i % 50 == 0 or i > 500):
        scores = sorted((-sum(a * b for a, b in zip(numbers[query], n)), i) for i, n in numbers.items() if i != query and len(n) == len(numbers[query]))
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    vectors = spark.createDataFrame([(*r, "x", 1.0) for r in rows], SCHEMA).repartition(3)
    index = inner_products.bit_sliced_index(vectors, "vec_id", "embedding")
    queries = vectors.where("vec_id % 50 = 0 OR vec_id > 500")
    got = inner_products.largest_inner_products(index, queries.unionByName(queries), "vec_id", "embedding", k)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    none = vectors.limit(0)
    for stored, asked in ((none, vectors), (vectors, none), (none, none)):
        index = inner_products.bit_sliced_index(stored, "vec_id", "embedding")
        assert inner_products.largest_inner_products(index, asked, "vec_id", "embedding", 5).count() == 0


def test_repeated_ids_are_found_each(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    index = inner_products.bit_sliced_index(vectors, "vec_id", "embedding")
    found = inner_products.largest_inner_products(index, vectors.where("vec_id = 0"), "vec_id", "embedding", 3)
    assert [(r.rank, r.id) for r in found.orderBy("rank").collect()] == [(1, 2), (2, 1), (3, 1)]
