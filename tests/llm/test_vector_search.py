import numpy as np
import pytest

from tessera.llm import vector_search
from tessera.llm.vector_search import largest_products


def brute_force(vectors, queries, k):
    found = []
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q].astype(object), v.astype(object))), i) for i, v in vectors.items() if i != q)
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize(("scale", "block"), [(40, 4096), (40, 16), (2**27, 4096)])
def test_results_equal_full_search(spark, monkeypatch, scale, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(8)
    rows = np.round(rng.normal(size=(300, 6)) * scale).astype(np.int64)
    rows[100:180] = rows[100]
    vectors = dict(enumerate(rows))
    table = [(i, v.tolist(), "x") for i, v in vectors.items()] + [(500, None, "x"), (505, [1, None, 2, 3, 4, 5], "x")]
    found = largest_products(spark.createDataFrame(table, "vec_id long, v array<long>, score string"), "vec_id", "v",
                             lambda i: i % 5 == 0, 5)
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, [i for i in vectors if i % 5 == 0], 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (5, [0, 0])], "vec_id long, v array<long>")
    found = largest_products(table, "vec_id", "v", lambda i: i % 5 == 0, 5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 11), (0, 2, 5, 0), (5, 1, 0, 0), (5, 2, 1, 0)]
    assert largest_products(table.limit(0), "vec_id", "v", lambda i: i % 5 == 0, 5).count() == 0
