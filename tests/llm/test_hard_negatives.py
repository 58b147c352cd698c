import numpy as np
import pytest

from tessera.llm import hard_negatives as module
from tessera.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, v array<long>, kind int, id string, score int"


def brute_force(rows, step):
    found = []
    for i, v, kind in rows:
        if i % step:
            continue
        scores = sorted((-int(np.dot(v, w)), j, k) for j, w, k in rows if j != i)
        for p, positive, _ in [s for s in scores if s[2] == kind][:5]:
            near = [(s, j) for s, j, k in scores if k != kind and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found += [(i, positive, rank + 1, j, -p, -s) for rank, (s, j) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize(("largest", "scale"), [(65536, 30), (7, 30), (50, 2**26)])
def test_negatives_equal_full_search(spark, monkeypatch, largest, scale):
    monkeypatch.setattr(module, "LARGEST_BLOCK", largest)
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(300, 11)) * scale * np.linspace(2, 0.1, 11)).astype(np.int64)
    vectors[100:150] = vectors[100]
    rows = [(i, v, int(k)) for i, (v, k) in enumerate(zip(vectors, rng.choice(4, 300, p=[0.7, 0.1, 0.1, 0.1]), strict=True))]
    table = [(i, v.tolist(), k, "x", 1) for i, v, k in rows]
    table += [(505, None, 1, "x", 1), (510, [1, None], 1, "x", 1), (515, [1] * 11, None, "x", 1), (None, [1] * 11, 1, "x", 1)]
    found = hard_negatives(spark.createDataFrame(table, SCHEMA).repartition(3), "vec_id", "v", "kind", lambda i: i % 5 == 0)
    expected = brute_force(rows, 5)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_tables(spark):
    table = spark.createDataFrame([(0, [4, 3], 1, "", 1), (1, [4], 1, "", 1), (1, [4], 1, "", 1), (2, [3, 1], 2, "", 1), (3, [0, 0], 3, "", 1)], SCHEMA)
    found = hard_negatives(table, "vec_id", "v", "kind", lambda i: i % 5 == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 16, 15)]
    assert hard_negatives(table.limit(0), "vec_id", "v", "kind", lambda i: i % 5 == 0).count() == 0
