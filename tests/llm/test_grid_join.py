import numpy as np
import pytest

from tessera.llm import grid_join
from tessera.llm.grid_join import near_vector_groups

SCHEMA = "vec_id long, v array<double>, g string, id string, part int"


def brute_force(rows, cosine):
    """Links and smallest reachable id by comparing all pairs."""
    near = {i: set() for i, *_ in rows}
    good = [(i, np.array(v, dtype=float), g) for i, v, g in rows if g is not None and v and None not in v
            and np.isfinite(np.array(v, dtype=float)).all() and any(v)]
    for i, v, g in good:
        near[i] |= {j for j, w, h in good if i != j and g == h and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine}
    found = []
    for i in near:
        seen, new = {i}, {i}
        while new:
            new = set().union(*(near[j] for j in new)) - seen
            seen |= new
        found.append((i, len(near[i]), min(seen)))
    return sorted(found)


@pytest.mark.parametrize(("interval", "cosine"), [(1024, 0.93), (8, 0.93), (8, 0.6)])
def test_groups_equal_all_pairs(spark, monkeypatch, interval, cosine):
    monkeypatch.setattr(grid_join, "INTERVAL", interval)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = np.concatenate([centres[rng.integers(0, 12, 260)] + rng.normal(size=(260, 8)) * 0.25, rng.normal(size=(60, 8))])
    vectors[40:75] = vectors[40]
    rows = [(int(i), v.tolist(), "ab"[int(i % 3 == 0)]) for i, v in zip(rng.permutation(320), vectors, strict=True)]
    rows += [(400, None, "a"), (401, [0.0] * 8, "a"), (402, [1.0, None], "a"), (403, [float("nan")] * 8, "b"), (404, [], "b"),
             (405, rows[0][1], None), (406, rows[0][1], "c"), (407, [float("inf")] + [1.0] * 7, "a"), (408, [2.0 * x for x in rows[1][1]], rows[1][2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, near_vector_groups(table, "vec_id", "v", "g", cosine).collect())) == brute_force(rows, cosine)


def test_chains_join_across_intervals(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "INTERVAL", 4)
    rows = [(n, [float(np.cos(n / 10)), float(np.sin(n / 10))], "a", "x", 1) for n in range(30)]
    found = near_vector_groups(spark.createDataFrame(rows, SCHEMA), "vec_id", "v", "g", 0.994)
    assert sorted(map(tuple, found.collect())) == [(n, 1 if n in (0, 29) else 2, 0) for n in range(30)]


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "a", "x", 1), (None, [1.0], "a", "x", 1)], SCHEMA)
    assert list(map(tuple, near_vector_groups(table, "vec_id", "v", "g").collect())) == [(1, 0, 1)]
    assert near_vector_groups(table.limit(0), "vec_id", "v", "g").count() == 0
