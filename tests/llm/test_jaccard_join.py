import random
import re

import numpy as np
import pytest

from tessera.llm import jaccard_join
from tessera.llm.jaccard_join import _common_parts, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, passage = [], [rng.choice(vocabulary) for _ in range(40)]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 30, 90, 200]))]
        chain = base
        for _ in range(rng.choice([1, 2, 9])):
            rows.append(" ".join(chain))
            chain = edited(rng, chain, rng.choice([0, 1, 2, 3]))
        rows.append(" ".join(passage + base))
        rows += [" ".join(edited(rng, base, len(base) // 40)) for _ in range(rng.choice([0, 12]))]
    rows += [None, "", " \n\t", "one", "One", "one two", "a b c d", "A  b\nc d", "a b c d e", "é É ß", "x " * 5000]
    return [(3 * i + 1, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs_comparison(spark, seed):
    rows = made_up_rows(seed)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 4, 85)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 4, 85)


def test_clashing_columns_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", 5, "x"), (2, "a b c d e f", 6, "y"), (None, "a b c d e f", 7, "z"), (3, None, 8, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id long, region string")
    found = near_duplicate_groups(table, "doc_id", "text").collect()
    assert {(r.id, r.n_shingles, r.component_id) for r in found} == {(1, 2, 1), (2, 2, 1), (3, 0, 3)}
    assert near_duplicate_groups(table.limit(0), "doc_id", "text").count() == 0


def test_long_texts_and_sizes_at_the_edge_of_a_band(spark):
    rng = random.Random(5)
    long_text = [f"v{i}" for i in range(20000)]
    rows = [long_text, edited(rng, long_text, 300), edited(rng, long_text, 1200), long_text[:17003], long_text[:16990]]
    for size in range(4, 60):
        words = [f"s{size}x{i}" for i in range(size)]
        rows += [words, words + [f"t{i}" for i in range((size - 3) * 100 // 85 - size + 3)], words + ["t"] * (size // 5)]
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 4, 85)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 4, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_neighbours_have_a_part_in_common(percent):
    rng = np.random.default_rng(3)
    for n in [*range(1, 40), 150, 700, 3000]:
        for _ in range(20):
            one = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            lost = int(rng.integers(0, n - -(-n * percent // 100) + 1))
            kept = rng.permutation(one)[lost:]
            added = max(0, len(kept) * 100 // percent - n)
            other = np.unique(np.concatenate((kept, rng.integers(0, 1 << 64, added, dtype=np.uint64))))
            both = len(np.intersect1d(one, other))
            assert 100 * both >= percent * (len(one) + len(other) - both)
            assert len(np.intersect1d(_common_parts(one, percent), _common_parts(other, percent)))


def test_many_differences_are_counted_in_turns(spark, monkeypatch):
    rng, written, save = np.random.default_rng(4), [], jaccard_join.saved

    def saved(table, name):
        written.append(name)
        return save(table, name)

    monkeypatch.setattr(jaccard_join, "saved", saved)
    monkeypatch.setattr(jaccard_join, "_DIFFERENCES", 4000)
    # Made-up sets: 1 and 2 are neighbours, 3 has too little in common with 4, and all others have nothing.
    made_up = [rng.integers(0, 1 << 62, 200).tolist() for _ in range(40)]
    made_up[2] = made_up[1][:190] + made_up[2][:10]
    made_up[4] = made_up[3][:120] + made_up[4][:80]
    sets = spark.createDataFrame(list(enumerate(made_up)), "id long, shingles array<long>")
    regions = sets.selectExpr("0L as region", "id", "40L as members", "0L as pivot")
    alone = spark.createDataFrame([], "node long, component long")
    near = jaccard_join._next_regions(jaccard_join._cells(regions, sets, 85, False), alone, 85)
    assert {row.id for row in near.collect()} == {1, 2}
    assert 1 < written.count("shared") <= 8
