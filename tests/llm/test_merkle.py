from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle
from tessera.llm.merkle import folded, merkle_proofs, proof_digest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a tree and, for each leaf, the siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at, strict=True):
            first = i - i % 8
            proof += [n for j, n in enumerate(nodes[first:first + 8], first) if j != i]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], proofs


def brute_force(rows):
    """Key, subroot, root and digest of the siblings of (group, key, leaf) rows."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(group, []).append((key, leaf))
    lower = [(members, *tree([leaf for _, leaf in members])) for members in groups.values()]
    root, upper = tree([subroot for _, subroot, _ in lower])
    return sorted((key, subroot, root, digest(*own, *last)) for (members, subroot, proofs), last in zip(lower, upper, strict=True)
                  for (key, _), own in zip(members, proofs, strict=True))


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LOCAL_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 8**levels)
    sizes = {"en": 600, "de": 65, "é": 64, None: 9, "fr": 8, "es": 1, "z": 513, "a": 2, "b": 1, "c": 1}
    rows = [(g, 1000 * n + k, digest(str(g), str(k))) for n, (g, size) in enumerate(sizes.items()) for k in range(size)]
    table = spark.createDataFrame(rows, "root string, key long, steps string").withColumn("tree", F.lit(1)).repartition(5)
    found = merkle_proofs(table, "root", "key", "steps")
    shown = found.select("row.key", "subroot", "root", proof_digest(F.col("steps")).alias("p"),
                         folded(F.col("row.steps"), F.col("steps")).alias("f")).collect()
    assert sorted(tuple(r)[:4] for r in shown) == brute_force(rows)
    assert all(r.f == r.root for r in shown)


def test_changed_leaves_do_not_verify(spark):
    table = spark.createDataFrame([(k, "x" * k) for k in range(70)], "k long, text string").withColumn("leaf", row_digest(F.col("text")))
    found = merkle_proofs(table.withColumn("g", F.lit(None).cast("string")), "g", "k", "leaf")
    changed = row_digest(F.concat("row.text", F.when(F.col("row.k") % 3 == 0, "!").otherwise("")))
    bad = found.where(folded(changed, F.col("steps")) != F.col("root"))
    assert sorted(r.k for r in bad.select("row.k").collect()) == list(range(0, 70, 3))


def test_row_digest_tells_nulls_and_borders_apart(spark):
    table = spark.createDataFrame([("é", None, 1), ("", "", 1), ("1:a", "b", 1), ("1", "ab", 1), ("y" * 300_000, "-", 1)], "a string, b string, n long")
    found = [r[0] for r in table.select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert found == [digest("2:é-1:1"), digest("0:0:1:1"), digest("3:1:a1:b1:1"), digest("1:12:ab1:1"), digest("300000:", "y" * 300_000, "1:-1:1")]


def test_odd_tables(spark):
    table = spark.createDataFrame([(None, "a", "d"), (1, "a", "d"), (1, "a", "d"), (2, None, None)], "k long, g string, leaf string")
    found = merkle_proofs(table, "g", "k", "leaf")
    subroot = digest("ddd")
    assert sorted((r.row.k or 0, r.subroot, r.root) for r in found.collect()) == [
        (0, subroot, digest(subroot)), (1, subroot, digest(subroot)), (1, subroot, digest(subroot)), (2, "", digest(subroot))]
    assert merkle_proofs(table.limit(0), "g", "k", "leaf").count() == 0
