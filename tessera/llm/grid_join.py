"""Groups of nearly parallel vectors by an epsilon grid order join.

Unit vectors with a cosine of ``c`` or more lie within ``epsilon = sqrt(2 - 2c)`` of
each other.  Vectors are sorted by their cells in a grid of that width over the
leading principal directions, which keeps near ones close in the sequence.  The
sequence is joined with itself recursively: a pair of intervals is split into
pairs of shorter ones, and a pair whose bounds are further apart than epsilon is
skipped with all that it holds.  The pairs of short intervals that are left are
compared in full, one task for each.

A task reports how many links each vector has and which of its vectors hang
together, never the links, so thousands of near copies don't make millions of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.ordering import numbered
from tessera.llm.storage import saved
from tessera.llm.vectors import finite, matrix, packed

DIRECTIONS, SAMPLE = 6, 2000
INTERVAL, SPLIT = 1024, 4


def _leading_directions(vectors: DataFrame) -> np.ndarray:
    """Principal directions of a sample of at most ``SAMPLE`` vectors."""
    rows = vectors.select("v", F.xxhash64("v").alias("o")).orderBy("o").limit(SAMPLE).collect()
    sample = np.array([np.frombuffer(r.v, "<f8") for r in rows])
    values, directions = np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(sample.shape[1], -1))
    return directions[:, np.argsort(-values, kind="stable")[:DIRECTIONS]]


def _placed(vectors: DataFrame, directions: np.ndarray, epsilon: float) -> DataFrame:
    """Each vector with its place along the leading directions and its grid cell."""
    def place(batches):
        for batch in batches:
            at = matrix(batch.column("v")) @ directions if batch.num_rows else np.zeros((0, directions.shape[1]))
            cells = np.floor(at / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(at), pa.list_(pa.float64())), pa.array(list(cells), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "at", "cell"])

    schema = vectors.select("*", F.array(F.lit(0.0)).alias("at"), F.array(F.lit(0)).alias("cell")).schema
    return vectors.mapInArrow(place, schema)


def _gap(width: int) -> Column:
    """Squared distance between the bounds of the intervals ``a`` and ``b``."""
    def apart(i: int) -> Column:
        return F.greatest(F.lit(0.0), F.col("a.low")[i] - F.col("b.high")[i], F.col("b.low")[i] - F.col("a.high")[i])
    return sum((apart(i) * apart(i) for i in range(width)), F.lit(0.0))


def _near_intervals(sequence: DataFrame, width: int, epsilon: float) -> DataFrame:
    """Pairs ``a <= b`` of intervals of each group's sequence whose bounds lie within epsilon."""
    def bounds(rows: DataFrame, low: str, high: str) -> DataFrame:
        return rows.groupBy("part", "node").agg(
            F.array(*(F.min(F.col(low)[i]) for i in range(width))).alias("low"),
            F.array(*(F.max(F.col(high)[i]) for i in range(width))).alias("high"))

    levels = [saved(bounds(sequence.withColumnRenamed("interval", "node"), "at", "at"), "intervals")]
    most = levels[0].agg(F.max("node")).first()[0]
    while most:
        levels.append(bounds(levels[-1].withColumn("node", F.floor(F.col("node") / SPLIT)), "low", "high"))
        most //= SPLIT
    pairs = levels[-1].select("part", F.col("node").alias("a"), F.col("node").alias("b"))
    for nodes in levels[-2::-1]:
        above = F.floor(F.col("node") / SPLIT)
        first = nodes.select("part", above.alias("a"), F.struct("node", "low", "high").alias("first"))
        second = nodes.select("part", above.alias("b"), F.struct("node", "low", "high").alias("second"))
        split = pairs.join(first, ["part", "a"]).join(second, ["part", "b"]).select(
            "part", F.col("first").alias("a"), F.col("second").alias("b"))
        pairs = split.where((F.col("a.node") <= F.col("b.node")) & (_gap(width) <= epsilon**2)).select(
            "part", F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return saved(pairs, "interval_pairs")


def _roots(near: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and each column hangs together with."""
    across = np.ascontiguousarray(near.T)
    roots, other_roots = np.full(len(ids), -1), np.full(len(others), -1)
    group = 0
    for start in np.flatnonzero(near.any(axis=1)):
        if roots[start] >= 0:
            continue
        new = np.array([start])
        while len(new):
            roots[new] = group
            reached = np.flatnonzero(near[new].any(axis=0) & (other_roots < 0))
            other_roots[reached] = group
            new = np.flatnonzero(across[reached].any(axis=0) & (roots < 0))
        group += 1
    least = np.full(group + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    np.minimum.at(least, other_roots, others)
    return least[roots], least[other_roots]


def _compared(sequence: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """Number of links and smallest connected id of each vector within each pair of intervals."""
    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = key[1].as_py(), key[2].as_py()
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        near = matrix(left["v"]) @ matrix(right["v"]).T >= cosine
        if a == b:
            near &= left["position"].to_numpy()[:, None] != right["position"].to_numpy()[None]
        roots, other_roots = _roots(near, ids, others)
        found = [(ids, near @ right["copies"].to_numpy(), roots)]
        if a != b:
            found.append((others, left["copies"].to_numpy() @ near, other_roots))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        linked = columns[1] > 0
        return pa.table({n: pa.array(c[linked], pa.int64()) for n, c in zip(("id", "links", "root"), columns, strict=True)})

    keys = ["part", "a", "b"]
    rows = sequence.select("part", "interval", "position", "id", "copies", "v")

    def side(name: str) -> DataFrame:
        joined = pairs.join(rows.withColumnRenamed("interval", name), ["part", name])
        return joined.select(*(F.col(c).alias(c) for c in (*keys, "position", "id", "copies", "v")))

    left, right = side("a"), side("b")
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, "id long, links long, root long")


def near_vector_groups(vectors: DataFrame, id_col: str, vector_col: str, group_col: str, cosine: float = 0.93) -> DataFrame:
    """For each vector, how many others of its group have this cosine or more, and whom it hangs together with.

    Returns ``id``, ``n_links`` and ``component_id``, the smallest id reachable by
    links, for every row with an id.  Rows with a null group, and vectors that are
    null, empty, zero or hold null or non-finite components, link with nothing.
    Equal vectors are compared once and counted as often as they occur.  Shorter
    vectors are filled with zeros.  Ids are expected to be unique; rows that share
    one report their links together.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("string").alias("part"), F.col(vector_col).alias("v"))
    usable = F.col("part").isNotNull() & finite(F.col("v")) & F.exists("v", lambda x: x != 0)
    size = rows.where(usable).agg(F.max(F.size("v"))).first()[0]
    if not size:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    units = packed(rows.where(usable), "v", size, unit=True).withColumn("digest", F.sha2("v", 256))
    units = saved(units, "units")
    texts = saved(units.groupBy("part", "digest", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    epsilon = math.sqrt(max(2 - 2 * cosine, 0)) * (1 + 1e-9) + 1e-9
    directions = _leading_directions(texts)
    sequence = numbered(_placed(texts.drop("digest"), directions, epsilon), "part", ["cell", "id"])
    sequence = saved(sequence.withColumn("interval", F.floor(F.col("position") / INTERVAL)), "sequence")
    found = saved(_compared(sequence, _near_intervals(sequence, directions.shape[1], epsilon), cosine), "linked")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (
        texts.select("part", "digest", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("part", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")))
    linked = units.select("id", "part", "digest").join(counted, ["part", "digest"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone)
