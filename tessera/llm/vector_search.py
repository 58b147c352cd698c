"""Exact search for the largest inner products with a pivot-distance index.

One more component makes all indexed vectors equally long, so that the largest
inner product belongs to the smallest distance: ``x' = (x, sqrt(M - |x|^2))`` and
``q' = (q, 0)`` give ``|q' - x'|^2 = |q|^2 + M - 2 q.x``.  Each vector is keyed by
its nearest pivot and its distance to it, which forms annuli around the pivots.
A query first searches the annulus nearest to it.  Its worst hit there bounds
what the others must offer, and by the triangle inequality an annulus from ``r``
to ``s`` around a pivot at distance ``d`` has nothing nearer than ``max(r - d, d -
s)``; only annuli within the bound are searched.

Annuli are split into blocks of bounded size, and so are the queries, so no task
holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved

PIVOTS, RINGS, SAMPLE = 12, 6, 2000
BLOCK, QUERY_BLOCK = 4096, 2048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<f8").reshape(len(rows), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def _packed(vectors: DataFrame, id_col: str, vector_col: str, size: int) -> DataFrame:
    def pack(batches):
        for batch in batches:
            out = [np.pad(np.array(v, dtype="<f8"), (0, size - len(v))).tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["id", "v"])

    return vectors.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(pack, "id long, v binary")


def _pivots(packed: DataFrame, longest: float) -> np.ndarray:
    """Pivots by k-means on a sample of at most ``SAMPLE`` vectors."""
    rows = packed.select("v", F.xxhash64("id").alias("o")).orderBy("o", "v").limit(SAMPLE).collect()
    sample = _lengthened(np.array([np.frombuffer(r.v, "<f8") for r in rows]), longest)
    pivots = sample[:PIVOTS]
    for _ in range(8):
        own = ((sample[:, None, :] - pivots[None]) ** 2).sum(axis=2).argmin(axis=1)
        pivots = np.array([sample[own == k].mean(axis=0) if (own == k).any() else pivots[k] for k in range(len(pivots))])
    return pivots


def _keyed(packed: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Each vector with its nearest pivot and its distance to it."""
    def key(batches):
        for batch in batches:
            x = _lengthened(_matrix(batch.column(1)), longest) if batch.num_rows else np.zeros((0, pivots.shape[1]))
            far = np.column_stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(far.argmin(axis=1), pa.int64()), pa.array(far.min(axis=1), pa.float64())],
                names=["id", "v", "pivot", "far"])

    return packed.mapInArrow(key, "id long, v binary, pivot long, far double")


def _searched(routed: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each block for each query sent there."""
    keys = ["pivot", "ring", "block", "part"]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query": [], "id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            asked, ids = queries["query"].to_numpy(), vectors["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            scores = _products(_matrix(queries["q"]), _matrix(vectors["v"])[order])
            for query, row in zip(asked, scores, strict=True):
                least = np.partition(row, -(k + 1))[-(k + 1)] if len(row) > k + 1 else row.min()
                near = np.flatnonzero(row >= least)
                near = near[ids[order][near] != query]
                near = near[np.argsort(-row[near], kind="stable")][:k]
                out["query"].append(np.full(len(near), query))
                out["id"].append(ids[order][near])
                out["score"].append(row[near])
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in out.items()})

    return routed.groupBy(keys).cogroup(blocks.groupBy(keys)).applyInArrow(search, "query long, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k)
    return found.groupBy("query").agg(best.alias("best"))


def largest_products(vectors: DataFrame, id_col: str, vector_col: str, is_query, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for each vector that ``is_query`` selects.

    Vectors hold integers.  Returns ``query``, ``rank`` from 1, ``id`` and
    ``score``; equal scores are ordered by id.  Null vectors and vectors with a
    null component take no part; shorter vectors are filled with zeros; ids are
    expected to be unique.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull()))
    square = F.aggregate(vector_col, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size, longest, total = rows.agg(F.max(F.size(vector_col)), F.max(square), F.count("*")).first()
    if not size:
        return spark.createDataFrame([], "query long, rank int, id long, score long")
    packed = _packed(rows, id_col, vector_col, size)
    pivots = _pivots(packed, longest)
    index = saved(_keyed(packed, pivots, longest), "index")
    cuts = [i / RINGS for i in range(1, RINGS)]
    edges = {r.pivot: sorted(set(r.cuts)) for r in index.groupBy("pivot").agg(
        F.percentile_approx("far", cuts, 1000).alias("cuts")).collect()}
    ring = F.lit(0)
    for pivot, at in edges.items():
        for edge in at:
            ring = ring + F.when((F.col("pivot") == pivot) & (F.col("far") > edge), 1).otherwise(0)
    index = index.withColumn("ring", ring)
    rings = index.groupBy("pivot", "ring").agg(F.min("far"), F.max("far"), F.count("*")).collect()
    blocks_of = {(p, r): -(-n // BLOCK) for p, r, _, _, n in rings}
    count = F.create_map(*(F.lit(x) for (p, r), n in blocks_of.items() for x in (p * (RINGS + 1) + r, n)))[
        F.col("pivot") * (RINGS + 1) + F.col("ring")]
    queries = packed.where(is_query(F.col("id"))).select(F.col("id").alias("query"), F.col("v").alias("q"))
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    index = (index.withColumn("block", F.pmod(F.xxhash64("id"), count))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select("pivot", "ring", "block", "part", "id", "v"))
    place = np.array([(p, r, blocks_of[p, r]) for p, r, *_ in rings])
    low, high = (np.array([r[i] for r in rings]) for i in (2, 3))

    def route(first: bool):
        def run(batches):
            for batch in batches:
                out = []
                for query, q, worst in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    x = np.append(np.frombuffer(q, "<f8"), 0.0)
                    far = np.sqrt(((pivots - x) ** 2).sum(axis=1))[place[:, 0]]
                    gap = np.maximum(np.maximum(low - far, far - high), 0)
                    if first:
                        near = [int(np.lexsort((np.abs((low + high) / 2 - far), gap))[0])]
                    else:
                        most = (x @ x + longest - gap**2) / 2
                        near = np.flatnonzero(most * (1 + 1e-9) + 1e-3 >= worst) if worst is not None else range(len(place))
                    for n in near:
                        p, r, blocks = place[n].tolist()
                        out += [(p, r, b, query, q) for b in range(1 if first else blocks)]
                columns = list(zip(*out, strict=True)) if out else [[]] * 5
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 names=["pivot", "ring", "block", "query", "q"])
        return run

    def routed(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInArrow(route(first), "pivot long, ring int, block long, query long, q binary")
        return sent.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))

    start = _best(_searched(routed(queries.withColumn("worst", F.lit(None).cast("long")), True), index, k), k)
    worst = F.when(F.size("best") == k, -F.element_at("best", -1)["s"])
    bounded = saved(queries.join(start, "query", "left").select("query", "q", worst.alias("worst")), "bounds")
    found = _best(_searched(routed(bounded, False), index, k), k)
    return found.select("query", F.posexplode("best").alias("place", "b")).select(
        "query", (F.col("place") + 1).cast("int").alias("rank"), F.col("b.id").alias("id"), (-F.col("b.s")).alias("score"))
