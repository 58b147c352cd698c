"""Hard negatives for contrastive training by a vertical scan.

For an anchor and one of its positives, a hard negative has another label and
scores nearly as high as the positive, but not higher.

Vectors are kept in blocks, dimension by dimension.  An anchor reads a block's
dimensions in the order of its own largest components.  After every few of them,
the least and the most that the remaining dimensions can add bound each
candidate's score.  Candidates leave the scan as soon as they can't be among the
best of any score window that the anchor looks for, and only the few that are
left are scored in full.

The vectors are shuffled once per scan.  The anchors are streamed past each
block, so a task holds one block, however many anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ordering import numbered
from tessera.llm.storage import saved
from tessera.llm.vectors import finite, matrix, packed

BLOCKS, LARGEST_BLOCK = 16, 65536
DIMENSIONS_PER_STEP = 8
ANY_SCORE = (-(1 << 62), 1 << 62)
FOUND = "anchor long, positive long, positive_score long, id long, score long"


class _Block:
    """Vectors of integers with their ids and labels, dimension by dimension."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.labels, codes = np.unique(rows["label"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        self.codes = codes.reshape(-1)
        self.columns = np.ascontiguousarray(matrix(rows["v"]).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def with_label(self, label: str) -> np.ndarray:
        at = np.searchsorted(self.labels, label)
        known = at < len(self.labels) and self.labels[at] == label
        return self.codes == at if known else np.zeros(len(self.ids), dtype=bool)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[int, int]], k: int) -> list:
        """The ``k`` best candidates within each window of scores, as positions and scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        least, most = np.zeros((2, len(order) + 1))
        least[:-1], most[:-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        slack = 1e-12 * float(np.abs(ends).sum())
        scores = np.zeros(len(candidates))
        for start in range(0, len(order) + DIMENSIONS_PER_STEP, DIMENSIONS_PER_STEP):
            start = min(start, len(order))
            low, high = scores + (least[start] - slack), scores + (most[start] + slack)
            open_ = np.zeros(len(candidates), dtype=bool)
            for first, last in windows:
                sure = low[(low >= first) & (high <= last)]
                bound = max(first, np.partition(sure, -k)[-k]) if len(sure) >= k else first
                open_ |= (high >= bound) & (low <= last)
            candidates, scores = candidates[open_], scores[open_]
            if start == len(order) or not len(candidates):
                break
            dimensions = order[start:start + DIMENSIONS_PER_STEP]
            scores += anchor[dimensions] @ self.columns[np.ix_(dimensions, candidates)]
        exact = self.columns[:, candidates].T.astype(np.int64) @ anchor.astype(np.int64)
        found = []
        for first, last in windows:
            inside = np.flatnonzero((exact >= first) & (exact <= last))
            inside = inside[np.lexsort((self.ids[candidates[inside]], -exact[inside]))][:k]
            found.append((candidates[inside], exact[inside]))
        return found


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, pa.Table]]:
    """Each block with the anchors sent to it, from rows sorted by block and with the anchors last."""
    at, held, block = None, [], None
    for batch in batches:
        key = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start == end:
                continue
            if key[start] // 2 != at:
                at, held, block = key[start] // 2, [], None
            rows = batch.slice(start, end - start)
            if key[start] % 2 == 0:
                held.append(rows)
                continue
            block = block or _Block(pa.Table.from_batches(held))
            yield block, rows


def _scanned(index: DataFrame, anchors: DataFrame, search: Callable) -> DataFrame:
    """What ``search`` finds for each anchor in each block that it is sent to."""
    def run(batches):
        for block, rows in _by_block(batches):
            found = [hit for row in rows.to_pylist() for hit in search(block, row, np.frombuffer(row["v"], "<f8"))]
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["anchor", "positive", "positive_score", "id", "score"])

    goals = F.lit(None).cast("array<struct<id:long,score:long>>")
    vectors = index.select("block", F.lit(False).alias("asks"), "id", "label", "v", goals.alias("goals"))
    asked = anchors.select("block", F.lit(True).alias("asks"), "id", "label", "v", F.coalesce("goals", goals).alias("goals"))
    return vectors.union(asked).repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, FOUND)


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Callable[[Column], Column],
                   positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Vectors of other labels that score almost as high as an anchor's own positives.

    Scores are inner products of vectors of integers, exact below 2**62.  An anchor
    is a row whose id ``is_anchor`` selects; its positives are the ``positives`` other
    rows of its label with the highest scores.  For each of these, the ``negatives``
    highest-scoring rows of other labels are returned whose score is at most the
    positive's and at least ``percent`` of it: ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.  Equal scores are
    ordered by id.  A positive with a negative score has none.

    Rows without an id or a label, and vectors that are null or hold null or
    non-finite components, take no part; shorter vectors are filled with zeros.
    Of rows that share an id, one takes part: that with the smallest label, then the
    smallest vector.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("v")))
    size, = rows.agg(F.max(F.size("v"))).first()
    if not size:
        names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], names)
    single = packed(rows, "v", size).groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*")
    placed = numbered(single.withColumn("all", F.lit("")), "all", ["label", "id"])
    total = placed.agg(F.max("total")).first()[0]
    length = min(LARGEST_BLOCK, -(-total // BLOCKS))
    index = saved(placed.select(F.floor(F.col("position") / length).alias("block"), "id", "label", "v"), "index")
    anchors = index.where(is_anchor(F.col("id"))).select("id", "label", "v")

    def of_label(block: _Block, row: dict, anchor: np.ndarray):
        candidates = np.flatnonzero(block.with_label(row["label"]) & (block.ids != row["id"]))
        for at, scores in block.scan(anchor, candidates, [ANY_SCORE], positives):
            for i, score in zip(block.ids[at].tolist(), scores.tolist(), strict=True):
                yield row["id"], None, None, i, score

    def of_others(block: _Block, row: dict, anchor: np.ndarray):
        candidates = np.flatnonzero(~block.with_label(row["label"]) & (block.ids != row["id"]))
        windows = [(-(-percent * goal["score"] // 100), goal["score"]) for goal in row["goals"]]
        for goal, (at, scores) in zip(row["goals"], block.scan(anchor, candidates, windows, negatives), strict=True):
            for i, score in zip(block.ids[at].tolist(), scores.tolist(), strict=True):
                yield row["id"], goal["id"], goal["score"], i, score

    labels = index.groupBy("label").agg(F.sequence(F.min("block"), F.max("block")).alias("blocks"))
    own = anchors.join(labels, "label").select("id", "label", "v", F.explode("blocks").alias("block"), F.lit(None).alias("goals"))
    nearest = _best(_scanned(index, own, of_label), ["anchor"], positives).where("score >= 0")
    goals = nearest.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("goals"))
    last = (total - 1) // length
    asked = saved(anchors.join(goals, "id"), "anchors").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last).cast("long"))))
    found = _best(_scanned(index, asked, of_others), ["anchor", "positive"], negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
