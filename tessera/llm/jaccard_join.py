"""Exact near-duplicate join of texts in the metric space of Jaccard distances.

Texts become sets of hashed word shingles.  ``1 - intersection / union`` is a
metric on them, so a text's distance to a pivot bounds its distance to every
other text of the pivot's region:

1. Texts with equal sets are one point of the space.
2. Unrelated texts are all at distance one from each other, where no pivot can
   tell them apart.  So regions come from what neighbours must have in common.
   The space of shingles is cut into one part more than two neighbours of a
   given size can differ in, hence they agree in at least one whole part.  Texts
   that agree in a part form a region.  A text at the boundary of two bands of
   sizes is replicated to the regions of both.  A text without such a region has
   no neighbour.
3. The member with the most company in its regions becomes a region's first
   pivot, and regions with the same pivot become one.  Each text is compared once
   with each of its pivots.  By the triangle inequality, neighbours lie in the
   same ring around a pivot or in adjacent ones, each as wide as the distance of
   a link.  Members whose rings hold nothing but their own component are done.
   Until here only ids enter regions, not sets.
4. Sets ``x`` and ``y`` link exactly if they differ in at most ``a * (n_x + n_y)``
   shingles, ``a = (1 - t) / (1 + t)``, and by the triangle inequality they differ
   in at most as many as both differ from the pivot, ``d_x + d_y``.  So with
   ``cost = d - a * n`` every member whose cost and the least cost sum to zero or
   less links to the member of least cost, without a comparison.
5. Any other two neighbours have costs above zero together, and hence differ from
   the pivot in at least one common shingle.  The members that differ in one
   shingle are a region of the next step.  The costs say how many differences a
   member shares at least with any neighbour not yet connected to it, so it only
   joins the regions of its rarest ones, which is enough to meet.  There it is
   compared with a few members as pivots, as in step 3.
6. If that leaves regions with several components, their pivot is their core, the
   shingles that more than half of the members have.  From there on a next region
   is about half as large at most, so the recursion ends after a logarithmic number
   of steps.  Any set can be a pivot, so a few members stand for a large region here.

No region is gathered in one task, and no region lists all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.hashing import mix, shingle_set
from tessera.llm.storage import finished, saved

#: Members of a region that all others are compared with before it is split further.
_PIVOTS = 3
#: Members of a region that its core is counted from.
_VOTERS = 15
#: Differences that are counted at once, unless that takes more than ``_MOST_TURNS`` turns.
_DIFFERENCES = 8_000_000
_MOST_TURNS = 8


def _least_common(n: np.ndarray | int, percent: int):
    """Fewest shingles that a set of ``n`` shares with any neighbour."""
    return -(-n * percent // 100)


def _most_differences(n: int, percent: int) -> int:
    """Most shingles in which a set of ``n`` and a neighbour of that size or more differ."""
    return (100 - percent) * (n + n * 100 // percent) // (100 + percent)


@cache
def _bands(percent: int, largest: int) -> np.ndarray:
    """First size of each band, up to the one after ``largest``; a set's larger neighbours are in its band or the next."""
    firsts = [1, 2]
    while firsts[-1] <= largest:
        firsts.append(max(firsts[-1] + 1, (firsts[-1] - 1) * 100 // percent + 1))
    return np.array(firsts)


def _common_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, of which it shares at least one with each neighbour."""
    n = len(shingles)
    if not n:
        return shingles
    firsts = _bands(percent, 1 << (n + 1).bit_length())
    band = int(np.searchsorted(firsts, n, "right")) - 1
    salted = mix(shingles + np.uint64(0x2545F491))
    found = []
    for pair in range(max(band - 1, 0), band + 1):
        differences = _most_differences(int(firsts[pair + 1]) - 1, percent)
        # Some parts may be empty and tell nothing, so there are a few more than needed.
        parts = np.uint64(differences + 1 + (differences + 8) // 12)
        part = ((shingles >> np.uint64(32)) * parts) >> np.uint64(32)
        starts = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1))
        found.append(mix(np.add.reduceat(salted, starts) + mix(part[starts] + np.uint64(2 * pair << 40))))
        if len(starts) <= differences:
            # Neighbours that both have too many empty parts share one of their smallest shingles.
            smallest = shingles[: n - _least_common(n, percent) + 1]
            found.append(mix(smallest + np.uint64(2 * pair + 1 << 40)))
    return np.concatenate(found)


def _sketcher(shingle_words: int, percent: int):
    """Per text: size and digest of its set, and the hashes of its parts."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, parts = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(s))
                salted = mix(s + np.uint64(0x51ED270B))
                high.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                low.append(int(salted.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                parts.append(_common_parts(s, percent).view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32)
            values = np.concatenate(parts) if parts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["id", "n", "high", "low", "parts"],
            )

    return sketch


def _set_maker(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), shingle_words).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"]
            )

    return sets


def _regions(points: DataFrame) -> DataFrame:
    """``region``, ``id`` and ``members`` for every part that several points have in common."""
    rows = points.select(F.explode("parts").alias("region"), "id")
    sizes = saved(rows.groupBy("region").agg(
        F.count("*").alias("members"), F.min("id").alias("low"), F.max("id").alias("high")).where("members > 1"), "sizes")
    # Most regions are pairs, which need no look at the rows again.
    pairs = sizes.where("members = 2").select("region", F.explode(F.array("low", "high")).alias("id"), "members")
    larger = saved(sizes.where("members > 2").select("region", "members"), "larger")
    return pairs.union(rows.join(larger, "region").select("region", "id", "members"))


def _with_pivots(regions: DataFrame) -> DataFrame:
    """Adds ``pivot``, the member of each region that has the most company in all its regions."""
    company = regions.groupBy("id").agg(F.sum("members").alias("company"))
    pivots = regions.join(company, "id").groupBy("region").agg(
        F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("most"))
    return regions.join(pivots.select("region", (-F.col("most.id")).alias("pivot")), "region")


def _pivot_distances(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each text with each of its pivots: whether they are linked, and their distance in whole radii of a link."""
    other = sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("core"))
    both = F.size(F.array_intersect("shingles", "core"))
    union = F.size("shingles") + F.size("core") - F.col("both")
    # Whole numbers, so that no rounding moves a text out of its neighbours' reach.
    return pairs.join(sets, "id").join(other, "pivot").withColumn("both", both).select(
        "id", "pivot", (100 * F.col("both") >= percent * union).alias("linked"),
        F.expr("100 * (size(shingles) + size(core) - 2 * both)").cast("long").alias("apart"),
        (union * (100 - percent)).cast("long").alias("radius"),
    ).select("id", "pivot", "linked", F.expr("apart div radius").alias("ring"))


def _with_component(members: DataFrame, found: DataFrame, name: str = "id") -> DataFrame:
    """Adds the ``component`` of the column ``name``."""
    return members.join(found.withColumnRenamed("node", name), name, "left").withColumn(
        "component", F.coalesce("component", name))


def _unsettled(distances: DataFrame, found: DataFrame) -> DataFrame:
    """Members of the pivots' regions that may have neighbours not yet connected to them.

    Distances of neighbours to a pivot differ by one radius of a link at most, so
    only members in the same ring around it or the next one come into question.
    """
    members = _with_component(distances.select(F.col("pivot").alias("region"), "id", "ring"), found)
    near = members.select("region", F.explode(F.expr("array(ring - 1, ring, ring + 1)")).alias("ring"), "component")
    mixed = near.groupBy("region", "ring").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return _mixed_once(members.join(mixed.where("low <> high"), ["region", "ring"]).select(
        "region", "id", "component")).withColumn("pivot", F.col("region"))


def _mixed_once(members: DataFrame) -> DataFrame:
    """``region``, ``id`` and ``members`` of regions with several components; regions with the same members are kept once."""
    digests = [F.sum(F.xxhash64("id", F.lit(k)).cast("decimal(38,0)")).alias(f"digest{k}") for k in (1, 2)]
    mixed = members.groupBy("region").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"), *digests
    ).where("low <> high")
    once = mixed.groupBy("members", "digest1", "digest2").agg(F.min("region").alias("region")).select("region", "members")
    return members.join(once, "region").select("region", "id", "members")


def _cores(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Per region, the shingles that more than half of its members have, or of ``_VOTERS`` members if there are more.

    A next region lacks at least one voter, so it is always smaller.
    """
    place = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("region", "id")))
    voters = regions.withColumn("place", place).where(F.col("place") <= _VOTERS).withColumn(
        "members", F.least("members", F.lit(_VOTERS)))
    return (voters.join(sets, "id").select("region", "members", F.explode("shingles").alias("shingle"))
            .groupBy("region", "members", "shingle").agg(F.count("*").alias("texts")).where("2 * texts > members")
            .groupBy("region").agg(F.collect_list("shingle").alias("core")))


def _cells(regions: DataFrame, sets: DataFrame, percent: int, by_core: bool) -> DataFrame:
    """Members with the shingles in which they differ from their region's pivot, the cost of these, and how many a neighbour may lack."""
    members = regions.join(sets, "id")
    if by_core:
        members = members.join(_cores(regions, sets), "region", "left")
    else:
        members = members.join(sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("core")), "pivot")
    pivot = F.coalesce("core", F.array().cast("array<long>"))
    differing = F.concat(F.array_except("shingles", pivot), F.array_except(pivot, "shingles"))
    cost = (100 + percent) * F.size("differing") - (100 - percent) * F.size("shingles")
    lacking = F.expr(f"size(shingles) * {100 - percent} div {percent}")
    return members.withColumn("differing", differing).select(
        "region", "id", "differing", cost.cast("long").alias("cost"), lacking.alias("lacking"))


def _with_rivals(members: DataFrame) -> DataFrame:
    """Adds ``rival``, the least cost of another component in the region; regions with one component go."""
    parts = members.groupBy("region", "component").agg(F.min("cost").alias("cost"))
    first = parts.groupBy("region").agg(F.min(F.struct("cost", "component")).alias("first"))
    second = parts.join(first, "region").where("component <> first.component").groupBy("region", "first").agg(
        F.min("cost").alias("second"))
    rival = F.when(F.col("component") == F.col("first.component"), F.col("second")).otherwise(F.col("first.cost"))
    return members.join(second, "region").withColumn("rival", rival).drop("first", "second")


def _in_mixed_regions(rows: DataFrame) -> DataFrame:
    """Differences that members of several components have in common, and how many members have them."""
    mixed = rows.groupBy("region", "shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")
    ).where("low <> high").select("region", "shingle", "members")
    return rows.join(mixed, ["region", "shingle"]).select("region", "id", "component", "needed", "members", "shingle")


def _next_regions(cells: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Members that differ from a pivot in the same shingle, where they may have neighbours not yet connected.

    Two members link if the differences that they share weigh at least half of
    their costs.  So a member shares at least ``needed`` with any neighbour of
    another component, and as in the first step it is enough to place it in the
    regions of its rarest ``shared - needed + 1`` differences.  Many differences
    are counted in turns, so that only a part of them is being shuffled at a time.
    """
    members = _with_rivals(_with_component(cells, found))
    needed = F.greatest(F.ceil((F.col("cost") + F.col("rival")) / (2 * (100 + percent))), F.size("differing") - F.col("lacking"))
    rows = saved(members.withColumn("needed", needed).where(F.col("needed") <= F.size("differing")).select(
        "region", "id", "component", "needed", F.explode("differing").alias("shingle")), "differences")
    turns = min(_MOST_TURNS, rows.count() // _DIFFERENCES + 1)
    met = [saved(_in_mixed_regions(rows.where(F.pmod("shingle", F.lit(turns)) == turn)), "shared") for turn in range(turns)]
    shared = reduce(DataFrame.union, met).groupBy("region", "id", "component", "needed").agg(
        F.sort_array(F.collect_list(F.struct("members", "shingle"))).alias("shared"))
    prefix = F.size("shared") - F.col("needed") + 1
    near = saved(shared.where(prefix > 0).select(
        "region", "id", "component", F.explode(F.slice("shared", F.lit(1), prefix.cast("int"))).alias("s"),
    ).select(F.xxhash64("region", "s.shingle").alias("region"), "id", "component"), "near")
    return _mixed_once(near)


def _connected(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    return connected_components(links.toDF("a", "b").union(found.select("node", "component")))


def _join_regions(regions: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all linked texts but the smallest of each component."""
    for step in count():
        if regions.isEmpty():
            return found
        cells = saved(_cells(regions, sets, percent, step > 0), "cells")
        central = cells.groupBy("region").agg(F.min(F.struct("cost", "id")).alias("c"))
        links = cells.join(central, "region").where("cost + c.cost <= 0").select(
            F.col("id").alias("a"), F.col("c.id").alias("b"))
        found = _connected(found, links)
        regions = finished(sets.sparkSession, partial(_next_regions, cells, found, percent), "parts")
        for _ in range(_PIVOTS):
            if regions.isEmpty():
                return found
            near = saved(_with_pivots(regions), "regions")
            apart = _with_component(near.select("id", "pivot").distinct(), found).withColumnRenamed("component", "own")
            pairs = _with_component(apart, found, "pivot").where("own <> component").select("id", "pivot")
            found = _connected(found, _pivot_distances(pairs, sets, percent).where("linked").select("id", "pivot"))
            regions = saved(_mixed_once(_with_component(near.where("id <> pivot").select("region", "id"), found)), "parts")


def _points_and_parts(rows: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each text's size and the smallest id with an equal set, and the regions of these ids."""
    sketches = saved(
        rows.mapInArrow(_sketcher(shingle_words, percent), "id long, n long, high long, low long, parts array<long>"),
        "sketches")
    same = ["n", "high", "low"]
    points = sketches.where("n > 0").groupBy(same).agg(F.min("id").alias("point"))
    placed = saved(sketches.select("id", *same).join(points, same, "left").select("id", "n", "point"), "points")
    alone = sketches.join(placed.where("id = point").select("id").distinct(), "id", "left_semi")
    return placed, _regions(alone)


def _groups(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    # Sketches are most of the size of the texts, and later steps need room for sets.
    placed, parts = finished(rows.sparkSession, lambda: _points_and_parts(rows, shingle_words, percent), "points", "parts")
    regions = saved(_with_pivots(parts), "regions")
    related = saved(regions.select("id").distinct(), "related")
    sets = saved(rows.join(related, "id", "left_semi").mapInArrow(
        _set_maker(shingle_words), "id long, shingles array<long>"), "sets")
    pairs = regions.where("id <> pivot").select("id", "pivot").distinct()
    distances = saved(_pivot_distances(pairs, sets, percent), "distances")
    found = connected_components(distances.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
    links = _join_regions(saved(_unsettled(distances, found), "regions"), found, sets, percent)
    return (placed.join(links.select(F.col("node").alias("point"), "component"), "point", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "point", "id").alias("component_id")))


def near_duplicate_groups(texts: DataFrame, id_col: str, text_col: str, shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others, by Jaccard similarity.

    Two texts link when their sets of lower-cased ``shingle_words``-word
    shingles have ``100 * intersection >= percent * union``.  A shorter text is
    one shingle.  Returns ``id``, ``n_shingles`` and ``component_id``, the
    smallest linked id, for every row with an id; ids are expected to be unique
    (rows that repeat an id are linked to each other).  Null, empty and
    word-free texts have no shingles and link with nothing.  Other columns are
    ignored, whatever their names.
    """
    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where(
        "id is not null")
    return finished(rows.sparkSession, lambda: _groups(rows, shingle_words, percent), "groups")
