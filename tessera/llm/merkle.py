"""Merkle tree over the rows of a dataset, with a proof for every row.

A digest is the lowercase hexadecimal SHA-256 of its inputs joined together.  The
rows of each group are the leaves of one tree: every ``FANOUT`` consecutive nodes
become one until a single node, the group's root, is left.  The group roots, in
order of their names, form the upper part of the tree in the same way.

Rows are kept in aligned blocks of ``BLOCK`` leaves.  A block hashes its own lower
levels.  The upper ones come from a butterfly exchange: in each round, aligned
sets of ``FANOUT`` subtrees swap their roots, block by block, and every block hashes
the next ancestor itself.  After the last round each block knows all siblings on
its way to the root, so nothing has to be passed down again, and no round
gathers more than ``FANOUT`` digests in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.ordering import numbered
from tessera.llm.storage import saved

FANOUT, LOCAL_LEVELS = 8, 4
BLOCK = FANOUT**LOCAL_LEVELS


def row_digest(*values: Column) -> Column:
    """Digest of some values: each is ``-`` if null, else its length in UTF-8 bytes, ``:`` and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, level by level from the leaf, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _step(nodes: Column, place: Column) -> Column:
    """What stands before and after a node among its siblings."""
    first = place - place % FANOUT
    return F.struct(
        _joined(F.slice(nodes, first + 1, place % FANOUT)).alias("before"),
        _joined(F.slice(nodes, place + 2, first + FANOUT - 1 - place)).alias("after"))


def _parents(nodes: Column) -> Column:
    last = F.ceil(F.size(nodes) / FANOUT).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_joined(F.slice(nodes, i * FANOUT + 1, FANOUT)), 256))


def _exchanged(nodes: DataFrame) -> DataFrame:
    """Swap and hash until each node's ``digest`` is its tree's root; ``steps`` collects the siblings on the way.

    ``nodes`` has tree, place, total, digest and steps.  The last subtree of a
    round may have fewer members than the others; these then stand in for the
    missing ones.
    """
    most = nodes.agg(F.max("total")).first()[0] or 0
    stride = 1
    while stride < most:
        subtree = F.floor(F.col("place") / stride)
        members = F.least(F.lit(stride), F.col("total") - subtree * stride)
        lane, going = F.col("place") % stride, F.col("total") > stride
        lanes = F.when(going, F.sequence(lane, F.lit(stride - 1).cast("long"), members)).otherwise(F.array(lane))
        partners = Window.partitionBy("tree", F.floor(subtree / FANOUT), "lane")
        met = F.sort_array(F.collect_list(F.struct(subtree.alias("subtree"), "digest")).over(partners))["digest"]
        nodes = (
            nodes.withColumn("lane", F.explode(lanes)).withColumn("met", met).where(F.col("lane") == lane)
            .withColumn("steps", F.when(going, F.concat(
                "steps", F.array(_step(F.col("met"), (subtree % FANOUT).cast("int"))))).otherwise(F.col("steps")))
            .withColumn("digest", F.when(going, F.sha2(_joined(F.col("met")), 256)).otherwise(F.col("digest")))
            .drop("lane", "met"))
        stride *= FANOUT
    return nodes


def merkle_proofs(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """Root, group root and proof for every row of a dataset.

    Leaves are the row digests in ``digest_col`` (see ``row_digest``), ordered by
    ``order_col`` within their group.  Returns ``row`` (the input row as a struct, so
    its column names can't clash), ``subroot`` (its group's root), ``root`` and
    ``steps``, the siblings before and after the row's ancestors on each level, for
    ``folded`` and ``proof_digest``.

    Nulls form a group of their own, which comes first, as does a null in
    ``order_col``.  Repeated rows are leaves of their own.  A row without a digest is
    an error of the caller and counts as an empty digest.  An empty table gives no
    rows.  Texts of any length cost only the hash, as rows carry digests from then on.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("tree"),
        F.col(order_col).alias("key"), F.coalesce(digest_col, F.lit("")).alias("digest"), F.struct("*").alias("row"))
    placed = numbered(saved(leaves, "leaves"), "tree", ["key", "digest"])
    blocks = placed.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("place")).agg(
        F.ceil(F.max("total") / BLOCK).alias("total"),
        F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("members"))
    blocks = blocks.select("tree", "place", "total", F.col("members.row").alias("rows"), F.col("members.digest").alias("level0"))
    for i in range(LOCAL_LEVELS):
        nodes = F.col(f"level{i}")
        blocks = blocks.withColumn(f"level{i + 1}", F.when((F.col("total") > 1) | (F.size(nodes) > 1), _parents(nodes)))
    blocks = saved(blocks, "blocks")

    levels = [F.col(f"level{i}") for i in range(LOCAL_LEVELS + 1)]
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    top = F.coalesce(*reversed(levels))[0]
    upper = saved(_exchanged(blocks.select("tree", "place", "total", top.alias("digest"), no_steps.alias("steps"))), "upper")
    groups = numbered(upper.where("place = 0").select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"])
    roots = _exchanged(groups.select(
        F.col("all").alias("tree"), F.col("position").alias("place"), "total", "digest", F.col("tree").alias("group"),
        F.col("digest").alias("subroot"), no_steps.alias("steps")))
    roots = roots.select(F.col("group").alias("tree"), "subroot", F.col("digest").alias("root"), F.col("steps").alias("last"))
    upper = upper.join(roots, "tree").select("tree", "place", "subroot", "root", F.concat("steps", "last").alias("upper"))

    def proof(row: Column, at: Column) -> Column:
        lower = [F.when(levels[i + 1].isNotNull(), _step(levels[i], F.floor(at / FANOUT**i).cast("int")))
                 for i in range(LOCAL_LEVELS)]
        return F.struct(row.alias("row"), F.array_compact(F.array(*lower)).alias("lower"))

    found = blocks.join(upper, ["tree", "place"]).select("subroot", "root", "upper", F.explode(F.transform("rows", proof)).alias("p"))
    return found.select("p.row", "subroot", "root", F.concat("p.lower", "upper").alias("steps"))
