"""Positions of rows in a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import saved


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` from 0 within their group, and the group's ``total``.

    Rows are dealt to ranges of (group, order) and counted there; a short table
    with one row per range and group then says how many rows come before it.
    Nulls in ``order`` come first; ``group`` holds no nulls.  Rows that are equal in
    all of ``order`` are numbered in any order.
    """
    keys = [group, *order]
    dealt = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "position", F.monotonically_increasing_id()).withColumn("range", F.shiftright("position", 33)), "numbered")
    ranges = dealt.groupBy(group, "range").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    ahead = F.sum("n").over(Window.partitionBy(group).orderBy("range")) - F.col("n")
    ranges = ranges.select(
        group, "range", (ahead - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy(group)).alias("total"))
    return dealt.join(ranges, [group, "range"]).withColumn("position", F.col("position") + F.col("shift")).drop("range", "shift")
