"""Comparison of detector builds on the frames that both have scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.detections import BOX, anchor_fields, passing_anchors, unique_outputs, usable_tensor
from tessera.operators.objects import overlap


def _has_area(box: Column) -> Column:
    sides = [box["ymax"] - box["ymin"], box["xmax"] - box["xmin"]]
    return (sides[0] > 0) & (sides[0] < float("inf")) & (sides[1] > 0) & (sides[1] < float("inf"))


def compare_versions(outputs: DataFrame) -> DataFrame:
    """Per pair of versions: common frames, frames where both or only one detects something, same classes, mean box overlap.

    Each output counts with its first passing anchor; unusable tensors are left
    out.  Tensors are decoded before the join by frame, so they are never shuffled.
    """
    first = F.try_element_at(passing_anchors(), F.lit(1))
    decoded = outputs.where(usable_tensor()).select("frame_id", "model_version", "shape", "tensor", first.alias("anchor")).select(
        "frame_id", "model_version", "anchor", *anchor_fields(F.col("anchor")))
    found = unique_outputs(decoded).select(
        "frame_id", F.struct("model_version", F.col("anchor").isNotNull().alias("found"), "class_id", *BOX).alias("o"))
    pairs = found.withColumnRenamed("o", "a").join(found.withColumnRenamed("o", "b"), "frame_id").where(
        "a.model_version < b.model_version")
    a, b = F.col("a"), F.col("b")
    both = a["found"] & b["found"]
    shared = F.when(_has_area(a) & _has_area(b), overlap(a, b)).otherwise(0.0)
    return pairs.groupBy(a["model_version"].alias("version_a"), b["model_version"].alias("version_b")).agg(
        F.count("*").alias("n_frames"), F.count_if(both).alias("n_both"), F.count_if(a["found"] & ~b["found"]).alias("n_only_a"),
        F.count_if(b["found"] & ~a["found"]).alias("n_only_b"), F.count_if(both & (a["class_id"] == b["class_id"])).alias("n_same_class"),
        F.avg(F.when(both, shared)).alias("avg_overlap"))
