"""Decoding raw detector tensors into detections, as array expressions.

A detector output is a flat float array with a declared shape ``[1, C, A]``
stored channel-major: the value of (channel c, anchor a) sits at index
``c * A + a``.  Channels 0-3 are the box ``ymin, xmin, ymax, xmax`` (0..1),
channel 4 the confidence and channel 5 the class as a float.  An anchor
passes when its confidence is strictly above the threshold; NaN never
passes (Spark orders NaN above every number, so it is excluded explicitly).
Everything runs as JVM higher-order functions over the array; no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
BOX = ["ymin", "xmin", "ymax", "xmax"]


def _channels() -> Column:
    return F.try_element_at(F.col("shape"), F.lit(2))


def _anchors() -> Column:
    return F.try_element_at(F.col("shape"), F.lit(3))


def usable_tensor() -> Column:
    """True when the tensor exists, has 6+ channels and its length is C * A."""
    c, a = _channels(), _anchors()
    return (
        F.col("tensor").isNotNull() & (F.size("shape") == 3) & (c >= 6) & (a >= 1)
        & (F.size("tensor") == c * a)
    )


def _value(channel: int, anchor: Column) -> Column:
    return F.try_element_at(F.col("tensor"), F.lit(channel) * _anchors() + anchor + 1)


def passing_anchors(threshold: float = THRESHOLD) -> Column:
    """Array of anchor indices whose confidence is > threshold (empty when unusable)."""
    def passes(a: Column) -> Column:
        conf = _value(4, a)
        return conf.isNotNull() & ~F.isnan(conf) & (conf > F.lit(threshold))

    anchors = F.sequence(F.lit(0), _anchors() - 1)
    return F.when(usable_tensor(), F.filter(anchors, passes)).otherwise(F.array().cast("array<int>"))


def anchor_fields(anchor: Column) -> list[Column]:
    """Box, confidence and truncated class of one anchor, widened to double."""
    cols = [_value(i, anchor).cast("double").alias(name) for i, name in enumerate(BOX)]
    cols.append(_value(4, anchor).cast("double").alias("confidence"))
    cols.append(_value(5, anchor).try_cast("int").alias("class_id"))
    return cols


def unique_outputs(outputs: DataFrame) -> DataFrame:
    """One row per (frame_id, model_version); such rows are copies of each other."""
    return outputs.dropDuplicates(["frame_id", "model_version"])


def decode_detections(outputs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per passing anchor of each (frame_id, model_version) output.

    Tensors are decoded where they are read; only the (usually few) passing
    anchors take part in the deduplication shuffle, never the raw tensor.
    """
    def fields(a: Column) -> Column:
        return F.struct(a.alias("anchor"), *anchor_fields(a))

    decoded = outputs.select(
        "frame_id", "model_version", F.transform(passing_anchors(threshold), fields).alias("dets")
    )
    rows = unique_outputs(decoded).select("frame_id", "model_version", F.explode("dets").alias("d"))
    return rows.select("frame_id", "model_version", "d.*")


def first_detections(outputs: DataFrame, threshold: float = THRESHOLD, frames: DataFrame | None = None) -> DataFrame:
    """One row per frame: its reply detection (lowest passing anchor) or has_detection false.

    The frame's output is the row with the latest infer_start, ties to the
    higher model_version.  Each row is decoded to its first detection before
    the per-frame pick, so the shuffle carries a handful of numbers per row.
    Also carries ``usable`` so callers can tell a failed tensor from an empty one.
    ``frames`` (frame_id) restricts the result to those frames.
    """
    first = F.try_element_at(passing_anchors(threshold), F.lit(1))
    decoded = outputs.select(
        "frame_id", "model_version", "infer_start", "shape", "tensor",
        usable_tensor().alias("usable"), first.alias("anchor"),
    ).select("frame_id", "model_version", "infer_start", "usable", "anchor", *anchor_fields(F.col("anchor")))
    if frames is not None:
        decoded = decoded.join(frames, "frame_id", "left_semi")
    picked = decoded.groupBy("frame_id").agg(F.max(F.struct(
        "infer_start", "model_version", "usable", "anchor", *BOX, "confidence", "class_id"
    )).alias("r"))
    return picked.select(
        "frame_id", "r.model_version", "r.usable",
        F.col("r.anchor").isNotNull().alias("has_detection"),
        "r.anchor", *[F.col(f"r.{c}").alias(c) for c in BOX], "r.confidence", "r.class_id",
    )


def pixel_boxes(detections: DataFrame, width: int = 640, height: int = 480) -> DataFrame:
    """Pixel position, size and label anchor (10 px above) of y-first normalised boxes."""
    x = F.col("xmin") * width
    y = F.col("ymin") * height
    return detections.select(
        "frame_id",
        x.alias("x"),
        y.alias("y"),
        ((F.col("xmax") - F.col("xmin")) * width).alias("box_width"),
        ((F.col("ymax") - F.col("ymin")) * height).alias("box_height"),
        x.alias("label_x"),
        (y - 10).alias("label_y"),
    )


def with_class_info(detections: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach class_name and link; unknown class ids keep nulls."""
    lookup = classes.select(F.col("class_id").cast("int").alias("class_id"), "class_name", "link")
    return detections.join(lookup, "class_id", "left")


def reply_json(has_detection: Column | str = "has_detection") -> Column:
    """The reply text: a JSON detection object or the text None."""
    hd = F.col(has_detection) if isinstance(has_detection, str) else has_detection
    obj = F.to_json(F.struct(
        F.array(*[F.col(c) for c in BOX]).alias("bounding_box"),
        F.col("class_id").alias("class_id"),
        F.col("confidence").alias("confidence"),
    ))
    return F.when(hd, obj).otherwise(F.lit("None"))


REPLY_SCHEMA = "bounding_box array<double>, class_id int, confidence double"


def parse_reply(reply: Column | str = "reply") -> Column:
    """Parse a reply back into a struct; null for the text None."""
    r = F.col(reply) if isinstance(reply, str) else reply
    return F.when(r != F.lit("None"), F.from_json(r, REPLY_SCHEMA))
