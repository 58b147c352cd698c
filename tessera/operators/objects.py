"""Distinct objects per frame from detectors that score every class of every anchor.

Such a detector's tensor ``[1, 4 + classes, A]`` is stored channel-major: the box's
centre x, centre y, width and height, then one score per class.  Several anchors
usually see the same object, so of overlapping boxes of one class only the most
confident stays.  That choice is made box by box in order of confidence, inside
one frame; it runs as an array fold in the JVM, and no frame's anchors ever leave
their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
OVERLAP = 0.7
BOX_CHANNELS = 4
FOUND = "array<struct<order:double,anchor:int,ymin:double,xmin:double,ymax:double,xmax:double,confidence:double,class_id:int>>"


def tensor_problem(classes: int) -> Column:
    """Why a tensor can't be read ('null', 'shape' or 'length'), null when it can."""
    shape, channels = F.col("shape"), BOX_CHANNELS + classes
    fits = (F.size(shape) == 3) & (F.try_element_at(shape, F.lit(2)) == channels) & (F.try_element_at(shape, F.lit(3)) >= 0)
    return (
        F.when(F.col("tensor").isNull(), F.lit("null"))
        .when(~F.coalesce(fits, F.lit(False)), F.lit("shape"))
        .when(F.size("tensor") != channels * shape[2], F.lit("length"))
    )


def _anchor(anchor: Column, classes: int) -> Column:
    """One anchor's box, best class and score; null where a value is missing or the box is empty."""
    values = [F.col("tensor")[F.lit(c) * F.col("shape")[2] + anchor].cast("double") for c in range(BOX_CHANNELS + classes)]
    x, y, width, height = values[:BOX_CHANNELS]
    scores = F.array(*values[BOX_CHANNELS:])
    whole = F.forall(F.array(*values), lambda v: v.isNotNull() & ~F.isnan(v))
    best = F.array_max(scores)
    return F.when(whole & (width > 0) & (height > 0) & (best > THRESHOLD), F.struct(
        (-best).alias("order"), anchor.alias("anchor"),
        (y - height / 2).alias("ymin"), (x - width / 2).alias("xmin"), (y + height / 2).alias("ymax"), (x + width / 2).alias("xmax"),
        best.alias("confidence"), (F.array_position(scores, best) - 1).cast("int").alias("class_id")))


def overlap(a: Column, b: Column) -> Column:
    """Shared area of two boxes over the area that they cover together."""
    def area(box: Column) -> Column:
        return (box["ymax"] - box["ymin"]) * (box["xmax"] - box["xmin"])

    height = F.least(a["ymax"], b["ymax"]) - F.greatest(a["ymin"], b["ymin"])
    width = F.least(a["xmax"], b["xmax"]) - F.greatest(a["xmin"], b["xmin"])
    shared = F.when((height > 0) & (width > 0), height * width).otherwise(F.lit(0.0))
    return shared / (area(a) + area(b) - shared)


def distinct_boxes(boxes: Column, most: float = OVERLAP) -> Column:
    """Boxes by falling confidence, without those that overlap a kept one of their class by more than ``most``."""
    def add(kept: Column, box: Column) -> Column:
        seen = F.exists(kept, lambda k: (k["class_id"] == box["class_id"]) & (overlap(k, box) > most))
        return F.when(seen, kept).otherwise(F.concat(kept, F.array(box)))

    return F.aggregate(F.sort_array(boxes), F.array().cast(FOUND), add)


def frame_objects(outputs: DataFrame, classes: int = 4) -> tuple[DataFrame, DataFrame]:
    """(objects, quarantine) of a table of tensors with one output per frame_id.

    An anchor counts when its highest class score, ties to the lower class, is
    above 0.5.  Anchors with a null, a NaN or an empty box are skipped.  Tensors
    are reduced to their distinct boxes before repeated rows are collapsed, so
    they are never shuffled.  The quarantine has frame_id and the reason.
    """
    problem = tensor_problem(classes)
    anchors = F.when(F.col("shape")[2] > 0, F.sequence(F.lit(0), F.col("shape")[2] - 1)).otherwise(F.array().cast("array<int>"))
    boxes = F.array_compact(F.transform(anchors, lambda a: _anchor(a, classes)))
    read = outputs.where(problem.isNull()).select("frame_id", distinct_boxes(boxes).alias("boxes"))
    objects = read.dropDuplicates(["frame_id"]).select("frame_id", F.explode("boxes").alias("b")).select("frame_id", "b.*").drop("order")
    unusable = outputs.select("frame_id", problem.alias("reason")).where("reason IS NOT NULL").dropDuplicates(["frame_id"])
    return objects, unusable
