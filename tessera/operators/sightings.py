"""Sightings: how long each camera kept seeing an object of one class.

A client's overlay shows the last detection until a frame without one, another
class or a pause in the stream replaces it.  The runs of frames in between are
found within hours of capture time, so no task holds all frames of a client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.detections import first_detections, with_class_info
from tessera.operators.frames import unique_frames
from tessera.operators.sessions import SESSION_GAP_MS, with_run


def object_sightings(frames: DataFrame, outputs: DataFrame, classes: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per sighting: its client, first frame, span, class, number of frames and highest confidence.

    Frames that were never scored, or whose tensor can't be read, neither extend
    nor end a sighting.  A pause of exactly ``gap_ms`` continues it.
    """
    def breaks(row: Column, before: Column) -> Column:
        same = row["has_detection"] & before["has_detection"] & row["class_id"].eqNullSafe(before["class_id"])
        return ~same | (row["us"] - before["us"] > gap_ms * 1000)

    found = first_detections(outputs).where("usable").select("frame_id", "has_detection", "class_id", "confidence")
    scored = unique_frames(frames, ["frame_id", "client_id", "ts"]).join(found, "frame_id")
    runs = with_run(scored, "run", breaks, ("has_detection", "class_id")).where("has_detection")
    sightings = runs.groupBy("client_id", "run").agg(
        F.min(F.struct("ts", "frame_id")).alias("first"), F.max("ts").alias("ended_at"), F.max("class_id").alias("class_id"),
        F.count("*").alias("n_frames"), F.max("confidence").alias("max_confidence"))
    return with_class_info(sightings, classes).select(
        "client_id", F.col("first.frame_id").alias("first_frame_id"), F.col("first.ts").alias("started_at"), "ended_at",
        "class_id", "class_name", "link", "n_frames", "max_confidence")
