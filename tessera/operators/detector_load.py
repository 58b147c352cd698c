"""Waiting times of frames if one detector served all cameras, one frame at a time.

With arrivals ``a`` and service times ``s`` in order of arrival, and ``S`` the sum of
the service times so far, frame ``n`` is finished at ``S(n) + max(a(k) - S(k - 1))``
over all ``k`` up to ``n``.  Both the sum and the maximum can be taken within minutes
of arrival first and carried from minute to minute afterwards, so the one
queue that all frames share is computed in parallel and without rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_hour
from tessera.operators.frames import bucket_of, unique_frames

MINUTE_US = 60_000_000


def queue_waits(arrivals: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """``arrivals`` (frame_id, received_at, service_us) with ``wait_us``, the time until the detector is free."""
    timed = arrivals.withColumn("minute", bucket_of("received_at", bucket_us)).withColumn("us", F.unix_micros("received_at"))
    order = Window.partitionBy("minute").orderBy("us", "frame_id").rowsBetween(Window.unboundedPreceding, 0)
    timed = timed.withColumn("ahead", F.sum("service_us").over(order) - F.col("service_us"))
    timed = timed.withColumn("idle", F.max(F.col("us") - F.col("ahead")).over(order))
    # One row per minute, whatever the number of frames.
    minutes = timed.groupBy("minute").agg(F.sum("service_us").alias("busy"), F.max("idle").alias("idle"))
    past = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.withColumn("earlier", F.coalesce(F.sum("busy").over(past), F.lit(0)))
    free = F.max(F.col("idle") - F.col("earlier")).over(past) + F.col("earlier")
    return timed.join(minutes.select("minute", free.alias("free")), "minute").withColumn(
        "wait_us", F.greatest("idle", "free") + F.col("ahead") - F.col("us")).select(*arrivals.columns, "wait_us")


def hourly_queue(frames: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: frames, waiting frames, busy time, and mean and longest wait in milliseconds.

    A frame's service time is that of its earliest finished inference, ties to the
    lower model version.  Frames without one take no part.
    """
    served = outputs.where("infer_end >= infer_start").groupBy("frame_id").agg(
        F.min(F.struct("infer_start", "model_version", "infer_end")).alias("o"))
    service = F.unix_micros("o.infer_end") - F.unix_micros("o.infer_start")
    arrivals = unique_frames(frames, ["frame_id", "received_at"]).join(served, "frame_id").select(
        "frame_id", "received_at", service.alias("service_us"))
    return queue_waits(arrivals).groupBy(utc_hour("received_at").alias("hour")).agg(
        F.count("*").alias("n_frames"), F.count_if(F.col("wait_us") > 0).alias("n_waiting"),
        (F.sum("service_us") / 1000.0).alias("busy_ms"), (F.avg("wait_us") / 1000.0).alias("avg_wait_ms"),
        (F.max("wait_us") / 1000.0).alias("max_wait_ms"))
