"""Streaming sessions of camera clients, rebuilt from capture times.

A client may send a large share of all frames, so its frames are never gathered
in one task.  They are ordered within hours of capture time.  A short table with
one row per client and hour tells how many sessions began before each hour and
whether the hour's first frame continues the session before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.frames import bucket_of, is_jpeg, unique_frames

SESSION_GAP_MS = 30_000
HOUR_US = 3_600_000_000


def with_run(frames: DataFrame, name: str, breaks, fields: tuple[str, ...] = (), bucket_us: int = HOUR_US) -> DataFrame:
    """``frames`` with the number, from 1, of the run of successive frames of its client that each is in.

    Frames follow each other by capture time, then frame id.  ``breaks(row, before)``
    tells whether a frame starts a new run, given two structs of ``us`` (capture time in
    microseconds), ``frame_id`` and ``fields``.
    """
    def starts(row: str, before: str):
        return F.when(F.col(before).isNotNull() & breaks(F.col(row), F.col(before)), 1).otherwise(0)

    keys = ["client_id", "hour"]
    row = F.struct(F.unix_micros("ts").alias("us"), "frame_id", *fields)
    timed = frames.withColumn("row", row).withColumn("hour", bucket_of("ts", bucket_us))
    order = Window.partitionBy(*keys).orderBy("row.us", "row.frame_id")
    timed = timed.withColumn("before", F.lag("row").over(order)).withColumn("starts", starts("row", "before"))
    hours = timed.groupBy(*keys).agg(F.min("row").alias("first"), F.max("row").alias("last"), F.sum("starts").alias("inner"))
    client = Window.partitionBy("client_id").orderBy("hour")
    hours = hours.withColumn("before", F.lag("last").over(client)).withColumn(
        "opens", F.when(F.col("before").isNull(), 1).otherwise(starts("first", "before")))
    ahead = F.sum(F.col("opens") + F.col("inner")).over(client) - F.col("inner")
    numbered = timed.withColumn("inside", F.sum("starts").over(order)).join(hours.select(*keys, ahead.alias("ahead")), keys)
    return numbered.withColumn(name, F.col("ahead") + F.col("inside")).select(*frames.columns, name)


def with_session(frames: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_us: int = HOUR_US) -> DataFrame:
    """``frames`` with the number of their client's session, from 1.

    A session starts with a client's first frame and with each frame more than
    ``gap_ms`` after the one before it in capture time.
    """
    return with_run(frames, "session", lambda row, before: row["us"] - before["us"] > gap_ms * 1000, bucket_us=bucket_us)


def session_report(frames: DataFrame, outputs: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per client and session: its span, frame rate, JPEG and answered frames, and time to the first reply."""
    distinct = unique_frames(frames.select("frame_id", "client_id", "ts", is_jpeg().alias("jpeg")))
    replies = outputs.where("reply_sent_at IS NOT NULL").groupBy("frame_id").agg(F.min("reply_sent_at").alias("reply"))
    found = with_session(distinct.join(replies, "frame_id", "left"), gap_ms).groupBy("client_id", "session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("n_frames"),
        F.count_if("jpeg").alias("n_jpeg"), F.count("reply").alias("n_answered"), F.min("reply").alias("reply"))
    start = F.unix_micros("session_start")
    seconds = (F.unix_micros("session_end") - start) / 1e6
    return found.select(
        "client_id", "session_start", "session_end", "n_frames", "n_jpeg",
        F.try_divide((F.col("n_frames") - 1).cast("double"), seconds).alias("frames_per_second"),
        "n_answered", ((F.unix_micros("reply") - start) / 1000.0).alias("first_reply_ms"))
