"""Frame streams: throttled frames, detection records and hourly class counts.

The per-client throttle depends on every earlier frame of the client, and a
frame may land hours after it was captured, so results are kept per
(client, day bucket) and each micro-batch

1. lands its frames (ids, capture time, JPEG flag) under its batch id; a
   replay overwrites the same folder,
2. finds, per touched client, the earliest day bucket it touched,
3. re-throttles that client's landed frames from that bucket on, seeded with
   the last kept capture time before it (taken from the kept-frame table as
   of the previous batch), and
4. stores the kept frames, the derived result rows and the list of
   recomputed (client, bucket) pairs under its batch id.

Readers see, for each (client, bucket), the rows of the latest batch that
recomputed it.  Every ``compact_every`` batches the kept-frame and result
tables are snapshotted under the batch id, so readers combine one snapshot
with the batches after it.  Late frames are never lost, results do not depend on how
frames were cut into batches, a batch costs only the days it touched, and a
restart from the checkpoint neither repeats nor loses rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.frames import BUCKET_US, GAP_MS, bucket_of, is_jpeg, throttle, unique_frames
from tessera.plans.common import load, out_dir_for
from tessera.plans.frames import accepted_records, hourly_class_counts
from tessera.streaming.common import (
    batch_ids,
    batch_path,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

# What a landed frame keeps: ids, capture time and the payload's JPEG flag (not the bytes).
LANDED = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("jpeg", T.BooleanType()),
])

COMPACT_EVERY = 10

BUCKETS = T.StructType([T.StructField("client_id", T.LongType()), T.StructField("bucket", T.LongType())])

THROTTLED = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

RECORDS = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("client_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("ymin", T.DoubleType()), T.StructField("xmin", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()), T.StructField("xmax", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()), T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()), T.StructField("link", T.StringType()),
])


CLASS_COUNTS = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("hour", T.TimestampType()),
    T.StructField("class_id", T.IntegerType()), T.StructField("n_detections", T.LongType()),
    T.StructField("avg_confidence", T.DoubleType()),
])


def _with_bucket(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("bucket", T.LongType())])


class FrameStreamJob:
    """Lands a frame stream and keeps throttled frames and a derived result per (client, bucket)."""

    def __init__(self, spark: SparkSession, out_dir: str,
                 finish: Callable[[DataFrame, DataFrame], DataFrame], result_schema: T.StructType,
                 gap_ms: float = GAP_MS, bucket_us: int = BUCKET_US, compact_every: int = COMPACT_EVERY, time_col: str = "ts"):
        self.spark = spark
        self.land = os.path.join(out_dir, "landed")
        self.kept = os.path.join(out_dir, "kept")
        self.results = os.path.join(out_dir, "results")
        self.touched = os.path.join(out_dir, "touched")
        self.checkpoint = os.path.join(out_dir, "_checkpoint")
        self.finish = finish
        self.schema = result_schema
        self.gap_ms = gap_ms
        self.bucket_us = bucket_us
        self.compact_every = compact_every
        self.time_col = time_col

    def _latest(self, root: str, schema: T.StructType, upto: int | None) -> DataFrame:
        """Rows of ``root`` from the latest batch that recomputed each (client, bucket), as of ``upto``."""
        full = _with_bucket(schema)
        snaps = root + "_snapshots"
        ids = [i for i in batch_ids(self.spark, snaps) if upto is None or i <= upto]
        base_id = ids[-1] if ids else -1
        touched = read_batches(self.spark, self.touched, BUCKETS).where(F.col("batch_id") > base_id)
        rows = read_batches(self.spark, root, full).where(F.col("batch_id") > base_id)
        if upto is not None:
            touched = touched.where(F.col("batch_id") <= upto)
            rows = rows.where(F.col("batch_id") <= upto)
        latest = touched.groupBy("client_id", "bucket").agg(F.max("batch_id").alias("batch_id"))
        recent = rows.join(latest, ["client_id", "bucket", "batch_id"], "left_semi").drop("batch_id")
        if base_id < 0:
            return recent
        base = self.spark.read.schema(full).parquet(batch_path(snaps, base_id))
        kept_base = base.join(latest.select("client_id", "bucket"), ["client_id", "bucket"], "left_anti")
        return kept_base.unionByName(recent)

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        frames = unique_frames(batch.select("frame_id", "client_id", "ts", is_jpeg().alias("jpeg")))
        write_batch(frames, self.land, batch_id)
        start = frames.groupBy("client_id").agg(F.min(bucket_of("ts", self.bucket_us)).alias("from_bucket"))
        landed = read_batches(self.spark, self.land, LANDED).where(F.col("batch_id") <= batch_id)
        history = unique_frames(
            landed.drop("batch_id").withColumn("bucket", bucket_of("ts", self.bucket_us))
            .join(start, "client_id").where(F.col("bucket") >= F.col("from_bucket")).drop("from_bucket")
        )
        before = self._latest(self.kept, THROTTLED, batch_id - 1).join(start, "client_id").where(
            F.col("bucket") < F.col("from_bucket")
        )
        initial = before.groupBy("client_id").agg(F.max(F.unix_micros("ts")).alias("state_us"))
        kept = throttle(history.select("frame_id", "client_id", "ts"), self.gap_ms, self.bucket_us, initial)
        kept = kept.withColumn("bucket", bucket_of("ts", self.bucket_us))
        write_batch(kept, self.kept, batch_id)
        # Read the kept frames back so the throttle is not computed a second time.
        kept = self.spark.read.schema(_with_bucket(THROTTLED)).parquet(batch_path(self.kept, batch_id))
        result = self.finish(history, kept.select("frame_id")).withColumn("bucket", bucket_of(self.time_col, self.bucket_us))
        write_batch(result, self.results, batch_id)
        write_batch(history.select("client_id", "bucket").distinct(), self.touched, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for root, schema in [(self.kept, THROTTLED), (self.results, self.schema)]:
                write_batch(self._latest(root, schema, batch_id), root + "_snapshots", batch_id)

    def run(self, stream: DataFrame) -> DataFrame:
        run_until_caught_up(stream, self.sink, self.checkpoint)
        return self.table()

    def table(self) -> DataFrame:
        rows = self._latest(self.results, self.schema, None)
        return rows.select(*[f.name for f in self.schema.fields])


def throttle_job(spark: SparkSession, out_dir: str, compact_every: int = COMPACT_EVERY) -> FrameStreamJob:
    def finish(history: DataFrame, kept: DataFrame) -> DataFrame:
        return history.join(kept, "frame_id", "left_semi").select("frame_id", "client_id", "ts")

    return FrameStreamJob(spark, out_dir, finish, THROTTLED, compact_every=compact_every)


def detection_job(spark: SparkSession, data_dir: str, out_dir: str,
                  compact_every: int = COMPACT_EVERY) -> FrameStreamJob:
    outputs = load(spark, data_dir, "detector_outputs")
    classes = load(spark, data_dir, "detection_classes")

    def finish(history: DataFrame, kept: DataFrame) -> DataFrame:
        return accepted_records(history, kept, outputs, classes)

    return FrameStreamJob(spark, out_dir, finish, RECORDS, compact_every=compact_every)


def class_counts_job(spark: SparkSession, data_dir: str, out_dir: str, compact_every: int = COMPACT_EVERY) -> FrameStreamJob:
    """Keeps a table of hourly class counts; a batch replaces the counts of the client days that it touches."""
    outputs = load(spark, data_dir, "detector_outputs")
    classes = load(spark, data_dir, "detection_classes")

    def finish(history: DataFrame, kept: DataFrame) -> DataFrame:
        return hourly_class_counts(accepted_records(history, kept, outputs, classes))

    return FrameStreamJob(spark, out_dir, finish, CLASS_COUNTS, compact_every=compact_every, time_col="hour")


def throttle_frames_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir_for(spark, "throttle_frames_stream", out_dir)
    return throttle_job(spark, out).run(stream_table(spark, data_dir, "camera_frames"))


def detection_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir_for(spark, "detection_stream_job", out_dir)
    return detection_job(spark, data_dir, out).run(stream_table(spark, data_dir, "camera_frames"))


def class_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly detection counts per client and class, kept up to date from the frame stream."""
    out = out_dir_for(spark, "class_counts_stream", out_dir)
    return class_counts_job(spark, data_dir, out).run(stream_table(spark, data_dir, "camera_frames"))


def write_detections_json(records: DataFrame, path: str, checkpoint: str | None = None):
    """Emit detection records as JSON lines, one per accepted frame.

    A batch DataFrame is written once; a streaming one is appended per
    micro-batch with its checkpoint, so each record is written exactly once.
    """
    if records.isStreaming:
        return (
            records.writeStream.format("json").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append").start()
        )
    records.write.mode("overwrite").json(path)
    return None
