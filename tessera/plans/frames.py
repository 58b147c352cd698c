"""Frame and detection jobs: ingest, throttle, decode, reply records, latency and counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import utc_date, utc_hour
from tessera.operators import detections as D
from tessera.operators import frames as FR
from tessera.operators.detector_load import hourly_queue
from tessera.operators.objects import frame_objects
from tessera.operators.sessions import session_report
from tessera.operators.sightings import object_sightings
from tessera.operators.versions import compare_versions
from tessera.plans.common import JobResult, load, out_dir_for, write_report, write_table

FRAME_WIDTH = 640
FRAME_HEIGHT = 480
LATE_MS = 60_000


# --- ingest -----------------------------------------------------------------------------------

def run_frame_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Collapse re-deliveries, write accepted JPEG frames and a quarantine with reasons."""
    out = out_dir_for(spark, "frame_ingest_validated", out_dir)
    accepted, quarantine = FR.validate_frames(load(spark, data_dir, "camera_frames"))
    acc = write_table(accepted, os.path.join(out, "frames"))
    qua = write_table(quarantine.drop("content"), os.path.join(out, "quarantine"))
    report = {
        "accepted": acc.count(),
        "quarantined": {r["reason"]: r["count"] for r in qua.groupBy("reason").count().collect()},
    }
    write_report(spark, out, report)
    return JobResult(acc, report, {"quarantine": qua})


def frame_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_frame_ingest(spark, data_dir).table


def late_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FR.unique_frames(load(spark, data_dir, "camera_frames"), ["frame_id", "client_id", "ts", "received_at"])
    return f.withColumn("delay_ms", FR.millis_between("received_at", "ts")).where(F.col("delay_ms") > LATE_MS)


def client_frame_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "camera_frames")
    rows = raw.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"))
    # Copies of a frame are identical, so the payload is reduced to its JPEG flag
    # before deduplication and never travels through the shuffle.
    frames = FR.unique_frames(
        raw.select("frame_id", "client_id", "device", "ts", "received_at", FR.is_jpeg().alias("jpeg"))
    )
    per_client = frames.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(FR.millis_between("received_at", "ts") > LATE_MS, 1)).alias("n_late"),
        F.count(F.when(~F.col("jpeg"), 1)).alias("n_not_jpeg"),
    )
    gaps = FR.previous_ts(frames).where(F.col("prev_us").isNotNull()).select(
        "client_id", ((F.col("ts_us") - F.col("prev_us")) / F.lit(1000.0)).alias("gap_ms")
    )
    median = FR.lower_median(gaps, "client_id", "gap_ms").withColumnRenamed("median", "median_gap_ms")
    device = (
        frames.where(F.col("device").isNotNull())
        .groupBy("client_id", "device").agg(F.count(F.lit(1)).alias("k"))
        .groupBy("client_id").agg(F.min(F.struct((-F.col("k")).alias("nk"), F.col("device").alias("d"))).alias("top"))
        .select("client_id", F.col("top.d").alias("device"))
    )
    return (
        rows.join(per_client, "client_id")
        .join(median, "client_id", "left")
        .join(device, "client_id", "left")
        .select("client_id", "n_rows", "n_frames", "n_late", "n_not_jpeg", "median_gap_ms", "device")
    )


# --- throttle ---------------------------------------------------------------------------------

def throttle_frames(spark: SparkSession, data_dir: str, gap_ms: float = FR.GAP_MS) -> DataFrame:
    frames = FR.unique_frames(load(spark, data_dir, "camera_frames"), ["frame_id", "client_id", "ts"])
    return FR.throttle(frames, gap_ms)


# --- detections -------------------------------------------------------------------------------

def decode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_detections(load(spark, data_dir, "detector_outputs"))


def first_detection_per_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.first_detections(load(spark, data_dir, "detector_outputs")).drop("usable")


def detection_boxes_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    det = D.first_detections(load(spark, data_dir, "detector_outputs")).where("has_detection")
    return D.pixel_boxes(det, FRAME_WIDTH, FRAME_HEIGHT)


def detections_with_class_info(spark: SparkSession, data_dir: str) -> DataFrame:
    det = D.first_detections(load(spark, data_dir, "detector_outputs")).where("has_detection")
    return D.with_class_info(det, load(spark, data_dir, "detection_classes")).select(
        "frame_id", "class_id", "class_name", "link", "confidence"
    )


def detection_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    det = D.first_detections(load(spark, data_dir, "detector_outputs"))
    replies = det.select("frame_id", D.reply_json().alias("reply"))
    parsed = replies.withColumn("_p", D.parse_reply("reply"))
    return parsed.select(
        "frame_id", "reply", F.col("_p.class_id").alias("class_id"), F.col("_p.confidence").alias("confidence")
    )


def accepted_records(frames: DataFrame, kept: DataFrame, outputs: DataFrame, classes: DataFrame) -> DataFrame:
    """Records for kept frames with JPEG payloads: detection, none, failed or unscored.

    ``frames`` are distinct frames with a boolean ``jpeg`` payload flag;
    ``kept`` holds the frame ids that passed the throttle.
    """
    accepted = frames.where(F.col("jpeg")).join(kept, "frame_id", "left_semi").select("frame_id", "client_id", "ts")
    det = D.first_detections(outputs, frames=accepted.select("frame_id")).drop("model_version")
    status = (
        F.when(F.col("usable").isNull(), F.lit("unscored"))
        .when(~F.col("usable"), F.lit("failed"))
        .when(F.col("has_detection"), F.lit("detection"))
        .otherwise(F.lit("none"))
    )
    joined = accepted.join(det, "frame_id", "left").withColumn("status", status)
    keep = F.col("status") == "detection"
    cols = [F.when(keep, F.col(c)).alias(c) for c in D.BOX + ["confidence", "class_id"]]
    records = joined.select("frame_id", "client_id", "ts", "status", *cols)
    return D.with_class_info(records, classes).select(
        "frame_id", "client_id", "ts", "status", *D.BOX, "confidence", "class_id", "class_name", "link"
    )


def detection_records(frames: DataFrame, outputs: DataFrame, classes: DataFrame,
                      gap_ms: float = FR.GAP_MS) -> DataFrame:
    """One record per throttled, accepted frame: detection, none, failed or unscored."""
    distinct = FR.unique_frames(frames.select("frame_id", "client_id", "ts", FR.is_jpeg().alias("jpeg")))
    kept = FR.throttle(distinct.select("frame_id", "client_id", "ts"), gap_ms)
    return accepted_records(distinct, kept.select("frame_id"), outputs, classes)


def detection_stream_job_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the detection stream: the records the stream must end up with."""
    return detection_records(
        load(spark, data_dir, "camera_frames"),
        load(spark, data_dir, "detector_outputs"),
        load(spark, data_dir, "detection_classes"),
    )


def hourly_class_counts(records: DataFrame) -> DataFrame:
    return (
        records.where(F.col("status") == "detection")
        .groupBy("client_id", utc_hour("ts").alias("hour"), "class_id")
        .agg(F.count(F.lit(1)).alias("n_detections"), F.avg("confidence").alias("avg_confidence"))
    )


def class_counts_per_client_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_class_counts(detection_stream_job_batch(spark, data_dir))


def run_frame_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Write the distinct objects of every frame, and the frames whose tensor can't be read with the reason."""
    out = out_dir_for(spark, "frame_objects_job", out_dir)
    objects, unusable = frame_objects(load(spark, data_dir, "class_score_outputs"))
    quarantine = write_table(unusable, os.path.join(out, "quarantine"))
    found = D.with_class_info(objects, load(spark, data_dir, "detection_classes")).select(
        "frame_id", "anchor", *D.BOX, "confidence", "class_id", "class_name", "link")
    table = write_table(found, os.path.join(out, "objects"))
    report = {"objects": table.count(), "unusable": {r["reason"]: r["count"] for r in quarantine.groupBy("reason").count().collect()}}
    write_report(spark, out, report)
    return JobResult(table, report, {"quarantine": quarantine})


def frame_objects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_frame_objects(spark, data_dir).table


# --- sessions ---------------------------------------------------------------------------------

def client_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sessions of every client, with frame rate, answers and time to the first reply."""
    return session_report(load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"))


def object_sightings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which object each camera saw, from when to when."""
    return object_sightings(
        load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"), load(spark, data_dir, "detection_classes"))


def detector_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often detector builds agree on the frames that both have scored."""
    return compare_versions(load(spark, data_dir, "detector_outputs"))


def detector_queue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly waiting times if one detector served all cameras."""
    return hourly_queue(load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"))


# --- latency ----------------------------------------------------------------------------------

def frame_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FR.latency_rows(load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"))
    return rows.select("frame_id", "model_version", "client_id", "queue_ms", "infer_ms", "total_ms")


def client_first_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FR.latency_rows(load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"))
    answered = F.col("total_ms").isNotNull()
    agg = rows.groupBy("client_id").agg(
        F.min(F.when(answered, F.struct("ts", "frame_id", "infer_start", "total_ms"))).alias("first"),
        F.count(F.when(answered, 1)).alias("n_answered"),
        F.avg("infer_ms").alias("avg_infer_ms"),
        F.max("infer_ms").alias("max_infer_ms"),
    )
    return agg.where(F.col("n_answered") > 0).select(
        "client_id",
        F.col("first.frame_id").alias("first_frame_id"),
        F.col("first.total_ms").alias("first_round_trip_ms"),
        "n_answered", "avg_infer_ms", "max_infer_ms",
    )


def approx_inference_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 inference time per model version and UTC day (rank error <= n/accuracy)."""
    rows = FR.latency_rows(load(spark, data_dir, "camera_frames"), load(spark, data_dir, "detector_outputs"))
    q = F.percentile_approx("infer_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        rows.where(F.col("infer_ms").isNotNull())
        .groupBy("model_version", utc_date("infer_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("model_version", "day", "n",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


# --- preprocessing and scoring ----------------------------------------------------------------

MODEL_HEIGHT = 320
MODEL_WIDTH = 320


def accepted_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames, _ = FR.validate_frames(load(spark, data_dir, "camera_frames"))
    return frames


def preprocess_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted JPEG frames decoded, resized to the model input and scaled to 0..1.

    Payloads that cannot hold a picture are not landed as files.
    """
    from tessera.operators.images import holds_picture, preprocess

    out = out_dir_for(spark, "preprocess_frames", out_dir)
    frames = accepted_frames(spark, data_dir).withColumn("content", F.when(holds_picture(), F.col("content")))
    pre = preprocess(spark, frames, os.path.join(out, "landed"), MODEL_HEIGHT, MODEL_WIDTH)
    return write_table(pre, os.path.join(out, "preprocessed"))


def camera_image_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status, size and colour levels of every stored camera picture."""
    from tessera.operators.images import check_images

    out = out_dir_for(spark, "camera_image_check_job", out_dir)
    checked = check_images(load(spark, data_dir, "frame_images"), os.path.join(out, "landed"))
    return write_table(checked, os.path.join(out, "checked"))


def score_frames_model(spark: SparkSession, data_dir: str, make_predict_fn=None,
                       out_dir: str | None = None) -> DataFrame:
    """Raw detector tensors for every preprocessed frame (null where decoding failed).

    Without a caller model the deterministic strip-brightness stand-in is used.
    """
    from tessera.operators.images import score, strip_brightness_detector

    pre = preprocess_frames(spark, data_dir, out_dir)
    fn = make_predict_fn or strip_brightness_detector(MODEL_HEIGHT, MODEL_WIDTH)
    return score(pre, fn, MODEL_HEIGHT * MODEL_WIDTH * 3, model_version="strip-brightness")
