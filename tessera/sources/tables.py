"""Explicit schemas for the raw tables and a reader that never infers types.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a
data folder.  Declaring the schema up front keeps a scan from touching file
footers for inference and makes column types a fixed promise: a file with a
different type fails fast instead of silently changing downstream results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

QUESTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("owner_user_id", T.LongType()),
    T.StructField("creation_date", T.TimestampType()),
    T.StructField("closed_date", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
])

QUESTION_TAGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

CAMERA_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("device", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

DETECTOR_OUTPUTS = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("infer_start", T.TimestampType()),
    T.StructField("infer_end", T.TimestampType()),
    T.StructField("reply_sent_at", T.TimestampType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
])

FRAME_IMAGES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_SCORE_OUTPUTS = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("tensor", T.ArrayType(T.FloatType())),
])

DETECTION_CLASSES = T.StructType([
    T.StructField("class_id", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("link", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "questions": QUESTIONS,
    "question_tags": QUESTION_TAGS,
    "camera_frames": CAMERA_FRAMES,
    "detector_outputs": DETECTOR_OUTPUTS,
    "frame_images": FRAME_IMAGES,
    "class_score_outputs": CLASS_SCORE_OUTPUTS,
    "detection_classes": DETECTION_CLASSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
