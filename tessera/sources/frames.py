"""Frames landed as files by camera clients.

Clients upload each encoded frame as ``client_id=<id>/<frame_id>_<epoch_ms>.<ext>``.
The binary-file source reads them as rows with the payload, and the ids and
capture time come from the path, so no per-file Python runs.  The same
reader works as a stream, which is how a frame service feeds the throttle
and detection jobs.  Spark's file sources skip zero-length files, so an
empty upload never appears as a frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

NAME_PATTERN = r"client_id=(\d+)/(\d+)_(\d+)\.[A-Za-z0-9]+$"


def frame_rows(files: DataFrame) -> DataFrame:
    """Binary-file rows to frame rows: frame_id, client_id, device, ts, received_at, content."""
    path = F.col("path")
    return files.select(
        F.regexp_extract(path, NAME_PATTERN, 2).cast("long").alias("frame_id"),
        F.regexp_extract(path, NAME_PATTERN, 1).cast("long").alias("client_id"),
        F.lit(None).cast("string").alias("device"),
        F.timestamp_millis(F.regexp_extract(path, NAME_PATTERN, 3).cast("long")).alias("ts"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def frame_source(spark: SparkSession, path: str, streaming: bool = False,
                 max_files: int | None = None) -> DataFrame:
    """Frames landed under ``path`` as files, in batch or as a stream."""
    if streaming:
        reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", True)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return frame_rows(reader.load(path))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return frame_rows(files)
