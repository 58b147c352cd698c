"""Frame preprocessing and batched model scoring.

Spark's image source decodes JPEG (and PNG) files on the executors with the
JVM's codecs, so accepted frames are first landed as one file each in a
shared folder.  Resizing and scaling then run on Arrow batches with
NumPy: decode happens once per frame, in parallel, and nothing passes
through the driver.  Scoring uses ``predict_batch_udf``, which loads the
caller's model once per Python worker and feeds it batches of frames.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.frames import is_jpeg, spread, unique_frames

#: Subfolders over which landed pictures are dealt.
FOLDERS = 1000
#: Landed pictures that are read at once, as the driver lists every file of a read.
FILES_AT_ONCE = 50_000
#: Scaled pictures that a batch holds; one takes over a megabyte.
SCALED_AT_ONCE = 64
#: Markers of which every JPEG has one before its size: all kinds of frames.
FRAME_HEADERS = [bytes([0xFF, kind]) for kind in range(0xC0, 0xD0) if kind not in (0xC4, 0xC8, 0xCC)]
#: Marker before a JPEG's compressed pixels.
SCAN = bytes([0xFF, 0xDA])

PREPROCESSED = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("decoded", T.BooleanType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])


def holds_picture(content: str = "content") -> Column:
    """Whether a JPEG has the markers without which no codec can read it."""
    return F.contains(content, F.lit(SCAN)) & reduce(or_, [F.contains(content, F.lit(header)) for header in FRAME_HEADERS])


def _place(frame_id: int) -> int:
    """Subfolder of a picture; ids with a common factor are dealt evenly too."""
    return (frame_id * 0x9E3779B97F4A7C15 >> 32) % FOLDERS


def _writer(folder: str):
    """Write each payload to ``<folder>/<place>/<id>.jpg`` and return the places.

    File names depend only on the frame id, so repeated rows and retried tasks
    rewrite the same files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            places = [_place(frame_id) for frame_id in batch.column(0).to_pylist()]
            for place, frame_id, content in zip(places, *(c.to_pylist() for c in batch.columns), strict=True):
                filesystem.create_dir(f"{root}/{place}")
                with filesystem.open_output_stream(f"{root}/{place}/{frame_id}.jpg") as out:
                    out.write(content)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64())], names=["place"])

    return write


def _groups(files: dict[int, int]) -> list[list[int]]:
    """Places in groups of at most ``FILES_AT_ONCE`` files, or of one place."""
    groups, held = [], 0
    for place, n in sorted(files.items()):
        if not groups or held + n > FILES_AT_ONCE:
            groups.append([])
            held = 0
        groups[-1].append(place)
        held += n
    return groups


def _pictures(spark: SparkSession, folders: list[str]) -> DataFrame:
    images = spark.read.format("image").option("dropInvalid", True).option("ignoreCorruptFiles", True).load(folders)
    frame_id = F.regexp_extract("image.origin", r"/(-?\d+)\.jpg$", 1).cast("long")
    return images.select(frame_id.alias("frame_id"), "image.height", "image.width", "image.nChannels", "image.data")


def from_pictures(frames: DataFrame, folder: str, measure: Callable, schema: T.StructType | str) -> DataFrame:
    """What ``measure`` makes of every payload that the JVM's codecs can read.

    ``measure`` gets batches of frame_id, height, width, nChannels and data.
    Payloads are landed as files for Spark's image source.  A damaged one is left
    out, without any effect on the others.  Many files are read group by group,
    and only what ``measure`` returns is kept of each.
    """
    spark, folder = frames.sparkSession, os.path.join(folder, uuid.uuid4().hex)
    rows = spread(frames.where("content IS NOT NULL").select("frame_id", "content"), "frame_id")
    files = {r.place: r["count"] for r in rows.mapInArrow(_writer(folder), "place long").groupBy("place").count().collect()}
    if not files:
        return spark.createDataFrame([], schema)
    groups = _groups(files)
    for places in groups:
        measured = _pictures(spark, [f"{folder}/{place}" for place in places]).mapInPandas(measure, schema)
        if len(groups) == 1:
            return measured
        measured.write.mode("append").parquet(f"{folder}/measured")
    return spark.read.parquet(f"{folder}/measured")


def bilinear_resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an (h, w, c) array to (height, width, c) by bilinear interpolation, aspect not kept."""
    h, w = img.shape[:2]
    ys = (np.arange(height) + 0.5) * h / height - 0.5
    xs = (np.arange(width) + 0.5) * w / width - 0.5
    ys = np.clip(ys, 0, h - 1)
    xs = np.clip(xs, 0, w - 1)
    y0 = np.floor(ys).astype(int)
    x0 = np.floor(xs).astype(int)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    wy = (ys - y0)[:, None, None]
    wx = (xs - x0)[None, :, None]
    f = img.astype(np.float32)
    top = f[y0][:, x0] * (1 - wx) + f[y0][:, x1] * wx
    bottom = f[y1][:, x0] * (1 - wx) + f[y1][:, x1] * wx
    return top * (1 - wy) + bottom * wy


def _to_rgb(data: bytes, h: int, w: int, channels: int) -> np.ndarray:
    arr = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(channels))
    if channels == 1:
        return np.repeat(arr, 3, axis=2)
    return arr[:, :, 2::-1] if channels >= 3 else np.repeat(arr[:, :, :1], 3, axis=2)


def _scaler(height: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (batch[at:at + SCALED_AT_ONCE] for batch in batches for at in range(0, len(batch), SCALED_AT_ONCE)):
            shapes, pixels, decoded = [], [], []
            for h, w, c, data in zip(pdf["height"], pdf["width"], pdf["nChannels"], pdf["data"]):
                if data is None or len(data) != h * w * c:
                    decoded.append(False)
                    shapes.append(None)
                    pixels.append(None)
                    continue
                rgb = _to_rgb(data, h, w, c)
                scaled = bilinear_resize(rgb, height, width) / 255.0
                decoded.append(True)
                shapes.append([1, height, width, 3])
                pixels.append(scaled.astype(np.float32).ravel())
            yield pd.DataFrame({
                "frame_id": pdf["frame_id"].astype("int64"), "decoded": decoded, "shape": shapes, "pixels": pixels,
            })

    return run


def preprocess(spark: SparkSession, frames: DataFrame, folder: str, height: int = 320,
               width: int = 320) -> DataFrame:
    """Decode frames to RGB, resize to height x width and scale to 0..1.

    One row per frame; frames the codec cannot read get ``decoded`` false and
    null pixels instead of failing the job.
    """
    scaled = from_pictures(frames, folder, _scaler(height, width), PREPROCESSED)
    return frames.select("frame_id").join(scaled, "frame_id", "left").select(
        "frame_id", F.coalesce("decoded", F.lit(False)).alias("decoded"), "shape", "pixels")


def _mean_colours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        means = [_to_rgb(data, h, w, c).mean(axis=(0, 1)) / 255 for h, w, c, data in zip(
            pdf["height"], pdf["width"], pdf["nChannels"], pdf["data"])]
        colours = pd.DataFrame(np.reshape(means, (-1, 3)), columns=["red", "green", "blue"])
        yield pd.concat([pdf[["frame_id", "width", "height"]].reset_index(drop=True), colours], axis=1)


def check_images(images: DataFrame, folder: str) -> DataFrame:
    """Whether each stored picture can be decoded, and its size and mean colours between 0 and 1.

    ``status`` is 'not_jpeg', 'damaged' or 'ok'; only the last has a size and colours.
    """
    rows = unique_frames(images.select("frame_id", "client_id", "ts", is_jpeg().alias("jpeg")))
    seen = from_pictures(images.where(is_jpeg()), folder, _mean_colours,
                         "frame_id long, width int, height int, red double, green double, blue double")
    status = F.when(~F.col("jpeg"), "not_jpeg").when(F.col("width").isNull(), "damaged").otherwise("ok")
    return rows.join(seen, "frame_id", "left").select(
        "frame_id", "client_id", "ts", status.alias("status"), "width", "height", "red", "green", "blue")


def score(frames: DataFrame, make_predict_fn: Callable, input_size: int, batch_size: int = 16,
          model_version: str = "caller-model", channels: int = 8, anchors: int = 32) -> DataFrame:
    """Apply a caller-supplied detector to every decoded frame in batches.

    ``make_predict_fn()`` returns a function mapping a (batch, input_size)
    float array to (batch, channels * anchors) outputs; it is called once per
    Python worker.  Frames that were not decoded keep a null tensor.
    """
    udf = predict_batch_udf(
        make_predict_fn,
        return_type=T.ArrayType(T.FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[input_size]],
    )
    decoded = frames.where(F.col("decoded"))
    scored = decoded.select("frame_id", udf(F.col("pixels")).alias("tensor"))
    shape = F.array(F.lit(1), F.lit(channels), F.lit(anchors))
    return frames.select("frame_id").join(scored, "frame_id", "left").select(
        "frame_id", F.lit(model_version).alias("model_version"), shape.alias("shape"), "tensor"
    )


def strip_brightness_detector(height: int, width: int, channels: int = 8, anchors: int = 32):
    """A deterministic stand-in detector for pipelines without trained weights.

    Each anchor is a vertical strip of the frame; its box is the strip, its
    confidence the strip's mean brightness and its class the brightest RGB
    channel.  It says nothing about objects; it only exercises the scoring path.
    """
    def make_predict_fn():
        edges = np.linspace(0, width, anchors + 1).astype(int)

        def predict(batch: np.ndarray) -> np.ndarray:
            imgs = batch.reshape(-1, height, width, 3)
            out = np.zeros((imgs.shape[0], channels, anchors), dtype=np.float32)
            for a in range(anchors):
                strip = imgs[:, :, edges[a]:max(edges[a + 1], edges[a] + 1), :]
                means = strip.mean(axis=(1, 2))
                out[:, 0, a] = 0.0
                out[:, 1, a] = edges[a] / width
                out[:, 2, a] = 1.0
                out[:, 3, a] = edges[a + 1] / width
                out[:, 4, a] = means.mean(axis=1)
                out[:, 5, a] = means.argmax(axis=1)
            return out.reshape(imgs.shape[0], channels * anchors)

        return predict

    return make_predict_fn
