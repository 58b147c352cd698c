"""Streaming upsert of rating rows into a current-ratings table.

Each micro-batch stores its latest row per key under its batch id.  Every
``compact_every`` batches the sink also writes a snapshot of the whole current
table (the previous snapshot merged with the batches since), again under the
batch id, so readers merge one snapshot with a bounded number of recent
batches.  Snapshots and batches are pure functions of the batch folders, so a
replayed batch rewrites identical files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ratings import COLUMNS, latest_per_key, merge_latest
from tessera.plans.common import out_dir_for
from tessera.sources.tables import RATINGS
from tessera.streaming.common import (
    batch_ids,
    batch_path,
    read_batches,
    run_until_caught_up,
    stream_table,
    write_batch,
)

COMPACT_EVERY = 10


def current_table(spark: SparkSession, root: str, snapshots: str | None = None,
                  upto: int | None = None) -> DataFrame:
    """Current ratings as of batch ``upto`` (default: all batches)."""
    base_id = -1
    base = spark.createDataFrame([], RATINGS)
    if snapshots:
        ids = [i for i in batch_ids(spark, snapshots) if upto is None or i <= upto]
        if ids:
            base_id = ids[-1]
            base = spark.read.schema(RATINGS).parquet(batch_path(snapshots, base_id))
    changes = read_batches(spark, root, RATINGS).where(F.col("batch_id") > base_id)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    return merge_latest(base, changes.select(*COLUMNS))


def upsert_sink(spark: SparkSession, root: str, snapshots: str, compact_every: int = COMPACT_EVERY):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch.select(*COLUMNS)), root, batch_id)
        if (batch_id + 1) % compact_every == 0:
            snapshot = current_table(spark, root, snapshots, upto=batch_id)
            write_batch(snapshot, snapshots, batch_id)

    return sink


def run_ratings_upsert(spark: SparkSession, source: DataFrame, out_dir: str,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    root = os.path.join(out_dir, "changes")
    snapshots = os.path.join(out_dir, "snapshots")
    run_until_caught_up(source, upsert_sink(spark, root, snapshots, compact_every), os.path.join(out_dir, "_checkpoint"))
    return current_table(spark, root, snapshots)


def ratings_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir_for(spark, "ratings_stream_upsert", out_dir)
    return run_ratings_upsert(spark, stream_table(spark, data_dir, "ratings"), out)
