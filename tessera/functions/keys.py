"""Portable key-hash buckets for sampling, splitting and fold assignment.

``randomSplit`` and ``sample`` depend on partitioning, so the same data read
with another layout lands rows in other splits.  A bucket computed from the
row's key alone is stable across layouts, across engines, and for a key seen
again in a later batch:

    bucket = int(first 8 hex digits of md5('<seed>:<key1>:<key2>...')) mod n
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(seed: int | str, *keys: str | Column, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of the md5 of ``seed:key1:key2...`` (ids as decimal text)."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_label(seed: int | str, *keys: str | Column, train_percent: int = 80) -> Column:
    """'train' when the key's bucket is below ``train_percent``, else 'test'."""
    return F.when(key_bucket(seed, *keys) < train_percent, F.lit("train")).otherwise(F.lit("test"))
