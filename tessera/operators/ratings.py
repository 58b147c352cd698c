"""Rating-table operators: validation, current ratings, upserts, sampling and splits.

A *current rating* is the latest non-null rating of each (user, movie): the
row with the greatest ``rated_at`` wins and a tie goes to the higher rating.
Taking the maximum of the struct ``(rated_at, rating)`` expresses exactly that
order, is associative and idempotent, and is computed with a partial
aggregate before the shuffle, so repeated rows and re-ratings collapse on the
map side.  Because the merge is a max it can be applied to any batching of the
input, in any order, any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import key_bucket, split_label

KEY = ["user_id", "movie_id"]
COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def latest_per_key(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per key: greatest rated_at, ties to the higher rating; null ratings ignored."""
    key = key or KEY
    latest = (
        rows.where(F.col("rating").isNotNull())
        .groupBy(*key)
        .agg(F.max(F.struct("rated_at", "rating")).alias("_latest"))
    )
    return latest.select(*key, F.col("_latest.rating").alias("rating"), F.col("_latest.rated_at").alias("rated_at"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings: user_id, movie_id, rating, rated_at, one row per (user, movie)."""
    return latest_per_key(ratings.select(*COLUMNS))


def merge_latest(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``current`` (one row per key); re-applying the same rows changes nothing.

    Only keys present in the changes are re-aggregated.  The rest of the
    current table passes through an anti-join on the changed keys, which the
    optimiser broadcasts when a change batch is small, so a small upsert
    never reshuffles the whole table.
    """
    delta = latest_per_key(changes.select(*COLUMNS))
    keys = delta.select(*KEY)
    untouched = current.select(*COLUMNS).join(keys, KEY, "left_anti")
    touched = current.select(*COLUMNS).join(keys, KEY, "left_semi").unionByName(delta)
    return untouched.unionByName(latest_per_key(touched))


def rating_problem() -> F.Column:
    """Reason text for an invalid raw rating row, null when the row is valid."""
    r = F.col("rating")
    return (
        F.when(r.isNull(), F.lit("null rating"))
        .when(r.isNaN(), F.lit("rating is NaN"))
        .when((r < 0.5) | (r > 5.0), F.lit("rating out of range"))
        .when((r * 2) != F.floor(r * 2), F.lit("rating not a half step"))
        .when(F.col("user_id").isNull() | (F.col("user_id") <= 0), F.lit("user_id not positive"))
        .when(F.col("movie_id").isNull() | (F.col("movie_id") <= 0), F.lit("movie_id not positive"))
    )


def validate_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, quarantined with a ``reason``); nothing is deduplicated."""
    tagged = ratings.select(*COLUMNS).withColumn("reason", rating_problem())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def duplicate_report(ratings: DataFrame) -> DataFrame:
    """Keys with more than one raw row: row count, distinct rows and distinct values.

    A struct of the two value columns is never null itself, so rows that hold
    nulls still count, and equal nulls count once.
    """
    return (
        ratings.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("rating", "rated_at")).alias("n_distinct_rows"),
            F.count_distinct(F.col("rating")).alias("n_values"),
        )
        .where(F.col("n_rows") > 1)
    )


def sample_by_key(df: DataFrame, percent: int = 20, seed: int = 42, keys: list[str] | None = None) -> DataFrame:
    """Keep rows whose key bucket is below ``percent``: reproducible for any partitioning."""
    return df.where(key_bucket(seed, *(keys or KEY)) < percent)


def split_by_key(df: DataFrame, seed: int = 123, keys: list[str] | None = None, train_percent: int = 80) -> DataFrame:
    """Add ``split`` = 'train' / 'test' from the key hash."""
    return df.withColumn("split", split_label(seed, *(keys or KEY), train_percent=train_percent))


def train_test(df: DataFrame, seed: int = 123, keys: list[str] | None = None, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of a key-hash split."""
    bucket = key_bucket(seed, *(keys or KEY))
    return df.where(bucket < train_percent), df.where(bucket >= train_percent)
