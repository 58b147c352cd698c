"""What was known about a rating's user and movie just before it was given.

Every rating is a change of two running sums: the number and the total of the
user's current ratings, and those of the movie.  A re-rating changes the total
only.  The sums are taken within days first and carried from day to day, so a movie
that everybody rates is not summed up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.frames import bucket_of
from tessera.operators.ratings import KEY


def _with_sums_before(changes: DataFrame, key: str, name: str) -> DataFrame:
    """Adds the number and mean of the ``key``'s current ratings before each change's time."""
    keys = [key, "day"]
    inside = Window.partitionBy(*keys).orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    past = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy(*keys).agg(F.sum("added").alias("added"), F.sum("change").alias("change")).select(
        *keys, F.sum("added").over(past).alias("n_past"), F.sum("change").over(past).alias("total_past"))
    n = F.coalesce("n_past", F.lit(0)) + F.coalesce("n_today", F.lit(0))
    total = F.coalesce("total_past", F.lit(0.0)) + F.coalesce("total_today", F.lit(0.0))
    return (changes.withColumn("n_today", F.sum("added").over(inside)).withColumn("total_today", F.sum("change").over(inside))
            .join(days, keys).withColumn(f"{name}_n", n).withColumn(f"{name}_avg", F.try_divide(total, n))
            .drop("n_today", "total_today", "n_past", "total_past"))


def rating_history(ratings: DataFrame) -> DataFrame:
    """Current ratings with the number and mean of the user's and the movie's ratings before, and the user's previous one.

    Only rows with a strictly earlier ``rated_at`` count.  Of rows with the same
    user, movie and time, the highest rating stands; null ratings are ignored.
    """
    given = ratings.where("rating IS NOT NULL").groupBy(*KEY, "rated_at").agg(F.max("rating").alias("rating"))
    order = Window.partitionBy(*KEY).orderBy("rated_at")
    changes = given.select(
        "*", F.lag("rating").over(order).alias("previous_rating"), F.lead("rated_at").over(order).isNull().alias("current"),
        F.unix_micros("rated_at").alias("us"), bucket_of("rated_at").alias("day"))
    changes = changes.withColumn("added", F.col("previous_rating").isNull().cast("long")).withColumn(
        "change", F.col("rating") - F.coalesce("previous_rating", F.lit(0.0)))
    known = _with_sums_before(_with_sums_before(changes, "user_id", "user"), "movie_id", "movie")
    return known.where("current").select(
        *KEY, "rated_at", "rating", "user_n", "user_avg", "movie_n", "movie_avg", "previous_rating")
