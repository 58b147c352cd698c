"""Rating-table jobs: loading, upserts, samples, splits, analytics and neighbour CF.

Every job starts from the raw ``ratings`` table of a data folder and derives
current ratings itself, so its work grows with the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_month
from tessera.functions.ranking import hit_contribution
from tessera.operators import ratings as R
from tessera.operators import similarity as S
from tessera.operators.history import rating_history
from tessera.operators.metrics import regression_metrics
from tessera.plans.common import JobResult, load, out_dir_for, write_report, write_table
from tessera.session import checkpoint_root, job_folder

SPLIT_SEED = 123
SAMPLE_SEED = 42
NEIGHBORS = 5


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_ratings(load(spark, data_dir, "ratings"))


def split_current(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    return R.train_test(current(spark, data_dir), seed=seed)


def rating_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with what was known about their user and movie just before."""
    return rating_history(load(spark, data_dir, "ratings"))


# --- loading and upserts ---------------------------------------------------------------

def run_ratings_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Validate raw rows; write valid rows and a quarantine table with reasons."""
    out = out_dir_for(spark, "ratings_load_validated", out_dir)
    valid, quarantine = R.validate_ratings(load(spark, data_dir, "ratings"))
    valid_t = write_table(valid, os.path.join(out, "valid"))
    quarantine_t = write_table(quarantine, os.path.join(out, "quarantine"))
    counts = quarantine_t.groupBy("reason").count().collect()
    report = {"valid": valid_t.count(), "quarantined": {r["reason"]: r["count"] for r in counts}}
    write_report(spark, out, report)
    return JobResult(valid_t, report, {"quarantine": quarantine_t})


def ratings_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_ratings_load(spark, data_dir).table


def ratings_upsert_latest(spark: SparkSession, data_dir: str, current_path: str | None = None) -> DataFrame:
    """Merge the ratings table into a current table (empty unless ``current_path`` is given)."""
    changes = load(spark, data_dir, "ratings")
    if current_path:
        existing = spark.read.parquet(current_path)
    else:
        existing = spark.createDataFrame([], changes.schema)
    return R.merge_latest(existing, changes)


def rating_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_report(load(spark, data_dir, "ratings"))


def ratings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sample_by_key(current(spark, data_dir), percent=20, seed=SAMPLE_SEED)


def ratings_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.split_by_key(current(spark, data_dir), seed=SPLIT_SEED).select(
        "user_id", "movie_id", "rating", "split"
    )


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = load(spark, data_dir, "movies")
    return current(spark, data_dir).join(movies, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres"
    )


# --- analytics ------------------------------------------------------------------------

def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = current(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    return stats.join(movies, "movie_id", "left").select(
        "movie_id", "title", "n_ratings", "avg_rating", "stddev_rating", "first_rated", "last_rated"
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre): split on '|', trimmed, empty parts dropped."""
    return (
        movies.select("movie_id", F.explode(F.split("genres", "\\|")).alias("genre"))
        .select("movie_id", F.trim("genre").alias("genre"))
        .where(F.col("genre") != "")
        .distinct()
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = movie_genres(load(spark, data_dir, "movies"))
    return (
        current(spark, data_dir)
        .join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = load(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
    per_key = raw.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest"),
        F.count_distinct(F.struct("rating", "rated_at")).alias("versions"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )
    rating = F.col("latest.rating")
    return per_key.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(rating).alias("avg_rating"),
        F.avg(F.when(rating != F.floor(rating), 1.0).otherwise(0.0)).alias("half_star_share"),
        F.min("first_rated").alias("first_rated"),
        F.max("last_rated").alias("last_rated"),
        F.count(F.when(F.col("versions") >= 2, 1)).alias("n_rerated"),
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    events = load(spark, data_dir, "ratings").where(F.col("rating").isNotNull()).distinct()
    return (
        events.groupBy(utc_month("rated_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )


# --- item-item collaborative filtering -------------------------------------------------

def item_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_rating_vectors(current(spark, data_dir))


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cosine_similarity(current(spark, data_dir))


def item_top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_k_neighbors(S.cosine_similarity(current(spark, data_dir)), NEIGHBORS)


def item_top_k_neighbors_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir)
    return S.top_k_with_zero_fill(cur, S.cosine_similarity(cur), NEIGHBORS)


def knn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_current(spark, data_dir)
    neighbors = S.top_k_neighbors(S.cosine_similarity(train), NEIGHBORS)
    return S.neighbor_ratings(test, train, neighbors)


def test_neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn_rows(spark, data_dir)


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_item_predictions(knn_rows(spark, data_dir)).select("user_id", "movie_id", "rating", "prediction")


def run_item_knn(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Write the user-level neighbour predictions and report their error."""
    out = out_dir_for(spark, "item_knn_recommender_job", out_dir)
    preds = write_table(knn_predictions(spark, data_dir), os.path.join(out, "predictions"))
    metrics = regression_metrics(preds, "rating", "prediction").first().asDict()
    write_report(spark, out, metrics)
    return JobResult(preds, metrics)


def item_knn_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_item_knn(spark, data_dir).table


def knn_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(knn_predictions(spark, data_dir), "rating", "prediction")


def knn_prediction_item_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_grain_predictions(knn_rows(spark, data_dir))


def item_neighbor_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 unrated movies per user, predicted from the similar movies that the user has rated."""
    out = out_dir_for(spark, "item_neighbor_recommendations_job", None)
    cur = write_table(current(spark, data_dir).select("user_id", "movie_id", "rating"), os.path.join(out, "current"))
    neighbors = write_table(S.top_k_neighbors(S.cosine_similarity(cur), NEIGHBORS), os.path.join(out, "neighbors"))
    return S.recommend_from_neighbors(cur, neighbors)


# --- ranking evaluation ------------------------------------------------------------------

def user_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = R.split_by_key(current(spark, data_dir), seed=SPLIT_SEED)
    is_train = F.col("split") == "train"
    empty = F.array().cast("array<bigint>")
    return labelled.groupBy("user_id").agg(
        F.coalesce(F.sort_array(F.collect_list(F.when(is_train, F.col("movie_id")))), empty).alias("train_movies"),
        F.coalesce(F.sort_array(F.collect_list(F.when(~is_train, F.col("movie_id")))), empty).alias("test_movies"),
    )


def list_precision(lists: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean precision of ranked lists against truth sets, both in long form.

    ``lists``: user_id, rank, movie_id.  ``truth``: user_id, movie_id.  One row per
    user in ``truth`` with n_truth, hits and mean_precision.
    """
    sized = truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_truth"))
    hits = lists.join(truth, ["user_id", "movie_id"]).join(sized, "user_id")
    scored = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(hit_contribution("rank", "n_truth")).alias("contrib"),
    )
    return sized.join(scored, "user_id", "left").select(
        "user_id",
        "n_truth",
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce(F.col("contrib"), F.lit(0.0)) / F.col("n_truth")).alias("mean_precision"),
    )


def popular_movies(train: DataFrame, n: int = 100) -> DataFrame:
    """The n movies with most train ratings, ties to the lower id, with their rank."""
    top = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "movie_id").limit(n)
    return top.select("movie_id", F.row_number().over(Window.orderBy(F.desc("n"), "movie_id")).alias("rank"))


def popularity_ranking_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-popular-100 list scored against each user's test movies.

    The list is the same for every user and holds 100 rows, so it is
    broadcast; only test rows that hit the list are joined, and the score is
    assembled from hit positions per user.
    """
    train, test = split_current(spark, data_dir)
    users = train.select("user_id").distinct()
    truth = test.select("user_id", "movie_id").join(users, "user_id", "left_semi")
    top = F.broadcast(popular_movies(train, 100))
    hits = truth.join(top, "movie_id").select("user_id", "rank", "movie_id")
    return list_precision(hits, truth)


# --- approximate dashboards ------------------------------------------------------------------

def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per movie over all non-null rating rows."""
    rows = load(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
    return rows.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_movie_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current ratings (rank error <= n/accuracy)."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        current(spark, data_dir).groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("movie_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five most similar movies per movie, with exact similarities."""
    return S.approximate_top_k(current(spark, data_dir), NEIGHBORS)


def approx_item_neighbors_recall(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Share of the exact neighbours that the approximate lists find, added to a monitoring table.

    ``table`` defaults to a folder that all runs share below the checkpoint folder.
    """
    cur = write_table(current(spark, data_dir).select("user_id", "movie_id", "rating"), job_folder(spark, "recall_ratings"))
    exact = S.top_k_neighbors(S.cosine_similarity(cur), NEIGHBORS)
    found = S.neighbor_recall(S.approximate_top_k(cur, NEIGHBORS), exact, NEIGHBORS)
    n_movies = cur.agg(F.count_distinct("movie_id")).scalar()
    row = write_table(found.select(n_movies.alias("n_movies"), "n_compared", "n_found", "recall"), job_folder(spark, "recall"))
    table = table or f"{checkpoint_root(spark)}/tessera/monitoring/item_neighbor_recall"
    row.withColumn("measured_at", F.current_timestamp()).write.mode("append").parquet(table)
    return row
