"""Item-item cosine similarity and neighbour lists over a long rating table.

The similarity of movies i and j is  sum_u r_ui * r_uj / (|r_i| * |r_j|),
summing over users who rated both, with each norm taken over *all* of that
movie's ratings.  Instead of pairing every movie with every other one, the
movies of each user are paired: only pairs that share a rater are ever formed,
and each unordered pair once (``i < j``).  The products are summed in the same
stage, so the shuffle carries one row per distinct pair per task rather than one
per shared user.  Pairs grow faster than ratings, so the number of tasks follows
the number of pairs.  A user who rated very many movies would make a huge group,
so such users are split into salts: one side's movies are dealt over them and the
other side's are copied to each, which forms every pair exactly once.  Norms are a
small aggregate that the ratings bring along.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Movies of one user that a group holds on its dealt side.
MOVIES_PER_SALT = 1000
#: Pairs of ratings by one user that a task forms, or votes for movies that it counts, on average.
PAIRS_PER_TASK = 1_000_000
#: Norm up to which the approximate neighbours compare all ratings of a movie; about 400 ratings.
FULL_NORM = 70.0


def item_rating_vectors(current: DataFrame) -> DataFrame:
    """Per movie: sorted (user_id, rating) structs, their count and the vector norm."""
    return (
        current.groupBy("movie_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"),
            F.count(F.lit(1)).alias("n_users"),
            F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"),
        )
        .select("movie_id", "n_users", "norm", "ratings")
    )


def item_norms(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))


def _pair_sums(ratings: DataFrame, movies_per_salt: int = MOVIES_PER_SALT) -> DataFrame:
    """One row for movie_a < movie_b sharing a user: dot, n_common, ``norms`` and ``whole``.

    ``norms`` is the product of both movies' ``norm``; ``whole`` holds if it does for both.
    There are as many tasks as the pairs of ratings need.  In the end a task has the pairs of
    some movies with some others, so that the best neighbours in it stand for many pairs.
    """
    rated = F.col("count").cast("double")
    pairs = ratings.groupBy("user_id").count().agg(F.sum(rated * (rated - 1) / 2)).first()[0] or 0
    side = math.ceil(math.sqrt(max(ratings.sparkSession.sparkContext.defaultParallelism, pairs / PAIRS_PER_TASK)))
    tasks = side * side
    heavy = (ratings.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / movies_per_salt).alias("salts"))
             .where("salts > 1"))
    rows = ratings.where("user_id IS NOT NULL").join(heavy, "user_id", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
    salted = rows.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))).select(
        F.pmod(F.hash("user_id", "salt"), F.lit(tasks)).alias("cell"), "user_id", "salt",
        F.struct("movie_id", "rating", "norm", "whole", (F.pmod(F.xxhash64("movie_id"), "salts") == F.col("salt")).alias("dealt")).alias("r"))
    lists = salted.repartitionById(tasks, "cell").groupBy("cell", "user_id", "salt").agg(F.collect_list("r").alias("rated"))
    a, b = F.col("a.movie_id"), F.col("b.movie_id")
    shared = (
        lists.select("cell", "rated", F.explode(F.filter("rated", lambda r: r["dealt"])).alias("a"))
        .select("cell", "a", F.explode("rated").alias("b")).where(a < b)
        .groupBy("cell", a.alias("movie_a"), b.alias("movie_b"))
        .agg(F.sum(F.col("a.rating") * F.col("b.rating")).alias("dot"), F.count(F.lit(1)).alias("n_common"),
             F.max(F.col("a.norm") * F.col("b.norm")).alias("norms"), F.bool_and(F.col("a.whole") & F.col("b.whole")).alias("whole"))
    )
    block = F.pmod(F.hash("movie_a"), F.lit(side)) * side + F.pmod(F.hash("movie_b"), F.lit(side))
    return shared.withColumn("block", block).repartitionById(tasks, "block").groupBy("block", "movie_a", "movie_b").agg(
        F.sum("dot").alias("dot"), F.sum("n_common").alias("n_common"), F.max("norms").alias("norms"), F.bool_and("whole").alias("whole"))


def pair_dot_products(current: DataFrame, movies_per_salt: int = MOVIES_PER_SALT) -> DataFrame:
    """Unordered pairs (movie_a < movie_b) sharing a user: dot product and shared-user count."""
    ratings = current.select("user_id", "movie_id", "rating", F.lit(1.0).alias("norm"), F.lit(True).alias("whole"))
    return _pair_sums(ratings, movies_per_salt).select("movie_a", "movie_b", "dot", "n_common")


def _both_orders(pairs: DataFrame, *columns: str) -> DataFrame:
    both = F.explode(F.array(
        F.struct(F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("neighbor_id")),
        F.struct(F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("neighbor_id")),
    ))
    return pairs.select(both.alias("p"), *columns).select("p.movie_id", "p.neighbor_id", *columns)


def cosine_similarity(current: DataFrame) -> DataFrame:
    """Both orders of every pair sharing a rater: movie_id, neighbor_id, similarity, n_common."""
    ratings = current.join(item_norms(current), "movie_id").select("user_id", "movie_id", "rating", "norm", F.lit(True).alias("whole"))
    return _both_orders(_pair_sums(ratings).withColumn("similarity", F.try_divide("dot", "norms")), "similarity", "n_common")


def rank_order(similarity: str = "similarity", neighbor: str = "neighbor_id"):
    """Neighbour order: similarity rounded to 9 places descending, then id ascending."""
    return [F.round(F.col(similarity), 9).desc(), F.col(neighbor).asc()]


def top_k_neighbors(similarities: DataFrame, k: int = 5) -> DataFrame:
    """The k best neighbours per movie: movie_id, rank, neighbor_id, similarity.

    ``row_number() <= k`` is planned as a window group limit, which also
    trims each partition before the shuffle, so a movie with very many
    neighbours ships at most k rows per task.
    """
    w = Window.partitionBy("movie_id").orderBy(*rank_order())
    return (
        similarities.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("movie_id", "rank", "neighbor_id", "similarity")
    )


def top_k_with_zero_fill(current: DataFrame, similarities: DataFrame, k: int = 5) -> DataFrame:
    """Neighbour lists where movies sharing no rater count as similarity 0.

    Every rated movie gets k neighbours (fewer only when fewer than k + 1
    movies are rated).  Positive neighbours rank first; the rest of the list
    is filled with the lowest-id rated movies that are neither the movie
    itself nor one of its positive neighbours.  A movie that needs fill has
    fewer than k positive neighbours, so the 2k lowest rated ids always hold
    enough fill candidates: that bounded list is the only thing brought
    together, never the pairs of all movies.
    """
    positive = top_k_neighbors(similarities.where(F.col("similarity") > 0), k)
    rated = current.select("movie_id").distinct()
    lowest = rated.orderBy("movie_id").limit(2 * k + 1)
    lowest_ids = lowest.agg(F.sort_array(F.collect_list("movie_id"))).scalar()
    found = positive.groupBy("movie_id").agg(
        F.collect_list("neighbor_id").alias("taken"), F.count(F.lit(1)).alias("n_pos")
    )
    need = (
        rated.join(found, "movie_id", "left")
        .withColumn("n_pos", F.coalesce(F.col("n_pos"), F.lit(0)))
        .withColumn("taken", F.coalesce(F.col("taken"), F.array().cast("array<bigint>")))
        .where(F.col("n_pos") < k)
        .withColumn("ids", lowest_ids)
    )
    fill = need.select(
        "movie_id",
        "n_pos",
        F.posexplode(
            F.slice(
                F.filter(
                    F.col("ids"),
                    lambda x: (x != F.col("movie_id")) & ~F.array_contains(F.col("taken"), x),
                ),
                1,
                k,
            )
        ).alias("pos", "neighbor_id"),
    )
    zero = fill.select(
        "movie_id",
        (F.col("n_pos") + F.col("pos") + 1).cast("int").alias("rank"),
        "neighbor_id",
        F.lit(0.0).alias("similarity"),
    ).where(F.col("rank") <= k)
    return positive.unionByName(zero)


def neighbor_ratings(test: DataFrame, train: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Each test rating with its movie's neighbours and the user's train rating of each.

    A test rating whose movie has no neighbour keeps one row with nulls.
    """
    user_train = train.select(
        "user_id", F.col("movie_id").alias("neighbor_id"), F.col("rating").alias("neighbor_rating")
    )
    return (
        test.select("user_id", "movie_id", "rating")
        .join(neighbors.select("movie_id", "neighbor_id", "similarity"), "movie_id", "left")
        .join(user_train, ["user_id", "neighbor_id"], "left")
        .select("user_id", "movie_id", "rating", "neighbor_id", "similarity", "neighbor_rating")
    )


def user_item_predictions(rows: DataFrame) -> DataFrame:
    """Per test rating: similarity-weighted mean over neighbours the user rated (null if none)."""
    rated = F.col("neighbor_rating").isNotNull()
    return rows.groupBy("user_id", "movie_id", "rating").agg(
        F.try_divide(
            F.sum(F.when(rated, F.col("similarity") * F.col("neighbor_rating"))),
            F.sum(F.when(rated, F.col("similarity"))),
        ).alias("prediction")
    )


def recommend_from_neighbors(current: DataFrame, neighbors: DataFrame, k: int = 100) -> DataFrame:
    """Each user's ``k`` unrated movies with the highest rating predicted from rated neighbours.

    Neighbour lists are turned round: every rating votes for the movies that list
    the rated one as a neighbour, so only movies with a rated neighbour are formed.
    The user's own ratings go into the same aggregation and strike out what is
    already rated, which saves a join.  Votes grow faster than ratings, as popular
    movies are neighbours of many, so the number of tasks follows theirs.
    """
    listings = neighbors.groupBy(F.col("neighbor_id").alias("movie_id")).agg(F.count("*").alias("listings"))
    votes = current.groupBy("movie_id").count().join(listings, "movie_id", "left").agg(
        F.sum(F.col("count").cast("double") * (1 + F.coalesce("listings", F.lit(0))))).first()[0] or 0
    tasks = max(current.sparkSession.sparkContext.defaultParallelism, math.ceil(votes / PAIRS_PER_TASK))
    listed = neighbors.select(F.col("neighbor_id").alias("rated_id"), "movie_id", "similarity")
    votes = current.select("user_id", F.col("movie_id").alias("rated_id"), "rating").join(listed, "rated_id").select(
        "user_id", "movie_id", "similarity", (F.col("similarity") * F.col("rating")).alias("weighted"), F.lit(False).alias("rated"))
    own = current.select("user_id", "movie_id", F.lit(0.0).alias("similarity"), F.lit(0.0).alias("weighted"), F.lit(True).alias("rated"))
    scored = votes.unionByName(own).repartition(tasks, "user_id").groupBy("user_id", "movie_id").agg(
        F.bool_or("rated").alias("rated"), F.try_divide(F.sum("weighted"), F.sum("similarity")).alias("prediction"))
    best = Window.partitionBy("user_id").orderBy(F.round("prediction", 9).desc(), "movie_id")
    return scored.where("NOT rated AND prediction IS NOT NULL").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("user_id", "rank", "movie_id", "prediction")


def item_grain_predictions(rows: DataFrame) -> DataFrame:
    """Pooled per-movie prediction over all its test raters.

    The denominator sums the similarity of every neighbour row, rated or not;
    the truth is the test rating of the lowest user id.
    """
    rated = F.col("neighbor_rating").isNotNull()
    per_user = rows.groupBy("movie_id", "user_id", "rating").agg(
        F.sum(F.when(rated, F.col("similarity") * F.col("neighbor_rating"))).alias("num"),
        F.sum(F.col("similarity")).alias("den"),
    )
    return per_user.groupBy("movie_id").agg(
        F.min_by("rating", "user_id").alias("true_rating"),
        F.try_divide(F.sum("num"), F.sum("den")).alias("prediction"),
        F.count(F.lit(1)).alias("n_test"),
    )


def approximate_top_k(current: DataFrame, k: int = 5, full_norm: float = FULL_NORM, candidates: int = 20) -> DataFrame:
    """Approximate top-k cosine neighbours at a cost that does not grow with the number of raters.

    A movie whose norm exceeds ``full_norm`` takes part with a share ``full_norm / norm``
    of its ratings, chosen by a hash of user and movie and weighted up accordingly.
    However many users rate two movies, only a bounded number of shared ones is
    then expected, while movies with few ratings are compared in full.  The
    ``candidates`` movies with the highest estimate are scored again over all
    ratings wherever a sample was involved, so listed similarities are exact; only
    which movies are listed is approximate.
    """
    norms = item_norms(current).withColumn("share", F.least(F.lit(1.0), full_norm / F.col("norm")))
    place = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(1 << 30)) / float(1 << 30)
    sampled = current.select("user_id", "movie_id", "rating").join(norms, "movie_id").where(place < F.col("share"))
    pairs = _pair_sums(sampled.select(
        "user_id", "movie_id", (F.col("rating") / F.col("share")).alias("rating"), "norm", (F.col("share") == 1).alias("whole")))
    scored = pairs.select("movie_a", "movie_b", F.try_divide("dot", "norms").alias("similarity"), "norms", F.col("whole").alias("exact"))
    best = Window.partitionBy("movie_id").orderBy(*rank_order())
    likely = _both_orders(scored, "similarity", "norms", "exact").withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= candidates)
    estimated = likely.where("NOT exact")
    own = current.select("movie_id", "user_id", F.col("rating").alias("own_rating"))
    other = current.select(F.col("movie_id").alias("neighbor_id"), "user_id", F.col("rating").alias("other_rating"))
    rescored = estimated.join(own, "movie_id").join(other, ["neighbor_id", "user_id"]).groupBy("movie_id", "neighbor_id", "norms").agg(
        F.sum(F.col("own_rating") * F.col("other_rating")).alias("dot")).select(
        "movie_id", "neighbor_id", F.try_divide("dot", "norms").alias("similarity"))
    return top_k_neighbors(likely.where("exact").select("movie_id", "neighbor_id", "similarity").unionByName(rescored), k)


def neighbor_recall(approximate: DataFrame, exact: DataFrame, k: int = 5) -> DataFrame:
    """One row: movies with ``k`` exact neighbours, how many of these the approximate lists hold, and the share."""
    full = exact.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") == k).select("movie_id")
    found = F.coalesce("found", F.lit(False))
    listed = approximate.select("movie_id", "neighbor_id", F.lit(True).alias("found"))
    return exact.join(full, "movie_id").join(listed, ["movie_id", "neighbor_id"], "left").agg(
        F.count_distinct("movie_id").alias("n_compared"), F.count_if(found).alias("n_found")).withColumn(
        "recall", F.try_divide(F.col("n_found").cast("double"), F.col("n_compared") * k))
