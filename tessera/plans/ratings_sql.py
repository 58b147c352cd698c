"""DuckDB statements stating what the rating jobs return, used as test oracles.

Each constant runs over views named after the raw tables (``ratings``,
``movies``) and returns the same columns as the job of the same name.
"""

CURRENT_RATINGS = """
    SELECT user_id, movie_id, rating, rated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                     ORDER BY rated_at DESC, rating DESC) AS rn
        FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""


def bucket_sql(seed: int, *cols: str) -> str:
    """md5 key bucket 0..99 in DuckDB syntax."""
    key = " || ':' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT % 100)"


RATINGS_LOAD_VALIDATED = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
  AND rating * 2 = floor(rating * 2) AND user_id > 0 AND movie_id > 0
"""

RATINGS_UPSERT_LATEST = CURRENT_RATINGS

RATINGS_SAMPLE = f"""
SELECT * FROM ({CURRENT_RATINGS}) WHERE {bucket_sql(42, 'user_id', 'movie_id')} < 20
"""

RATINGS_SPLIT = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN {bucket_sql(123, 'user_id', 'movie_id')} < 80 THEN 'train' ELSE 'test' END AS split
FROM ({CURRENT_RATINGS})
"""

RATINGS_WITH_MOVIES = f"""
SELECT c.user_id, c.movie_id, c.rating, c.rated_at, m.title, m.genres
FROM ({CURRENT_RATINGS}) c LEFT JOIN movies m USING (movie_id)
"""

RATING_DUPLICATE_REPORT = """
SELECT user_id, movie_id, count(*) AS n_rows,
       count(DISTINCT struct_pack(r := rating, t := rated_at)) AS n_distinct_rows,
       count(DISTINCT rating) AS n_values
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1
"""

ITEM_RATING_VECTORS = f"""
SELECT movie_id, count(*) AS n_users, sqrt(sum(rating * rating)) AS norm,
       list(struct_pack(user_id := user_id, rating := rating) ORDER BY user_id) AS ratings
FROM ({CURRENT_RATINGS}) GROUP BY movie_id
"""

_SIMILARITY = """
    norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM {src} GROUP BY movie_id),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS neighbor_id, sum(a.rating * b.rating) AS dot, count(*) AS n_common
        FROM {src} a JOIN {src} b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id),
    sim AS (
        SELECT p.movie_id, p.neighbor_id, p.dot / (na.norm * nb.norm) AS similarity, p.n_common
        FROM pairs p JOIN norms na ON na.movie_id = p.movie_id JOIN norms nb ON nb.movie_id = p.neighbor_id)
"""

ITEM_COSINE_SIMILARITY = f"""
WITH cur AS ({CURRENT_RATINGS}), {_SIMILARITY.format(src='cur')}
SELECT movie_id, neighbor_id, similarity, n_common FROM sim
"""

ITEM_TOP_K_NEIGHBORS = f"""
WITH cur AS ({CURRENT_RATINGS}), {_SIMILARITY.format(src='cur')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank FROM sim)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM ranked WHERE rank <= 5
"""

ITEM_TOP_K_NEIGHBORS_ZERO_FILL = f"""
WITH cur AS ({CURRENT_RATINGS}), {_SIMILARITY.format(src='cur')},
rated AS (SELECT DISTINCT movie_id FROM cur),
cand AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, coalesce(s.similarity, 0.0) AS similarity
    FROM rated a JOIN rated b ON a.movie_id <> b.movie_id
    LEFT JOIN sim s ON s.movie_id = a.movie_id AND s.neighbor_id = b.movie_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank FROM cand)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity FROM ranked WHERE rank <= 5
"""

_SPLIT_CTES = f"""
    cur AS ({CURRENT_RATINGS}),
    train AS (SELECT * FROM cur WHERE {bucket_sql(123, 'user_id', 'movie_id')} < 80),
    test AS (SELECT * FROM cur WHERE {bucket_sql(123, 'user_id', 'movie_id')} >= 80),
    {_SIMILARITY.format(src='train')},
    nbr AS (SELECT movie_id, neighbor_id, similarity FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id
                ORDER BY round(similarity, 9) DESC, neighbor_id) AS rank FROM sim) WHERE rank <= 5),
    rows AS (
        SELECT t.user_id, t.movie_id, t.rating, n.neighbor_id, n.similarity, tr.rating AS neighbor_rating
        FROM test t LEFT JOIN nbr n ON n.movie_id = t.movie_id
        LEFT JOIN train tr ON tr.user_id = t.user_id AND tr.movie_id = n.neighbor_id),
    preds AS (
        SELECT user_id, movie_id, rating,
               sum(CASE WHEN neighbor_rating IS NOT NULL THEN similarity * neighbor_rating END)
               / sum(CASE WHEN neighbor_rating IS NOT NULL THEN similarity END) AS prediction
        FROM rows GROUP BY user_id, movie_id, rating)
"""

TEST_NEIGHBOR_RATINGS = f"""
WITH {_SPLIT_CTES}
SELECT user_id, movie_id, rating, neighbor_id, similarity, neighbor_rating FROM rows
"""

ITEM_KNN_RECOMMENDER_JOB = f"""
WITH {_SPLIT_CTES}
SELECT user_id, movie_id, rating, prediction FROM preds
"""

KNN_RATING_ERROR = f"""
WITH {_SPLIT_CTES}
SELECT count(*) AS n_test, count(prediction) AS n_predicted,
       avg((prediction - rating) ^ 2) AS mse, sqrt(avg((prediction - rating) ^ 2)) AS rmse,
       count(prediction) / count(*) AS coverage
FROM preds
"""

KNN_PREDICTION_ITEM_GRAIN = f"""
WITH {_SPLIT_CTES}
SELECT movie_id, arg_min(rating, user_id) AS true_rating,
       sum(CASE WHEN neighbor_rating IS NOT NULL THEN similarity * neighbor_rating END)
         / sum(similarity) AS prediction,
       count(DISTINCT user_id) AS n_test
FROM rows GROUP BY movie_id
"""

USER_MOVIE_LISTS = f"""
WITH cur AS ({CURRENT_RATINGS}),
s AS (SELECT *, {bucket_sql(123, 'user_id', 'movie_id')} < 80 AS is_train FROM cur)
SELECT user_id,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (WHERE is_train), []) AS train_movies,
       coalesce(list(movie_id ORDER BY movie_id) FILTER (WHERE NOT is_train), []) AS test_movies
FROM s GROUP BY user_id
"""

POPULARITY_RANKING_PRECISION = f"""
WITH cur AS ({CURRENT_RATINGS}),
train AS (SELECT * FROM cur WHERE {bucket_sql(123, 'user_id', 'movie_id')} < 80),
test AS (SELECT * FROM cur WHERE {bucket_sql(123, 'user_id', 'movie_id')} >= 80),
pop AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS pos
        FROM train GROUP BY movie_id QUALIFY pos <= 100),
users AS (SELECT user_id FROM train INTERSECT SELECT user_id FROM test),
truth AS (SELECT t.user_id, t.movie_id, count(*) OVER (PARTITION BY t.user_id) AS n
          FROM test t JOIN users USING (user_id)),
ks AS (SELECT DISTINCT user_id, n, unnest(range(1, n + 1)) AS k FROM truth),
prec AS (
    SELECT ks.user_id, ks.n, ks.k,
           (SELECT count(*) FROM truth t JOIN pop p ON p.movie_id = t.movie_id
            WHERE t.user_id = ks.user_id AND p.pos <= ks.k) / ks.k AS p_at_k
    FROM ks)
SELECT p.user_id, p.n AS n_truth,
       (SELECT count(*) FROM truth t JOIN pop q ON q.movie_id = t.movie_id WHERE t.user_id = p.user_id) AS hits,
       avg(p.p_at_k) AS mean_precision
FROM prec p GROUP BY p.user_id, p.n
"""

MOVIE_RATING_STATS = f"""
SELECT c.movie_id, m.title, count(*) AS n_ratings, avg(c.rating) AS avg_rating,
       stddev_samp(c.rating) AS stddev_rating, min(c.rated_at) AS first_rated, max(c.rated_at) AS last_rated
FROM ({CURRENT_RATINGS}) c LEFT JOIN movies m USING (movie_id)
GROUP BY c.movie_id, m.title
"""

GENRE_RATING_STATS = f"""
WITH cur AS ({CURRENT_RATINGS}),
g AS (SELECT DISTINCT movie_id, trim(unnest(string_split(genres, '|'))) AS genre FROM movies),
mg AS (SELECT * FROM g WHERE genre <> '')
SELECT mg.genre, count(*) AS n_ratings, count(DISTINCT c.movie_id) AS n_movies,
       count(DISTINCT c.user_id) AS n_users, avg(c.rating) AS avg_rating
FROM cur c JOIN mg USING (movie_id) GROUP BY mg.genre
"""

USER_ACTIVITY_STATS = f"""
WITH cur AS ({CURRENT_RATINGS}),
raw AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
span AS (SELECT user_id, min(rated_at) AS first_rated, max(rated_at) AS last_rated FROM raw GROUP BY user_id),
rer AS (SELECT user_id, count(*) AS n_rerated FROM (
          SELECT user_id, movie_id FROM raw GROUP BY user_id, movie_id
          HAVING count(DISTINCT struct_pack(r := rating, t := rated_at)) >= 2) GROUP BY user_id),
agg AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
               avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
        FROM cur GROUP BY user_id)
SELECT a.user_id, a.n_ratings, a.avg_rating, a.half_star_share, s.first_rated, s.last_rated,
       coalesce(r.n_rerated, 0) AS n_rerated
FROM agg a JOIN span s USING (user_id) LEFT JOIN rer r USING (user_id)
"""

MONTHLY_RATING_TREND = """
WITH ev AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ev GROUP BY 1
"""

ITEM_NEIGHBOR_RECOMMENDATIONS = f"""
WITH cur AS ({CURRENT_RATINGS}), {_SIMILARITY.format(src='cur')},
nbr AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS place FROM sim)
    WHERE place <= 5),
predicted AS (
    SELECT c.user_id, n.movie_id, sum(n.similarity * c.rating) / sum(n.similarity) AS prediction
    FROM cur c JOIN nbr n ON n.neighbor_id = c.movie_id
    WHERE NOT EXISTS (SELECT 1 FROM cur o WHERE o.user_id = c.user_id AND o.movie_id = n.movie_id)
    GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS rank FROM predicted)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction FROM ranked WHERE rank <= 100
"""

RATING_HISTORY_FEATURES = f"""
WITH cur AS ({CURRENT_RATINGS}),
given AS (SELECT user_id, movie_id, rated_at, max(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
held AS (SELECT *, lead(rated_at) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at) AS until FROM given),
u AS (SELECT c.user_id, c.movie_id, count(h.rating) AS user_n, avg(h.rating) AS user_avg,
             max(h.rating) FILTER (h.movie_id = c.movie_id) AS previous_rating
      FROM cur c LEFT JOIN held h ON h.user_id = c.user_id AND h.rated_at < c.rated_at AND coalesce(h.until >= c.rated_at, true)
      GROUP BY ALL),
m AS (SELECT c.user_id, c.movie_id, count(h.rating) AS movie_n, avg(h.rating) AS movie_avg
      FROM cur c LEFT JOIN held h ON h.movie_id = c.movie_id AND h.rated_at < c.rated_at AND coalesce(h.until >= c.rated_at, true)
      GROUP BY ALL)
SELECT cur.user_id, cur.movie_id, rated_at, rating, user_n, user_avg, movie_n, movie_avg, previous_rating
FROM cur JOIN u USING (user_id, movie_id) JOIN m USING (user_id, movie_id)
"""
