"""Each job against the DuckDB statement that states its result, on two data folders."""

import os

import pytest

from tessera.plans import frames as fj
from tessera.plans import frames_sql
from tessera.plans import ratings as rj
from tessera.plans import ratings_sql
from tessera.plans import tags as tj
from tessera.plans import tags_models as tm
from tessera.plans import tags_sql
from tests.compare import assert_same, duck

CASES = [
    (rj.ratings_load_validated, ratings_sql.RATINGS_LOAD_VALIDATED),
    (rj.ratings_upsert_latest, ratings_sql.RATINGS_UPSERT_LATEST),
    (rj.rating_duplicate_report, ratings_sql.RATING_DUPLICATE_REPORT),
    (rj.ratings_sample, ratings_sql.RATINGS_SAMPLE),
    (rj.ratings_split, ratings_sql.RATINGS_SPLIT),
    (rj.ratings_with_movies, ratings_sql.RATINGS_WITH_MOVIES),
    (rj.movie_rating_stats, ratings_sql.MOVIE_RATING_STATS),
    (rj.genre_rating_stats, ratings_sql.GENRE_RATING_STATS),
    (rj.user_activity_stats, ratings_sql.USER_ACTIVITY_STATS),
    (rj.monthly_rating_trend, ratings_sql.MONTHLY_RATING_TREND),
    (rj.item_rating_vectors, ratings_sql.ITEM_RATING_VECTORS),
    (rj.item_cosine_similarity, ratings_sql.ITEM_COSINE_SIMILARITY),
    (rj.item_top_k_neighbors, ratings_sql.ITEM_TOP_K_NEIGHBORS),
    (rj.item_top_k_neighbors_zero_fill, ratings_sql.ITEM_TOP_K_NEIGHBORS_ZERO_FILL),
    (rj.test_neighbor_ratings, ratings_sql.TEST_NEIGHBOR_RATINGS),
    (rj.item_knn_recommender_job, ratings_sql.ITEM_KNN_RECOMMENDER_JOB),
    (rj.knn_rating_error, ratings_sql.KNN_RATING_ERROR),
    (rj.knn_prediction_item_grain, ratings_sql.KNN_PREDICTION_ITEM_GRAIN),
    (rj.item_neighbor_recommendations_job, ratings_sql.ITEM_NEIGHBOR_RECOMMENDATIONS),
    (rj.user_movie_lists, ratings_sql.USER_MOVIE_LISTS),
    (rj.popularity_ranking_precision, ratings_sql.POPULARITY_RANKING_PRECISION),
    (rj.rating_history_features, ratings_sql.RATING_HISTORY_FEATURES),
    (tj.questions_load_dedup, tags_sql.QUESTIONS_LOAD_DEDUP),
    (tj.duplicate_question_ids, tags_sql.DUPLICATE_QUESTION_IDS),
    (tj.question_tag_lists, tags_sql.QUESTION_TAG_LISTS),
    (tj.tag_counts, tags_sql.TAG_COUNTS),
    (tj.frequent_tags, tags_sql.FREQUENT_TAGS),
    (tj.top_n_tags, tags_sql.TOP_N_TAGS),
    (tj.tag_count_histogram, tags_sql.TAG_COUNT_HISTOGRAM),
    (tj.question_clean_tokens, tags_sql.QUESTION_CLEAN_TOKENS),
    (tj.tag_training_set_job, tags_sql.TAG_TRAINING_SET_JOB),
    (tj.tag_rows_per_question_tag, tags_sql.TAG_ROWS_PER_QUESTION_TAG),
    (tj.tag_cooccurrence, tags_sql.TAG_COOCCURRENCE),
    (tj.tag_score_stats, tags_sql.TAG_SCORE_STATS),
    (tj.tag_yearly_trend, tags_sql.TAG_YEARLY_TREND),
    (tm.tag_majority_baseline_metrics, tags_sql.TAG_MAJORITY_BASELINE_METRICS),
    (tm.question_vocabulary, tags_sql.QUESTION_VOCABULARY),
    (tm.question_tfidf, tags_sql.QUESTION_TFIDF),
    (fj.frame_ingest_validated, frames_sql.FRAME_INGEST_VALIDATED),
    (fj.late_frame_report, frames_sql.LATE_FRAME_REPORT),
    (fj.client_frame_stats, frames_sql.CLIENT_FRAME_STATS),
    (fj.throttle_frames, frames_sql.THROTTLE_FRAMES),
    (fj.decode_detections, frames_sql.DECODE_DETECTIONS),
    (fj.first_detection_per_frame, frames_sql.FIRST_DETECTION_PER_FRAME),
    (fj.detection_boxes_pixels, frames_sql.DETECTION_BOXES_PIXELS),
    (fj.detections_with_class_info, frames_sql.DETECTIONS_WITH_CLASS_INFO),
    (fj.frame_latency, frames_sql.FRAME_LATENCY),
    (fj.client_first_round_trip, frames_sql.CLIENT_FIRST_ROUND_TRIP),
    (fj.client_session_report, frames_sql.CLIENT_SESSION_REPORT),
    (fj.object_sightings_job, frames_sql.OBJECT_SIGHTINGS),
    (fj.detector_version_comparison, frames_sql.DETECTOR_VERSION_COMPARISON),
    (fj.detector_queue_job, frames_sql.DETECTOR_QUEUE),
    (fj.detection_stream_job_batch, frames_sql.DETECTION_STREAM_JOB),
    (fj.class_counts_per_client_hour, frames_sql.CLASS_COUNTS_PER_CLIENT_HOUR),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
