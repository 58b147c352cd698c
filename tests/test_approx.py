"""Approximate jobs stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.similarity import approximate_top_k, neighbor_recall
from tessera.plans import frames as fj
from tessera.plans import ratings as rj
from tessera.plans import tags as tj
from tessera.sources.tables import read_table


def test_distinct_raters_bounds(spark, sf001):
    approx = {r.movie_id: r.approx_users for r in rj.approx_distinct_raters(spark, sf001).collect()}
    rows = read_table(spark, sf001, "ratings").where(F.col("rating").isNotNull())
    exact = {r.movie_id: r.n for r in rows.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    within = sum(abs(approx[m] - e) <= 0.05 * e for m, e in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(approx[m] >= 1 for m in approx)
    assert all(abs(approx[m] - e) <= 1 for m, e in exact.items() if e < 100)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks) or (n < 100 and values[target - 1] == got)


def test_rating_quantile_ranks(spark, sf001):
    got = {r.movie_id: r for r in rj.approx_movie_rating_quantiles(spark, sf001).collect()}
    values = {}
    for r in rj.current(spark, sf001).select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for m, vals in values.items():
        assert got[m].n == len(vals)
        assert _rank_ok(vals, 0.5, got[m].p50) and _rank_ok(vals, 0.9, got[m].p90)


def test_inference_quantile_ranks(spark, sf001):
    got = {(r.model_version, r.day): r for r in fj.approx_inference_time_quantiles(spark, sf001).collect()}
    lat = fj.frame_latency(spark, sf001).where("infer_ms IS NOT NULL")
    from tessera.operators.frames import latency_rows

    rows = latency_rows(read_table(spark, sf001, "camera_frames"), read_table(spark, sf001, "detector_outputs"))
    groups = {}
    for r in rows.where("infer_ms IS NOT NULL").select("model_version", F.to_date("infer_start").alias("d"), "infer_ms").collect():
        groups.setdefault((r.model_version, r.d), []).append(r.infer_ms)
    assert lat.count() == sum(len(v) for v in groups.values())
    for key, vals in groups.items():
        g = got[key]
        assert g.n == len(vals)
        assert _rank_ok(vals, 0.5, g.p50) and _rank_ok(vals, 0.95, g.p95) and _rank_ok(vals, 0.99, g.p99)


def test_heavy_tag_counts(spark, sf001):
    exact = {r.tag: r.n_questions for r in tj.tag_counts(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r.tag: r.approx_questions for r in tj.approx_tag_counts(spark, sf001).collect()}
    for tag, c in exact.items():
        if c >= 0.001 * total:
            assert tag in got
        if c < 0.0005 * total:
            assert tag not in got
    assert all(abs(got[t] - exact[t]) <= 0.0005 * total for t in got)


@pytest.mark.parametrize("full_norm", [70.0, 30.0])
def test_approximate_neighbour_recall(spark, sf001, full_norm):
    """The lower norm samples the popular movies, as a catalogue with thousands of raters per movie would."""
    cur = rj.current(spark, sf001)
    approx = approximate_top_k(cur, 5, full_norm)
    recall = neighbor_recall(approx, rj.item_top_k_neighbors(spark, sf001)).first()
    assert recall.n_compared > 100 and recall.recall >= 0.9
    sims = {(r.movie_id, r.neighbor_id): r.similarity for r in rj.item_cosine_similarity(spark, sf001).collect()}
    for r in approx.collect():
        assert math.isclose(sims[(r.movie_id, r.neighbor_id)], r.similarity, rel_tol=1e-9)


def test_recall_is_recorded_with_each_run(spark, sf0001, tmp_path):
    table = f"{tmp_path}/recall"
    row = rj.approx_item_neighbors_recall(spark, sf0001, table).first()
    rj.approx_item_neighbors_recall(spark, sf0001, table)
    kept = spark.read.parquet(table)
    assert kept.count() == 2 and kept.select("n_movies", "n_compared", "n_found", "recall").distinct().collect() == [row]
    exact = rj.item_top_k_neighbors(spark, sf0001)
    assert row.n_movies == rj.current(spark, sf0001).select("movie_id").distinct().count()
    assert row.n_compared == exact.where("rank = 5").count() and 0.9 <= row.recall <= 1


def test_recall_counts_missing_neighbours(spark):
    exact = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (2, 3), (3, 1)], "movie_id long, neighbor_id long")
    listed = spark.createDataFrame([(1, 2), (2, 3), (2, 1), (3, 1)], "movie_id long, neighbor_id long")
    assert tuple(neighbor_recall(listed, exact, 2).first()) == (2, 3, 0.75)
    assert tuple(neighbor_recall(listed, exact, 3).first()) == (0, 0, None)
