"""Streams fed in several files across restarts end equal to the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tessera.plans import frames as fj
from tessera.plans import ratings as rj
from tessera.plans import tags as tj
from tessera.streaming import frames as sf
from tessera.streaming import ratings as sr
from tessera.streaming import tags as st
from tessera.streaming.common import stream_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_chunks(data_dir, name, folder, parts, sort_by=None):
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    size = (n + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def _write(paths):
    for path, chunk in paths:
        pq.write_table(chunk, path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-stream-", dir="/tmp")


def test_ratings_stream_restart(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    chunks = _land_chunks(sf001, "ratings", land, 4, sort_by=[("rated_at", "descending")])
    out = os.path.join(scratch, "out")
    _write(chunks[:2])
    sr.run_ratings_upsert(spark, stream_folder(spark, land, "ratings", max_files=1), out)
    _write(chunks[2:])
    sr.run_ratings_upsert(spark, stream_folder(spark, land, "ratings", max_files=1), out)
    final = sr.run_ratings_upsert(spark, stream_folder(spark, land, "ratings", max_files=1), out)
    assert _rows(final.select("user_id", "movie_id", "rating", "rated_at")) == _rows(
        rj.ratings_upsert_latest(spark, sf001).select("user_id", "movie_id", "rating", "rated_at")
    )


def test_ratings_stream_snapshots(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    _write(_land_chunks(sf001, "ratings", land, 5))
    out = os.path.join(scratch, "out")
    final = sr.run_ratings_upsert(spark, stream_folder(spark, land, "ratings", max_files=1), out, compact_every=2)
    assert os.path.isdir(os.path.join(out, "snapshots", "batch_id=3"))
    assert _rows(final.select("user_id", "movie_id", "rating", "rated_at")) == _rows(
        rj.ratings_upsert_latest(spark, sf001).select("user_id", "movie_id", "rating", "rated_at")
    )


def test_tag_stream_any_arrival_order(spark, sf001, scratch):
    qland, tland = os.path.join(scratch, "q"), os.path.join(scratch, "t")
    q_chunks = _land_chunks(sf001, "questions", qland, 2)
    t_chunks = _land_chunks(sf001, "question_tags", tland, 3)
    out = os.path.join(scratch, "out")
    _write(t_chunks)
    st.run_tag_counts(spark, stream_folder(spark, qland, "questions"), stream_folder(spark, tland, "question_tags"), out)
    _write(q_chunks)
    final = st.run_tag_counts(spark, stream_folder(spark, qland, "questions", max_files=1),
                              stream_folder(spark, tland, "question_tags"), out)
    assert _rows(final.select("tag", "n_questions")) == _rows(tj.tag_counts(spark, sf001).select("tag", "n_questions"))


def test_frame_streams_with_late_frames(spark, sf001, scratch):
    land = os.path.join(scratch, "land")
    chunks = _land_chunks(sf001, "camera_frames", land, 3, sort_by=[("received_at", "ascending")])
    out_t, out_d = os.path.join(scratch, "throttle"), os.path.join(scratch, "detect")
    _write(chunks[:1])
    sf.throttle_job(spark, out_t).run(stream_folder(spark, land, "camera_frames", max_files=1))
    sf.detection_job(spark, sf001, out_d).run(stream_folder(spark, land, "camera_frames", max_files=1))
    _write(chunks[1:])
    thr = sf.throttle_job(spark, out_t, compact_every=2).run(stream_folder(spark, land, "camera_frames", max_files=1))
    assert os.path.isdir(os.path.join(out_t, "kept_snapshots", "batch_id=1"))
    det = sf.detection_job(spark, sf001, out_d).run(stream_folder(spark, land, "camera_frames", max_files=1))
    cols = ["frame_id", "client_id", "ts"]
    assert _rows(thr.select(*cols)) == _rows(fj.throttle_frames(spark, sf001).select(*cols))
    batch = fj.detection_stream_job_batch(spark, sf001)
    assert _rows(det.select(*batch.columns)) == _rows(batch)


def test_class_counts_are_kept_in_a_table(spark, sf001, scratch):
    land, out = os.path.join(scratch, "land"), os.path.join(scratch, "counts")
    chunks = _land_chunks(sf001, "camera_frames", land, 2, sort_by=[("received_at", "ascending")])
    for chunk in chunks:
        _write([chunk])
        job = sf.class_counts_job(spark, sf001, out)
        job.run(stream_folder(spark, land, "camera_frames"))
    kept = {tuple(r)[:4]: r.avg_confidence for r in job.table().collect()}
    batch = {tuple(r)[:4]: r.avg_confidence for r in fj.class_counts_per_client_hour(spark, sf001).collect()}
    assert kept == pytest.approx(batch) and kept
    assert spark.read.parquet(os.path.join(out, "results")).where("batch_id = 0").count() > 0
