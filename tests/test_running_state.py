"""Jobs that carry state over time buckets, against plain loops over made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.detector_load import queue_waits
from tessera.operators.history import rating_history
from tessera.operators.sightings import object_sightings

START = dt.datetime(2026, 3, 2, 23, 59)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_waits_equal_a_loop_over_the_queue(spark):
    rng = random.Random(3)
    frames = [(i, at(rng.choice([5, 70, 400]) * rng.random()), rng.choice([0, 300_000, 4_000_000])) for i in range(300)]
    free, expected = START, {}
    for i, arrival, service in sorted(frames, key=lambda f: (f[1], f[0])):
        begin = max(free, arrival)
        expected[i] = (begin - arrival) // dt.timedelta(microseconds=1)
        free = begin + dt.timedelta(microseconds=service)
    table = spark.createDataFrame(frames, "frame_id long, received_at timestamp, service_us long").repartition(5)
    assert {r.frame_id: r.wait_us for r in queue_waits(table).collect()} == expected
    assert queue_waits(table.limit(0)).count() == 0


def test_history_equals_a_loop_over_the_ratings(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(4), rng.randrange(5), rng.choice([None, 0.5, 2.0, 3.5, 5.0]), at(rng.randrange(12) * 20_000)) for _ in range(150)]
    table = spark.createDataFrame(rows * 2, "user_id long, movie_id long, rating double, rated_at timestamp").repartition(4)

    def held(before):
        known = {}
        for u, m, rating, when in sorted((r for r in rows if r[2] is not None and r[3] < before), key=lambda r: (r[3], r[2])):
            known[u, m] = (rating, when)
        return known

    def summary(ratings):
        return len(ratings), sum(ratings) / len(ratings) if ratings else None

    expected = {}
    for (u, m), (rating, when) in held(dt.datetime.max).items():
        known = {k: v[0] for k, v in held(when).items()}
        expected[u, m] = (rating, *summary([r for k, r in known.items() if k[0] == u]),
                          *summary([r for k, r in known.items() if k[1] == m]), known.get((u, m)))
    found = {(r.user_id, r.movie_id): (r.rating, r.user_n, r.user_avg, r.movie_n, r.movie_avg, r.previous_rating)
             for r in rating_history(table).collect()}
    assert found == expected


def sightings(spark, seen):
    """Sightings of one camera; ``seen`` holds seconds and a class, None for no detection or 'broken' for an unusable tensor."""
    frames = [(i, 1, at(s)) for i, (s, _) in enumerate(seen)]
    outputs = [(i, "v1", at(s), [1, 6, 1], None if c == "broken" else [0.1, 0.1, 0.5, 0.5, 0.0 if c is None else 0.9, float(c or 0)])
               for i, (s, c) in enumerate(seen)]
    frames = spark.createDataFrame([*frames, frames[0]], "frame_id long, client_id long, ts timestamp").repartition(3)
    outputs = spark.createDataFrame(outputs, "frame_id long, model_version string, infer_start timestamp, shape array<int>, tensor array<float>")
    classes = spark.createDataFrame([(0, "person", "x")], "class_id int, class_name string, link string")
    found = object_sightings(frames, outputs, classes).orderBy(F.col("started_at"))
    return [(r.first_frame_id, r.class_id, r.class_name, r.n_frames) for r in found.collect()]


def test_sightings_end_at_other_classes_and_empty_frames(spark):
    assert sightings(spark, [(0, 0), (1, 0), (2, None), (3, 0), (4, 1)]) == [(0, 0, "person", 2), (3, 0, "person", 1), (4, 1, None, 1)]


def test_sightings_go_on_over_midnight_and_unreadable_outputs(spark):
    assert sightings(spark, [(50, 0), (55, "broken"), (80, 0), (110.001, 0)]) == [(0, 0, "person", 2), (3, 0, "person", 1)]
