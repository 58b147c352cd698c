"""Camera sessions across the borders of time buckets."""

import datetime as dt

from tessera.operators.sessions import session_report

MIDNIGHT = dt.datetime(2026, 3, 3)


def report(spark, seconds, replies=()):
    frames = [(i, 1, MIDNIGHT + dt.timedelta(seconds=s), b"\xff\xd8") for i, s in enumerate(seconds)]
    frames = spark.createDataFrame([*frames, frames[0]], "frame_id long, client_id long, ts timestamp, content binary").repartition(3)
    outputs = [(i, MIDNIGHT + dt.timedelta(seconds=s)) for i, s in replies] + [(99, MIDNIGHT), (0, None)]
    found = session_report(frames, spark.createDataFrame(outputs, "frame_id long, reply_sent_at timestamp"))
    return [((r.session_start - MIDNIGHT).total_seconds(), (r.session_end - MIDNIGHT).total_seconds(), r.n_frames, r.n_answered, r.first_reply_ms)
            for r in found.orderBy("session_start").collect()]


def test_session_over_midnight_stays_whole(spark):
    assert report(spark, [-20, -5, 5, 25], [(2, 6), (2, 5.5), (3, 26)]) == [(-20, 25, 4, 2, 25500.0)]


def test_thirty_seconds_continue_a_session(spark):
    assert report(spark, [-15, 15, 45, 75.001, 75.001]) == [(-15, 45, 3, 0, None), (75.001, 75.001, 2, 0, None)]


def test_sessions_hours_apart(spark):
    assert report(spark, [-7200, 0, 10, 7200, 10800]) == [
        (-7200, -7200, 1, 0, None), (0, 10, 2, 0, None), (7200, 7200, 1, 0, None), (10800, 10800, 1, 0, None)]
