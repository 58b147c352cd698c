"""Small hand-computed cases for the core operators."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tessera.functions.text import clean_tokens, strip_html, strip_punctuation, tokenize
from tessera.operators import detections as D
from tessera.operators import frames as FR
from tessera.operators import questions as Q
from tessera.operators import ratings as R
from tessera.operators import similarity as S

TRAIN = [(1, 10, 4.0), (1, 20, 3.0), (2, 10, 3.0), (2, 30, 4.0), (3, 20, 4.0), (3, 30, 3.0), (4, 20, 5.0), (5, 40, 2.0)]
TEST = [(4, 10, 4.0), (3, 10, 3.0), (1, 50, 2.0)]
RSCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, RSCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame(TEST, RSCHEMA)


def test_cosine_similarity(train):
    got = {(r.movie_id, r.neighbor_id): r.similarity for r in S.cosine_similarity(train).collect()}
    assert got[(10, 20)] == pytest.approx(0.339411, abs=1e-6)
    assert got[(10, 30)] == pytest.approx(0.48, abs=1e-6)
    assert got[(20, 30)] == pytest.approx(0.339411, abs=1e-6)
    assert got[(20, 10)] == got[(10, 20)]
    assert not any(40 in k for k in got)


def test_active_user_split_over_salts_keeps_every_pair(spark):
    rows = [(1, m, 1.0 + m % 5) for m in range(40)] + [(u, m, 3.0) for u in (2, 3) for m in range(u, 12, u)]
    df = spark.createDataFrame(rows, RSCHEMA)
    whole, split = (sorted(map(tuple, S.pair_dot_products(df, size).collect())) for size in (10_000, 3))
    assert len(whole) == 40 * 39 // 2
    assert split == whole


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    df = spark.createDataFrame([(u, m, 1.0 + (u + m) % 5) for u in range(20) for m in range(u % 4, 40, 1 + u % 3)], RSCHEMA)
    few = S.pair_dot_products(df)
    monkeypatch.setattr(S, "PAIRS_PER_TASK", 100)
    many = S.pair_dot_products(df)
    pairs = sum(n * (n - 1) // 2 for n in (r["count"] for r in df.groupBy("user_id").count().collect()))
    assert many.rdd.getNumPartitions() >= pairs / 100 > few.rdd.getNumPartitions()
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))


def test_recommendation_tasks_follow_the_number_of_votes(spark, monkeypatch):
    df = spark.createDataFrame([(u, m, 1.0 + (u + m) % 5) for u in range(20) for m in range(u % 4, 40, 1 + u % 3)], RSCHEMA)
    neighbors = spark.createDataFrame([(m, n, 0.5 + n / 10) for m in range(5, 60) for n in range(5)], "movie_id long, neighbor_id long, similarity double")
    few = S.recommend_from_neighbors(df, neighbors, 10)
    monkeypatch.setattr(S, "PAIRS_PER_TASK", 100)
    many = S.recommend_from_neighbors(df, neighbors, 10)
    votes = df.where("movie_id < 5").count() * 55 + df.count()
    assert many.rdd.getNumPartitions() >= votes / 100 > few.rdd.getNumPartitions()
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))


def test_cosine_matches_dense_pairs(spark):
    rnd = random.Random(5)
    rows = {(rnd.randint(1, 12), rnd.randint(1, 9)): rnd.choice([0.5, 1.0, 2.5, 4.0, 5.0]) for _ in range(60)}
    df = spark.createDataFrame([(u, m, r) for (u, m), r in rows.items()], RSCHEMA)
    got = {(r.movie_id, r.neighbor_id): r.similarity for r in S.cosine_similarity(df).collect()}
    movies = sorted({m for _, m in rows})
    norm = {m: sum(r * r for (u, mm), r in rows.items() if mm == m) ** 0.5 for m in movies}
    for i in movies:
        for j in movies:
            if i == j:
                continue
            shared = [u for (u, m) in rows if m == i and (u, j) in rows]
            if not shared:
                assert (i, j) not in got
                continue
            dot = sum(rows[(u, i)] * rows[(u, j)] for u in shared)
            assert got[(i, j)] == pytest.approx(dot / (norm[i] * norm[j]), rel=1e-9)


def test_neighbor_predictions(train, test_rows):
    neighbors = S.top_k_neighbors(S.cosine_similarity(train), 5)
    rows = S.neighbor_ratings(test_rows, train, neighbors)
    user = {(r.user_id, r.movie_id): r.prediction for r in S.user_item_predictions(rows).collect()}
    assert user[(4, 10)] == pytest.approx(5.0)
    assert user[(3, 10)] == pytest.approx(3.414214, abs=1e-6)
    assert user[(1, 50)] is None
    item = {r.movie_id: r for r in S.item_grain_predictions(rows).collect()}
    assert item[10].prediction == pytest.approx(2.742641, abs=1e-6)
    assert item[10].true_rating == 3.0
    assert item[50].prediction is None


def test_zero_fill_lists(spark):
    rows = [(1, 1, 4.0), (1, 2, 4.0), (2, 3, 3.0), (3, 4, 2.0), (4, 5, 1.0), (5, 6, 5.0), (6, 7, 5.0)]
    df = spark.createDataFrame(rows, RSCHEMA)
    got = S.top_k_with_zero_fill(df, S.cosine_similarity(df), 5)
    lists = {}
    for r in got.orderBy("movie_id", "rank").collect():
        lists.setdefault(r.movie_id, []).append((r.neighbor_id, r.similarity))
    assert [n for n, _ in lists[1]] == [2, 3, 4, 5, 6]
    assert lists[1][0][1] == pytest.approx(1.0)
    assert [n for n, _ in lists[3]] == [1, 2, 4, 5, 6]
    assert all(len(v) == 5 for v in lists.values())


def test_text_cleaning(spark):
    df = spark.createDataFrame([("<p>a</p><p>b</p>", "C# c++ don't café a_b &lt;x&gt;", "A  b\nc ")], "h string, p string, t string")
    r = df.select(
        strip_html("h").alias("h"), strip_punctuation("p").alias("p"),
        tokenize("t", keep_empty=True).alias("t"), clean_tokens("p").alias("c"),
    ).first()
    assert r.h == "ab"
    assert r.p == "C c dont caf a_b ltxgt"
    assert r.t[:4] == ["a", "", "b", "c"]
    assert r.c == ["c", "c", "dont", "caf", "a_b", "ltxgt"]


def test_markup_spanning_lines_survives(spark):
    df = spark.createDataFrame([("x<a\nb>y<i>z",)], "h string")
    assert df.select(strip_html("h")).first()[0] == "x<a\nb>yz"


def test_stop_words_and_labels(spark):
    q = spark.createDataFrame([(1, 10, "The dont a cat", "<p>x</p>")], "id long, score int, title string, body string")
    toks = Q.question_tokens(q).first()
    assert toks.title_tokens == ["dont", "cat"]
    counts = spark.createDataFrame([("python", 900), ("c#", 800), ("java", 1000), ("android", 800), ("go", 799)],
                                   "tag string, n_questions long")
    got = {r.tag: r.label for r in Q.frequent_tags(counts, 800).collect()}
    assert got == {"android": 0, "c#": 1, "java": 2, "python": 3}


def test_jpeg_check_and_reasons(spark):
    df = spark.createDataFrame([(bytes.fromhex("FFD8FFE0"),), (bytes.fromhex("89504E47"),), (bytes.fromhex("FF"),),
                                (b"",), (None,)], "content binary")
    got = [tuple(r) for r in df.select(FR.is_jpeg(), FR.payload_problem()).collect()]
    assert got == [(True, None), (False, "not_jpeg"), (False, "truncated"), (False, "empty"), (False, "null")]


def _tensor(confs, anchors=3):
    t = []
    for c in range(8):
        for a in range(anchors):
            if c == 4:
                t.append(confs[a])
            elif c == 5:
                t.append(4.25 if a == 2 else float(a))
            else:
                t.append(0.1 * (c + 1))
    return t


def test_decode_and_first_detection(spark):
    schema = ("frame_id long, model_version string, infer_start timestamp, infer_end timestamp, "
              "reply_sent_at timestamp, shape array<int>, tensor array<float>")
    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (1, "v1", t0, t0, t0, [1, 8, 3], _tensor([0.5, 0.6, 0.9])),
        (2, "v1", t0, t0, t0, [1, 8, 3], _tensor([float("nan"), 0.2, 0.1])),
        (3, "v1", t0, t0, t0, [1, 8, 3], _tensor([0.7, 0.7, 0.7])[:10]),
        (4, "v1", t0, None, None, [1, 8, 3], None),
    ]
    out = spark.createDataFrame(rows, schema)
    dec = D.decode_detections(out).orderBy("frame_id", "anchor").collect()
    assert [(r.frame_id, r.anchor) for r in dec] == [(1, 1), (1, 2)]
    assert dec[1].class_id == 4
    first = {r.frame_id: r for r in D.first_detections(out).collect()}
    assert first[1].anchor == 1 and first[1].has_detection
    assert not first[2].has_detection and first[2].usable
    assert not first[3].usable and not first[4].usable


def test_pixel_boxes_and_reply_round_trip(spark):
    det = spark.createDataFrame([(1, 0.1, 0.25, 0.5, 0.75, 0.9, 2, True)],
                                "frame_id long, ymin double, xmin double, ymax double, xmax double, "
                                "confidence double, class_id int, has_detection boolean")
    box = D.pixel_boxes(det, 640, 480).first()
    assert (box.x, box.y, box.box_width, box.box_height, box.label_y) == (160, 48, 320, 192, 38)
    r = det.select(D.reply_json().alias("reply")).select("reply", D.parse_reply("reply").alias("p")).first()
    assert r.reply.startswith('{"bounding_box":[0.1,0.25,0.5,0.75],"class_id":2,"confidence":0.9')
    assert r.p.class_id == 2 and r.p.confidence == pytest.approx(0.9, rel=1e-9)
    none = det.select(D.reply_json(F.lit(False)).alias("reply")).select(D.parse_reply("reply")).first()[0]
    assert none is None


def _greedy(times, gap):
    kept, last = [], None
    for t in times:
        if last is None or t >= last + gap:
            kept.append(t)
            last = t
    return kept


def test_throttle_example(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    ms = [0, 60, 120, 180, 219, 220, 330]
    rows = [(i, 1, base + dt.timedelta(milliseconds=m)) for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, "frame_id long, client_id long, ts timestamp")
    kept = sorted(r.frame_id for r in FR.throttle(df, 100).collect())
    assert [ms[i] for i in kept] == [0, 120, 220, 330]


def test_throttle_matches_sequential_rule_across_buckets(spark):
    rnd = random.Random(11)
    rows, expected = [], set()
    fid = 0
    for client in range(4):
        t = 86_400_000 * 3 - 5_000  # start just before a day boundary
        times = []
        for _ in range(300):
            t += rnd.choice([0, 20, 33, 66, 99, 100, 101, 250])
            times.append(t)
        order = []
        for t in times:
            rows.append((fid, client, dt.datetime(2026, 3, 1) + dt.timedelta(milliseconds=t)))
            order.append((t, fid))
            fid += 1
        kept, last = [], None
        for t, f in sorted(order):
            if last is None or t >= last + 100:
                kept.append(f)
                last = t
        expected |= set(kept)
    df = spark.createDataFrame(rows, "frame_id long, client_id long, ts timestamp")
    for bucket in [FR.BUCKET_US, 1_000_000]:
        got = {r.frame_id for r in FR.throttle(df, 100, bucket_us=bucket).collect()}
        assert got == expected


def test_upsert_is_order_free_and_idempotent(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, 3.0, t), (1, 1, 4.0, t + dt.timedelta(1)), (1, 1, 2.0, t + dt.timedelta(1)),
            (2, 1, None, t + dt.timedelta(5)), (2, 1, 1.0, t)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")
    once = R.merge_latest(df.limit(0), df)
    twice = R.merge_latest(once, df.orderBy(F.desc("rating")))
    expect = {(1, 1): 4.0, (2, 1): 1.0}
    assert {(r.user_id, r.movie_id): r.rating for r in once.collect()} == expect
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_validation_keeps_counts(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 1, 3.5, t), (1, 2, None, t), (1, 3, 5.5, t), (1, 4, 3.3, t), (0, 5, 3.0, t), (1, 1, 3.5, t)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at timestamp")
    valid, bad = R.validate_ratings(df)
    assert valid.count() == 2 and bad.count() == 4


def test_lower_median_banded_path(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 5000))) for g in (1, 2) for _ in range(25_000 if g == 1 else 7)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r.median for r in FR.lower_median(df, "g", "v", accuracy=100).collect()}
    for g in (1, 2):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_sequential_merges_equal_one_shot(spark, sf0001):
    from tessera.functions.keys import key_bucket
    from tessera.sources.tables import read_table

    raw = read_table(spark, sf0001, "ratings")
    parts = [raw.where(key_bucket(5, "user_id", "movie_id", "rated_at", buckets=3) == i) for i in (2, 1, 0)]
    table = R.merge_latest(raw.limit(0), parts[0])
    for p in parts[1:]:
        table = R.merge_latest(table, p)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, R.current_ratings(raw).collect()))


def test_utc_fields_ignore_session_zone(spark):
    from tessera.functions.time import utc_date, utc_hour, utc_month

    df = spark.createDataFrame([(1_772_409_600_000_000 - 1,)], "us long").select(F.timestamp_micros("us").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        r = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m"),
                      F.unix_micros(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.d == dt.date(2026, 3, 1) and r.m == dt.date(2026, 3, 1)
    assert r.h == 1_772_409_600_000_000 - 3_600_000_000


def test_more_questions_never_make_a_tag_infrequent(spark):
    from tessera.operators.questions import training_rows

    questions = [(i, 9, "title", "body") for i in range(200)]
    tags = spark.createDataFrame([(i, "spark") for i in range(12)] + [(i, "other") for i in range(12, 15)], "id long, tag string")

    def frequent(n):
        table = spark.createDataFrame(questions[:n], "id long, score int, title string, body string")
        return [r.tag for r in training_rows(table, tags, 10)[1].collect()]

    assert frequent(15) == frequent(200) == ["spark"]
