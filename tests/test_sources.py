"""CSV exports and landed frame files read back exactly."""

import datetime as dt
import os
import tempfile

from tessera.sources.csv import TIMESTAMP_FORMAT, csv_scan, csv_scan_multiline
from tessera.sources.frames import frame_source
from tessera.sources.tables import MOVIES, QUESTIONS, read_table
from tessera.streaming.frames import write_detections_json


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_multiline_csv_round_trip(spark, odd):
    questions = read_table(spark, odd, "questions")
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-csv-", dir="/tmp"), "questions")
    questions.write.options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                            ignoreTrailingWhiteSpace=False, timestampFormat=TIMESTAMP_FORMAT).csv(folder)
    back = csv_scan_multiline(spark, folder, QUESTIONS, partitions=4)
    assert _rows(back) == _rows(questions)


def test_plain_csv_with_schema(spark, sf0001):
    movies = read_table(spark, sf0001, "movies")
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-csv-", dir="/tmp"), "movies")
    movies.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
    assert _rows(csv_scan(spark, folder, MOVIES)) == _rows(movies)
    assert csv_scan(spark, folder).count() == movies.count()


def test_frame_files_batch_and_stream(spark):
    # Three frame files made up for the test, landed as a client would upload them.
    root = tempfile.mkdtemp(prefix="tessera-frames-", dir="/tmp")
    payloads = {(7, 1, 1772413669000): b"\xff\xd8abc", (7, 2, 1772413669100): b"\x89PNG", (9, 3, 1772413670000): b""}
    for (client, frame, ms), data in payloads.items():
        os.makedirs(os.path.join(root, f"client_id={client}"), exist_ok=True)
        with open(os.path.join(root, f"client_id={client}", f"{frame}_{ms}.jpg"), "wb") as fh:
            fh.write(data)
    got = {r.frame_id: r for r in frame_source(spark, root).collect()}
    # Zero-length files produce no splits, so an empty upload never becomes a row.
    assert set(got) == {1, 2}
    assert got[1].client_id == 7 and bytes(got[1].content) == b"\xff\xd8abc"
    assert got[1].ts == dt.datetime.fromtimestamp(1772413669, dt.timezone.utc).replace(tzinfo=None)
    stream = frame_source(spark, root, streaming=True, max_files=1)
    out = tempfile.mkdtemp(prefix="tessera-json-", dir="/tmp")
    q = write_detections_json(stream.select("frame_id", "client_id"), os.path.join(out, "json"),
                              os.path.join(out, "ck"))
    q.processAllAvailable()
    q.stop()
    back = spark.read.schema("frame_id long, client_id long").json(os.path.join(out, "json"))
    assert sorted(r.frame_id for r in back.collect()) == [1, 2]
