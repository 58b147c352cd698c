"""Frame preprocessing on real JPEG bytes written by the JVM's image codec."""

import os
import tempfile
from datetime import datetime

import numpy as np

from tessera.operators import images
from tessera.operators.images import bilinear_resize, check_images, preprocess, score, strip_brightness_detector
from tessera.plans.frames import camera_image_check_job, preprocess_frames
from tessera.sources.tables import CAMERA_FRAMES, FRAME_IMAGES, read_table


def _jpeg(spark, w, h, rgb):
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(w, h, 1)
    color = (rgb[0] << 16) | (rgb[1] << 8) | rgb[2]
    for x in range(w):
        for y in range(h):
            img.setRGB(x, y, color)
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(img, "jpg", out)
    return bytes(out.toByteArray())


def test_bilinear_resize_constant_and_shape():
    img = np.full((7, 5, 3), 200, dtype=np.uint8)
    out = bilinear_resize(img, 4, 9)
    assert out.shape == (4, 9, 3) and np.allclose(out, 200)


def test_preprocess_and_score_real_jpeg(spark):
    # Two frames made up for the test: a solid red JPEG and a payload that is not an image.
    frames = spark.createDataFrame(
        [(1, _jpeg(spark, 16, 8, (255, 0, 0))), (2, bytes.fromhex("FFD8FFE0") + b"\x00" * 20)],
        "frame_id long, content binary",
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-img-", dir="/tmp"), "landed")
    pre = {r.frame_id: r for r in preprocess(spark, frames, folder, 4, 4).collect()}
    assert pre[1].decoded and pre[1].shape == [1, 4, 4, 3]
    px = np.array(pre[1].pixels).reshape(4, 4, 3)
    assert px[..., 0].mean() > 0.9 and px[..., 1].mean() < 0.1
    assert not pre[2].decoded and pre[2].pixels is None
    scored = {r.frame_id: r for r in score(
        preprocess(spark, frames, folder, 4, 4), strip_brightness_detector(4, 4, anchors=2), 48, anchors=2
    ).collect()}
    assert len(scored[1].tensor) == 16 and scored[2].tensor is None


def test_stored_pictures_decode(spark, sf001):
    rows = {r.frame_id: r for r in camera_image_check_job(spark, sf001).collect()}
    contents = {r.frame_id: r.content for r in read_table(spark, sf001, "frame_images").collect()}
    assert rows.keys() == contents.keys()
    jvm = spark.sparkContext._jvm
    for i, content in sorted(contents.items())[:120]:
        r, is_jpeg = rows[i], bytes(content or b"")[:2] == b"\xff\xd8"
        try:
            picture = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content)) if is_jpeg else None
        except Exception:
            picture = None
        if picture is None:
            assert (r.status, r.width, r.red) == ("damaged" if is_jpeg else "not_jpeg", None, None)
            continue
        assert (r.status, r.width, r.height) == ("ok", picture.getWidth(), picture.getHeight())
        pixels = np.frombuffer(picture.getRaster().getDataBuffer().getData(), dtype=np.uint8).reshape(r.width * r.height, -1)
        means = np.broadcast_to(pixels.mean(axis=0) / 255, 3)
        assert np.allclose([r.blue, r.green, r.red], means, atol=0.01)


def test_one_damaged_picture_hides_no_other(spark):
    # Payloads made up for the test.
    red = _jpeg(spark, 20, 10, (200, 0, 0))
    rows = [(1, 5, None, red), (1, 5, None, red), (2, 5, None, red[:30]), (3, 5, None, b"\x89PNG"), (4, 5, None, None), (2**40, 6, None, red)]
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-img-", dir="/tmp"), "landed")
    found = {r.frame_id: r for r in check_images(spark.createDataFrame(rows, FRAME_IMAGES), folder).collect()}
    assert {i: r.status for i, r in found.items()} == {1: "ok", 2: "damaged", 3: "not_jpeg", 4: "not_jpeg", 2**40: "ok"}
    assert abs(found[1].red - 200 / 255) < 0.01 and found[1].green < 0.01 and (found[1].width, found[1].height) == (20, 10)
    empty = check_images(spark.createDataFrame([], FRAME_IMAGES), folder)
    assert empty.count() == 0


def test_many_pictures_are_listed_group_by_group(spark, monkeypatch):
    # Payloads made up for the test; all ids share a factor.
    red = _jpeg(spark, 4, 4, (200, 0, 0))
    frames = spark.createDataFrame([(1000 * i, red if i % 4 else red[:30]) for i in range(12)], "frame_id long, content binary")
    listed, read = [], images._pictures

    def pictures(session, folders):
        found = read(session, folders)
        listed.append(len(found.inputFiles()))
        return found

    monkeypatch.setattr(images, "FILES_AT_ONCE", 5)
    monkeypatch.setattr(images, "_pictures", pictures)
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-img-", dir="/tmp"), "landed")
    rows = preprocess(spark, frames, folder, 2, 2).collect()
    assert sum(listed) == 12 and max(listed) <= 5
    assert {r.frame_id: r.decoded for r in rows} == {1000 * i: i % 4 > 0 for i in range(12)}
    assert all((r.pixels is not None) == r.decoded for r in rows)


def test_only_payloads_that_can_hold_a_picture_are_landed(spark, monkeypatch, tmp_path):
    # Frames made up for the test: two pictures, a header without a picture and random bytes after a JPEG's first ones.
    red = _jpeg(spark, 8, 8, (200, 0, 0))
    payloads = [red, red[:30], bytes.fromhex("FFD8FFE0") + bytes(range(40)), red]
    now = datetime(2024, 1, 1)
    rows = [(i, 1, "cam", now, now, payload) for i, payload in enumerate(payloads)]
    spark.createDataFrame(rows, CAMERA_FRAMES).write.parquet(str(tmp_path / "camera_frames.parquet"))
    landed, read = [], images._pictures

    def pictures(session, folders):
        found = read(session, folders)
        landed.extend(found.inputFiles())
        return found

    monkeypatch.setattr(images, "_pictures", pictures)
    monkeypatch.setattr(images, "SCALED_AT_ONCE", 1)
    decoded = {r.frame_id: r.decoded for r in preprocess_frames(spark, str(tmp_path)).collect()}
    assert decoded == {0: True, 1: False, 2: False, 3: True}
    assert len(landed) == 2
