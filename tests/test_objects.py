"""Distinct objects per frame against a plain greedy version."""

import math
import os

import pytest

from tessera.operators.objects import frame_objects
from tessera.plans.frames import run_frame_objects
from tessera.sources.tables import CLASS_SCORE_OUTPUTS, read_table


def shared(a, b):
    height = min(a[2], b[2]) - max(a[0], b[0])
    width = min(a[3], b[3]) - max(a[1], b[1])
    both = height * width if height > 0 and width > 0 else 0.0
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both)


def brute_force(frame_id, shape, tensor):
    n, found = shape[2], []
    for a in range(n):
        x, y, w, h, *scores = tensor[a::n]
        if any(v is None or math.isnan(v) for v in (x, y, w, h, *scores)) or w <= 0 or h <= 0 or max(scores) <= 0.5:
            continue
        found.append((-max(scores), a, (y - h / 2, x - w / 2, y + h / 2, x + w / 2), scores.index(max(scores))))
    kept = []
    for order, a, box, kind in sorted(found):
        if not any(k == kind and shared(b, box) > 0.7 for _, _, b, k in kept):
            kept.append((order, a, box, kind))
    return {(frame_id, a, *box, -order, kind) for order, a, box, kind in kept}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_objects_equal_greedy_choice(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    result = run_frame_objects(spark, data_dir)
    rows = {r.frame_id: r for r in read_table(spark, data_dir, "class_score_outputs").collect()}
    good = {i: r for i, r in rows.items() if r.tensor is not None and len(r.tensor) == 8 * r["shape"][2]}
    expected = set().union(*(brute_force(i, r["shape"], r.tensor) for i, r in good.items()))
    found = result.table.collect()
    assert len(found) == len(expected) and {tuple(r)[:8] for r in found} == expected
    unusable = [r.frame_id for r in result.outputs["quarantine"].collect()]
    assert sorted(unusable) == sorted(rows.keys() - good.keys()) and unusable


def test_overlap_of_exactly_seven_tenths_stays(spark):
    # Three boxes of one class side by side in a frame: shares 7/10 and 3/4 of the first; the last has another class.
    widths, n = [10 / 64, 7 / 64, 7.5 / 64, 10 / 64], 4
    tensor = [w / 2 for w in widths] + [0.5] * n + widths + [0.25] * n + [0.9, 0.8, 0.7, 0.1] + [0.0] * 3 + [0.95] + [0.0] * 2 * n
    rows = [(1, [1, 8, 4], tensor), (1, [1, 8, 4], tensor), (2, [1, 8, 4], tensor[:-1]), (3, [1, 8, 0], []), (4, None, tensor),
            (5, [1, 8, 4], None), (6, [1, 8, 1], [0.5, 0.5, 0.2, 0.2, 0.5, 0.5, 0.1, 0.1]), (7, [1, 8, 1], [0.5, 0.5, 0.2, 0.2, 0.1, 0.6, 0.6, None]),
            (8, [1, 8, 1], [0.5, 0.5, 0.2, 0.2, 0.1, 0.75, 0.75, 0.0])]
    objects, unusable = frame_objects(spark.createDataFrame(rows, CLASS_SCORE_OUTPUTS))
    assert sorted((r.frame_id, r.anchor, r.class_id) for r in objects.collect()) == [(1, 0, 0), (1, 1, 0), (1, 3, 1), (8, 0, 1)]
    assert sorted(map(tuple, unusable.collect())) == [(2, "length"), (4, "shape"), (5, "null")]
