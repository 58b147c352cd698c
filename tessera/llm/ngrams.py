"""Hashed byte n-grams of texts, and corpus counts of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTERS = np.where((np.arange(256) >= 128) | (_LOWER >= 97) & (_LOWER <= 122), _LOWER, 32).astype(np.uint8)


def letters_only(text: bytes | None) -> bytes:
    """The text's ASCII letters and multi-byte characters, lower-cased, with one space for anything between them."""
    data = np.take(_LETTERS, np.frombuffer(text or b"", dtype=np.uint8))
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    return data[keep].tobytes()


def ngram_counts(text: bytes | None, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of the text's hashed byte n-grams, A-Z lower-cased, in ``2**bits`` slots.

    Long texts are counted piece by piece, with pieces overlapping so that each
    n-gram counts once.
    """
    counts = np.zeros(1 << bits, dtype=np.int64)
    data = np.frombuffer(text or b"", dtype=np.uint8)
    for size in sizes:
        for at in range(0, max(0, len(data) - size + 1), PIECE):
            codes = np.take(_LOWER, data[at : at + PIECE + size - 1])
            total = codes[: len(codes) - size + 1] * np.uint32(size)
            for k in range(size):
                total = (total + codes[k : len(codes) - size + 1 + k]) * np.uint32(0x9E3779B1)
                total ^= total >> np.uint32(15)
            counts += np.bincount(total >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def texts_with_ngram(rows: DataFrame, count_ngrams: Callable[[bytes], np.ndarray], bits: int) -> dict[str, np.ndarray]:
    """For each value of ``rows.label``, in how many of its texts each slot occurs; all rows count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
                there = count_ngrams(text.as_py()) > 0
                totals[label] = totals.get(label, 0) + there
        for label, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(slots), pa.string()), pa.array(slots, pa.int64()), pa.array(total[slots], pa.int64())],
                names=["label", "slot", "texts"])

    found = rows.select("label", "text").mapInArrow(count, "label string, slot long, texts long")
    counts: dict[str, np.ndarray] = {}
    for row in found.groupBy("label", "slot").agg(F.sum("texts").alias("texts")).collect():
        counts.setdefault(row.label, np.zeros(1 << bits))[row.slot] = row.texts
    return counts


def bounded_rows(rows: DataFrame, id_col: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each ``label``, those whose ids hash lowest; null labels are left out."""
    order = F.xxhash64(id_col, F.lit(9))
    parts = []
    for label, n in sorted((r.label, r["count"]) for r in rows.where("label IS NOT NULL").groupBy("label").count().collect()):
        near = (F.shiftrightunsigned(order, 11) / float(1 << 53)) < min(1.0, (per_label + 5 * per_label**0.5) / n)
        parts.append(rows.where((F.col("label") == label) & near).orderBy(order).limit(per_label))
    return reduce(DataFrame.union, parts) if parts else rows.limit(0)


def bounded_sample(rows: DataFrame, per_label: int, count_ngrams: Callable[[bytes], np.ndarray]) -> dict[str, list[tuple]]:
    """Slots and counts of the n-grams of up to ``per_label`` texts of each label, those whose ids hash lowest."""
    rows_of = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not rows_of:
        return {}
    share = F.create_map(*(F.lit(x) for label, n in rows_of.items() for x in (label, 1.5 * per_label / n)))[F.col("label")]
    order = F.xxhash64("id", F.lit(5))
    near = rows.where((F.shiftrightunsigned(order, 11) / float(1 << 53)) < share).select("label", order.alias("o"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_ngrams(text.as_py()) for text in batch.column("text")]
            slots = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("o"), pa.array([s.astype("<u2").tobytes() for s in slots], pa.binary()),
                 pa.array([c[s].astype("<f4").tobytes() for c, s in zip(counts, slots, strict=True)], pa.binary())],
                names=["label", "o", "slots", "counts"])

    found: dict[str, list[tuple]] = {}
    for row in near.mapInArrow(count, "label string, o long, slots binary, counts binary").orderBy("o", "slots").collect():
        kept = found.setdefault(row.label, [])
        if len(kept) < per_label:
            kept.append((np.frombuffer(row.slots, "<u2").astype(np.int64), np.frombuffer(row.counts, "<f4")))
    return found


def scored(rows: DataFrame, score: Callable[[bytes], tuple], schema: str, types: list[pa.DataType]) -> DataFrame:
    """Apply ``score`` to every ``text`` of ``rows`` (``id``, ``text``); it returns the columns after ``id``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            values = [score(text.as_py() or b"") for text in batch.column("text")]
            columns = zip(*values, strict=True) if values else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names)

    return rows.select("id", "text").mapInArrow(apply, schema)
