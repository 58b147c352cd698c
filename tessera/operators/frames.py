"""Frame-table operators: validation, latency, lateness and the per-client throttle.

Per-client order matters for the throttle and for capture gaps, but one
client may send a large share of all frames, so no operator gathers a whole
client in one task.  Frames are grouped by (client, time bucket) instead:
a bucket's size is bounded by the client's frame rate, not by the data, and
the little that crosses bucket borders is carried by a small per-bucket
summary.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.copies import without_copies

JPEG_MAGIC = bytes([0xFF, 0xD8])
BUCKET_US = 86_400_000_000  # one day of capture time per throttle bucket
GAP_MS = 100


def unique_frames(frames: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per frame_id (re-deliveries are identical rows)."""
    cols = columns or frames.columns
    return frames.select(*cols).dropDuplicates(["frame_id"])


def is_jpeg(content: Column | str = "content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return c.isNotNull() & (F.substring(c, 1, 2) == F.lit(JPEG_MAGIC))


def payload_problem(content: Column | str = "content") -> Column:
    """Reason a payload is rejected ('null', 'empty', 'truncated', 'not_jpeg'), null when accepted."""
    c = F.col(content) if isinstance(content, str) else content
    n = F.length(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(n == 0, F.lit("empty"))
        .when(n == 1, F.lit("truncated"))
        .when(F.substring(c, 1, 2) != F.lit(JPEG_MAGIC), F.lit("not_jpeg"))
    )


def validate_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted frames with n_bytes, quarantined frames with a reason), one row per frame_id."""
    tagged = without_copies(frames, "frame_id").withColumn("reason", payload_problem())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "n_bytes", F.length("content").cast("int")
    )
    quarantine = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantine


def millis_between(end: str, start: str) -> Column:
    """end - start in milliseconds as a double; null when either is null."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1000.0)


def latency_rows(frames: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per (frame_id, model_version) output of a known frame: queue, inference and total times."""
    f = unique_frames(frames, ["frame_id", "client_id", "ts", "received_at"])
    o = outputs.select("frame_id", "model_version", "infer_start", "infer_end", "reply_sent_at").dropDuplicates(
        ["frame_id", "model_version"]
    )
    return o.join(f, "frame_id").select(
        "frame_id", "model_version", "client_id", "ts", "infer_start",
        millis_between("infer_start", "received_at").alias("queue_ms"),
        millis_between("infer_end", "infer_start").alias("infer_ms"),
        millis_between("reply_sent_at", "ts").alias("total_ms"),
    )


def previous_ts(frames: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Each distinct frame with ``prev_us``, the capture time of the client's previous frame.

    Order is (ts, frame_id).  The lag runs inside (client, bucket) windows; a
    bucket's first frame takes the last frame of the client's previous
    non-empty bucket from a per-bucket summary.
    """
    f = frames.select("frame_id", "client_id", F.unix_micros("ts").alias("ts_us")).withColumn(
        "bucket", F.floor(F.col("ts_us") / F.lit(bucket_us))
    )
    w = Window.partitionBy("client_id", "bucket").orderBy("ts_us", "frame_id")
    lagged = f.withColumn("prev_us", F.lag("ts_us").over(w))
    last = f.groupBy("client_id", "bucket").agg(F.max("ts_us").alias("last_us"))
    carry = last.withColumn(
        "carry_us", F.lag("last_us").over(Window.partitionBy("client_id").orderBy("bucket"))
    ).select("client_id", "bucket", "carry_us")
    return lagged.join(carry, ["client_id", "bucket"]).select(
        "frame_id", "client_id", "ts_us", F.coalesce("prev_us", "carry_us").alias("prev_us")
    )


def lower_median(values: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact lower median of ``value`` per ``group``: the smallest v with at least half the values <= v.

    Two approximate percentiles just below and above one half bracket the
    exact median (their rank error is at most n / accuracy).  Values below
    the bracket are only counted; values inside it, about 4n / accuracy per
    group, are counted per distinct value and walked in order.  So no group,
    however large, sorts more than a thin band of its values.
    """
    eps = 2.0 / accuracy
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("bounds"),
    ).select(group, "n", F.col("bounds")[0].alias("lo"), F.col("bounds")[1].alias("hi"))
    tagged = values.join(stats, group)
    below = tagged.groupBy(group).agg(F.count(F.when(F.col(value) < F.col("lo"), 1)).alias("below"))
    band = (
        tagged.where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
        .groupBy(group, value).agg(F.count(F.lit(1)).alias("k"))
    )
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = band.withColumn("cum", F.sum("k").over(w)).join(below, group).join(stats.select(group, "n"), group)
    return running.where((F.col("below") + F.col("cum")) * 2 >= F.col("n")).groupBy(group).agg(
        F.min(value).alias("median")
    )


# --- greedy throttle --------------------------------------------------------------------

def _sorted_group(pdf: pd.DataFrame) -> tuple[list[int], np.ndarray]:
    """Capture times (as a list, for bisect) and frame ids of one group in (ts, frame_id) order."""
    ts = pdf["ts_us"].to_numpy(dtype=np.int64)
    fid = pdf["frame_id"].to_numpy(dtype=np.int64)
    order = np.lexsort((fid, ts))
    return ts[order].tolist(), fid[order]


def _chain(ts: list[int], start: int, gap: int) -> list[int]:
    """Indices kept greedily from ``start``: the next kept is the first ts >= last kept + gap."""
    kept = []
    i, n = start, len(ts)
    while i < n:
        kept.append(i)
        i = bisect_left(ts, ts[i] + gap, i + 1)
    return kept


def _bucket_candidates(gap_us: int, bucket_us: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ts, _ = _sorted_group(pdf)
        client = int(pdf["client_id"].iloc[0])
        bucket = int(pdf["bucket"].iloc[0])
        head = bisect_left(ts, bucket * bucket_us + gap_us)
        first = _chain(ts, 0, gap_us)
        on_first = set(first)
        last_first = ts[first[-1]]
        rows = [(client, bucket, 0, ts[0], last_first)]
        for c in range(1, min(head, len(ts) - 1) + 1):
            # Walk until the chain meets the first one; from there on they coincide.
            i, last = c, None
            while i < len(ts):
                if i in on_first:
                    last = last_first
                    break
                last = ts[i]
                i = bisect_left(ts, ts[i] + gap_us, i + 1)
            rows.append((client, bucket, c, ts[c], last))
        return pd.DataFrame(rows, columns=["client_id", "bucket", "cand", "cand_us", "last_us"])

    return run


def _resolve(gap_us: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        init = pdf["init_us"].iloc[0]
        order = np.lexsort((pdf["cand"].to_numpy(), pdf["bucket"].to_numpy()))
        buckets = pdf["bucket"].to_numpy()[order].tolist()
        cands = pdf["cand"].to_numpy()[order].tolist()
        cand_us = pdf["cand_us"].to_numpy()[order].tolist()
        last_us = pdf["last_us"].to_numpy()[order].tolist()
        client = int(pdf["client_id"].iloc[0])
        state = None if pd.isna(init) else int(init)
        rows = []
        i, n = 0, len(buckets)
        while i < n:
            b = buckets[i]
            chosen = -1
            while i < n and buckets[i] == b:
                if chosen < 0 and (state is None or cand_us[i] >= state + gap_us):
                    chosen = cands[i]
                    new_state = last_us[i]
                i += 1
            if chosen >= 0:
                state = new_state
            rows.append((client, b, chosen))
        return pd.DataFrame(rows, columns=["client_id", "bucket", "chosen"])

    return run


def _emit(gap_us: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        chosen = int(pdf["chosen"].iloc[0])
        if chosen < 0:
            return pd.DataFrame({"frame_id": pd.Series([], dtype="int64")})
        ts, fid = _sorted_group(pdf)
        return pd.DataFrame({"frame_id": fid[_chain(ts, chosen, gap_us)]})

    return run


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the configured number of shuffle partitions.

    Python group functions are CPU-bound; an explicit partition count keeps
    adaptive execution from packing a small shuffle into a single Python
    worker, and the partitioning already satisfies the following grouping.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def bucket_of(ts: str = "ts", bucket_us: int = BUCKET_US) -> Column:
    """The throttle bucket (capture-time slice) of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_us)).cast("long")


def throttle(frames: DataFrame, gap_ms: float = GAP_MS, bucket_us: int = BUCKET_US,
             initial: DataFrame | None = None) -> DataFrame:
    """Per client, keep a frame when its ts is at least ``gap_ms`` after the last kept frame.

    Exact greedy semantics in (ts, frame_id) order, computed in three passes:

    1. per (client, bucket): the last kept time for every possible first kept
       frame.  Only frames in the bucket's first ``gap`` can be skipped
       because of earlier buckets, so there are few candidates;
    2. per client, over the small candidate summary: walk the buckets in
       order and pick each bucket's actual first kept frame;
    3. per (client, bucket): emit the kept frames from the chosen start.

    Input: distinct frames with frame_id, client_id, ts.  Output: the kept rows.
    ``initial`` (client_id, state_us) optionally gives, per client, the capture
    time in microseconds of the last frame kept before these frames, so a
    client's later days can be throttled without its earlier history.
    """
    gap_us = int(round(gap_ms * 1000))
    base = frames.select("frame_id", "client_id", "ts")
    f = base.select("frame_id", "client_id", F.unix_micros("ts").alias("ts_us")).withColumn(
        "bucket", F.floor(F.col("ts_us") / F.lit(bucket_us)).cast("long")
    )
    candidates = spread(f, "client_id", "bucket").groupBy("client_id", "bucket").applyInPandas(
        _bucket_candidates(gap_us, bucket_us),
        "client_id long, bucket long, cand int, cand_us long, last_us long",
    )
    if initial is None:
        seeded = candidates.withColumn("init_us", F.lit(None).cast("long"))
    else:
        seeded = candidates.join(initial.select("client_id", F.col("state_us").alias("init_us")), "client_id", "left")
    chosen = spread(seeded, "client_id").groupBy("client_id").applyInPandas(
        _resolve(gap_us), "client_id long, bucket long, chosen int"
    )
    kept_ids = (
        spread(f.join(chosen, ["client_id", "bucket"]), "client_id", "bucket")
        .groupBy("client_id", "bucket")
        .applyInPandas(_emit(gap_us), "frame_id long")
    )
    return base.join(kept_ids, "frame_id", "left_semi")
