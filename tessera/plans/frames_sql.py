"""DuckDB statements stating what the frame and detection jobs return, used as test oracles.

They run over views named ``camera_frames``, ``detector_outputs`` and
``detection_classes``.  Tensor positions are 1-based in DuckDB lists.
"""

_OUT = """
    o AS (SELECT DISTINCT ON (frame_id, model_version) * FROM detector_outputs),
    latest AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY infer_start DESC, model_version DESC) AS rn
        FROM o) WHERE rn = 1),
    dims AS (SELECT *, shape[2] AS c, shape[3] AS a,
                    tensor IS NOT NULL AND len(shape) = 3 AND shape[2] >= 6 AND shape[3] >= 1
                    AND len(tensor) = shape[2] * shape[3] AS usable FROM latest),
    anchors AS (SELECT d.frame_id, d.model_version, CAST(g.i AS INTEGER) AS anchor,
                       CAST(d.tensor[1 + 0 * d.a + g.i] AS DOUBLE) AS ymin,
                       CAST(d.tensor[1 + 1 * d.a + g.i] AS DOUBLE) AS xmin,
                       CAST(d.tensor[1 + 2 * d.a + g.i] AS DOUBLE) AS ymax,
                       CAST(d.tensor[1 + 3 * d.a + g.i] AS DOUBLE) AS xmax,
                       CAST(d.tensor[1 + 4 * d.a + g.i] AS DOUBLE) AS confidence,
                       CAST(trunc(d.tensor[1 + 5 * d.a + g.i]) AS INTEGER) AS class_id
                FROM dims d, LATERAL (SELECT unnest(range(0, d.a)) AS i) g
                WHERE d.usable AND NOT isnan(d.tensor[1 + 4 * d.a + g.i]) AND d.tensor[1 + 4 * d.a + g.i] > 0.5),
    firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY anchor) AS k FROM anchors)
               WHERE k = 1),
    fdet AS (SELECT d.frame_id, d.model_version, d.usable, f.anchor IS NOT NULL AS has_detection, f.anchor,
                    f.ymin, f.xmin, f.ymax, f.xmax, f.confidence, f.class_id
             FROM dims d LEFT JOIN firsts f USING (frame_id))
"""

DECODE_DETECTIONS = """
WITH o AS (SELECT DISTINCT ON (frame_id, model_version) * FROM detector_outputs),
dims AS (SELECT *, shape[3] AS a, tensor IS NOT NULL AND len(shape) = 3 AND shape[2] >= 6 AND shape[3] >= 1
                AND len(tensor) = shape[2] * shape[3] AS usable FROM o)
SELECT d.frame_id, d.model_version, CAST(g.i AS INTEGER) AS anchor,
       CAST(d.tensor[1 + 0 * d.a + g.i] AS DOUBLE) AS ymin, CAST(d.tensor[1 + 1 * d.a + g.i] AS DOUBLE) AS xmin,
       CAST(d.tensor[1 + 2 * d.a + g.i] AS DOUBLE) AS ymax, CAST(d.tensor[1 + 3 * d.a + g.i] AS DOUBLE) AS xmax,
       CAST(d.tensor[1 + 4 * d.a + g.i] AS DOUBLE) AS confidence,
       CAST(trunc(d.tensor[1 + 5 * d.a + g.i]) AS INTEGER) AS class_id
FROM dims d, LATERAL (SELECT unnest(range(0, d.a)) AS i) g
WHERE d.usable AND NOT isnan(d.tensor[1 + 4 * d.a + g.i]) AND d.tensor[1 + 4 * d.a + g.i] > 0.5
"""

FIRST_DETECTION_PER_FRAME = f"""
WITH {_OUT}
SELECT frame_id, model_version, has_detection, anchor, ymin, xmin, ymax, xmax, confidence, class_id FROM fdet
"""

DETECTION_BOXES_PIXELS = f"""
WITH {_OUT}
SELECT frame_id, xmin * 640 AS x, ymin * 480 AS y, (xmax - xmin) * 640 AS box_width,
       (ymax - ymin) * 480 AS box_height, xmin * 640 AS label_x, ymin * 480 - 10 AS label_y
FROM fdet WHERE has_detection
"""

DETECTIONS_WITH_CLASS_INFO = f"""
WITH {_OUT}
SELECT f.frame_id, f.class_id, c.class_name, c.link, f.confidence
FROM fdet f LEFT JOIN detection_classes c ON c.class_id = f.class_id WHERE f.has_detection
"""

FRAME_LATENCY = """
WITH f AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames),
o AS (SELECT DISTINCT ON (frame_id, model_version) * FROM detector_outputs)
SELECT o.frame_id, o.model_version, f.client_id,
       (epoch_us(o.infer_start) - epoch_us(f.received_at)) / 1000.0 AS queue_ms,
       (epoch_us(o.infer_end) - epoch_us(o.infer_start)) / 1000.0 AS infer_ms,
       (epoch_us(o.reply_sent_at) - epoch_us(f.ts)) / 1000.0 AS total_ms
FROM o JOIN f USING (frame_id)
"""

CLIENT_FIRST_ROUND_TRIP = f"""
WITH l AS (
    SELECT o.frame_id, f.client_id, f.ts, o.infer_start,
           (epoch_us(o.infer_end) - epoch_us(o.infer_start)) / 1000.0 AS infer_ms,
           (epoch_us(o.reply_sent_at) - epoch_us(f.ts)) / 1000.0 AS total_ms
    FROM (SELECT DISTINCT ON (frame_id, model_version) * FROM detector_outputs) o
    JOIN (SELECT DISTINCT ON (frame_id) * FROM camera_frames) f USING (frame_id))
SELECT client_id,
       arg_min(frame_id, (ts, frame_id, infer_start)) FILTER (WHERE total_ms IS NOT NULL) AS first_frame_id,
       arg_min(total_ms, (ts, frame_id, infer_start)) FILTER (WHERE total_ms IS NOT NULL) AS first_round_trip_ms,
       count(total_ms) AS n_answered, avg(infer_ms) AS avg_infer_ms, max(infer_ms) AS max_infer_ms
FROM l GROUP BY client_id HAVING count(total_ms) > 0
"""

LATE_FRAME_REPORT = """
WITH f AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames)
SELECT frame_id, client_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1000.0 AS delay_ms
FROM f WHERE (epoch_us(received_at) - epoch_us(ts)) / 1000.0 > 60000
"""

FRAME_INGEST_VALIDATED = """
WITH f AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames)
SELECT frame_id, client_id, device, ts, received_at, content, CAST(octet_length(content) AS INTEGER) AS n_bytes
FROM f WHERE content IS NOT NULL AND octet_length(content) >= 2
  AND left(hex(content), 4) = 'FFD8'
"""

_THROTTLE = """
    f AS (SELECT DISTINCT ON (frame_id) frame_id, client_id, ts, content FROM camera_frames),
    fo AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY ts, frame_id) AS rn FROM f),
    nxt AS (SELECT a.client_id, a.rn, min(b.rn) AS next_rn
            FROM fo a LEFT JOIN fo b ON a.client_id = b.client_id AND b.ts >= a.ts + INTERVAL 100 MILLISECOND
            GROUP BY a.client_id, a.rn),
    k AS (SELECT client_id, rn FROM fo WHERE rn = 1
          UNION ALL
          SELECT n.client_id, n.next_rn FROM k JOIN nxt n ON n.client_id = k.client_id AND n.rn = k.rn
          WHERE n.next_rn IS NOT NULL),
    kept AS (SELECT fo.* FROM k JOIN fo USING (client_id, rn))
"""

THROTTLE_FRAMES = f"""
WITH RECURSIVE {_THROTTLE}
SELECT frame_id, client_id, ts FROM kept
"""

_RECORDS = f"""
    {_THROTTLE},
    {_OUT},
    acc AS (SELECT * FROM kept WHERE content IS NOT NULL AND octet_length(content) >= 2 AND left(hex(content), 4) = 'FFD8'),
    rec AS (
        SELECT a.frame_id, a.client_id, a.ts,
               CASE WHEN d.frame_id IS NULL THEN 'unscored' WHEN NOT d.usable THEN 'failed'
                    WHEN d.has_detection THEN 'detection' ELSE 'none' END AS status,
               d.ymin, d.xmin, d.ymax, d.xmax, d.confidence, d.class_id
        FROM acc a LEFT JOIN fdet d USING (frame_id))
"""

DETECTION_STREAM_JOB = f"""
WITH RECURSIVE {_RECORDS}
SELECT r.frame_id, r.client_id, r.ts, r.status,
       CASE WHEN r.status = 'detection' THEN r.ymin END AS ymin,
       CASE WHEN r.status = 'detection' THEN r.xmin END AS xmin,
       CASE WHEN r.status = 'detection' THEN r.ymax END AS ymax,
       CASE WHEN r.status = 'detection' THEN r.xmax END AS xmax,
       CASE WHEN r.status = 'detection' THEN r.confidence END AS confidence,
       CASE WHEN r.status = 'detection' THEN r.class_id END AS class_id,
       CASE WHEN r.status = 'detection' THEN c.class_name END AS class_name,
       CASE WHEN r.status = 'detection' THEN c.link END AS link
FROM rec r LEFT JOIN detection_classes c ON c.class_id = r.class_id AND r.status = 'detection'
"""

CLASS_COUNTS_PER_CLIENT_HOUR = f"""
WITH RECURSIVE {_RECORDS}
SELECT client_id, date_trunc('hour', ts) AS hour, class_id, count(*) AS n_detections, avg(confidence) AS avg_confidence
FROM rec WHERE status = 'detection' GROUP BY ALL
"""

CLIENT_FRAME_STATS = """
WITH raw AS (SELECT client_id, count(*) AS n_rows FROM camera_frames GROUP BY client_id),
f AS (SELECT DISTINCT ON (frame_id) * FROM camera_frames),
g AS (SELECT client_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_id ORDER BY ts, frame_id))) / 1000.0 AS gap
      FROM f),
med AS (SELECT client_id, quantile_disc(gap, 0.5) AS median_gap_ms FROM g WHERE gap IS NOT NULL GROUP BY client_id),
dev AS (SELECT client_id, arg_min(device, (-k, device)) AS device FROM (
          SELECT client_id, device, count(*) AS k FROM f WHERE device IS NOT NULL GROUP BY ALL) GROUP BY client_id),
s AS (SELECT client_id, count(*) AS n_frames,
             count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) > 60000000) AS n_late,
             count(*) FILTER (WHERE content IS NULL OR octet_length(content) < 2 OR left(hex(content), 4) <> 'FFD8') AS n_not_jpeg
      FROM f GROUP BY client_id)
SELECT s.client_id, raw.n_rows, s.n_frames, s.n_late, s.n_not_jpeg, med.median_gap_ms, dev.device
FROM s JOIN raw USING (client_id) LEFT JOIN med USING (client_id) LEFT JOIN dev USING (client_id)
"""

CLIENT_SESSION_REPORT = """
WITH f AS (SELECT DISTINCT frame_id, client_id, ts, coalesce(substr(hex(content), 1, 4) = 'FFD8', false) AS jpeg FROM camera_frames),
r AS (SELECT frame_id, min(reply_sent_at) AS reply FROM detector_outputs WHERE reply_sent_at IS NOT NULL GROUP BY frame_id),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY client_id ORDER BY ts) <= INTERVAL 30 SECOND, false) AS goes_on FROM f),
numbered AS (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY client_id ORDER BY ts) AS session FROM gaps)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_frames, count(*) FILTER (jpeg) AS n_jpeg,
       CASE WHEN max(ts) > min(ts) THEN (count(*) - 1) / (epoch_us(max(ts)) - epoch_us(min(ts))) * 1e6 END AS frames_per_second,
       count(reply) AS n_answered, (epoch_us(min(reply)) - epoch_us(min(ts))) / 1000.0 AS first_reply_ms
FROM numbered LEFT JOIN r USING (frame_id) GROUP BY client_id, session
"""

OBJECT_SIGHTINGS = f"""
WITH {_OUT},
f AS (SELECT DISTINCT frame_id, client_id, ts FROM camera_frames),
scored AS (SELECT f.*, d.has_detection, d.class_id, d.confidence FROM f JOIN fdet d USING (frame_id) WHERE d.usable),
steps AS (SELECT *, coalesce(has_detection AND lag(has_detection) OVER w AND class_id IS NOT DISTINCT FROM lag(class_id) OVER w
                             AND ts - lag(ts) OVER w <= INTERVAL 30 SECOND, false) AS goes_on
          FROM scored WINDOW w AS (PARTITION BY client_id ORDER BY ts, frame_id)),
runs AS (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY client_id ORDER BY ts, frame_id) AS run FROM steps),
s AS (SELECT client_id, arg_min(frame_id, (ts, frame_id)) AS first_frame_id, min(ts) AS started_at, max(ts) AS ended_at,
             max(class_id) AS class_id, count(*) AS n_frames, max(confidence) AS max_confidence
      FROM runs WHERE has_detection GROUP BY client_id, run)
SELECT s.client_id, first_frame_id, started_at, ended_at, s.class_id, c.class_name, c.link, n_frames, max_confidence
FROM s LEFT JOIN detection_classes c ON c.class_id = s.class_id
"""

DETECTOR_VERSION_COMPARISON = f"""
WITH {_OUT.replace("WHERE rn = 1", "").replace("PARTITION BY frame_id ORDER BY anchor", "PARTITION BY frame_id, model_version ORDER BY anchor")
      .replace("LEFT JOIN firsts f USING (frame_id)", "LEFT JOIN firsts f USING (frame_id, model_version)")},
v AS (SELECT *, ymax - ymin AS h, xmax - xmin AS w FROM fdet WHERE usable),
p AS (SELECT a.model_version AS version_a, b.model_version AS version_b, a.has_detection AS in_a, b.has_detection AS in_b,
             a.class_id = b.class_id AS same, a.h * a.w + b.h * b.w AS areas,
             isfinite(a.h) AND isfinite(a.w) AND isfinite(b.h) AND isfinite(b.w) AND least(a.h, a.w, b.h, b.w) > 0 AS whole,
             greatest(least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin), 0)
             * greatest(least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin), 0) AS shared
      FROM v a JOIN v b ON a.frame_id = b.frame_id AND a.model_version < b.model_version)
SELECT version_a, version_b, count(*) AS n_frames, count(*) FILTER (in_a AND in_b) AS n_both,
       count(*) FILTER (in_a AND NOT in_b) AS n_only_a, count(*) FILTER (in_b AND NOT in_a) AS n_only_b,
       count(*) FILTER (in_a AND in_b AND same) AS n_same_class,
       avg(CASE WHEN whole THEN shared / (areas - shared) ELSE 0 END) FILTER (in_a AND in_b) AS avg_overlap
FROM p GROUP BY ALL
"""

DETECTOR_QUEUE = """
WITH o AS (SELECT frame_id, arg_min(epoch_us(infer_end) - epoch_us(infer_start), (infer_start, model_version)) AS service
           FROM detector_outputs WHERE infer_end >= infer_start GROUP BY frame_id),
f AS (SELECT DISTINCT frame_id, received_at FROM camera_frames),
q AS (SELECT f.*, service, epoch_us(received_at) AS us,
             sum(service) OVER (ORDER BY received_at, frame_id) - service AS ahead FROM f JOIN o USING (frame_id)),
w AS (SELECT *, max(us - ahead) OVER (ORDER BY received_at, frame_id) + ahead - us AS wait FROM q)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS n_frames, count(*) FILTER (wait > 0) AS n_waiting,
       sum(service) / 1000.0 AS busy_ms, avg(wait) / 1000.0 AS avg_wait_ms, max(wait) / 1000.0 AS max_wait_ms
FROM w GROUP BY ALL
"""
