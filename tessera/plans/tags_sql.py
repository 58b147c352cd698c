"""DuckDB statements stating what the tag jobs return, used as test oracles.

They run over views named ``questions`` and ``question_tags``.  The frequent
threshold is the jobs' own, 10 well-scored questions.
"""

from tessera.functions.stopwords import ENGLISH_STOP_WORDS

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_WS = "[ \\t\\n\\x0B\\f\\r]"


def _tokens(expr: str) -> str:
    cleaned = f"lower(regexp_replace({expr}, '[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]', '', 'g'))"
    return (f"list_filter(regexp_split_to_array({cleaned}, '{_WS}'), "
            f"lambda t: t <> '' AND NOT list_contains({_STOP}, t))")


TITLE_TOKENS = _tokens("title")
BODY_TOKENS = _tokens("regexp_replace(body, '<[^\\n\\r]*?>', '', 'g')")

BASE = """
    q AS (SELECT DISTINCT * FROM questions),
    tags AS (SELECT DISTINCT id, lower(trim(tag)) AS tag FROM question_tags
             WHERE tag IS NOT NULL AND id IN (SELECT id FROM q)),
    good AS (SELECT * FROM q WHERE score > 5),
    counts AS (SELECT tag, count(*) AS n_questions FROM tags WHERE id IN (SELECT id FROM good) GROUP BY tag),
    frequent AS (SELECT tag, n_questions,
                        CAST(row_number() OVER (ORDER BY n_questions DESC, tag) AS INTEGER) AS rank_by_count,
                        CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS label
                 FROM counts WHERE n_questions >= 10)
"""

DUPLICATE_QUESTION_IDS = """
SELECT id, count(*) AS n_rows FROM questions
WHERE score > 5 AND id IN (SELECT id FROM question_tags)
GROUP BY id HAVING count(*) > 1
"""

QUESTIONS_LOAD_DEDUP = """
WITH d AS (SELECT DISTINCT * FROM questions)
SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)
"""

QUESTION_TAG_LISTS = f"""
WITH {BASE}
SELECT q.id, q.score, q.title, list(t.tag ORDER BY t.tag) AS tags, CAST(count(*) AS INTEGER) AS n_tags
FROM q JOIN tags t USING (id) GROUP BY q.id, q.score, q.title
"""

TAG_COUNTS = f"WITH {BASE} SELECT tag, n_questions FROM counts"

FREQUENT_TAGS = f"WITH {BASE} SELECT tag, n_questions, rank_by_count, label FROM frequent"

TOP_N_TAGS = f"""
WITH {BASE}
SELECT CAST(row_number() OVER (ORDER BY n_questions DESC, tag) AS INTEGER) AS rank, tag, n_questions
FROM counts QUALIFY rank <= 1000
"""

TAG_COUNT_HISTOGRAM = f"""
WITH {BASE},
b AS (SELECT min(n_questions) AS lo, max(n_questions) AS hi, (max(n_questions) - min(n_questions)) / 50.0 AS w,
             max(n_questions) - min(n_questions) AS span
      FROM counts),
binned AS (SELECT CASE WHEN b.w = 0 THEN 1
                       ELSE least(CAST((c.n_questions - b.lo) * 50 // b.span AS INTEGER) + 1, 50) END AS bin
           FROM counts c, b),
axis AS (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
SELECT axis.bin, b.lo + (axis.bin - 1) * b.w AS lower, b.lo + axis.bin * b.w AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = axis.bin) AS n_tags
FROM axis, b
"""

QUESTION_CLEAN_TOKENS = f"""
WITH q AS (SELECT DISTINCT * FROM questions)
SELECT id, {TITLE_TOKENS} AS title_tokens, {BODY_TOKENS} AS body_tokens FROM q
"""

TAG_TRAINING_SET_JOB = f"""
WITH {BASE},
kept AS (SELECT t.id, t.tag, f.label FROM tags t JOIN frequent f USING (tag)),
lists AS (SELECT id, list(tag ORDER BY tag) AS tags, arg_min(tag, tag) AS label_tag, arg_min(label, tag) AS label
          FROM kept GROUP BY id)
SELECT g.id AS question_id, {TITLE_TOKENS.replace('(title', '(g.title')} AS title_tokens,
       {BODY_TOKENS.replace('(body', '(g.body')} AS body_tokens,
       l.tags, l.label_tag, l.label
FROM good g JOIN lists l USING (id)
"""

TAG_ROWS_PER_QUESTION_TAG = f"""
WITH {BASE}
SELECT g.id AS question_id, f.tag, f.label,
       {TITLE_TOKENS.replace('(title', '(g.title')} AS title_tokens,
       {BODY_TOKENS.replace('(body', '(g.body')} AS body_tokens
FROM good g JOIN tags t USING (id) JOIN frequent f ON f.tag = t.tag
"""

TAG_COOCCURRENCE = f"""
WITH {BASE},
n AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
total AS (SELECT count(DISTINCT id) AS qn FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, na.n AS n_a, nb.n AS n_b,
       count(*) * (SELECT qn FROM total) / (na.n * nb.n) AS lift
FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
JOIN n na ON na.tag = a.tag JOIN n nb ON nb.tag = b.tag
GROUP BY a.tag, b.tag, na.n, nb.n
"""

TAG_SCORE_STATS = f"""
WITH {BASE}
SELECT t.tag, count(*) AS n_questions, avg(q.score) AS avg_score,
       CAST(quantile_disc(q.score, 0.5) AS INTEGER) AS median_score,
       avg(CASE WHEN q.closed_date IS NOT NULL THEN 1.0 ELSE 0.0 END) AS closed_share
FROM tags t JOIN q USING (id) GROUP BY t.tag
"""

TAG_YEARLY_TREND = f"""
WITH {BASE},
j AS (SELECT t.tag, t.id, CAST(year(timezone('UTC', q.creation_date)) AS INTEGER) AS year FROM tags t JOIN q USING (id)),
y AS (SELECT year, count(DISTINCT id) AS n_year FROM j GROUP BY year)
SELECT j.tag, j.year, count(*) AS n_questions, count(*) / y.n_year AS share
FROM j JOIN y USING (year) GROUP BY j.tag, j.year, y.n_year
"""

TAG_MAJORITY_BASELINE_METRICS = f"""
WITH {BASE},
kept AS (SELECT t.id, t.tag, f.label FROM tags t JOIN frequent f USING (tag)),
lists AS (SELECT id, arg_min(tag, tag) AS label_tag, arg_min(label, tag) AS label FROM kept GROUP BY id),
rows AS (SELECT g.id AS question_id, l.label_tag, l.label FROM good g JOIN lists l USING (id)),
s AS (SELECT *, (('0x' || substr(md5('42:' || CAST(question_id AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_train
      FROM rows),
top AS (SELECT label FROM s WHERE is_train GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
t AS (SELECT label, label_tag, (SELECT label FROM top) AS prediction FROM s WHERE NOT is_train),
cls AS (SELECT label AS c FROM t UNION SELECT prediction FROM t),
per AS (SELECT c,
               (SELECT count(*) FROM t WHERE label = c) AS support,
               (SELECT count(*) FROM t WHERE prediction = c) AS n_pred,
               (SELECT count(*) FROM t WHERE label = c AND prediction = c) AS tp
        FROM cls),
pr AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM pr),
n AS (SELECT sum(support) AS n FROM f)
SELECT * FROM (SELECT 'accuracy' AS metric, sum(tp) / (SELECT n FROM n) AS value FROM f
UNION ALL SELECT 'weighted_precision', sum(p * support) / (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted_recall', sum(r * support) / (SELECT n FROM n) FROM f
UNION ALL SELECT 'weighted_f1', sum(f1 * support) / (SELECT n FROM n) FROM f
UNION ALL SELECT 'recall:' || (SELECT any_value(label_tag) FROM t WHERE t.label = f.c), r FROM f WHERE support > 0)
WHERE value IS NOT NULL
"""

_TRAINING_ROWS = TAG_TRAINING_SET_JOB.replace("WITH ", "", 1)

_VOCAB = f"""
    tr AS (WITH {_TRAINING_ROWS}),
    terms AS (SELECT question_id, 'title' AS field, unnest(title_tokens) AS term FROM tr
              UNION ALL SELECT question_id, 'body', unnest(body_tokens) FROM tr),
    st AS (SELECT field, term, count(DISTINCT question_id) AS df, count(*) AS total FROM terms
           GROUP BY field, term HAVING count(DISTINCT question_id) >= 3),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY total DESC, term) - 1 AS idx FROM st),
    vocab AS (SELECT field, term, CAST(idx AS INTEGER) AS idx, df, total,
                     ln(((SELECT count(*) FROM tr) + 1.0) / (df + 1)) AS idf
              FROM ranked WHERE idx < 5000)
"""

QUESTION_VOCABULARY = f"WITH {_VOCAB} SELECT field, term, idx, df, total, idf FROM vocab"

QUESTION_TFIDF = f"""
WITH {_VOCAB},
tf AS (SELECT question_id, field, term, count(*) AS tf FROM terms GROUP BY ALL)
SELECT tf.question_id, tf.field, v.idx, tf.tf, tf.tf * v.idf AS weight
FROM tf JOIN vocab v USING (field, term)
"""
