"""Removal of recurring lines and passages with a log-template tree.

As in log parsing, a line's place in a fixed-depth tree is its token count and
its leading tokens, with tokens that hold digits taken as variable fields.  In
a leaf, lines that are equal throughout, or in a whole half of at least
``HALF_TOKENS`` tokens, follow one template; what differs is a variable field
too.  Long lines are cut into sentences first, as passages can recur at any place
of them.  Templates that recur in unrelated documents are boilerplate and go.

Copies of a document repeat its lines as well, but say nothing about them.  A
document is a family of its own if, the template under test left out, most of its
lines stand in it alone.  The others are gathered in families that share pairs of
lines.  Only the number of families counts, so that further copies never keep a
template in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import finished, saved

LEADING_TOKENS = 2
HALF_TOKENS = 8
#: A token with a digit, matched from its start only.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Lines with more characters are cut after each sentence.
LONG_LINE = 200
SENTENCE_END = r"(?<=[.!?]\x20)|(?<=[。！？])"
#: Sentences with fewer characters are common by chance and are tested with their neighbour.
SHORT_SENTENCE = 30
#: Characters that count as a token in lines without spaces.
TOKEN_CHARS = 2
#: Shared lines that unrelated documents may have while half of the others are their own; with more, three quarters must be.
FEW_SHARED = 3
#: Orders of a document's lines by which copies find each other, and steps in which families grow.
ORDERS = 8
STEPS = 3


def _parts(line: Column) -> Column:
    """The sentences of a long line, or the line itself; joined, they are the line."""
    return F.when(F.length(line) > LONG_LINE, F.split(line, SENTENCE_END)).otherwise(F.array(line))


def _tested(line: Column) -> Column:
    """What is compared for each part of a line: itself, or a short sentence with the one beside it."""
    def tested(parts: Column) -> Column:
        def beside(part: Column, i: Column) -> Column:
            both = F.concat(F.get(parts, F.greatest(i - 1, F.lit(0))), F.get(parts, F.greatest(i, F.lit(1))))
            return F.when(F.length(part) < SHORT_SENTENCE, both).otherwise(part)

        return F.when(F.size(parts) > 1, F.transform(parts, beside)).otherwise(parts)

    # As an argument of the function, the parts are computed once a line and not once a sentence.
    return F.when(F.length(line) > LONG_LINE, F.transform(F.array(_parts(line)), tested)[0]).otherwise(F.array(line))


def _with_templates(lines: DataFrame, min_tokens: int) -> DataFrame:
    """Hashes of the templates that a line may follow: the whole of it, and each half of a long line."""
    line = F.rtrim("line")
    tokens = F.split(F.when(line.rlike("[0-9]"), F.regexp_replace(line, VARIABLE, "<*>")).otherwise(line), " ")
    count = F.size("tokens")
    half = (count / 2).cast("int")
    leaf = F.xxhash64(count, F.slice("tokens", 1, LEADING_TOKENS))
    length = F.when(count == 1, F.length(line) / TOKEN_CHARS).otherwise(count)
    return (lines.where(line != "").withColumn("tokens", tokens).withColumn("short", length < min_tokens)
            .withColumn("first", F.xxhash64(leaf, F.lit(1), F.slice("tokens", F.lit(1), half)))
            .withColumn("second", F.xxhash64(leaf, F.lit(2), F.slice("tokens", half + 1, count)))
            .withColumn("whole", F.xxhash64("first", "second"))
            .withColumn("templates", F.when(half >= HALF_TOKENS, F.array("whole", "first", "second")).otherwise(F.array("whole"))))


def _families(held: DataFrame) -> DataFrame:
    """``digest`` and ``family`` of documents, which are one family if they share the first two lines of some order."""
    def first_two(order: int) -> Column:
        hashes = F.transform("templates", lambda t: F.xxhash64(t, F.lit(order)))
        return F.xxhash64(F.lit(order), F.slice(F.array_sort(hashes), 1, 2))

    keys = saved(held.groupBy("digest").agg(F.collect_set("template").alias("templates"))
                 .select("digest", F.explode(F.array(*map(first_two, range(ORDERS)))).alias("key")), "family_keys")
    families = keys.select("digest", "key", F.col("digest").alias("family"))
    for _ in range(STEPS):
        least = families.groupBy("key").agg(F.min("family").alias("family"))
        found = keys.join(least, "key").groupBy("digest").agg(F.min("family").alias("family"))
        families = saved(keys.join(found, "digest"), "families")
    return families.select("digest", "family").distinct()


def _recurring(lines: DataFrame, min_families: int, min_short_families: int) -> DataFrame:
    """Templates of at least ``min_families`` families, or ``min_short_families`` for short lines."""
    needed = F.when(F.col("short"), min_short_families).otherwise(min_families)
    rows = lines.select("digest", "short", F.explode("templates").alias("template")).distinct()
    common = saved(rows.groupBy("template").agg(F.count("*").alias("texts"), F.first("short").alias("short"))
                   .where(F.col("texts") >= 2).select("template"), "common")
    held = saved(rows.join(common, "template"), "held")
    shared = (lines.select("digest", "place", "part", F.explode("templates").alias("template")).join(common, "template", "left_semi")
              .select("digest", "place", "part").distinct().groupBy("digest").agg(F.count("*").alias("shared")))
    sizes = lines.select("digest", "place", "part").distinct().groupBy("digest").agg(F.count("*").alias("lines"))
    own, others = F.col("lines") - F.col("shared"), F.col("lines") - 1
    unrelated = (own > 0) & F.when(F.col("shared") <= FEW_SHARED, 2 * own >= others).otherwise(4 * own >= 3 * others)
    alone = saved(sizes.join(shared, "digest").select("digest", unrelated.alias("alone")), "alone")
    held = saved(held.join(alone, "digest"), "held_alone")
    counts = held.groupBy("template", "short").agg(F.count_if("alone").alias("alone"))
    sure = saved(counts.where(F.col("alone") >= needed).select("template"), "sure")
    rest = held.join(sure, "template", "left_anti")
    families = _families(rest.where(~F.col("alone")))
    more = (rest.join(families, "digest", "left").select("template", "short", F.coalesce("family", "digest").alias("family")).distinct()
              .groupBy("template", "short").agg(F.count("*").alias("families")).where(F.col("families") >= needed))
    return sure.union(more.select("template"))


def _places_to_cut(texts: DataFrame, id_col: str, text_col: str, min_families: int, min_tokens: int,
                   min_short_families: int) -> DataFrame:
    """``_tpl_id`` and ``_tpl_digest`` of texts with recurring parts, and the places of these in ``_tpl_cut``."""
    text = F.col(text_col)
    lines = texts.where(text.isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    parts = lines.select("id", "digest", "place", F.posexplode(_tested(F.col("line"))).alias("part", "line"))
    parts = saved(_with_templates(parts, min_tokens).select("id", "digest", "place", "part", "short", "templates"), "lines")
    recurring = finished(texts.sparkSession, lambda: _recurring(parts, min_families, min_short_families), "recurring")
    return (parts.select("id", "digest", "place", "part", F.explode("templates").alias("template")).join(recurring, "template")
            .groupBy(F.col("id").alias("_tpl_id"), F.col("digest").alias("_tpl_digest"))
            .agg(F.collect_set(F.struct("place", "part")).alias("_tpl_cut")))


def drop_recurring_lines(texts: DataFrame, id_col: str, text_col: str, min_families: int = 3, min_tokens: int = 4,
                         min_short_families: int = 10) -> DataFrame:
    """The table with recurring lines and sentences cut from its texts, and the places of whole lines in ``dropped_lines``.

    A template goes if documents of at least ``min_families`` families have it.
    Lines of fewer than ``min_tokens`` tokens are common by chance too and need
    ``min_short_families``.  Null and empty texts, and rows without an id, stay as
    they are; repeated rows are treated alike.  Other columns pass through, except
    that a column named ``dropped_lines`` is replaced.
    """
    text = F.col(text_col)
    found = finished(texts.sparkSession, lambda: _places_to_cut(
        texts, id_col, text_col, min_families, min_tokens, min_short_families), "dropped")
    same = (texts[id_col] == found["_tpl_id"]) & (F.xxhash64(texts[text_col]) == found["_tpl_digest"])

    def left(line: Column, place: Column) -> Column:
        """The line without its cut parts; null if nothing is left of it."""
        kept = F.filter(_parts(line), lambda part, i: ~F.array_contains("_tpl_cut", F.struct(place.alias("place"), i.alias("part"))))
        is_cut = F.exists("_tpl_cut", lambda cut: cut["place"] == place)
        return F.when(~is_cut, line).when(F.array_join(kept, "") != "", F.array_join(kept, ""))

    table = texts.join(found, same, "left").withColumn("_tpl_left", F.when(
        F.col("_tpl_cut").isNotNull(), F.transform(F.split(text, "\n"), left)))
    gone = F.filter(F.transform("_tpl_left", lambda line, i: F.when(line.isNull(), i)), lambda i: i.isNotNull())
    return (table.withColumn("dropped_lines", F.coalesce(gone, F.array().cast("array<int>")))
            .withColumn(text_col, F.coalesce(F.array_join("_tpl_left", "\n"), text))
            .drop("_tpl_id", "_tpl_digest", "_tpl_cut", "_tpl_left"))
