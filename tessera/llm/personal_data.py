"""Removal of personal data and of the terms that give it away.

Patterns find e-mail and network addresses, card and phone numbers.  Removing
only these can leave words next to them that stand for the same person.  How
much a term ``t`` says about a protected value ``e`` is their pointwise mutual
information, ``log(N * n(t, e) / (n(t) * n(e)))``, as a share of what knowing the
value itself would say, ``log(N / n(e))``.  ``N`` and ``n(t)`` count documents of
the whole corpus; ``n(t, e)`` and ``n(e)`` count different surroundings of the
value, so that copies of a document count once.  Terms above a threshold are
removed from every document that holds the value, wherever they stand in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import finished, saved

#: Patterns by kind.  Lookbehinds and possessive repeats keep matching linear in a text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
ADDRESS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
TERM = r"\p{L}{4,}+"
SURROUNDINGS = 60
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _placed(text: Column, pattern: Column, kind: int) -> Column:
    """``(start, kind, end, value)`` of all matches, in code points."""
    found = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))

    def add(spans: Column, x: Column) -> Column:
        start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + F.length(x["gap"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"))
        return F.when(x["value"].isNull(), spans).otherwise(F.concat(spans, F.array(span)))

    return F.when(F.rlike(text, pattern), F.aggregate(found, F.array().cast(f"array<{SPAN}>"), add)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _is_valid(kind, s["value"]))


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(ADDRESS)
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def find_patterns(text: Column) -> Column:
    """Valid matches of all patterns, by start and kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    parts = [_valid(_placed(text, F.lit(pattern), i), kind) for i, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.array_sort(F.concat(*parts))


def _outside(spans: str, start: Column, end: Column) -> Column:
    return ~F.exists(spans, lambda s: (s["start"] < end) & (s["end"] > start))


def _revealing(texts: DataFrame, spans: DataFrame, threshold: float, min_surroundings: int) -> DataFrame:
    """``id``, ``digest`` and ``terms``: spans of the terms that reveal a value of the same text."""
    kind = KINDS.index("term")
    found = spans.where(F.size("spans") > 0)
    near = (found.select("text", "spans", F.explode("spans").alias("s"))
            .select("spans", F.col("s.value").alias("value"),
                    F.greatest(F.col("s.start") - SURROUNDINGS, F.lit(0)).alias("from"), F.col("s.end").alias("to"), "text")
            .withColumn("around", F.expr(f"substring(text, `from` + 1, `to` - `from` + {SURROUNDINGS})")).drop("text"))
    terms = saved(
        near.select("spans", "value", "from", F.xxhash64("around").alias("around"),
                    F.explode(_placed(F.col("around"), F.lit(TERM), kind)).alias("t"))
        .where(_outside("spans", F.col("from") + F.col("t.start"), F.col("from") + F.col("t.end")))
        .select("value", "around", F.lower("t.value").alias("term")).distinct(), "terms")
    together = terms.groupBy("value", "term").agg(F.count("*").alias("both"))
    together = saved(together.where(F.col("both") >= min_surroundings), "together")
    values = terms.select("value", "around").distinct().groupBy("value").agg(F.count("*").alias("values"))
    words = (texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("texts")))
    known = F.log(F.greatest(F.lit(texts.count()) / F.col("values"), F.lit(2.0)))
    said = known - F.log(F.greatest(F.col("texts") / F.col("both"), F.lit(1.0)))
    revealing = (together.join(values, "value").join(words, "term")
                 .where(said >= threshold * known).select("value", "term"))
    sought = (found.select("id", "digest", F.explode(F.array_distinct("spans.value")).alias("value")).join(revealing, "value")
              .groupBy("id", "digest").agg(F.array_join(F.collect_set("term"), "|").alias("sought")))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "sought", F.lit(r")(?!\p{L})"))
    places = F.filter(_placed(F.col("text"), pattern, kind), lambda t: _outside("spans", t["start"], t["end"]))
    return found.dropDuplicates(["id", "digest"]).join(sought, ["id", "digest"]).select("id", "digest", places.alias("terms"))


def find_personal_data(texts: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                       min_surroundings: int = 3) -> DataFrame:
    """``id``, ``digest`` (hash of the text) and ``spans`` for every row.

    A span has its start and end in code points, end exclusive, the index of its
    kind in ``KINDS``, and its value.  A term must stand beside a value in
    ``min_surroundings`` different surroundings to count; then it is a span in
    every text with that value, however far from it.  Null and empty texts
    have no spans; repeated rows get the same spans; other columns are ignored.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "digest", F.xxhash64("text"))
    with_spans = rows.withColumn("spans", find_patterns(F.col("text")))
    base = saved(with_spans.select("id", "digest", "spans", F.when(F.size("spans") > 0, F.col("text")).alias("text")), "patterns")
    terms = _revealing(rows, base, threshold, min_surroundings)
    return base.drop("text").join(terms, ["id", "digest"], "left").select(
        "id", "digest", F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans are replaced together."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        name = F.when(s["start"] >= state["at"], F.concat(gap, F.element_at(names, s["kind"] + 1))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["parts"], F.array(name)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text)))))


def remove_personal_data(texts: DataFrame, id_col: str, text_col: str, **settings) -> DataFrame:
    """The table with all personal data in its texts replaced by its kind; other columns pass through."""
    def places() -> DataFrame:
        return find_personal_data(texts, id_col, text_col, **settings).where(F.size("spans") > 0).distinct().select(
            F.col("id").alias("_pii_id"), F.col("digest").alias("_pii_digest"), F.col("spans").alias("_pii_spans"))

    found = finished(texts.sparkSession, places, "personal_data")
    same = (texts[id_col] == found["_pii_id"]) & (F.xxhash64(texts[text_col]) == found["_pii_digest"])
    clean = F.when(F.col("_pii_spans").isNull(), F.col(text_col)).otherwise(redacted(F.col(text_col), F.col("_pii_spans")))
    return texts.join(found, same, "left").withColumn(text_col, clean).drop("_pii_id", "_pii_digest", "_pii_spans")
