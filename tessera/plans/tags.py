"""Tag-prediction data jobs: loading, tag selection, cleaning and tag analytics."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_year
from tessera.operators import questions as Q
from tessera.operators.copies import split_repeated
from tessera.plans.common import JobResult, load, out_dir_for, write_report, write_table

# Questions that a frequent tag needs in the jobs below.  It is the same number for
# every table, so that more questions never make a tag infrequent; pass another
# ``min_count`` for a stricter selection (operators default to 800).
MIN_COUNT = 10
TOP_N = 1000
BINS = 50


def _questions(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return Q.unique_questions(load(spark, data_dir, "questions"), columns)


def _tags(spark: SparkSession, data_dir: str, questions: DataFrame) -> DataFrame:
    return Q.normalised_tags(load(spark, data_dir, "question_tags"), questions)


def _counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    q = _questions(spark, data_dir, ["id", "score"])
    tags = _tags(spark, data_dir, q)
    return Q.tag_counts(tags, q), tags, q


# --- loading ------------------------------------------------------------------------------

def run_questions_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Collapse exact repeats; ids whose rows still disagree go wholly to quarantine."""
    out = out_dir_for(spark, "questions_load_dedup", out_dir)
    once, repeated = split_repeated(load(spark, data_dir, "questions"), "id")
    agreeing, conflicts = split_repeated(repeated.distinct(), "id")
    clean = once.unionByName(agreeing)
    table = write_table(clean, os.path.join(out, "questions"))
    quarantine = write_table(conflicts, os.path.join(out, "quarantine"))
    report = {"questions": table.count(), "quarantined_ids": quarantine.select("id").distinct().count()}
    write_report(spark, out, report)
    return JobResult(table, report, {"quarantine": quarantine})


def questions_load_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_questions_load(spark, data_dir).table


def duplicate_question_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids repeated among tagged (any tag row) questions scoring above 5, as stored."""
    raw = load(spark, data_dir, "questions").select("id", "score")
    tagged = load(spark, data_dir, "question_tags").select("id").distinct()
    return (
        Q.well_scored(raw).join(tagged, "id", "left_semi")
        .groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


# --- tag selection ------------------------------------------------------------------------

def question_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _questions(spark, data_dir, ["id", "score", "title"])
    lists = Q.tag_lists(_tags(spark, data_dir, q))
    return q.join(lists, "id").select("id", "score", "title", "tags", F.size("tags").alias("n_tags"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir)[0]


def frequent_tags(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    return Q.frequent_tags(tag_counts(spark, data_dir), min_count)


def top_n_tags(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    counts = tag_counts(spark, data_dir).orderBy(F.desc("n_questions"), "tag").limit(n)
    return counts.select(
        F.row_number().over(Window.orderBy(F.desc("n_questions"), "tag")).cast("int").alias("rank"),
        "tag",
        "n_questions",
    )


def tag_count_histogram(spark: SparkSession, data_dir: str, bins: int = BINS) -> DataFrame:
    """Equal-width histogram of per-tag counts; every bin 1..bins appears."""
    counts = tag_counts(spark, data_dir)
    bounds = counts.agg(F.min("n_questions").alias("lo"), F.max("n_questions").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    axis = bounds.select("lo", "hi", width.alias("w"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = bounds.first()
    lo, hi = b["lo"], b["hi"]
    if lo is None:
        return axis.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n_tags"))
    # Whole numbers only, so that counts at a bin's bound fall on the right side of it.
    bin_of = F.expr(f"CAST(least((n_questions - {lo}) * {bins} div {max(hi - lo, 1)} + 1, {bins}) AS INT)")
    filled = counts.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n_tags"))
    return (
        axis.join(filled, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).cast("double").alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).cast("double").alias("upper"),
            F.coalesce(F.col("n_tags"), F.lit(0)).cast("bigint").alias("n_tags"),
        )
    )


def question_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens per question; cleaning runs before deduplication so bodies are never shuffled."""
    return Q.unique_questions(Q.question_tokens(load(spark, data_dir, "questions")))


def run_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     min_count: int = MIN_COUNT) -> JobResult:
    """Write a table of repeated ids, then write one cleaned, labelled row per question."""
    out = out_dir_for(spark, "tag_training_set_job", out_dir)
    duplicates = write_table(duplicate_question_ids(spark, data_dir), os.path.join(out, "repeated_ids"))
    rows, frequent = training_set(spark, data_dir, min_count)
    table = write_table(rows, os.path.join(out, "training"))
    report = {
        "repeated_ids": duplicates.count(),
        "rows": table.count(),
        "labels": frequent.count(),
    }
    write_report(spark, out, report)
    return JobResult(table, report, {"frequent": frequent, "repeated_ids": duplicates})


def training_set(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    return Q.training_rows(load(spark, data_dir, "questions"), load(spark, data_dir, "question_tags"), min_count)


def tag_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_training_set(spark, data_dir).table


def tag_rows_per_question_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, frequent = training_set(spark, data_dir)
    return Q.rows_per_question_tag(rows, frequent)


# --- tag analytics --------------------------------------------------------------------------

def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag pairs carried by the same question, with counts and lift (scores unfiltered)."""
    q = _questions(spark, data_dir, ["id"])
    tags = _tags(spark, data_dir, q)
    n_tag = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    total = tags.select("id").distinct().agg(F.count(F.lit(1))).scalar()
    a = tags.select("id", F.col("tag").alias("tag_a"))
    b = tags.select("id", F.col("tag").alias("tag_b"))
    pairs = (
        a.join(b, "id").where(F.col("tag_a") < F.col("tag_b"))
        .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_both"))
    )
    return (
        pairs.join(n_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
        .join(n_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
        .select(
            "tag_a", "tag_b", "n_both", "n_a", "n_b",
            (F.col("n_both") * total / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"),
        )
    )


def tag_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: count, mean score, lower median score and closed share.

    The median is found from (tag, score) counts and a running total over the
    tag's distinct scores, so a very common tag never gathers its questions in
    one buffer.
    """
    q = _questions(spark, data_dir, ["id", "score", "closed_date"])
    tags = _tags(spark, data_dir, q)
    joined = tags.join(q, "id")
    stats = joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.avg("score").alias("avg_score"),
        F.avg(F.when(F.col("closed_date").isNotNull(), 1.0).otherwise(0.0)).alias("closed_share"),
    )
    by_score = joined.groupBy("tag", "score").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("tag").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_score.withColumn("cum", F.sum("k").over(w)).join(stats.select("tag", "n_questions"), "tag")
    median = running.where(F.col("cum") * 2 >= F.col("n_questions")).groupBy("tag").agg(
        F.min("score").alias("median_score")
    )
    return stats.join(median, "tag").select(
        "tag", "n_questions", "avg_score", F.col("median_score").cast("int"), "closed_share"
    )


def tag_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _questions(spark, data_dir, ["id", "creation_date"]).withColumn("year", utc_year("creation_date"))
    tags = _tags(spark, data_dir, q)
    joined = tags.join(q.select("id", "year"), "id")
    per_tag = joined.groupBy("tag", "year").agg(F.count(F.lit(1)).alias("n_questions"))
    per_year = joined.select("id", "year").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("n_year"))
    return per_tag.join(per_year, "year").select(
        "tag", F.col("year").cast("int"), "n_questions",
        (F.col("n_questions") / F.col("n_year")).alias("share"),
    )


#: A sketch of so many tags is off by less than a quarter of a thousandth of all tags counted.
TRACKED_TAGS = 32768


def approx_tag_counts(spark: SparkSession, data_dir: str, report_share: float = 0.00075) -> DataFrame:
    """Approximate counts of the heaviest tags among well-scored questions.

    Each task keeps a frequent-items sketch of bounded size, and the sketches are
    merged; tags below ``report_share`` of all tags counted, the light tail that a
    dashboard drops, are not reported.
    """
    q = _questions(spark, data_dir, ["id", "score"])
    tags = _tags(spark, data_dir, q).join(Q.well_scored(q).select("id"), "id", "left_semi")
    most = F.lit(math.ceil(1 / report_share))
    heavy = tags.agg(F.count("*").alias("n"), F.call_function("approx_top_k", "tag", most, F.lit(TRACKED_TAGS)).alias("top"))
    return heavy.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * report_share).select(
        F.col("t.item").alias("tag"), F.col("t.count").alias("approx_questions"))
