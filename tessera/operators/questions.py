"""Question and tag operators for the tag predictor.

Conventions shared by every question job:

* a question id's rows are copies of one another, so one row per id is kept
  after projecting the needed columns (keeping the shuffle narrow);
* tags are trimmed and lower-cased, null tags dropped, one row per (id, tag),
  and tags of ids that are not questions are ignored;
* a *well-scored* question has score > 5.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stopwords import ENGLISH_STOP_WORDS
from tessera.functions.text import clean_tokens, normalise_tag, remove_words

MIN_SCORE = 5
MIN_TAG_COUNT = 800


def unique_questions(questions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per question id over the requested columns."""
    cols = columns or questions.columns
    if "id" not in cols:
        cols = ["id"] + list(cols)
    return questions.select(*cols).dropDuplicates(["id"])


def normalised_tags(question_tags: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct (id, tag) with tags trimmed and lower-cased, restricted to known question ids."""
    tags = (
        question_tags.select("id", normalise_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull())
        .distinct()
    )
    return tags.join(questions.select("id").distinct(), "id", "left_semi")


def well_scored(questions: DataFrame, above: int = MIN_SCORE) -> DataFrame:
    return questions.where(F.col("score") > above)


def tag_counts(tags: DataFrame, questions: DataFrame, above: int = MIN_SCORE) -> DataFrame:
    """Questions with score > ``above`` carrying each tag."""
    ids = well_scored(questions.select("id", "score"), above).select("id")
    return tags.join(ids, "id", "left_semi").groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"))


def frequent_tags(counts: DataFrame, min_count: int = MIN_TAG_COUNT) -> DataFrame:
    """Tags with at least ``min_count`` questions: rank by count and alphabetical label.

    The kept set is bounded by (tag incidences / min_count), so the two global
    orderings run over a small table.
    """
    kept = counts.where(F.col("n_questions") >= min_count)
    return kept.select(
        "tag",
        "n_questions",
        F.row_number().over(Window.orderBy(F.desc("n_questions"), F.asc("tag"))).cast("int").alias("rank_by_count"),
        (F.row_number().over(Window.orderBy("tag")) - 1).cast("int").alias("label"),
    )


def question_tokens(questions: DataFrame) -> DataFrame:
    """id, title_tokens, body_tokens: cleaned, lower-cased, stop words removed."""
    return questions.select(
        "id",
        remove_words(clean_tokens("title"), ENGLISH_STOP_WORDS).alias("title_tokens"),
        remove_words(clean_tokens("body", html=True), ENGLISH_STOP_WORDS).alias("body_tokens"),
    )


def tag_lists(tags: DataFrame) -> DataFrame:
    """One row per id with its tags sorted by code point (a question has a handful of tags)."""
    return tags.groupBy("id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))


def training_rows(questions: DataFrame, question_tags: DataFrame, min_count: int = MIN_TAG_COUNT,
                  above: int = MIN_SCORE) -> tuple[DataFrame, DataFrame]:
    """(training set, frequent tags) of the tag predictor.

    Training set: question_id, title_tokens, body_tokens, tags (frequent ones,
    sorted), label_tag (the first) and label (its place among frequent tags).
    """
    q = unique_questions(questions, ["id", "score"])
    tags = normalised_tags(question_tags, q)
    counts = tag_counts(tags, q, above)
    frequent = frequent_tags(counts, min_count)
    # Copies of a question are identical, so the score filter and the cleaning run
    # before deduplication: only well-scored questions' tokens are shuffled.
    good = unique_questions(question_tokens(well_scored(questions, above)))
    kept = tags.join(frequent.select("tag", "label"), "tag")
    lists = kept.groupBy("id").agg(
        F.sort_array(F.collect_list("tag")).alias("tags"),
        F.min(F.struct("tag", "label")).alias("first"),
    )
    rows = good.join(lists, "id").select(
        F.col("id").alias("question_id"),
        "title_tokens",
        "body_tokens",
        "tags",
        F.col("first.tag").alias("label_tag"),
        F.col("first.label").alias("label"),
    )
    return rows, frequent


def rows_per_question_tag(training: DataFrame, frequent: DataFrame) -> DataFrame:
    """Multi-label variant: one row per (question, frequent tag) with that tag's label."""
    return (
        training.select("question_id", F.explode("tags").alias("tag"), "title_tokens", "body_tokens")
        .join(frequent.select("tag", "label"), "tag")
        .select("question_id", "tag", "label", "title_tokens", "body_tokens")
    )
