"""Running tag counts from two streams: questions and their tag rows.

Both streams are deduplicated with streaming state (a question id once, an
(id, tag) pair once), then joined on the id with a stream-stream join that
keeps both sides in state, so a tag row may arrive before or after its
question.  Every (question, tag) pair therefore comes out exactly once, and each
micro-batch writes the counts table anew: one row per tag.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import normalise_tag
from tessera.operators.questions import MIN_SCORE
from tessera.plans.common import out_dir_for
from tessera.streaming.common import (
    batch_ids,
    batch_path,
    run_until_caught_up,
    stream_table,
    write_batch,
)

COUNTS = T.StructType([T.StructField("tag", T.StringType()), T.StructField("n_questions", T.LongType())])


def well_scored_pairs(questions: DataFrame, tags: DataFrame, above: int = MIN_SCORE) -> DataFrame:
    q = questions.select("id", "score").dropDuplicates(["id"]).where(F.col("score") > above).select("id")
    t = (
        tags.select("id", normalise_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull())
        .dropDuplicates(["id", "tag"])
    )
    return q.join(t, "id")


def running_counts(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The counts table as the latest batch left it, or the latest one before batch ``before``."""
    ids = [i for i in batch_ids(spark, root) if before is None or i < before]
    return spark.read.schema(COUNTS).parquet(batch_path(root, ids[-1])) if ids else spark.createDataFrame([], COUNTS)


def count_sink(spark: SparkSession, root: str):
    """Add each batch's pairs to the counts of the batch before; a replayed batch gives the same table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("tag").agg(F.count("*").alias("n_questions"))
        total = running_counts(spark, root, before=batch_id).unionByName(new).groupBy("tag").agg(F.sum("n_questions").alias("n_questions"))
        write_batch(total, root, batch_id)

    return sink


def run_tag_counts(spark: SparkSession, questions: DataFrame, tags: DataFrame, out_dir: str) -> DataFrame:
    root = os.path.join(out_dir, "counts")
    run_until_caught_up(well_scored_pairs(questions, tags), count_sink(spark, root), os.path.join(out_dir, "_checkpoint"))
    return running_counts(spark, root)


def tag_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir_for(spark, "tag_counts_stream", out_dir)
    return run_tag_counts(
        spark, stream_table(spark, data_dir, "questions"), stream_table(spark, data_dir, "question_tags"), out
    )
