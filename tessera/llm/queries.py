"""Jobs that apply the text operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fertility import apply_quality_rules
from tessera.llm.grid_join import near_vector_groups
from tessera.llm.jaccard_join import near_duplicate_groups
from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.licences import find_licences
from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.ngrams import bounded_rows
from tessera.llm.packing import pack_texts
from tessera.llm.personal_data import KINDS, PATTERNS, find_personal_data
from tessera.llm.pieces import decode_texts, encode_texts
from tessera.llm.quality_svm import fit_quality, score_quality
from tessera.llm.storage import saved
from tessera.llm.vector_search import largest_products


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets overlap by 85% or more."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), "doc_id", "text", 4, 85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out).select("doc_id", F.col("text").cast("binary").alias("text"), F.col(
        "lang").alias("label")).withColumnRenamed("doc_id", "id"))
    found = identify_languages(docs, "doc_id", "text", model)
    return found.select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score", "rejected")


#: Labelled documents of each class that the quality model learns from, at most.
LABELLED_PER_CLASS = 20_000


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality.

    The model learns from up to ``LABELLED_PER_CLASS`` good and bad documents, chosen
    by a hash of their id among four fifths of the labelled ones.
    """
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("string").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    chosen = F.broadcast(bounded_rows(labels.where(~held_out), "doc_id", LABELLED_PER_CLASS))
    labelled = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
    model = fit_quality(saved(labelled.withColumnRenamed("doc_id", "id"), "labelled"))
    found = score_quality(docs, "doc_id", "text", model)
    return found.select(
        F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and tokeniser measures of every document, and whether it is kept."""
    found = apply_quality_rules(_table(spark, data_dir, "documents"), "doc_id", "text", _tokenizer("piece_bpe_32k.model"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "chars_per_token", "byte_share", "token_entropy", "script")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into training sequences of 1,024 tokens."""
    pieces = pack_texts(_table(spark, data_dir, "documents"), "doc_id", "text", _tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        F.col("text_tokens").alias("doc_tokens"), "sequence_id", "offset")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur in unrelated documents."""
    found = drop_recurring_lines(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "text", "dropped_lines")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = find_personal_data(_table(spark, data_dir, "documents"), "doc_id", "text")
    names = F.array(*map(F.lit, KINDS))
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return found.select(
        F.col("id").alias("doc_id"),
        *(number(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def embeddings_largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one, over 1/256 steps."""
    rows = _table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    found = largest_products(rows.where(finite).select("vec_id", steps.alias("steps")), "vec_id", "steps", lambda i: i % 50 == 0, 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, group and survival of every embedding whose cosine to others of its label is 0.93 or more."""
    found = near_vector_groups(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document whose text is one, and the licence notices in its lines."""
    return find_licences(_table(spark, data_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    path = _tokenizer("piece_bpe_32k.model")
    coded = encode_texts(_table(spark, data_dir, "documents"), "doc_id", "text", path)
    return decode_texts(coded, path).withColumnRenamed("id", "doc_id")
