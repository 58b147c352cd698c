"""Text features: vocabularies, TF-IDF in long form and as vectors, hashed term counts.

Vocabularies are computed as aggregates (document frequency and total count
per term) and ordered by (total desc, term) with a row limit for each field, so
ties are deterministic and each task passes on at most ``size`` terms.  The chosen terms (a bounded list) then drive MLlib's
``CountVectorizerModel`` and an element-wise IDF scaling, both JVM
transformers that keep vectors sparse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint

MIN_DF = 3
VOCAB_SIZE = 5000
FIELDS = ("title", "body")


def term_rows(docs: DataFrame, id_col: str, fields: dict[str, str]) -> DataFrame:
    """Long (doc, field, term) rows, one per token occurrence."""
    parts = [
        docs.select(F.col(id_col).alias("doc"), F.lit(name).alias("field"), F.explode(F.col(col)).alias("term"))
        for name, col in fields.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vocabulary(docs: DataFrame, id_col: str, fields: dict[str, str], min_df: int = MIN_DF,
               size: int = VOCAB_SIZE) -> DataFrame:
    """Per field: terms in >= min_df docs, top ``size`` by total count then term; idx, df, total, idf."""
    n_docs = docs.select(id_col).distinct().count()
    terms = term_rows(docs, id_col, fields)
    stats = terms.groupBy("field", "term").agg(
        F.count_distinct("doc").alias("df"), F.count(F.lit(1)).alias("total")
    ).where(F.col("df") >= min_df)
    stats = checkpoint(stats)
    top = [stats.where(F.col("field") == name).orderBy(F.desc("total"), F.asc("term")).limit(size) for name in fields]
    w = Window.partitionBy("field").orderBy(F.desc("total"), F.asc("term"))
    ranked = reduce(DataFrame.unionByName, top).withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "field", "term", (F.col("rank") - 1).cast("int").alias("idx"), "df", "total",
        F.log((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"),
    )


def tfidf_long(docs: DataFrame, id_col: str, fields: dict[str, str], vocab: DataFrame) -> DataFrame:
    """(doc, field, idx, tf, weight) for vocabulary terms present in each field.

    The vocabulary holds at most ``size`` terms per field, so it is broadcast.
    """
    terms = term_rows(docs, id_col, fields)
    counted = terms.groupBy("doc", "field", "term").agg(F.count(F.lit(1)).alias("tf"))
    return counted.join(F.broadcast(vocab.select("field", "term", "idx", "idf")), ["field", "term"]).select(
        F.col("doc").alias(id_col), "field", "idx", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def vocab_lists(vocab: DataFrame) -> dict[str, tuple[list[str], list[float]]]:
    """Bring the (bounded) vocabularies to the driver as ordered term and idf lists."""
    out: dict[str, tuple[list[str], list[float]]] = {}
    rows = vocab.select("field", "idx", "term", "idf").collect()
    for field in {r["field"] for r in rows}:
        ordered = sorted((r for r in rows if r["field"] == field), key=lambda r: r["idx"])
        out[field] = ([r["term"] for r in ordered], [float(r["idf"]) for r in ordered])
    return out


def tfidf_pipeline(vocabs: dict[str, tuple[list[str], list[float]]], fields: dict[str, str],
                   output: str = "tfidf") -> PipelineModel:
    """Fixed-vocabulary counts scaled by idf per field, then assembled in field order."""
    stages = []
    outs = []
    for name, col in fields.items():
        terms, idf = vocabs.get(name, ([], []))
        if not terms:
            raise ValueError(f"empty vocabulary for field {name!r}; lower min_df or add data")
        cv = CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=f"{name}_tf")
        scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=f"{name}_tf", outputCol=f"{name}_tfidf")
        stages += [cv, scale]
        outs.append(f"{name}_tfidf")
    stages.append(VectorAssembler(inputCols=outs, outputCol=output))
    return PipelineModel(stages=stages)


def hashed_counts(df: DataFrame, tokens: str, output: str, num_features: int = 20) -> DataFrame:
    """MLlib hashed term counts: murmur3 (seed 42) of each token's UTF-8 bytes, mod num_features."""
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=num_features).transform(df)


def vector_entries(vec_col: str, offset: int = 0):
    """Non-zero (feature, value) structs of a vector column, with an index offset."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(vec_col))
    idx = F.sequence(F.lit(0), F.size(arr) - 1)
    pairs = F.transform(idx, lambda i: F.struct((i + offset).cast("int").alias("feature"), arr[i].alias("value")))
    return F.filter(pairs, lambda p: p["value"] != 0)
