"""Tag-prediction model jobs: text features, topics, three classifiers and their vote.

Every feature is fitted on the training questions only (vocabularies, IDF
and topics), the split goes by question id so a question never straddles
train and test, and the three classifiers are applied one after another to
the same test DataFrame, so no join is needed to line their predictions up.
Where no tag is frequent there is nothing to learn, and every job returns an
empty table.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import key_bucket
from tessera.functions.vote import majority_vote
from tessera.operators import features as FE
from tessera.operators.metrics import metric_rows
from tessera.operators.models import grid_search, nominal, pick_best, with_fold
from tessera.operators.questions import question_tokens, unique_questions
from tessera.plans.common import JobResult, load, out_dir_for, write_report, write_table
from tessera.plans.tags import MIN_COUNT, question_tag_lists, training_set
from tessera.session import checkpoint

SPLIT_SEED = 42
FOLD_SEED = 7
SEED = 42
TOPICS = 10
TOPIC_ITERATIONS = 10
FOREST_GRID = {"numTrees": [12, 15, 20], "maxDepth": [12, 30]}
HIDDEN = [128, 64]
LOGISTIC_REG = 0.1
FIELDS = {"title": "title_tokens", "body": "body_tokens"}


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = key_bucket(SPLIT_SEED, "question_id")
    return rows.where(b < 80), rows.where(b >= 80)


@dataclass
class Prepared:
    train: DataFrame
    test: DataFrame
    labels: list[str]
    feature_names: list[str]
    features: PipelineModel


def labelled_rows(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> tuple[DataFrame, list[str]]:
    """Training questions with a nominal label, and the frequent tags in label order."""
    rows, frequent = training_set(spark, data_dir, min_count)
    labels = [r["tag"] for r in frequent.orderBy("label").select("tag").collect()]
    return rows.select("question_id", "title_tokens", "body_tokens", "label_tag", nominal("label", len(labels))), labels


def fit_features(train: DataFrame, topics: bool = True) -> tuple[PipelineModel, list[str]]:
    """TF-IDF over the vocabularies of ``train`` and its latent topics, as one pipeline, with the features' names."""
    lists = FE.vocab_lists(FE.vocabulary(train, "question_id", FIELDS))
    stages = [FE.tfidf_pipeline(lists, FIELDS, output="tfidf")]
    names = [f"{field}:{term}" for field in FIELDS for term in lists.get(field, ([], []))[0]]
    inputs = ["tfidf"]
    if topics:
        stages.append(LDA(k=TOPICS, maxIter=TOPIC_ITERATIONS, seed=SEED, subsamplingRate=1.0, featuresCol="tfidf",
                          topicDistributionCol="topics").fit(checkpoint(stages[0].transform(train))))
        names += [f"topic:{i}" for i in range(TOPICS)]
        inputs.append("topics")
    return PipelineModel([*stages, VectorAssembler(inputCols=inputs, outputCol="features")]), names


def prepare(spark: SparkSession, data_dir: str, topics: bool = True) -> Prepared | None:
    """Training rows split by id; features fitted on train and applied to both halves.

    None where no tag is frequent.
    """
    rows, labels = labelled_rows(spark, data_dir)
    if not labels:
        return None
    train, test = split(rows)
    train = checkpoint(train)
    features, names = fit_features(train, topics)
    keep = ["question_id", "label_tag", "label", "features"]
    return Prepared(
        checkpoint(features.transform(train).select(*keep)), features.transform(test).select(*keep), labels, names, features)


def tag_of(labels: list[str], col: str) -> F.Column:
    """Map a numeric label back to its tag (the label list is the bounded frequent-tag set)."""
    return F.element_at(F.array(*[F.lit(t) for t in labels]), F.col(col).cast("int") + 1)


# --- forest -------------------------------------------------------------------------------------

FOREST_CV = "num_trees int, max_depth int, avg_f1 double, is_best boolean"
IMPORTANCES = "feature int, feature_name string, importance double"
#: Bytes of binned rows that a partition of a forest's input comes to, and that all forests growing at once may hold.
FOREST_PARTITION = 128 << 20
FORESTS_AT_ONCE = 4 << 30


def forest_input(p: Prepared) -> tuple[DataFrame, int]:
    """Training rows as forests read them, and how many forests may grow at once.

    A forest keeps its rows binned, with four bytes for every feature, and each of
    its many short passes sends statistics for all labels from every partition.
    So partitions are few and full, and small forests grow side by side.
    """
    size = 4 * len(p.feature_names) * max(1, p.train.count())
    return p.train.coalesce(math.ceil(size / FOREST_PARTITION)), max(1, FORESTS_AT_ONCE // size)


def forest_grid(spark: SparkSession, p: Prepared) -> tuple[DataFrame, dict]:
    rows, at_once = forest_input(p)
    data = checkpoint(with_fold(rows, FOLD_SEED, 3, "question_id"))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=SEED)
    evaluator = MulticlassClassificationEvaluator(metricName="f1", labelCol="label", predictionCol="prediction")
    _, settings = grid_search(spark, rf, FOREST_GRID, evaluator, data, folds=3, parallelism=at_once)
    best = pick_best(settings, larger_is_better=True, tie_order=[("numTrees", True), ("maxDepth", True)])
    table = spark.createDataFrame(
        [(int(s["numTrees"]), int(s["maxDepth"]), s["avg_metric"], s is best) for s in settings], FOREST_CV)
    return table, best


def best_forest(spark: SparkSession, p: Prepared):
    grid, best = forest_grid(spark, p)
    model = RandomForestClassifier(featuresCol="features", labelCol="label", seed=SEED,
                                   numTrees=int(best["numTrees"]), maxDepth=int(best["maxDepth"])).fit(forest_input(p)[0])
    return model, grid


def tag_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted F1 of every forest setting, by three-fold cross-validation."""
    p = prepare(spark, data_dir)
    return forest_grid(spark, p)[0] if p else spark.createDataFrame([], FOREST_CV)


def tag_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero feature importances of the best cross-validated forest."""
    p = prepare(spark, data_dir)
    if p is None:
        return spark.createDataFrame([], IMPORTANCES)
    model, _ = best_forest(spark, p)
    imp = model.featureImportances
    rows = [(int(i), p.feature_names[int(i)], float(v)) for i, v in zip(imp.indices, imp.values) if v != 0]
    return spark.createDataFrame(rows, IMPORTANCES)


# --- network and logistic -------------------------------------------------------------------------

CLASSIFIED = "question_id long, label_tag string, predicted_tag string, probability array<double>"
COEFFICIENTS = "label_tag string, feature int, feature_name string, coefficient double"
AUC = "positive_tag string, n_test bigint, n_positive bigint, auc double"


def mlp(p: Prepared) -> MultilayerPerceptronClassifier:
    n_features = p.train.select("features").first()["features"].size
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[n_features, *HIDDEN, len(p.labels)], seed=SEED,
    )


def logistic(reg: float = LOGISTIC_REG) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                              family="auto")


def _classified(p: Prepared, model) -> DataFrame:
    out = model.transform(p.test)
    return out.select(
        "question_id", "label_tag",
        tag_of(p.labels, "prediction").alias("predicted_tag"),
        vector_to_array("probability").alias("probability"),
    )


def tag_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag of every test question by a network with hidden layers of 128 and 64."""
    p = prepare(spark, data_dir)
    return _classified(p, mlp(p).fit(p.train)) if p else spark.createDataFrame([], CLASSIFIED)


def tag_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag of every test question by ridge-penalised logistic regression."""
    p = prepare(spark, data_dir)
    return _classified(p, logistic().fit(p.train)) if p else spark.createDataFrame([], CLASSIFIED)


def tag_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of every (label, feature) and one intercept row per label (feature -1)."""
    p = prepare(spark, data_dir)
    if p is None:
        return spark.createDataFrame([], COEFFICIENTS)
    model = logistic().fit(p.train)
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    n_rows = matrix.shape[0]
    for r in range(n_rows):
        tag = p.labels[r] if n_rows == len(p.labels) else p.labels[-1]
        rows.append((tag, -1, "(intercept)", float(intercepts[r])))
        for j, v in enumerate(matrix[r]):
            rows.append((tag, j, p.feature_names[j], float(v)))
    return spark.createDataFrame(rows, COEFFICIENTS)


def tag_logistic_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest logistic classifier for the commonest train tag, scored by exact ROC area."""
    p = prepare(spark, data_dir, topics=False)
    if p is None:
        return spark.createDataFrame([], AUC)
    top = p.train.groupBy("label", "label_tag").count().orderBy(F.desc("count"), "label").first()
    positive = F.when(F.col("label") == top["label"], 1.0).otherwise(0.0).alias("is_top")
    train = p.train.select("features", positive)
    test = p.test.select("features", positive)
    model = LogisticRegression(featuresCol="features", labelCol="is_top", regParam=LOGISTIC_REG,
                               elasticNetParam=0.0).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="is_top",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("is_top").alias("pos")).first()
    return spark.createDataFrame(
        [(top["label_tag"], int(counts["n"]), int(counts["pos"] or 0), float(auc))], AUC)


# --- baseline and ensemble -------------------------------------------------------------------------

PREDICTIONS = "question_id long, label_tag string, forest_tag string, network_tag string, logistic_tag string, predicted_tag string"
MODELS = ["forest", "network", "logistic", "vote"]


def commonest_label(train: DataFrame) -> int | None:
    """The label of most rows, ties to the lower one; None without rows."""
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    return int(top["label"]) if top else None


def tag_majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of always predicting the commonest train label; needs labels only, no features."""
    rows, _ = training_set(spark, data_dir)
    train, test = split(rows.select("question_id", "label_tag", "label"))
    top = commonest_label(train)
    scored = test.select("label", "label_tag", F.lit(top).cast("int").alias("prediction"))
    return metric_rows(scored, "label", "prediction", class_name="label_tag").where("value IS NOT NULL")


def classify(scored: DataFrame, forest, network, logit) -> DataFrame:
    """Add each model's label, then the label of their vote."""
    for name, model in [("forest", forest), ("network", network), ("logistic", logit)]:
        scored = model.transform(scored).withColumnRenamed("prediction", f"{name}_label").drop("rawPrediction", "probability")
    return scored.withColumn("vote_label", majority_vote("forest_label", "network_label", "logistic_label"))


def run_tag_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Train the three classifiers, vote, write predictions and report every model's metrics."""
    out = out_dir_for(spark, "tag_ensemble_job", out_dir)
    p = prepare(spark, data_dir)
    if p is None:
        metrics = spark.createDataFrame([], "model string, metric string, value double")
        return JobResult(spark.createDataFrame([], PREDICTIONS), {}, {"metrics": metrics})
    forest, grid = best_forest(spark, p)
    scored = classify(p.test, forest, mlp(p).fit(p.train), logistic().fit(p.train))
    preds = scored.select(
        "question_id", "label_tag",
        tag_of(p.labels, "forest_label").alias("forest_tag"),
        tag_of(p.labels, "network_label").alias("network_tag"),
        tag_of(p.labels, "logistic_label").alias("logistic_tag"),
        tag_of(p.labels, "vote_label").alias("predicted_tag"),
        "label", "forest_label", "network_label", "logistic_label", "vote_label",
    )
    table = write_table(preds, os.path.join(out, "predictions"))
    report = {"grid": [r.asDict() for r in grid.collect()], "labels": p.labels}
    measured = [metric_rows(table, "label", f"{name}_label", class_name="label_tag").select(F.lit(name).alias("model"), "metric", "value")
                for name in MODELS]
    metrics = write_table(reduce(DataFrame.unionByName, measured).where("value IS NOT NULL"), os.path.join(out, "metrics"))
    for r in metrics.collect():
        report.setdefault(r["model"], {})[r["metric"]] = r["value"]
    baseline = commonest_label(p.train)
    report["baseline_accuracy"] = table.agg(F.avg((F.col("label") == baseline).cast("double"))).first()[0]
    write_report(spark, out, report)
    return JobResult(
        table.select("question_id", "label_tag", "forest_tag", "network_tag", "logistic_tag", "predicted_tag"),
        report, {"metrics": metrics},
    )


def tag_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tag_ensemble(spark, data_dir).table


def tag_ensemble_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall and F1, and recall per tag, of each classifier and of their vote."""
    return run_tag_ensemble(spark, data_dir).outputs["metrics"]


# --- suggestions for untagged questions ------------------------------------------------------------

def fit_tagger(spark: SparkSession, data_dir: str, folder: str, min_count: int = MIN_COUNT) -> list[str]:
    """Fit features and classifiers on all training questions and save them; returns the tags in label order.

    Without frequent tags nothing is saved.
    """
    rows, labels = labelled_rows(spark, data_dir, min_count)
    if not labels:
        return labels
    rows = checkpoint(rows)
    features, names = fit_features(rows)
    train = checkpoint(features.transform(rows).select("question_id", "label_tag", "label", "features"))
    p = Prepared(train, train, labels, names, features)
    forest, _ = best_forest(spark, p)
    for name, model in [("features", features), ("forest", forest), ("network", mlp(p).fit(train)), ("logistic", logistic().fit(train))]:
        model.write().save(os.path.join(folder, name))
    return labels


def suggest_tags(questions: DataFrame, folder: str, labels: list[str]) -> DataFrame:
    """Apply a saved tagger to questions with ``title_tokens`` and ``body_tokens``: one tag each and how many models chose it."""
    models = (RandomForestClassificationModel, MultilayerPerceptronClassificationModel, LogisticRegressionModel)
    loaded = [kind.load(os.path.join(folder, name)) for kind, name in zip(models, MODELS[:3], strict=True)]
    features = PipelineModel.load(os.path.join(folder, "features"))
    scored = classify(features.transform(questions).select("question_id", "features"), *loaded)
    votes = sum((F.col(f"{name}_label") == F.col("vote_label")).cast("int") for name in MODELS[:3])
    return scored.select("question_id", tag_of(labels, "vote_label").alias("predicted_tag"), votes.alias("votes"))


def tag_suggestion_job(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """One frequent tag for every question that the tagger did not learn from."""
    out = out_dir_for(spark, "tag_suggestion_job", None)
    labels = fit_tagger(spark, data_dir, os.path.join(out, "models"), min_count)
    if not labels:
        return spark.createDataFrame([], "question_id long, predicted_tag string, votes int")
    known = training_set(spark, data_dir, min_count)[0].select(F.col("question_id").alias("id"))
    others = unique_questions(question_tokens(load(spark, data_dir, "questions").join(known, "id", "left_anti")))
    return write_table(suggest_tags(others.withColumnRenamed("id", "question_id"), os.path.join(out, "models"), labels),
                       os.path.join(out, "suggestions"))


# --- vocabulary, weights and topics over the whole training set ------------------------------------

def _all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir)[0]


def question_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.vocabulary(_all_rows(spark, data_dir), "question_id", FIELDS)


def question_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _all_rows(spark, data_dir)
    vocab = FE.vocabulary(rows, "question_id", FIELDS)
    return FE.tfidf_long(rows, "question_id", FIELDS, vocab)


def question_topics_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-topic mixture per question; topics fitted on the training split's TF-IDF weights."""
    rows = checkpoint(_all_rows(spark, data_dir))
    if rows.isEmpty():
        return spark.createDataFrame([], "question_id long, topics array<double>")
    lists = FE.vocab_lists(FE.vocabulary(rows, "question_id", FIELDS))
    weighted = checkpoint(FE.tfidf_pipeline(lists, FIELDS, output="tfidf").transform(rows))
    train, _ = split(weighted)
    lda = LDA(k=TOPICS, maxIter=TOPIC_ITERATIONS, seed=SEED, subsamplingRate=1.0, featuresCol="tfidf",
              topicDistributionCol="topics").fit(train)
    return lda.transform(weighted).select("question_id", vector_to_array("topics").alias("topics"))


# --- tag clustering --------------------------------------------------------------------------------

#: Tags that clustering tells apart, the most frequent ones; a forum has some ten thousand.
TAG_VOCABULARY = 1 << 18


def _tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = question_tag_lists(spark, data_dir).select(F.col("id").alias("question_id"), "tags")
    counted = CountVectorizer(inputCol="tags", outputCol="tag_tf", vocabSize=TAG_VOCABULARY).fit(lists).transform(lists)
    weighted = IDF(inputCol="tag_tf", outputCol="features").fit(counted).transform(counted)
    return checkpoint(weighted.select("question_id", "features"))


def tag_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    vecs = _tag_vectors(spark, data_dir)
    model = KMeans(k=k, seed=1, featuresCol="features", predictionCol="cluster").fit(vecs)
    return model.transform(vecs).select("question_id", F.col("cluster").cast("int").alias("cluster"))


def tag_cluster_k_selection(spark: SparkSession, data_dir: str, ks: range = range(2, 10)) -> DataFrame:
    vecs = _tag_vectors(spark, data_dir)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster", metricName="silhouette")
    scores = []
    for k in ks:
        model = KMeans(k=k, seed=1, featuresCol="features", predictionCol="cluster").fit(vecs)
        scores.append((k, float(evaluator.evaluate(model.transform(vecs)))))
    best = max(scores, key=lambda s: (s[1], -s[0]))
    return spark.createDataFrame(
        [(k, s, (k, s) == best) for k, s in scores], "k int, silhouette double, is_best boolean"
    )
