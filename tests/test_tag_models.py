"""Laws of the tag classifiers, which a constant answer would break."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.questions import question_tokens, training_rows
from tessera.plans import tags_models as tm
from tessera.sources.tables import QUESTION_TAGS, QUESTIONS

TOPICS = {"java": "class interface jvm heap", "python": "list dict import numpy", "sql": "select join table index"}


@pytest.fixture(scope="module")
def forum(spark, tmp_path_factory):
    """Made-up questions whose words tell their tag; every fifth one has no tag, and some words say nothing."""
    folder = tmp_path_factory.mktemp("forum")
    tags = list(TOPICS)
    questions, labels = [], []
    for i in range(1, 301):
        tag = tags[min(i % 4, 2)]
        words = TOPICS[tag].split()
        text = f"how {words[i % 3]} {words[(i + 1) % 4]} works {i % 7}"
        questions.append((i, None, None, None, 9, text, f"<p>{text} {words[(i + 2) % 4]}</p>"))
        if i % 5:
            labels.append((i, tag))
    questions.append((900, None, None, None, 1, "", "zzz"))
    spark.createDataFrame(questions, QUESTIONS).write.parquet(f"{folder}/questions.parquet")
    spark.createDataFrame(labels, QUESTION_TAGS).write.parquet(f"{folder}/question_tags.parquet")
    return str(folder), {q[0]: tags[min(q[0] % 4, 2)] for q in questions[:-1]}


@pytest.fixture(autouse=True)
def one_forest(monkeypatch):
    monkeypatch.setattr(tm, "FOREST_GRID", {"numTrees": [12], "maxDepth": [12]})


def test_ensemble_beats_the_commonest_tag(spark, forum):
    result = tm.run_tag_ensemble(spark, forum[0])
    rows = result.outputs["metrics"].collect()
    values = {(r.model, r.metric): r.value for r in rows}
    names = {m for _, m in values}
    assert len(rows) == len(names) * 4 and {f"recall:{t}" for t in TOPICS} < names
    for model in tm.MODELS:
        assert values[model, "accuracy"] > result.report["baseline_accuracy"] + 0.2
        assert values[model, "weighted_recall"] == pytest.approx(values[model, "accuracy"])
    for r in result.table.collect():
        vote = r.network_tag if r.network_tag == r.logistic_tag else r.forest_tag
        assert r.predicted_tag == vote


def test_suggestions_for_untagged_questions(spark, forum):
    folder, truth = forum
    rows = tm.tag_suggestion_job(spark, folder).collect()
    assert sorted(r.question_id for r in rows) == [*range(5, 301, 5), 900]
    assert all(r.predicted_tag in TOPICS and 1 <= r.votes <= 3 for r in rows)
    assert sum(r.predicted_tag == truth.get(r.question_id) for r in rows) > 0.9 * len(rows)


def test_single_models_learn(spark, forum):
    folder, truth = forum
    rows = tm.tag_mlp_classifier(spark, folder).collect()
    assert rows and sum(r.predicted_tag == r.label_tag for r in rows) > 0.9 * len(rows)
    assert tm.tag_logistic_auc(spark, folder).first().auc > 0.9
    weights = {(r.label_tag, r.feature_name): r.coefficient for r in tm.tag_logistic_coefficients(spark, folder).collect()}
    assert weights["java", "body:jvm"] > 0 > weights["sql", "body:jvm"]
    important = tm.tag_forest_importances(spark, folder).collect()
    assert sum(r.importance for r in important) == pytest.approx(1)
    assert sum(r.importance for r in important if r.feature_name.split(":")[1] in " ".join(TOPICS.values())) > 0.5
    cv = tm.tag_forest_cv(spark, folder).collect()
    assert [r.is_best for r in cv] == [True] and cv[0].avg_f1 > 0.9


def test_clusters_follow_tags(spark, forum):
    folder, truth = forum
    groups = {}
    for r in tm.tag_kmeans_clusters(spark, folder).collect():
        groups.setdefault(truth[r.question_id], set()).add(r.cluster)
    assert sorted(len(c) for c in groups.values()) == [1, 1, 1] and len(set.union(*groups.values())) == 3
    best = [r.k for r in tm.tag_cluster_k_selection(spark, folder, range(2, 5)).collect() if r.is_best]
    assert best == [3]


def test_jobs_without_frequent_tags_are_empty(spark, sf0001):
    jobs = [tm.tag_forest_cv, tm.tag_forest_importances, tm.tag_mlp_classifier, tm.tag_logistic_regression, tm.tag_logistic_coefficients,
            tm.tag_logistic_auc, tm.tag_majority_baseline_metrics, tm.tag_ensemble_job, tm.tag_ensemble_metrics, tm.tag_suggestion_job,
            tm.question_topics_lda]
    for job in jobs:
        table = job(spark, sf0001)
        assert table.columns and table.count() == 0, job.__name__


def test_forests_read_few_full_partitions(spark):
    rows = spark.range(0, 4000, 1, 8)
    small = tm.Prepared(rows, rows, ["java"], ["body:jvm"] * 100, None)
    assert tm.forest_input(small)[0].rdd.getNumPartitions() == 1 and tm.forest_input(small)[1] > 18
    wide = tm.Prepared(rows, rows, ["java"], ["body:jvm"] * 20_000, None)
    assert tm.forest_input(wide)[0].rdd.getNumPartitions() == 3 and tm.forest_input(wide)[1] == 13
