"""Held-out accuracy and odd rows of the learned text models, on sentences made up for the tests."""

import random

from pyspark.sql import functions as F

from tessera.llm.language import fit_languages, identify_languages
from tessera.llm.quality_svm import fit_quality, score_quality

WORDS = {
    "en": "the house and this with river which thought weather through",
    "de": "der die und nicht schließlich zwischen straße gewöhnlich zeichen",
    "fr": "les une dans être où français château toujours leurs quelque",
}
ODD = [(9001, None), (9002, ""), (9003, "123 *** 456"), (9004, "the " * 50_000)]


def made_up(rng, words, size):
    return " ".join(rng.choice(words.split()) for _ in range(size))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, WORDS[lang], rng.choice([8, 40])), lang) for i, lang in enumerate(list(WORDS) * 60)]
    table = spark.createDataFrame(rows, "id long, text string, label string").withColumn("text", F.encode("text", "UTF-8"))
    model = fit_languages(table.where("id < 120"))
    asked = spark.createDataFrame([(i, t, 1) for i, t, _ in rows[120:]] + [(*r, 1) for r in ODD], "doc_id long, text string, score int")
    found = {r.id: r for r in identify_languages(asked, "doc_id", "text", model).collect()}
    assert all(found[i].language == lang and not found[i].rejected for i, _, lang in rows[120:])
    assert all((found[i].language, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (9001, 9002, 9003))
    assert found[9004].language == "en"
    nothing = fit_languages(table.limit(0))
    assert identify_languages(asked, "doc_id", "text", nothing).where("language <> 'und'").count() == 0


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, WORDS["en"], 30) + ("" if i % 3 else " $$$ buy &&& now"), str(int(i % 3 > 0))) for i in range(240)]
    table = spark.createDataFrame(rows, "id long, text string, label string").withColumn("text", F.encode("text", "UTF-8"))
    model = fit_quality(table.where("id < 180"))
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows[180:]] + ODD, "doc_id long, text string")
    found = {r.id: r.score for r in score_quality(asked, "doc_id", "text", model).collect()}
    assert all((found[i] >= 0.5) == (label == "1") for i, _, label in rows[180:])
    assert all(0 <= score <= 1 for score in found.values())
    assert len(found) == 64
    one_class = fit_quality(table.where("label = '1'"))
    assert score_quality(asked, "doc_id", "text", one_class).where("score > 0.9").count() == 64
