"""Invariants of the model jobs (values are learned, so laws are checked, not numbers)."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from tessera.operators.models import grid_search
from tessera.plans import tags_models as tm


def test_topics_sum_to_one(spark, sf001):
    for r in tm.question_topics_lda(spark, sf001).collect():
        assert len(r.topics) == 10 and min(r.topics) >= 0 and math.isclose(sum(r.topics), 1.0, abs_tol=1e-6)


def test_logistic_probabilities(spark, sf001):
    rows = tm.tag_logistic_regression(spark, sf001).collect()
    assert rows
    for r in rows:
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-6)


def test_vocabulary_ties_and_idf(spark):
    from tessera.operators.features import vocabulary

    docs = spark.createDataFrame([(1, ["a", "a", "a", "a", "b"]), (2, ["b", "c"]), (3, ["b", "c"])],
                                 "qid long, toks array<string>")
    v = {r.term: r for r in vocabulary(docs, "qid", {"t": "toks"}, min_df=1).collect()}
    assert [v[t].idx for t in "abc"] == [0, 1, 2]
    assert v["a"].idf == pytest.approx(0.693147, abs=1e-6)
    assert v["b"].idf == pytest.approx(0.0)
    assert v["c"].idf == pytest.approx(0.287682, abs=1e-6)


def test_grid_search_fits_every_setting_on_every_fold_only(spark):
    fitted = []

    class Watched(LinearRegression):
        def _fit(self, dataset):
            fitted.append((self.getRegParam(), tuple(sorted(r.fold for r in dataset.select("fold").distinct().collect()))))
            return super()._fit(dataset)

    rows = spark.range(60).select((F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 3).cast("int").alias("fold"),
                                  ((F.col("id") % 7) * 2 + F.col("id") % 2).cast("double").alias("label"))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    error = RegressionEvaluator(metricName="rmse")
    _, settings = grid_search(spark, Watched(), {"regParam": [0.0, 5.0]}, error, data, folds=3)
    assert sorted(fitted) == [(reg, folds) for reg in (0.0, 5.0) for folds in ((0, 1), (0, 2), (1, 2))]
    for s in settings:
        single = [error.evaluate(LinearRegression(regParam=s["regParam"]).fit(data.where(F.col("fold") != f)).transform(
            data.where(F.col("fold") == f))) for f in range(3)]
        assert s["avg_metric"] == pytest.approx(sum(single) / 3)
    with pytest.raises(ValueError, match="no rows"):
        grid_search(spark, Watched(), {"regParam": [0.0]}, error, data.where("fold < 2"), folds=3)
