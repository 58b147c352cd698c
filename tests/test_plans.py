"""Physical plan shape: no pair-everything joins, no Python in hot expressions, pruned scans."""

from tessera.plans import ratings as rj
from tessera.plans import tags as tj


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_similarity_has_no_cartesian_product(spark, sf001):
    plan = _plan(rj.item_top_k_neighbors(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_zero_fill_has_no_cartesian_product(spark, sf001):
    plan = _plan(rj.item_top_k_neighbors_zero_fill(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranking_and_cleaning_stay_in_the_jvm(spark, sf001):
    for df in [rj.popularity_ranking_precision(spark, sf001), tj.question_clean_tokens(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(rj.monthly_rating_trend(spark, sf001))
    assert "ReadSchema" in plan
    plan = _plan(tj.tag_counts(spark, sf001))
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]
