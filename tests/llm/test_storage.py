import os
import time

import pytest

from tessera.llm.storage import finished, saved


def test_only_the_result_of_a_finished_step_stays(spark):
    before = saved(spark.range(3), "before")
    made = []

    def build():
        made.append(saved(before.selectExpr("id + 1 AS id"), "passing"))
        return made[0].where("id > 1")

    result = finished(spark, build, "result")
    assert sorted(r.id for r in result.collect()) == [2, 3]
    assert before.count() == 3
    assert not os.path.exists(os.path.dirname(made[0].inputFiles()[0].removeprefix("file://")))


def test_a_failed_step_leaves_no_tables(spark):
    made = []

    def build():
        made.append(saved(spark.range(3), "passing"))
        raise ValueError("stop")

    with pytest.raises(ValueError):
        finished(spark, build, "result")
    assert not os.path.exists(os.path.dirname(made[0].inputFiles()[0].removeprefix("file://")))


def test_shuffle_files_go_with_their_query(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        blocks = disk.getAllFiles()
        names = {blocks.apply(i).getName() for i in range(blocks.size())}
        return {n for n in names if n.startswith("shuffle_")}

    before = shuffles()
    table = saved(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert sorted(r["count"] for r in table.collect()) == [142] + [143] * 6


def test_a_step_with_several_results(spark):
    a, b = finished(spark, lambda: (spark.range(2), saved(spark.range(3), "passing")), "a", "b")
    assert (a.count(), b.count()) == (2, 3)
