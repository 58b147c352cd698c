from tessera.operators.copies import split_repeated, without_copies
from tessera.plans.tags import run_questions_load
from tessera.sources.tables import QUESTIONS


def test_repeated_rows(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (2, "b")], "id long, text string")
    once, repeated = split_repeated(table, "id")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (3, "c")] and repeated.count() == 3
    assert sorted(map(tuple, without_copies(table, "id").collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_questions_whose_rows_disagree_are_set_aside(spark, tmp_path):
    rows = [(i, None, None, None, score, "t", "b") for i, score in [(1, 5), (2, 6), (2, 6), (3, 7), (3, 7), (3, 8)]]
    spark.createDataFrame(rows, QUESTIONS).write.parquet(f"{tmp_path}/questions.parquet")
    result = run_questions_load(spark, str(tmp_path))
    assert sorted((r.id, r.score) for r in result.table.collect()) == [(1, 5), (2, 6)]
    assert sorted((r.id, r.score) for r in result.outputs["quarantine"].collect()) == [(3, 7), (3, 8)]
