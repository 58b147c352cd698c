"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_folder

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as their query ends, not when the driver next collects its garbage."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the true
    size of the result, so that it broadcasts the table only if it is small.
    The shuffle files behind it go at once.
    """
    path = job_folder(df.sparkSession, name)
    if _passing.get() is not None:
        _passing.get().append(path)
    with _short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable, *names: str):
    """Save what ``build`` returns, and delete the tables that it saved on its way.

    With several ``names``, ``build`` returns as many tables.  Nothing but the
    results may use the deleted tables.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        result = build()
        _passing.reset(outer)
        outer = None
        if len(names) == 1:
            return saved(result, *names)
        return [saved(table, name) for table, name in zip(result, names, strict=True)]
    finally:
        if outer is not None:
            _passing.reset(outer)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
