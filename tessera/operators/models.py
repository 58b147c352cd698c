"""Model helpers: id checks for ALS, fold columns, grid search tables and label metadata."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import key_bucket
from tessera.session import checkpoint

INT_MAX = 2**31 - 1


def ids_fit_int(df: DataFrame, *cols: str) -> bool:
    """Whether every id in ``cols`` fits ALS's non-negative 32-bit id space."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return all(row[f"min_{c}"] is None or (row[f"min_{c}"] >= 0 and row[f"max_{c}"] <= INT_MAX) for c in cols)


def dense_index(df: DataFrame, col: str) -> DataFrame:
    """(col, idx): distinct values of ``col`` numbered 0..n-1 without a global sort.

    Each partition's rows get consecutive generated ids; the ids are pinned by
    a checkpoint, then shifted by the running row count of earlier partitions
    (a table with one row per partition, so broadcasting it is bounded).
    """
    ids = checkpoint(df.select(col).distinct().withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    row = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ids.groupBy(part.alias("_p")).agg((F.max(row) + 1).alias("_n"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_p", "_off")
    return ids.withColumn("_p", part).join(F.broadcast(offsets), "_p").select(
        col, (F.col("_off") + row).cast("int").alias("idx")
    )


class IdMap:
    """Maps wide user and movie ids to dense integers for ALS and back; identity when they fit."""

    def __init__(self, ratings: DataFrame, user: str = "user_id", item: str = "movie_id"):
        self.user, self.item = user, item
        self.users = self.items = None
        if not ids_fit_int(ratings, user, item):
            self.users = dense_index(ratings, user)
            self.items = dense_index(ratings, item)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ids by their dense numbers (rows with unknown ids drop)."""
        if self.users is None:
            return df
        out = df
        for col, table in [(self.user, self.users), (self.item, self.items)]:
            if col in out.columns:
                out = out.join(table, col).drop(col).withColumnRenamed("idx", col)
        return out

    def decode(self, df: DataFrame, col: str, kind: str) -> DataFrame:
        """Turn dense numbers in ``col`` back into the original ``kind`` ('user' or 'item') ids."""
        if self.users is None:
            return df
        table = self.users if kind == "user" else self.items
        original = self.user if kind == "user" else self.item
        mapping = table.select(F.col("idx").alias(col), F.col(original).alias("_orig"))
        return df.join(mapping, col).drop(col).withColumnRenamed("_orig", col)


def with_fold(df: DataFrame, seed: int, folds: int, *keys: str, name: str = "fold") -> DataFrame:
    """Add a fold number 0..folds-1 from the key hash (layout independent)."""
    return df.withColumn(name, key_bucket(seed, *keys, buckets=folds))


def grid_search(spark: SparkSession, estimator, grid: dict, evaluator: Evaluator, data: DataFrame,
                folds: int, fold_col: str = "fold", parallelism: int = 4) -> tuple[DataFrame, list[dict]]:
    """K-fold grid search with caller-assigned folds.

    Returns a table with one row per setting (the grid's parameter names plus
    ``avg_metric``) and the list of settings in grid order.  Up to ``parallelism``
    fits run at once, whatever fold they belong to, and no model is fitted on all rows.
    """
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder = builder.addGrid(getattr(estimator, param), list(values))
    maps = builder.build()
    if data.select(fold_col).distinct().count() < folds:
        raise ValueError(f"one of the {folds} folds has no rows")

    def score(job: tuple[int, int]) -> float:
        setting, fold = job
        model = estimator.fit(data.where(F.col(fold_col) != fold), maps[setting])
        return evaluator.evaluate(model.transform(data.where(F.col(fold_col) == fold)))

    # Grids list their costliest settings last; these start first, so that none is left to run alone.
    jobs = [(setting, fold) for setting in reversed(range(len(maps))) for fold in range(folds)]
    data.persist()
    with ThreadPool(min(parallelism, len(jobs))) as pool:
        metrics = dict(zip(jobs, pool.map(inheritable_thread_target(spark)(score), jobs, chunksize=1), strict=True))
    data.unpersist()
    settings = []
    for i, pm in enumerate(maps):
        row = {p.name: v for p, v in pm.items()}
        row["avg_metric"] = float(sum(metrics[i, fold] for fold in range(folds)) / folds)
        settings.append(row)
    return spark.createDataFrame(settings), settings


def pick_best(settings: list[dict], larger_is_better: bool, tie_order: list[tuple[str, bool]]) -> dict:
    """The best setting; ties broken by ``tie_order`` entries of (param, ascending)."""
    def key(s):
        m = s["avg_metric"]
        parts = [-m if larger_is_better else m]
        for param, ascending in tie_order:
            parts.append(s[param] if ascending else -s[param])
        return tuple(parts)

    return min(settings, key=key)


def nominal(col: str, n_values: int) -> Column:
    """A label column carrying nominal metadata so classifiers size their output to ``n_values``."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(n_values), "name": col}}
    return F.col(col).cast("double").alias(col, metadata=meta)
