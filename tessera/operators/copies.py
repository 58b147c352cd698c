"""Collapsing repeated rows of tables whose rows are wide and rarely repeated.

Repeated keys are found from the key column alone, so that only repeated rows are
shuffled with their payloads or texts.  Keys are not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import checkpoint


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key occurs more often)."""
    repeated = checkpoint(rows.groupBy(key).count().where("count > 1").select(key))
    return (rows.join(repeated, key, "left_anti").select(rows.columns), rows.join(repeated, key, "left_semi").select(rows.columns))


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """One row per key."""
    once, repeated = split_repeated(rows, key)
    return once.unionByName(repeated.dropDuplicates([key]))
