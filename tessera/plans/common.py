"""Shared plumbing for jobs: table loading, table writing and run reports."""

from __future__ import annotations

import json
import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tessera.session import job_folder
from tessera.sources.tables import read_table

log = logging.getLogger("tessera")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame over the written files.

    Reading back cuts the lineage: later steps start from storage instead of
    recomputing the plan, and a lost executor only loses a re-readable scan.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class JobResult:
    """A job's main table plus the small figures it reports."""

    table: DataFrame
    report: dict = field(default_factory=dict)
    outputs: dict = field(default_factory=dict)


def write_report(spark: SparkSession, out_dir: str, report: dict) -> None:
    """Store a job's figures next to its tables as one JSON document."""
    path = os.path.join(out_dir, "report")
    rows = [json.dumps(report, default=str, sort_keys=True)]
    spark.createDataFrame([(r,) for r in rows], "report string").coalesce(1).write.mode("overwrite").text(path)
    log.info("report %s", rows[0])


def out_dir_for(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir if out_dir else job_folder(spark, name)
