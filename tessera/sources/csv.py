"""CSV exports: plain and quoted multi-line readers.

Ratings and movie catalogues arrive as plain comma-separated files with a
header.  Forum exports quote their text fields, which may hold commas, doubled
quotes and line breaks, so they need ``multiLine`` parsing.  A multi-line file
cannot be split between tasks, so the reader repartitions right after the scan
to spread the parse output before any heavy work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# ISO timestamps with up to microsecond fractions; Spark's default pattern stops at milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV; with a schema no inference pass is made."""
    reader = spark.read.option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def csv_scan_multiline(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Read quoted CSV whose fields may hold commas, doubled quotes and newlines."""
    df = (
        spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="FAILFAST",
                           timestampFormat=TIMESTAMP_FORMAT)
        .schema(schema)
        .csv(path)
    )
    if partitions:
        df = df.repartition(partitions)
    return df
