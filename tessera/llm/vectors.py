"""Vectors as blocks of bytes, for NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def packed(rows: DataFrame, vector_col: str, size: int, unit: bool = False) -> DataFrame:
    """``rows`` with the vector as the bytes of ``size`` doubles; ``unit`` gives all the same length of 1.

    Shorter vectors are filled with zeros.  Vectors are finite, and with ``unit`` not zero.
    """
    at = rows.columns.index(vector_col)

    def pack(batches):
        for batch in batches:
            vectors = np.zeros((batch.num_rows, size))
            for row, v in zip(vectors, batch.column(at), strict=True):
                row[:len(v)] = v.values.to_numpy(zero_copy_only=False)
            if unit and len(vectors):
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            data = pa.array([(v + 0.0).tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([data if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)

    schema = rows.withColumn(vector_col, F.lit(b"")).schema
    return rows.mapInArrow(pack, schema)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles for each packed vector."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), dtype="<f8").reshape(len(rows), -1) if rows else np.zeros((0, 0))
