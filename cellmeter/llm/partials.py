"""Sums of small arrays that every partition of a table contributes to.

A fit that goes over a table several times needs, after each pass, one array of
bounded size: a matrix of products, or sums per codebook entry. Each task adds up
its own rows in numpy, and Spark adds the tasks' arrays place by place, so the
driver receives one array however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, shape: tuple[int, ...], part: Callable[[pa.RecordBatch], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``, an array of ``shape`` and of type ``kind`` (double or long)."""
    numbers = {"double": np.float64, "long": np.int64}[kind]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, numbers)
        for batch in batches:
            total += part(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["place", "value"])

    sums = (rows.mapInArrow(added, f"place long, value {kind}").groupBy("place")
            .agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(int(np.prod(shape)), numbers)
    total[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return total.reshape(shape)
