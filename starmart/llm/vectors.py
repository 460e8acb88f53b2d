"""Vectors of floats as vectors of integers, whose distances and means are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26


def whole_vectors(df: DataFrame, vector: str, scale: int, dimensions: int) -> DataFrame:
    """``df`` with ``whole``, floor(scale * x) of each component, without the rows that can't be used.

    Those are rows whose vector is null, has another length than ``dimensions``, or holds a null,
    NaN or infinite component.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * float(scale)))).cast("int"))
    return df.where((F.size(vector) == dimensions) & usable).withColumn("whole", scaled)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of equally long lists of numbers as one array with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def floor_mean(total: int, count: int) -> int:
    """The exact floor of a mean of integers."""
    return int(total) // int(count)
