"""Vectors as Spark stores them and as numpy reads them: whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

SCALE = 256  # a component x counts as floor(SCALE * x)
LARGEST = 1 << 27  # of a scaled component; greater ones count as this, so that distances fit 64 bits


def usable(vector: Column) -> Column:
    """Whether a vector is there and each of its components is a finite number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as a matrix of scaled whole numbers."""
    if not len(column):
        return np.zeros((0, 0), dtype=np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)
