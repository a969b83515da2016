"""Reading embedding columns as dense matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix in double precision) for each vector length in the column.

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for dim in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dim)
        matrix = values[starts[rows][:, None] + np.arange(dim)]
        good = np.isfinite(matrix).all(axis=1)
        if good.any():
            yield rows[good], matrix[good]


def sample(vectors: DataFrame, at_most: int) -> dict[int, np.ndarray]:
    """About ``at_most`` usable vectors, picked by a hash of their id, by vector length."""
    share = min(1.0, at_most / max(1, vectors.count()))
    picked = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    column = picked.select("embedding").limit(2 * at_most).toArrow().column("embedding").combine_chunks()
    found: dict[int, np.ndarray] = {}
    for _, matrix in dense(column):
        found[matrix.shape[1]] = matrix
    return found
