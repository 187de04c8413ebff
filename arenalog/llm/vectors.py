"""What the vector operators share: usable distinct vectors, and spherical k-means."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cluster centres are fitted to so many vectors at most, drawn by a hash of their values.
FITTED_VECTORS = 20_000
FIT_ROUNDS = 6


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't 0."""
    finite = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(vectors: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` returns for the rows of ``vectors`` (embedding, ...) of each length, together.

    Vectors of different lengths can't be compared. A table holds few lengths, one per model that
    its vectors come from. Rows that aren't usable go with those of the first length.
    """
    vector = F.col("embedding").cast("array<float>")
    found = vectors.where(usable(vector)).select(F.size(vector).alias("n")).distinct().orderBy("n").collect()
    if len(found) < 2:
        return work(vectors)
    length = F.when(usable(vector), F.size(vector)).otherwise(found[0]["n"])
    return reduce(DataFrame.unionByName, [work(vectors.where(length == row["n"])) for row in found])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def drawn_vectors(distinct: DataFrame) -> np.ndarray:
    return matrix(distinct.orderBy(F.xxhash64("vector"), "vector").limit(FITTED_VECTORS)
                  .select("vector").toArrow().column(0))


def fit_centres(rows: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means: ``count`` unit centres for rows of unit length, or fewer for few rows.

    In every round, the centres of the smallest clusters move into the largest ones, which
    keeps clusters of similar size.
    """
    rng = np.random.default_rng(3)
    count = min(count, len(rows))
    centres = rows[rng.permutation(len(rows))[:count]]
    for turn in range(FIT_ROUNDS):
        own = np.concatenate([(rows[at:at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(rows), 4096)])
        order = np.argsort(own, kind="stable")
        sizes = np.bincount(own, minlength=count)
        first = np.cumsum(sizes) - sizes
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(rows[order], first[filled], axis=0)
        centres[filled] = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        by_size = np.argsort(sizes, kind="stable")
        for small, large in zip(by_size, by_size[::-1]):
            if turn == FIT_ROUNDS - 1 or sizes[small] * 4 >= sizes[large]:
                break
            centres[small] = rows[order[first[large] + rng.integers(sizes[large])]]
    return centres
