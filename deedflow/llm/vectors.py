"""Validate embedding columns and convert them to NumPy matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.arrays import from_lists
from deedflow.llm.frames import quoted_col, sample_by_hash

# Maximum number of vectors sampled to train a quantizer. Only these are collected to the driver.
SAMPLE_ROWS = 4_000

# NaN sorts above infinity in Spark.
_VALID_VECTOR_PREDICATE = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


class VectorDataset(NamedTuple):
    """Valid ``id, vector`` rows, with their count and dimensionality."""

    rows: DataFrame
    count: int
    dimensions: int


def select_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )


def is_valid_vector(dimensions: int) -> str:
    """Return SQL checking that a ``select_vectors`` row has an id and a finite, nonzero vector of the given size."""
    return f"coalesce(size(vector) = {dimensions} AND {_VALID_VECTOR_PREDICATE}, false)"


def filter_valid_vectors(df: DataFrame) -> VectorDataset:
    """Keep the valid rows, using the most common vector length as the expected dimensionality."""
    length_counts = (
        df.filter(_VALID_VECTOR_PREDICATE)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    dimensions, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    return VectorDataset(df.filter(is_valid_vector(dimensions)), count, dimensions)


def sample_matrix(df: DataFrame, total_rows: int, limit: int) -> np.ndarray:
    """Sample between one and ``limit`` of the ``total_rows`` vectors, independently of partitioning."""
    sample = (
        sample_by_hash(df, F.struct("id", "vector"), total_rows, limit)
        .select("vector")
        .toArrow()
    )
    return to_matrix(
        (sample if len(sample) else df.orderBy("id").limit(1).toArrow())["vector"]
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    return from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding intermediate overflow and underflow."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
