"""Helpers for cleaning embedding DataFrames and converting embeddings to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from zonewatt.operators.joins import join_lookup
from zonewatt.workspace import materialize


def clean_embeddings(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``embedding`` per ``vec_id``.

    Drops null IDs and vectors that are null, empty, all zeros or contain a null or non-finite
    component. For duplicate IDs, keeps the lexicographically smallest vector. Duplicates are
    detected from the ID column alone, so only their vectors need to be grouped.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    with_ids = df.select(col("vec_id").cast("long"), "embedding").dropna(
        subset="vec_id"
    )
    valid = with_ids.filter(is_finite & is_nonzero)
    dup_ids = materialize(
        with_ids.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    if dup_ids.isEmpty():
        return valid
    unique, duplicates = (
        join_lookup(valid, dup_ids, ["vec_id"], how) for how in ("anti", "semi")
    )
    return unique.union(duplicates.groupBy("vec_id").agg(F.min("embedding")))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Stack valid, equal-dimension vectors and return the float64 matrix and its row L2 norms.

    Each row is first scaled by a power of two, which preserves cosine similarity and prevents
    overflow when squaring.
    """
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))
