"""Vectors of whole numbers in Arrow batches, queries in blocks, and exact scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.numbering import dense_number
from labelflow.session import cut_lineage, release

SCALE = 256
# Queries that are sent to all tasks at once, and scores that a task holds at once.
QUERIES = 4096
SCORES = 1 << 21


def whole_vectors(column: pa.ListArray, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and vectors, as ``floor(256 * x)``, of the usable rows of ``column``.
    Null vectors and those with a null or non-finite component are left out; shorter
    vectors end in zeros."""
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    column = column.drop_null()
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    row = np.repeat(np.arange(len(rows)), size)
    place = np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)
    usable = np.bincount(row, ~np.isfinite(values), len(rows)) == 0
    vectors = np.zeros((len(rows), max(width, size.max(initial=0))))
    vectors[row, place] = np.floor(SCALE * np.where(np.isfinite(values), values, 0))
    return rows[usable], vectors[usable]


def score_kind(reach: float) -> type:
    """The fastest number type in which sums of products up to ``reach`` are exact."""
    return np.float32 if reach < 1 << 23 else np.float64 if reach < 1 << 52 else np.int64


def scores(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, none beyond ``reach``."""
    width, kind = min(a.shape[1], b.shape[1]), score_kind(reach)
    return (a[:, :width].astype(kind) @ b[:, :width].astype(kind).T).astype(np.int64)


def firsts(group: np.ndarray, score: np.ndarray, item: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` entries of each group with the highest scores, then smallest items."""
    order = np.lexsort((item, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < k]


def query_blocks(queries: DataFrame, most: int = QUERIES) -> Iterator[pa.Table]:
    """The rows of ``queries``, one for each ``id``, in tables of at most ``most`` rows by id.
    The driver holds one of them at a time."""
    one = queries.groupBy("id").agg(F.min(F.struct(*[c for c in queries.columns if c != "id"])).alias("row"))
    numbered = cut_lineage(dense_number(one.select("id", "row.*"), ["id"], "nth", 0), "queries")
    for start in range(0, numbered.count(), most):
        yield numbered.where((F.col("nth") >= start) & (F.col("nth") < start + most)).drop("nth").toArrow().sort_by("id")
    release(numbered)


def longest_vector(vectors: DataFrame) -> float:
    """The greatest Euclidean length of the usable vectors in column ``vector``."""

    def measure(batches):
        for batch in batches:
            length = np.linalg.norm(whole_vectors(batch.column(0))[1], axis=1).max(initial=0)
            yield pa.RecordBatch.from_arrays([pa.array([length], pa.float64())], ["length"])

    return vectors.select("vector").mapInArrow(measure, "length double").agg(F.max("length")).first()[0] or 0.0


def of_items(vectors: DataFrame, id_col: str, vector_col: str, *more: Column) -> DataFrame:
    """``id``, ``vector`` and further columns of the rows with an id and a vector."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), *more)
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
