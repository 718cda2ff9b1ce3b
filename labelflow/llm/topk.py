"""Exact nearest vectors by counting scores.

Every query is scored against all vectors, but no list of scores is kept.  A first pass
counts the scores of each query in bins; the counts of all tasks, added up, tell which bin
holds the kth greatest score.  Further passes count inside that bin until it is one score
wide.  A last pass then returns only the rows from that score on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm.vectors import SCORES, firsts, longest_vector, of_items, query_blocks, scores, whole_vectors
from labelflow.session import cut_lineage

BIN_BITS = 9
_NO_SCORE = np.iinfo(np.int64).min


def _scored(batches: Iterable[pa.RecordBatch], ids: np.ndarray, asked: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some rows and their scores with all queries; a query has no score with itself."""
    step = max(1, SCORES // len(ids))
    for batch in batches:
        rows, vectors = whole_vectors(batch.column("vector"))
        items = batch.column("id").to_numpy()[rows]
        for at in range(0, len(rows), step):
            some = items[at : at + step]
            found = scores(asked, vectors[at : at + step], reach)
            own = np.minimum(np.searchsorted(ids, some), len(ids) - 1)
            same = np.flatnonzero(ids[own] == some)
            found[own[same], same] = _NO_SCORE
            yield some, found


def _bin_of_kth(rows: DataFrame, ids: np.ndarray, asked: np.ndarray, reach: int, low: np.ndarray, bits: int, need: np.ndarray) -> list:
    """For each query ``(query, bin, above)``: the bin that holds its ``need``-th greatest
    score from ``low`` on, in bins of ``2**bits`` scores, and the scores in higher bins."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, asked, low, need))
    bins = 1 << BIN_BITS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, low, need = shared.value
        counts = np.zeros(len(ids) * bins, np.int64)
        for _, found in _scored(batches, ids, asked, reach):
            query, at = np.nonzero(found >= low[:, None])
            place = (found[query, at] - low[query]) >> bits
            held = place < bins
            counts += np.bincount(query[held] * bins + place[held], minlength=len(counts))
        counts = counts.reshape(-1, bins)
        # Below a task's own kth score there is no kth score of all tasks.
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < need[:, None]))
        columns = (query, need[query], place, counts[query, place])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "need", "bin", "n"])

    total = rows.mapInArrow(count, "query long, need long, bin long, n long").groupBy("query", "need", "bin").agg(F.sum("n").alias("n"))
    higher = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    total = total.withColumn("above", F.coalesce(F.sum("n").over(higher), F.lit(0)))
    found = total.where("above < need and above + n >= need").select("query", "bin", "above").collect()
    shared.unpersist()
    return found


def _from_kth(rows: DataFrame, ids: np.ndarray, asked: np.ndarray, reach: int, low: np.ndarray, k: int) -> DataFrame:
    """Rows that score ``low`` or more; each task leaves out ties that can't be among the first k."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, asked, low))

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, low = shared.value
        best = [np.empty(0, np.int64)] * 3
        for items, found in _scored(batches, ids, asked, reach):
            query, at = np.nonzero(found >= low[:, None])
            best = [np.concatenate(x) for x in zip(best, (query, found[query, at], items[at]), strict=True)]
            held = firsts(*best, k)
            best = [x[held] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[best[0]], best[2], best[1])], ["query_id", "item", "score"])

    return rows.mapInArrow(take, "query_id long, item long, score long")


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product with each query: ``query_id``,
    ``rank`` from 1, ``id_col`` and ``score``.

    Components count as ``floor(256 * x)``, so scores are whole numbers, and ties go to the
    smaller id.  ``is_query`` picks the queries among the rows.  A query with fewer than
    ``k`` others gets all of them.  Rows without an id, and vectors that are null or hold a
    null or non-finite component, take no part; a shorter vector counts as if zeros
    followed.  Rows that repeat an id are candidates one by one, never for their own id, and
    one query.  Other columns are not read.  An empty table gives an empty result.

    Queries are answered in blocks of fixed size, so memory does not grow with them.
    """
    rows = of_items(vectors, id_col, vector_col)
    longest, results = longest_vector(rows), []
    reach = int(min(longest**2 + 1, 1 << 61))
    for block in query_blocks(of_items(vectors.where(is_query), id_col, vector_col)):
        usable, asked = whole_vectors(block.column("vector").combine_chunks())
        ids = block.column("id").to_numpy()[usable]
        if not len(ids):
            continue
        low, need = np.full(len(ids), -reach), np.full(len(ids), k)
        bits = max((2 * reach).bit_length() - BIN_BITS, 0)
        while True:
            for query, place, above in _bin_of_kth(rows, ids, asked, reach, low, bits, need):
                low[query] += place << bits
                need[query] -= above
            if not bits:
                break
            bits = max(bits - BIN_BITS, 0)
        results.append(cut_lineage(_from_kth(rows, ids, asked, reach, low, k), "nearest"))
    if not results:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item")
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("item").alias(id_col), "score")
