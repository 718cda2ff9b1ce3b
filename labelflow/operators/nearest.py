"""Exact nearest vectors by cosine, without comparing all pairs.

Vectors of length one are closer the greater their cosine, and distances obey the triangle
inequality.  So every item is placed with the nearest of a few pivots, and the items of a
pivot are cut into blocks by their distance from it.  A query is compared with the block
that lies nearest to it; its best match there rules out every block that cannot hold a closer
item, and only the others are compared too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.numbering import rank_within_groups
from labelflow.session import cut_lineage

MOST_PIVOTS = 256
BLOCK = 512
# Rounding of distances; cosines that agree to this many digits are ties.
SLACK, DIGITS = 1e-6, 12


def unit_rows(vectors: Iterable) -> np.ndarray:
    """The vectors as rows of length one; zero vectors stay zero."""
    rows = np.array([np.asarray(v, float) for v in vectors], float)
    length = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(length == 0, 1, length)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def _near_pivots(df: DataFrame, pivots: np.ndarray, reach: np.ndarray | None = None) -> DataFrame:
    """``key``, ``pivot`` and ``away``, the distance: for the nearest pivot or, given the
    farthest item of each pivot, for every pivot that may have an item within ``best``."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(unit_rows(batch.column("vector").to_numpy(zero_copy_only=False)).reshape(-1, pivots.shape[1]), pivots)
            if reach is None:
                row, pivot = np.arange(len(away)), away.argmin(1)
            else:
                row, pivot = np.nonzero(away - reach <= batch.column("best").to_numpy()[:, None] + SLACK)
            columns = [batch.column("key").take(pa.array(row)), pa.array(pivot), pa.array(away[row, pivot])]
            yield pa.RecordBatch.from_arrays(columns, ["key", "pivot", "away"])

    return df.mapInArrow(place, "key string, pivot long, away double")


def _gap(away: str = "away") -> Column:
    """The least distance between a query and the items of a block."""
    return F.greatest(F.col(away) - F.col("far"), F.col("near") - F.col(away), F.lit(0.0))


def _best_in_blocks(pairs: DataFrame, queries: DataFrame, items: DataFrame) -> DataFrame:
    """``key``, ``match`` and ``cosine`` of the best item for each pair of query and block.
    A block that many queries need is compared with them in several tasks."""
    parts = pairs.groupBy("pivot", "block").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    asked = pairs.join(parts, ["pivot", "block"]).withColumn("part", F.pmod(F.xxhash64("key"), "parts")).drop("parts")
    held = items.join(parts, ["pivot", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"key": [], "match": [], "cosine": []})
        right = right.sort_values("key")
        cosine = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T
        best = cosine.round(DIGITS).argmax(1)
        return pd.DataFrame({"key": left["key"], "match": right["key"].to_numpy()[best], "cosine": cosine[np.arange(len(best)), best]})

    on = ["pivot", "block", "part"]
    left, right = asked.join(queries, "key").groupBy(on), held.select(*on, "key", "vector").groupBy(on)
    return left.cogroup(right).applyInPandas(compare, "key string, match string, cosine double")


def _first_by_cosine(found: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.round("cosine", DIGITS)).alias("order"), "match", "cosine")).alias("best")
    return found.groupBy("key").agg(best).select("key", "best.match", "best.cosine")


def nearest_items(queries: DataFrame, items: DataFrame) -> DataFrame:
    """For every query the item with the highest cosine: ``key``, ``match`` and ``cosine``.

    Both tables have ``key``, a string that occurs once, and ``vector``, all of one width
    and finite.  Ties go to the smallest item key.  A zero vector has a cosine of 0 with
    everything.  Without items, ``match`` and ``cosine`` are null.  Pivots are a fixed, small
    sample of the items; all items are searched.
    """
    is_zero = F.forall("vector", lambda x: x == 0)
    queries, items = cut_lineage(queries, "queries"), cut_lineage(items, "items")
    first = items.agg(F.min("key").alias("any"), F.min(F.when(is_zero, F.col("key"))).alias("zero"), F.count_if(~is_zero).alias("n")).first()
    plain = queries.where(is_zero | F.lit(first["n"] == 0)).select(
        "key", F.lit(first["any"]).cast("string").alias("match"), F.when(F.lit(first["any"] is not None), F.lit(0.0)).alias("cosine")
    )
    if not first["n"]:
        return plain
    queries, real = queries.where(~is_zero), items.where(~is_zero)
    count = min(MOST_PIVOTS, int(first["n"] ** 0.5) + 1)
    sample = real.orderBy(F.xxhash64("key"), "key").limit(count).select("vector").collect()
    pivots = unit_rows(r["vector"] for r in sample)

    ranked = rank_within_groups(_near_pivots(real, pivots), ["pivot"], ["away", "key"], "nth")
    placed = ranked.withColumn("block", F.floor((F.col("nth") - 1) / BLOCK))
    placed = cut_lineage(placed.select("key", "pivot", "block", "away").join(real, "key"), "blocks")
    rings = placed.groupBy("pivot", "block").agg(F.min("away").alias("near"), F.max("away").alias("far"))
    reach = np.full(len(pivots), -np.inf)
    for pivot, far in rings.groupBy("pivot").agg(F.max("far")).collect():
        reach[pivot] = far

    # Pivots are items, but copies of one vector all go to the first of equal pivots.
    used = np.flatnonzero(np.isfinite(reach))
    renamed = F.element_at(F.array(*[F.lit(int(p)) for p in used]), F.col("pivot").cast("int") + 1).cast("long")
    start = _near_pivots(queries, pivots[used]).withColumn("pivot", renamed).join(rings, "pivot")
    start = start.groupBy("key").agg(F.min(F.struct(_gap().alias("gap"), "pivot", "block")).alias("b")).select("key", "b.pivot", "b.block")
    start = cut_lineage(start, "first_blocks")
    found = cut_lineage(_best_in_blocks(start, queries, placed), "first_matches")

    best = F.sqrt(F.greatest(2 - 2 * F.col("cosine"), F.lit(0.0))).alias("best")
    known = found.select("key", best)
    wider = _near_pivots(queries.join(known, "key"), pivots, reach).join(rings, "pivot").join(known, "key")
    wider = wider.where(_gap() <= F.col("best") + SLACK).select("key", "pivot", "block").join(start, ["key", "pivot", "block"], "left_anti")
    found = found.union(_best_in_blocks(cut_lineage(wider, "more_blocks"), queries, placed))
    if first["zero"] is not None:
        found = found.union(queries.select("key", F.lit(first["zero"]), F.lit(0.0)))
    return _first_by_cosine(found).union(plain)
