"""A neighbour-preserving nonlinear 2-D layout of vectors, computed as Spark
rounds over a neighbour graph (in the manner of LargeVis / t-SNE with
negative sampling).

Each round joins the graph's edges and a few seeded negative samples per point
with the current positions, sums the gradients per point (a plain
aggregation), and writes the new positions as a table in the job's shared folder, so
lineage stays one round long and a lost executor costs one round.  Work per
round is O(points x (neighbours + negatives)); no step compares all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators import vectors
from labelflow.operators.numbering import dense_number
from labelflow.session import job_dir, write_and_read


def neighbour_layout(
    df: DataFrame,
    key: str,
    vec: str,
    neighbours: int = 10,
    rounds: int = 30,
    negatives: int = 5,
    rate: float = 1.0,
    seed: int = 11,
) -> DataFrame:
    """``(key, x, y)`` for every non-zero vector: attractive forces along the
    approximate ``neighbours``-nearest graph, repulsive forces from seeded
    random points, started from the two leading principal coordinates."""
    spark = df.sparkSession
    work = job_dir(spark, "neighbour_layout")
    near = write_and_read(
        vectors.signature_neighbours(df, key, vec, k=neighbours).select(
            F.col(key).alias("a"), F.col("neighbour").alias("b")
        ),
        f"{work}/near",
    )
    edges = write_and_read(
        near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{work}/edges"
    )
    nodes = df.where(F.exists(vec, lambda x: x != 0)).select(key, vec)
    mean, axes, _ = vectors.principal_axes(nodes, vec, 2)
    start = vectors.project(nodes, key, vec, mean, axes, "_p").select(
        F.col(key).alias("a"), F.col("_p")[0].alias("x"), F.col("_p")[1].alias("y")
    )
    s = start.agg(F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy")).first()
    scale = 1.0 / max(float(s["sx"] or 0.0), float(s["sy"] or 0.0), 1e-12)
    pos = dense_number(start.select("a", (F.col("x") * scale).alias("x"), (F.col("y") * scale).alias("y")), [F.col("a")], "idx")
    pos = write_and_read(pos, f"{work}/pos-start")
    n = pos.count()
    if n < 2:
        return pos.select(F.col("a").alias(key), "x", "y")

    for r in range(rounds):
        step = rate * (1.0 - r / rounds)
        here = pos.select("a", F.col("x").alias("xa"), F.col("y").alias("ya"))
        there = pos.select(F.col("a").alias("b"), F.col("x").alias("xb"), F.col("y").alias("yb"))
        pull = edges.join(here, "a").join(there, "b")
        d2 = (F.col("xa") - F.col("xb")) ** 2 + (F.col("ya") - F.col("yb")) ** 2
        g_pull = F.lit(-2.0) / (F.lit(1.0) + d2)
        attract = pull.select("a", (g_pull * (F.col("xa") - F.col("xb"))).alias("gx"), (g_pull * (F.col("ya") - F.col("yb"))).alias("gy"))
        draws = pos.select("a", "x", "y", F.explode(F.sequence(F.lit(1), F.lit(negatives))).alias("j"))
        draws = draws.withColumn(
            "idx", (F.pmod(F.xxhash64(F.lit(seed), F.lit(r), "a", "j"), F.lit(n)) + 1).cast("long")
        )
        far = draws.join(pos.select("idx", F.col("x").alias("xn"), F.col("y").alias("yn")), "idx")
        d2n = (F.col("x") - F.col("xn")) ** 2 + (F.col("y") - F.col("yn")) ** 2
        g_push = F.lit(2.0) / ((F.lit(0.1) + d2n) * (F.lit(1.0) + d2n))
        repel = far.select("a", (g_push * (F.col("x") - F.col("xn"))).alias("gx"), (g_push * (F.col("y") - F.col("yn"))).alias("gy"))
        grads = attract.unionByName(repel).groupBy("a").agg(F.sum("gx").alias("gx"), F.sum("gy").alias("gy"))
        clip = 4.0

        def moved(c, g):
            return F.col(c) + F.lit(step) * F.least(F.greatest(F.coalesce(F.col(g), F.lit(0.0)), F.lit(-clip)), F.lit(clip))

        # Each round reads the positions several times, so they are written out
        # every round to keep the plan one round deep.
        pos = write_and_read(
            pos.join(grads, "a", "left").select("a", "idx", moved("x", "gx").alias("x"), moved("y", "gy").alias("y")),
            f"{work}/pos-{r}",
        )
    return pos.select(F.col("a").alias(key), "x", "y")


def neighbour_preservation(points: np.ndarray, layout: np.ndarray, k: int = 10) -> float:
    """Share of each point's ``k`` nearest input neighbours (by cosine) that are
    also among its ``k`` nearest layout neighbours, averaged over points."""
    unit = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    sim = unit @ unit.T
    np.fill_diagonal(sim, -np.inf)
    d = ((layout[:, None, :] - layout[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    hits = 0
    for i in range(len(points)):
        hits += len(set(np.argsort(-sim[i])[:k]) & set(np.argsort(d[i])[:k]))
    return hits / (k * len(points))
