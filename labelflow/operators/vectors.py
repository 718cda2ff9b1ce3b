"""Embedding-vector operators: probe similarities, standardisation, PCA.

Wide vectors are handled with NumPy over Arrow batches (one matrix product per
batch instead of an interpreted per-element lambda).  Whole-table statistics
(means, variances, the covariance behind PCA) come from Spark ML's distributed
aggregators; what reaches the driver is bounded by the vector width, never by
the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.numbering import dense_number

# Probe vectors are shipped inside the plan, so one pass over the rows takes this many.
PROBE_BLOCK = 1024

# Vectors that are worked on at once, so that a wide batch is not held several times over.
VECTORS_AT_ONCE = 256

# Rows that are read to choose the cuts of the neighbour search.
CUT_SAMPLE = 1024


def _stack(series: pd.Series) -> tuple[np.ndarray | None, np.ndarray]:
    """Rows of equal width as a matrix, plus the per-row widths."""
    widths = np.array([len(v) for v in series.values])
    if len(series) and (widths == widths[0]).all():
        return np.stack(series.values).astype(np.float64), widths
    return None, widths


def probe_scores(df: DataFrame, key: str, vec: str, probes: list[tuple[str, list[float]]], cosine: bool) -> DataFrame:
    """``(probe, key, score)`` for every row against every probe: the dot
    product, or the cosine (0 when either vector is all zero).  Vectors of a
    different width from the probe give null.  Each Arrow batch is one matrix
    product per probe width."""
    if len(probes) > PROBE_BLOCK:
        blocks = [probes[i : i + PROBE_BLOCK] for i in range(0, len(probes), PROBE_BLOCK)]
        return reduce(DataFrame.union, [probe_scores(df, key, vec, b, cosine) for b in blocks])
    names = [p for p, _ in probes]
    by_width: dict[int, list[int]] = {}
    for i, (_, v) in enumerate(probes):
        by_width.setdefault(len(v), []).append(i)
    mats = {w: np.array([probes[i][1] for i in idx], dtype=np.float64) for w, idx in by_width.items()}
    n_probes = len(probes)

    @F.pandas_udf("array<double>")
    def scores(vs: pd.Series) -> pd.Series:
        lens = np.array([len(v) for v in vs.values])
        res = np.full((len(vs), n_probes), np.nan)
        for w, idx in by_width.items():
            rows = np.nonzero(lens == w)[0]
            if len(rows) == 0:
                continue
            m = np.stack(vs.values[rows]).astype(np.float64)
            p = mats[w]
            d = m @ p.T
            if cosine:
                denom = np.outer(np.sqrt((m * m).sum(axis=1)), np.sqrt((p * p).sum(axis=1)))
                d = np.where(denom == 0, 0.0, d / np.where(denom == 0, 1.0, denom))
            res[np.ix_(rows, idx)] = d
        return pd.Series([[None if np.isnan(x) else float(x) for x in row] for row in res])

    scored = df.select(key, scores(vec).alias("_s"))
    names_col = F.array(*[F.lit(n) for n in names])
    return scored.select(key, F.posexplode("_s").alias("_i", "score")).select(
        F.element_at(names_col, F.col("_i") + 1).alias("probe"), key, "score"
    )


def mapped_slices(
    batches: Iterable[pa.RecordBatch], function: Callable[[pd.Series], pd.Series], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Batches of ``(key, vector)`` with ``function`` of the vectors, ``VECTORS_AT_ONCE`` at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, VECTORS_AT_ONCE):
            batch = whole.slice(at, VECTORS_AT_ONCE)
            values = pa.Array.from_pandas(function(batch.column(1).to_pandas()), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names)


def map_vectors(df: DataFrame, key: str, vec: str, function: Callable[[pd.Series], pd.Series], out: str) -> DataFrame:
    """``key`` and ``function`` of the vectors as ``out``, a list of doubles for each row."""
    schema = df.select(key, F.array(F.lit(0.0)).alias(out)).schema
    return df.select(key, vec).mapInArrow(lambda batches: mapped_slices(batches, function, [key, out]), schema)


def population_moments(df: DataFrame, vec: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Per-dimension mean and population standard deviation, and the row count,
    from Spark ML's distributed summariser."""
    s = df.select(array_to_vector(vec).alias("_v")).select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s")
    ).first()["s"]
    n = int(s["count"])
    mean = np.asarray(s["mean"].toArray())
    var = np.asarray(s["variance"].toArray()) * ((n - 1) / n if n > 1 else 0.0)
    return mean, np.sqrt(np.maximum(var, 0.0)), n


def standardize(df: DataFrame, key: str, vec: str, out: str = "z") -> DataFrame:
    """``(v - mean) / sd`` per dimension with the population deviation; 0 where
    the deviation is 0."""
    mean, sd, _ = population_moments(df, vec)
    safe = np.where(sd == 0, 1.0, sd)

    def z(vs: pd.Series) -> pd.Series:
        m, _ = _stack(vs)
        if m is None:
            return pd.Series([((np.asarray(v) - mean) / safe * (sd != 0)).tolist() for v in vs.values])
        return pd.Series(list((m - mean) / safe * (sd != 0)))

    return map_vectors(df, key, vec, z, out)


def covariance(df: DataFrame, vec: str) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample covariance matrix of a vector column.  The Pearson
    matrix is a distributed tree aggregate in the JVM; scaling it by the
    deviations gives the covariance (0 for constant dimensions).  Only the
    width x width result reaches the driver."""
    vectors = df.select(array_to_vector(vec).alias("features"))
    corr = Correlation.corr(vectors, "features", "pearson").first()[0].toArray()
    s = vectors.select(Summarizer.metrics("mean", "variance").summary(F.col("features")).alias("s")).first()["s"]
    sd = np.sqrt(np.maximum(np.asarray(s["variance"].toArray()), 0.0))
    cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
    return np.asarray(s["mean"].toArray()), cov


def principal_axes(df: DataFrame, vec: str, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean, the ``k`` leading unit directions (columns, each signed so its
    largest-magnitude entry is positive) and the share of total variance they
    explain, from the eigen-decomposition of the covariance matrix."""
    mean, cov = covariance(df, vec)
    values, vecs = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    values = np.clip(values, 0.0, None)
    pc = vecs[:, order].copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    total = float(values.sum())
    explained = float(values[order].sum() / total) if total > 0 else 0.0
    return mean, pc, explained


def project(df: DataFrame, key: str, vec: str, mean: np.ndarray, axes: np.ndarray, out: str = "proj") -> DataFrame:
    """Centred vectors projected on ``axes`` (one matrix product per batch)."""

    def proj(vs: pd.Series) -> pd.Series:
        m, _ = _stack(vs)
        if m is None:
            return pd.Series([((np.asarray(v, dtype=np.float64) - mean) @ axes).tolist() for v in vs.values])
        return pd.Series(list((m - mean) @ axes))

    return map_vectors(df, key, vec, proj, out)


def _unit(vectors: pd.Series) -> np.ndarray:
    m = np.stack(vectors.values).astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _cuts(sample: np.ndarray, width: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` directions between sampled vectors, each with the sample's median along it,
    so that a cut halves the data and rarely parts near vectors.  Without a sample of
    this width the directions are random."""
    rng = np.random.default_rng([seed, width])
    if len(sample) < 2:
        return rng.normal(size=(n, width)), np.zeros(n)
    a = rng.integers(len(sample), size=n)
    b = (a + rng.integers(1, len(sample), size=n)) % len(sample)
    planes = sample[a] - sample[b]
    return planes, np.median(sample @ planes.T, axis=0)


def signature_neighbours(df: DataFrame, key: str, vec: str, k: int = 5, block: int = 512, seed: int = 7) -> DataFrame:
    """Approximate top-``k`` cosine neighbours of every vector, as ``(key, neighbour,
    cosine, rank)``, without comparing all pairs.

    In each of several tables, cuts through the data give every vector a signature.
    Vectors in signature order are split into blocks of ``block``, and each is compared
    with its whole block.  A block has a fixed size however many vectors are alike, and
    a vector moves once per table.  Every doubling of the rows adds a cut, which parts
    some neighbours, and a table, which finds them again, so recall holds as data grow.
    The cuts come from a sample of ``CUT_SAMPLE`` rows; all rows are searched.

    Vectors are compared with those of their own width.  Zero vectors and those with a
    null or non-finite value have no cosine and give no rows; repeated keys count once."""
    real = F.forall(vec, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vec, lambda x: x != 0)
    usable = df.where(real).select(key, vec).dropDuplicates([key])
    levels = math.ceil(math.log2(max(df.count() / block, 1)))
    tables, bits = 4 + levels, levels + 8
    sampled = df.where(real).orderBy(F.xxhash64(key, F.lit(seed)), key).limit(CUT_SAMPLE).toPandas()[vec]
    sample = {w: _unit(part) for w, part in sampled.groupby(sampled.map(len))}
    weights = 1 << np.arange(bits, dtype=np.int64)[::-1]

    @F.pandas_udf("array<long>")
    def signatures(vs: pd.Series) -> pd.Series:
        out = np.zeros((len(vs), tables), np.int64)
        widths = vs.map(len).to_numpy()
        for w in np.unique(widths):
            planes, middle = _cuts(sample.get(w, np.empty((0, w))), int(w), tables * bits, seed)
            over = _unit(vs[widths == w]) @ planes.T > middle
            out[widths == w] = over.reshape(-1, tables, bits) @ weights
        return pd.Series(list(out))

    coded = usable.select(key, F.size(vec).alias("_w"), F.posexplode(signatures(vec)).alias("_t", "_code"))
    placed = dense_number(coded, ["_t", "_w", "_code", key], "_pos")
    placed = placed.select(key, "_t", "_w", F.floor(F.col("_pos") / block).alias("_block"))

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        unit, keys = _unit(rows[vec]), rows[key].to_numpy()
        score = unit @ unit.T
        np.fill_diagonal(score, -np.inf)
        best = np.argsort(-score, axis=1, kind="stable")[:, : min(k, len(keys) - 1)]
        found = np.take_along_axis(score, best, 1).ravel()
        return pd.DataFrame({key: np.repeat(keys, best.shape[1]), "neighbour": keys[best.ravel()], "cosine": found})

    kind = df.schema[key].dataType.simpleString()
    blocks = placed.join(usable, key).groupBy("_t", "_w", "_block")
    scored = blocks.applyInPandas(nearest, f"`{key}` {kind}, neighbour {kind}, cosine double")
    scored = scored.groupBy(key, "neighbour").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy(key).orderBy(F.col("cosine").desc(), "neighbour")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
