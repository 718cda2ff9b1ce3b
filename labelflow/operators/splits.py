"""Reproducible splits, shuffles, samples and batches.

Every random choice is a seeded draw on the row's key (``functions.keys``), so a
split is the same on any partitioning, after any retry, and in any engine that
can compute md5.  Exact-size choices rank rows by ``(draw, key)`` with the
scalable numbering of ``operators.numbering``; per-class ranks never put a whole
class into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw
from labelflow.operators.numbering import dense_number, rank_within_groups


def weighted_split(df: DataFrame, key: str, weights: Sequence[float], names: Sequence[str], seed, out: str = "part") -> DataFrame:
    """Each row lands in part i with probability ``weights[i]`` (normalised), by
    a draw on ``(seed, key)`` alone, independently of other rows."""
    total = float(sum(weights))
    u = uniform_draw(seed, key)
    expr = None
    acc = 0.0
    for w, name in list(zip(weights, names))[:-1]:
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def seeded_positions(df: DataFrame, key: str, seed, out: str = "pos") -> DataFrame:
    """A random order of all rows as positions 1..N, fixed by the seed and the
    key values: rows sorted by ``(draw, key)``."""
    with_u = df.withColumn("_lf_u", uniform_draw(seed, key))
    return dense_number(with_u, [F.col("_lf_u"), F.col(key)], out).drop("_lf_u")


def positional_parts(df: DataFrame, pos: str, cuts: Sequence[float], names: Sequence[str], out: str = "split") -> DataFrame:
    """Cut positions 1..N at ``floor(cut * N)``: positions up to the first cut
    get ``names[0]`` and so on; the rest get the last name.  N is one count."""
    n = df.count()
    expr = None
    for cut, name in zip(cuts, names[:-1]):
        bound = int(cut * n)
        cond = F.col(pos) <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = F.lit(names[-1])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def stratified_parts(
    df: DataFrame,
    key: str,
    label: str,
    fraction: float,
    seed,
    first: str = "train",
    rest: str = "validation",
    out: str = "split",
) -> DataFrame:
    """Per class of n rows, exactly ``round(fraction * n)`` rows (a seeded draw)
    get ``first`` and the others ``rest``."""
    with_u = df.withColumn("_lf_u", uniform_draw(seed, key))
    ranked = rank_within_groups(with_u, [label], [F.col("_lf_u"), F.col(key)], "_lf_r", "_lf_n")
    quota = F.bround(F.lit(fraction) * F.col("_lf_n"), 0)
    return ranked.withColumn(
        out, F.when(F.col("_lf_r") <= quota, F.lit(first)).otherwise(F.lit(rest))
    ).drop("_lf_u", "_lf_r", "_lf_n")


def quota_parts(
    df: DataFrame,
    key: str,
    label: str,
    quota: int,
    seed,
    chosen: str,
    rest: str,
    out: str = "split",
) -> DataFrame:
    """Exactly ``quota`` rows of every class (a seeded draw) get ``chosen``, the
    others ``rest``.  A class with fewer than ``quota`` rows is an error."""
    with_u = df.withColumn("_lf_u", uniform_draw(seed, key))
    ranked = rank_within_groups(with_u, [label], [F.col("_lf_u"), F.col(key)], "_lf_r", "_lf_n")
    short = ranked.where(F.col("_lf_n") < quota).select(label, "_lf_n").distinct().limit(5).collect()
    if short:
        detail = ", ".join(f"{r[label]!r} has {r['_lf_n']}" for r in short)
        raise ValueError(f"classes too small for a quota of {quota}: {detail}")
    return ranked.withColumn(
        out, F.when(F.col("_lf_r") <= quota, F.lit(chosen)).otherwise(F.lit(rest))
    ).drop("_lf_u", "_lf_r", "_lf_n")


def draw_cutoffs(df: DataFrame, key: str, group_cols: Sequence[str], k_col: str, seed, out: str) -> DataFrame:
    """``group_cols`` and ``out``, the k-th smallest ``(draw, key)`` of each group, with k in
    ``k_col``.  Compared with it by :func:`within_cutoff`, any row with its key tells by itself
    whether it is among the first k, so large rows need no join and no shuffle."""
    drawn = df.select(key, *group_cols, k_col, uniform_draw(seed, key).alias("_lf_u"))
    ranked = rank_within_groups(drawn, list(group_cols), [F.col("_lf_u"), F.col(key)], "_lf_r")
    return ranked.where(F.col("_lf_r") == F.col(k_col)).select(*group_cols, F.struct("_lf_u", F.col(key).alias("_lf_k")).alias(out))


def within_cutoff(cutoff: str, key: str, seed) -> Column:
    """True for the rows up to ``cutoff``; a group without one has none."""
    own = F.struct(uniform_draw(seed, key).alias("_lf_u"), F.col(key).alias("_lf_k"))
    return F.coalesce(own <= F.col(cutoff), F.lit(False))


def sample_per_group(
    df: DataFrame, key: str, group_cols: Sequence[str], k_col, seed, out: str = "in_sample"
) -> DataFrame:
    """Flag exactly ``k`` rows per group by a seeded draw, ``k`` given per row
    (a column or a number).  A non-empty group with fewer than ``k`` rows is an
    error."""
    k = F.col(k_col) if isinstance(k_col, str) else F.lit(k_col)
    with_u = df.withColumn("_lf_u", uniform_draw(seed, key)).withColumn("_lf_k", k)
    ranked = rank_within_groups(with_u, list(group_cols), [F.col("_lf_u"), F.col(key)], "_lf_r", "_lf_n")
    short = (
        ranked.where(F.col("_lf_n") < F.col("_lf_k"))
        .select(*group_cols, "_lf_n", "_lf_k")
        .distinct()
        .limit(5)
        .collect()
    )
    if short:
        detail = ", ".join(
            f"{tuple(r[c] for c in group_cols)} has {r['_lf_n']} of {r['_lf_k']}" for r in short
        )
        raise ValueError(f"groups too small to sample: {detail}")
    return ranked.withColumn(out, F.col("_lf_r") <= F.col("_lf_k")).drop(
        "_lf_u", "_lf_r", "_lf_n", "_lf_k"
    )


def batch_ids(df: DataFrame, pos: str, size: int, out: str = "batch_id") -> DataFrame:
    """``floor((pos - 1) / size)``: consecutive batches from 0, the last possibly short."""
    return df.withColumn(out, F.floor((F.col(pos) - 1) / F.lit(size)).cast("long"))


def head_batches_split(df: DataFrame, batch: str, fraction_den: int = 5, head: str = "test", rest: str = "validation", out: str = "split") -> DataFrame:
    """With B batches, batches ``0 .. floor(B / fraction_den) - 1`` become ``head``."""
    b = df.agg(F.max(batch)).first()[0]
    n_batches = 0 if b is None else int(b) + 1
    cut = n_batches // fraction_den
    return df.withColumn(out, F.when(F.col(batch) < F.lit(cut), F.lit(head)).otherwise(F.lit(rest)))


def pages_per_class(df: DataFrame, label: str, order_cols: Sequence, offset: int = 0, size: int = 8, out: str = "pos") -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of every class in ``order_cols`` order,
    with their 1-based position in the class: one inspection page per class.
    Positions come from the scalable per-group ranking, so a large class is
    not sorted in one task."""
    ranked = rank_within_groups(df, [label], list(order_cols), out)
    return ranked.where((F.col(out) > offset) & (F.col(out) <= offset + size))
