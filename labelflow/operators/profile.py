"""Table and class profiles: repeats, missing values, class sizes and their
distribution.  Each is one or two aggregations with partial (map-side)
aggregation; nothing is collected but a handful of scalars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.operators.numbering import cumulative_sums
from labelflow.session import cut_lineage


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row ``(n_rows, duplicate_rows)``: rows minus distinct rows, with null
    equal to null and NaN equal to NaN (Spark grouping semantics)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, total, percent`` where a value is
    missing when null, or NaN in a float column; ``percent`` is a fraction."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    stacked = wide.unpivot(
        "_rows", [f"m_{f.name}" for f in df.schema.fields], "_col", "total"
    )
    return stacked.select(
        F.regexp_replace("_col", "^m_", "").alias("column_name"),
        F.col("total").cast("long").alias("total"),
        F.try_divide(F.col("total").cast("double"), F.col("_rows").cast("double")).alias("percent"),
    )


def class_counts(df: DataFrame, label: str, out: str = "n") -> DataFrame:
    """Rows per non-null class (repeated rows count each time)."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias(out)
    )


def top_k(counts: DataFrame, label: str, k: int, n: str = "n", largest: bool = True) -> DataFrame:
    """The ``k`` largest (or smallest) classes with a 1-based ``rank``.  Largest:
    count descending, ties by the smaller class; smallest: count ascending, ties
    by the larger class.  The limit is the feature: Spark plans it as a
    ``TakeOrderedAndProject`` (a bounded top-k per task), so no full sort runs."""
    if largest:
        order = [F.col(n).desc(), F.col(label).asc()]
    else:
        order = [F.col(n).asc(), F.col(label).desc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def distinct_values(df: DataFrame, label: str) -> DataFrame:
    """One row: distinct non-null classes, and distinct values with null counted
    as one value when present."""
    return df.agg(
        F.count_distinct(label).alias("n_classes"),
        F.max(F.col(label).isNull().cast("int")).alias("_has_null"),
    ).select(
        F.col("n_classes").cast("long"),
        (F.col("n_classes") + F.coalesce(F.col("_has_null"), F.lit(0))).cast("long").alias("n_values"),
    )


def rare_classes(df: DataFrame, label: str, threshold: int) -> DataFrame:
    """One row: the threshold, classes with at most that many rows, and the
    distinct values (null counted once when present), from one grouped pass."""
    groups = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.lit(threshold).cast("int").alias("threshold"),
        F.count_if(F.col(label).isNotNull() & (F.col("n") <= threshold)).cast("long").alias(
            "rare_classes"
        ),
        F.count(F.lit(1)).cast("long").alias("n_values"),
    )


def equal_width_histogram(
    values: DataFrame, col: str, bins: int = 10, out: str = "n_classes"
) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins from min to max (last bin
    closed; a constant column widens to ``[v - 0.5, v + 0.5]``), empty bins
    included.  The two edges come back from one aggregate as scalars."""
    spark = values.sparkSession
    s = values.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).first()
    schema = f"bin int, lower double, upper double, {out} bigint"
    if s["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = s["lo"], s["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    binned = (
        values.select(
            F.least(F.floor((F.col(col).cast("double") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(out))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(binned, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out),
    )


def exact_quantiles(counts: DataFrame, shares: Sequence[float]) -> list[float]:
    """Interpolated quantiles of the values ``v``, of which each occurs ``c`` times.  The
    distinct values are summed up in order over many tasks; none holds them all."""
    running = cumulative_sums(counts, [], ["v"], ["c"])
    n = counts.agg(F.sum("c")).first()[0]
    places = [share * (n - 1) for share in shares]
    ranks = [rank for place in places for rank in (math.floor(place), math.ceil(place))]
    found = running.agg(*[F.min(F.when(F.col("c_cum") > rank, F.col("v"))).alias(f"q{i}") for i, rank in enumerate(ranks)]).first()
    return [found[2 * i] + (place % 1) * (found[2 * i + 1] - found[2 * i]) for i, place in enumerate(places)]


def density_table(values: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Density histogram (Freedman-Diaconis width, at most ``max_bins`` bins) and
    a Gaussian kernel density (Scott's bandwidth) at each bin centre.

    The bin count must be known to build the plan, so five scalars (n, min, max,
    quartiles, deviation) come back to the driver.  Values are first reduced to
    (value, count) pairs, then every bin's kernel sum is its own aggregate over
    that reduced table, so no row is replicated per bin."""
    spark = values.sparkSession
    v = F.col(col).cast("double")
    s = values.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
        F.stddev_samp(v).alias("sd"),
    ).first()
    n, lo, hi = s["n"], s["lo"], s["hi"]
    schema = "bin int, lower double, upper double, density double, kde double"
    if not n:
        return spark.createDataFrame([], schema)
    reduced = values.where(F.col(col).isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    reduced = cut_lineage(reduced, "value_counts")
    q1, q3 = exact_quantiles(reduced, [0.25, 0.75])
    width = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    k = 1 if width == 0 else min(max_bins, max(1, math.ceil((hi - lo) / width)))
    bw = (hi - lo) / k
    sd = s["sd"] if s["sd"] is not None else 0.0
    h = sd * n ** (-1.0 / 5.0)
    counts = reduced.select(
        F.least(F.floor((F.col("v") - lo) / F.lit(bw)) + 1, F.lit(k)).cast("int").alias("bin")
        if bw > 0
        else F.lit(1).alias("bin"),
        "c",
    ).groupBy("bin").agg(F.sum("c").alias("cnt"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    kde_aggs = []
    for b in range(1, k + 1):
        centre = lo + (b - 0.5) * bw
        if h > 0:
            z = (F.lit(centre) - F.col("v")) / F.lit(h)
            term = F.col("c") * F.exp(-0.5 * z * z) * F.lit(norm / h)
        else:
            term = F.lit(None).cast("double")
        kde_aggs.append((F.sum(term) / F.lit(float(n))).alias(f"k{b}"))
    kde = reduced.agg(*kde_aggs).unpivot([], [f"k{b}" for b in range(1, k + 1)], "_b", "kde")
    kde = kde.select(F.regexp_replace("_b", "^k", "").cast("int").alias("bin"), "kde")
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .join(kde, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(bw)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(bw)).alias("upper"),
            (F.coalesce(F.col("cnt"), F.lit(0)) / F.lit(n * bw if bw > 0 else float("nan"))).alias(
                "density"
            ),
            F.col("kde"),
        )
    )


def distinct_median(df: DataFrame, col: str) -> DataFrame:
    """One row ``(n_distinct, median)``: the interpolated median of the
    distinct non-null values (each counted once however often it occurs)."""
    return (
        df.where(F.col(col).isNotNull())
        .select(F.col(col).cast("double").alias("v"))
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_distinct"), F.median("v").alias("median"))
    )


def union_profiles(parts: Sequence[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    """Stack per-table results with their table name first."""
    out = None
    for name, part in parts:
        tagged = part.select(F.lit(name).alias(name_col), *part.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out
