"""Landmark label list: profile, class ranking, subsets, splits and file lookup.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same result in DuckDB SQL over views named after
the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw_sql
from labelflow.functions.paths import sharded_path as sharded_path_expr
from labelflow.operators import profile
from labelflow.operators.labels import text_sorted_index
from labelflow.operators.splits import stratified_parts
from labelflow.session import job_dir, read_table
from labelflow.sources.ingest import validate_and_store

LABELS = "landmark_labels"
SPLIT_SEED = 1
VALID_ID = r"\A[0-9a-f]{16}\z"


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS).select("id", "landmark_id")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null landmark class, repeated rows counted each time."""
    return profile.class_counts(_labels(spark, data_dir), "landmark_id").select(
        "landmark_id", F.col("n").cast("long")
    )


CLASS_COUNTS_SQL = """
SELECT landmark_id, count(*)::BIGINT AS n FROM landmark_labels
WHERE landmark_id IS NOT NULL GROUP BY landmark_id
"""


def top_classes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent classes, ties by the smaller landmark_id."""
    counts = profile.class_counts(_labels(spark, data_dir), "landmark_id")
    return profile.top_k(counts, "landmark_id", k).select(
        "rank", "landmark_id", F.col("n").cast("long")
    )


TOP_CLASSES_SQL = """
SELECT rank::INTEGER AS rank, landmark_id, n FROM (
  SELECT landmark_id, n, row_number() OVER (ORDER BY n DESC, landmark_id ASC) AS rank
  FROM (SELECT landmark_id, count(*)::BIGINT AS n FROM landmark_labels
        WHERE landmark_id IS NOT NULL GROUP BY landmark_id))
WHERE rank <= 10
"""


def class_filter(spark: SparkSession, data_dir: str, landmark_id: int | None = None) -> DataFrame:
    """All label rows of one landmark class, unchanged; without an id, of the largest."""
    if landmark_id is None:
        first = top_classes(spark, data_dir, 1).first()
        landmark_id = first["landmark_id"] if first else None
    return _labels(spark, data_dir).where(F.col("landmark_id") == F.lit(landmark_id))


CLASS_FILTER_SQL = """
SELECT id, landmark_id FROM landmark_labels
WHERE landmark_id = (SELECT landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL
                     GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id LIMIT 1)
"""


def bottom_classes(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` least frequent classes, ties by the larger landmark_id; rank 1 has fewest rows."""
    counts = profile.class_counts(_labels(spark, data_dir), "landmark_id")
    return profile.top_k(counts, "landmark_id", k, largest=False).select(
        "rank", "landmark_id", F.col("n").cast("long")
    )


BOTTOM_CLASSES_SQL = """
SELECT rank::INTEGER AS rank, landmark_id, n FROM (
  SELECT landmark_id, n, row_number() OVER (ORDER BY n ASC, landmark_id DESC) AS rank
  FROM (SELECT landmark_id, count(*)::BIGINT AS n FROM landmark_labels
        WHERE landmark_id IS NOT NULL GROUP BY landmark_id))
WHERE rank <= 8
"""


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null classes, and distinct values counting null once."""
    return profile.distinct_values(_labels(spark, data_dir), "landmark_id")


DISTINCT_CLASSES_SQL = """
SELECT count(DISTINCT landmark_id)::BIGINT AS n_classes,
       (count(DISTINCT landmark_id) + max(CASE WHEN landmark_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values
FROM landmark_labels
"""


def rare_class_count(spark: SparkSession, data_dir: str, t: int = 20) -> DataFrame:
    """Classes with at most ``t`` rows, out of all distinct values."""
    return profile.rare_classes(_labels(spark, data_dir), "landmark_id", t)


RARE_CLASS_COUNT_SQL = """
SELECT 20::INTEGER AS threshold,
       count(*) FILTER (WHERE landmark_id IS NOT NULL AND n <= 20)::BIGINT AS rare_classes,
       count(*)::BIGINT AS n_values
FROM (SELECT landmark_id, count(*) AS n FROM landmark_labels GROUP BY landmark_id)
"""


def class_size_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Class sizes in ten equal-width bins, empty bins included."""
    counts = profile.class_counts(_labels(spark, data_dir), "landmark_id")
    return profile.equal_width_histogram(counts, "n", bins, "n_classes")


CLASS_SIZE_HISTOGRAM_SQL = """
WITH c AS (SELECT count(*)::DOUBLE AS n FROM landmark_labels WHERE landmark_id IS NOT NULL GROUP BY landmark_id),
s0 AS (SELECT min(n) AS lo, max(n) AS hi FROM c),
s AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM s0),
w AS (SELECT lo, (hi - lo) / 10 AS w FROM s),
b AS (SELECT least(floor((c.n - w.lo) / w.w) + 1, 10)::INTEGER AS bin, count(*) AS k FROM c, w GROUP BY 1)
SELECT g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.w AS lower, w.lo + g.bin * w.w AS upper,
       coalesce(b.k, 0)::BIGINT AS n_classes
FROM range(1, 11) g(bin) CROSS JOIN w LEFT JOIN b ON b.bin = g.bin
"""


def value_density(spark: SparkSession, data_dir: str, max_bins: int = 50) -> DataFrame:
    """Density histogram and Gaussian kernel density of the landmark_id values."""
    return profile.density_table(_labels(spark, data_dir), "landmark_id", max_bins)


VALUE_DENSITY_SQL = """
WITH v AS (SELECT landmark_id::DOUBLE AS v FROM landmark_labels WHERE landmark_id IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, stddev_samp(v) AS sd FROM v),
p AS (SELECT n, lo, hi, 2 * (q3 - q1) * pow(n, -1.0/3) AS w, sd * pow(n, -0.2) AS h FROM s),
k AS (SELECT *, CASE WHEN w = 0 THEN 1 ELSE least(50, greatest(1, ceil((hi - lo) / w))) END::INTEGER AS k FROM p),
bw AS (SELECT *, (hi - lo) / k AS bw FROM k),
grid AS (SELECT g.bin::INTEGER AS bin, bw.* FROM bw, range(1, 51) g(bin) WHERE g.bin <= bw.k),
cnt AS (SELECT least(floor((v.v - bw.lo) / bw.bw) + 1, bw.k)::INTEGER AS bin, count(*) AS c FROM v, bw GROUP BY 1),
kd AS (SELECT grid.bin, sum(exp(-0.5 * pow(((grid.lo + (grid.bin - 0.5) * grid.bw) - v.v) / grid.h, 2)) / (grid.h * sqrt(2 * pi()))) / any_value(grid.n) AS kde
       FROM grid, v GROUP BY grid.bin)
SELECT grid.bin, grid.lo + (grid.bin - 1) * grid.bw AS lower, grid.lo + grid.bin * grid.bw AS upper,
       coalesce(cnt.c, 0) / (grid.n * grid.bw) AS density, kd.kde
FROM grid LEFT JOIN cnt ON cnt.bin = grid.bin LEFT JOIN kd ON kd.bin = grid.bin
"""


def landmark_dataset_profile(spark: SparkSession, data_dir: str, rare_at: int = 20) -> DataFrame:
    """One row: size, repeats, nulls, classes, rare classes and the largest class.

    One pass: distinct rows with their multiplicity, then per class, then a final
    one-row aggregate; the largest class is ``max(struct(n, -landmark_id))``."""
    rows = _labels(spark, data_dir).groupBy("id", "landmark_id").agg(F.count(F.lit(1)).alias("c"))
    per_class = rows.groupBy("landmark_id").agg(
        F.sum("c").alias("n"),
        F.sum(F.col("c") - 1).alias("dup"),
        F.sum(F.when(F.col("id").isNull(), F.col("c")).otherwise(0)).alias("null_id"),
    )
    known = F.col("landmark_id").isNotNull()
    top = F.max(F.when(known, F.struct(F.col("n"), (-F.col("landmark_id")).alias("neg_id"))))
    return per_class.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("dup").cast("long").alias("duplicate_rows"),
        F.sum("null_id").cast("long").alias("null_id"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("long").alias("null_landmark"),
        F.count_if(known).cast("long").alias("n_classes"),
        F.count_if(known & (F.col("n") <= rare_at)).cast("long").alias("rare_classes"),
        top.alias("top"),
    ).select(
        "n_rows", "duplicate_rows", "null_id", "null_landmark", "n_classes", "rare_classes",
        (-F.col("top.neg_id")).cast("long").alias("top_class"),
        F.col("top.n").cast("long").alias("top_class_rows"),
    )


LANDMARK_DATASET_PROFILE_SQL = """
WITH c AS (SELECT landmark_id, count(*) AS n FROM landmark_labels GROUP BY landmark_id),
d AS (SELECT count(*) AS d FROM (SELECT DISTINCT id, landmark_id FROM landmark_labels)),
t AS (SELECT landmark_id, n FROM c WHERE landmark_id IS NOT NULL ORDER BY n DESC, landmark_id LIMIT 1)
SELECT (SELECT count(*) FROM landmark_labels)::BIGINT AS n_rows,
       ((SELECT count(*) FROM landmark_labels) - (SELECT d FROM d))::BIGINT AS duplicate_rows,
       (SELECT count(*) FROM landmark_labels WHERE id IS NULL)::BIGINT AS null_id,
       (SELECT count(*) FROM landmark_labels WHERE landmark_id IS NULL)::BIGINT AS null_landmark,
       (SELECT count(*) FROM c WHERE landmark_id IS NOT NULL)::BIGINT AS n_classes,
       (SELECT count(*) FROM c WHERE landmark_id IS NOT NULL AND n <= 20)::BIGINT AS rare_classes,
       (SELECT landmark_id FROM t)::BIGINT AS top_class,
       (SELECT n FROM t)::BIGINT AS top_class_rows
"""


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes numbered 0..K-1 in the order of their decimal text."""
    return text_sorted_index(_labels(spark, data_dir), "landmark_id")


CLASS_INDEX_SQL = """
SELECT CAST(landmark_id AS VARCHAR) AS class_name, landmark_id,
       (row_number() OVER (ORDER BY CAST(landmark_id AS VARCHAR), landmark_id) - 1)::INTEGER AS class_index
FROM (SELECT DISTINCT landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL)
"""


def _top_class_ids(labels: DataFrame, k: int) -> DataFrame:
    counts = profile.class_counts(labels, "landmark_id")
    return profile.top_k(counts, "landmark_id", k).select("landmark_id")


def top_class_subset(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every label row (repeats kept) of the ``k`` most frequent classes: a
    left-semi join against the k-row top list, which is broadcast (k rows)."""
    labels = _labels(spark, data_dir)
    top = _top_class_ids(labels, k)
    return labels.join(F.broadcast(top), "landmark_id", "left_semi").select("id", "landmark_id")


TOP_CLASS_SUBSET_SQL = """
SELECT id, landmark_id FROM landmark_labels WHERE landmark_id IN (
  SELECT landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL
  GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id ASC LIMIT 10)
"""


def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed=SPLIT_SEED) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows of each class in train, by a seeded draw."""
    rows = _labels(spark, data_dir).where(F.col("landmark_id").isNotNull()).distinct()
    return stratified_parts(rows, "id", "landmark_id", fraction, seed).select("id", "landmark_id", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT DISTINCT id, landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL),
u AS (SELECT *, {uniform_draw_sql(SPLIT_SEED, 'id')} AS u FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY u, id) AS rk,
             count(*) OVER (PARTITION BY landmark_id) AS n FROM u)
SELECT id, landmark_id, CASE WHEN rk <= round(0.8 * n) THEN 'train' ELSE 'validation' END AS split FROM k
"""


def sharded_path(spark: SparkSession, data_dir: str, root: str = "file:/data/landmarks", mode: str = "train") -> DataFrame:
    """Each distinct id's image path, sharded by its first three characters."""
    ids = _labels(spark, data_dir).select("id").distinct()
    return ids.select("id", sharded_path_expr("id", root, mode).alias("path"))


SHARDED_PATH_SQL = """
SELECT id, 'file:/data/landmarks/train/' || substr(id, 1, 1) || '/' || substr(id, 2, 1) || '/'
       || substr(id, 3, 1) || '/' || id || '.jpg' AS path
FROM (SELECT DISTINCT id FROM landmark_labels)
"""


def _file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only path and length are read: the content column is pruned at the scan.
    return read_table(spark, data_dir, "image_files").select("path", "length")


def attach_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct label row with its sharded path, whether that file exists
    and its length; labels without a file keep ``found = false``."""
    rows = _labels(spark, data_dir).distinct().withColumn("path", sharded_path_expr("id"))
    files = _file_index(spark, data_dir).withColumnRenamed("path", "file_path")
    joined = rows.join(files, rows["path"] == files["file_path"], "left")
    return joined.select(
        "id", "landmark_id", "path",
        F.col("file_path").isNotNull().alias("found"),
        F.col("length").cast("long").alias("length"),
    )


ATTACH_FILES_SQL = """
WITH r AS (SELECT DISTINCT id, landmark_id FROM landmark_labels),
p AS (SELECT id, landmark_id, 'file:/data/landmarks/train/' || substr(id, 1, 1) || '/' || substr(id, 2, 1)
      || '/' || substr(id, 3, 1) || '/' || id || '.jpg' AS path FROM r)
SELECT p.id, p.landmark_id, p.path, f.path IS NOT NULL AS found, f.length::BIGINT AS length
FROM p LEFT JOIN image_files f ON f.path = p.path
"""


def landmark_sample_subset(
    spark: SparkSession, data_dir: str, k: int = 10, fraction: float = 0.8, seed=SPLIT_SEED
) -> DataFrame:
    """Label rows of the ``k`` largest classes (distinct rows), split exactly
    80/20 per class, with each image's sharded source path and whether the
    file exists."""
    rows = _labels(spark, data_dir).where(F.col("landmark_id").isNotNull()).distinct()
    top = _top_class_ids(rows, k)
    chosen = rows.join(F.broadcast(top), "landmark_id", "left_semi")
    split = stratified_parts(chosen, "id", "landmark_id", fraction, seed)
    with_path = split.withColumn("source_path", sharded_path_expr("id"))
    files = _file_index(spark, data_dir).select(F.col("path").alias("_file"))
    return with_path.join(files, with_path["source_path"] == files["_file"], "left").select(
        "id", "landmark_id", "split", "source_path", F.col("_file").isNotNull().alias("file_found")
    )


LANDMARK_SAMPLE_SUBSET_SQL = f"""
WITH r AS (SELECT DISTINCT id, landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL),
t AS (SELECT landmark_id FROM r GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id LIMIT 10),
c AS (SELECT r.*, {uniform_draw_sql(SPLIT_SEED, 'r.id')} AS u FROM r WHERE landmark_id IN (SELECT landmark_id FROM t)),
k AS (SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY u, id) AS rk,
             count(*) OVER (PARTITION BY landmark_id) AS n FROM c),
s AS (SELECT id, landmark_id, CASE WHEN rk <= round(0.8 * n) THEN 'train' ELSE 'validation' END AS split,
             'file:/data/landmarks/train/' || substr(id, 1, 1) || '/' || substr(id, 2, 1) || '/'
             || substr(id, 3, 1) || '/' || id || '.jpg' AS source_path FROM k)
SELECT s.*, f.path IS NOT NULL AS file_found FROM s LEFT JOIN image_files f ON f.path = s.source_path
"""


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows of the top-10 classes whose id the 'train' sample did not
    take: a left-anti join on id, so every repeat of a sampled id goes."""
    labels = _labels(spark, data_dir)
    top = _top_class_ids(labels, 10)
    pool = labels.join(F.broadcast(top), "landmark_id", "left_semi")
    sample = landmark_sample_subset(spark, data_dir).where(F.col("split") == "train").select("id")
    return pool.join(sample, "id", "left_anti").select("id", "landmark_id")


HOLDOUT_COMPLEMENT_SQL = f"""
WITH top AS (SELECT landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL
             GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id LIMIT 10),
pool AS (SELECT id, landmark_id FROM landmark_labels WHERE landmark_id IN (SELECT landmark_id FROM top)),
r AS (SELECT DISTINCT id, landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL),
t AS (SELECT landmark_id FROM r GROUP BY landmark_id ORDER BY count(*) DESC, landmark_id LIMIT 10),
c AS (SELECT r.*, {uniform_draw_sql(SPLIT_SEED, 'r.id')} AS u FROM r WHERE landmark_id IN (SELECT landmark_id FROM t)),
k AS (SELECT *, row_number() OVER (PARTITION BY landmark_id ORDER BY u, id) AS rk,
             count(*) OVER (PARTITION BY landmark_id) AS n FROM c),
train AS (SELECT id FROM k WHERE rk <= round(0.8 * n))
SELECT id, landmark_id FROM pool WHERE id NOT IN (SELECT id FROM train)
"""


def approx_distinct_classes(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct classes and ids in one pass; the
    sketches merge map-side, so memory per task is a few KB whatever the size."""
    return _labels(spark, data_dir).agg(
        F.approx_count_distinct("landmark_id", rsd).cast("long").alias("est_classes"),
        F.approx_count_distinct("id", rsd).cast("long").alias("est_ids"),
    )


def approx_class_size_quantiles(
    spark: SparkSession, data_dir: str, probs=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Quantiles of class sizes from a mergeable quantile sketch (rank error
    about 1/accuracy of the class count)."""
    counts = profile.class_counts(_labels(spark, data_dir), "landmark_id")
    q = counts.agg(F.percentile_approx("n", list(probs), accuracy).alias("q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value")))
    ).select(F.col("col.p").alias("p"), F.col("col.value").cast("long").alias("value"))


def landmark_label_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the label list (ids kept as text, never trimmed or re-cased),
    write distinct valid rows as a table and the rest to a quarantine table with
    a reason ('bad_id' first, then 'no_class'); return the valid table."""
    out_dir = out_dir or job_dir(spark, "landmark_label_ingest")
    rows = _labels(spark, data_dir).distinct()
    reason = (
        F.when(F.col("id").isNull() | ~F.col("id").rlike(VALID_ID), F.lit("bad_id"))
        .when(F.col("landmark_id").isNull(), F.lit("no_class"))
    )
    return validate_and_store(rows, reason, out_dir, key_cols=["id", "landmark_id"]).select(
        "id", "landmark_id"
    )


LANDMARK_LABEL_INGEST_SQL = """
SELECT DISTINCT id, landmark_id FROM landmark_labels
WHERE regexp_full_match(id, '[0-9a-f]{16}') AND landmark_id IS NOT NULL
"""
