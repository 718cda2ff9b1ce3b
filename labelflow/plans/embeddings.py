"""Jobs over pooled image embeddings: probe similarities, Gram rows,
standardisation, principal components and the 2-D map."""

from __future__ import annotations

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions import arrays
from labelflow.operators import images as img
from labelflow.operators import vectors
from labelflow.operators.labels import base_name
from labelflow.operators.nearest import nearest_items
from labelflow.session import cut_lineage, read_table

WIDTH = 1280


def _embedded(spark: SparkSession, data_dir: str, full_width: bool = True) -> DataFrame:
    rows = read_table(spark, data_dir, "image_embeddings").where(F.col("embedding").isNotNull())
    if full_width:
        rows = rows.where(F.size("embedding") == WIDTH)
    return rows.select("path", "embedding")


def _probes(rows: DataFrame, probes, count: int = 4) -> list[tuple[str, list[float]]]:
    """The probe vectors: given paths, or the ``count`` smallest paths.  At most
    a bounded number of rows reaches the driver."""
    if probes is None:
        chosen = rows.orderBy("path").limit(count)
    else:
        chosen = rows.where(F.col("path").isin(list(probes)))
    return [(r["path"], list(r["embedding"])) for r in chosen.collect()]


def embedding_similarity(spark: SparkSession, data_dir: str, probes=None) -> DataFrame:
    """Cosine of every embedded image against each probe (itself included)."""
    rows = _embedded(spark, data_dir, full_width=False)
    scored = vectors.probe_scores(rows, "path", "embedding", _probes(rows, probes), cosine=True)
    return scored.select("probe", "path", F.col("score").alias("cosine"))


_PROBE_SQL = """
WITH r AS (SELECT path, embedding FROM image_embeddings WHERE embedding IS NOT NULL),
p AS (SELECT path AS probe, embedding AS pe FROM r ORDER BY path LIMIT 4)
"""

EMBEDDING_SIMILARITY_SQL = f"""
{_PROBE_SQL}
SELECT probe, path,
  CASE WHEN len(pe) <> len(embedding) THEN NULL
       WHEN list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) = 0 OR list_dot_product(pe::DOUBLE[], pe::DOUBLE[]) = 0 THEN 0.0
       ELSE list_dot_product(embedding::DOUBLE[], pe::DOUBLE[]) /
            (sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) * sqrt(list_dot_product(pe::DOUBLE[], pe::DOUBLE[]))) END AS cosine
FROM p CROSS JOIN r
"""


def gram_matrix(spark: SparkSession, data_dir: str, probes=None) -> DataFrame:
    """Dot product of every embedded image with each probe."""
    rows = _embedded(spark, data_dir, full_width=False)
    scored = vectors.probe_scores(rows, "path", "embedding", _probes(rows, probes), cosine=False)
    return scored.select("probe", "path", F.col("score").alias("dot"))


GRAM_MATRIX_SQL = f"""
{_PROBE_SQL}
SELECT probe, path, CASE WHEN len(pe) <> len(embedding) THEN NULL
                         ELSE list_dot_product(embedding::DOUBLE[], pe::DOUBLE[]) END AS dot
FROM p CROSS JOIN r
"""


def vector_arithmetic(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Each embedding doubled, scaled by ``factor`` and put through v^2 + 2v - 5, value by
    value in double precision.  Null vectors and null values stay null."""
    rows = read_table(spark, data_dir, "image_embeddings").select("path", F.col("embedding").cast("array<double>").alias("v"))
    return rows.select(
        "path",
        arrays.vector_add("v", "v").alias("doubled"),
        arrays.vector_scale("v", float(factor)).alias("scaled"),
        arrays.polynomial("v", [-5.0, 2.0, 1.0]).alias("curve"),
    )


VECTOR_ARITHMETIC_SQL = """
WITH r AS (SELECT path, embedding::DOUBLE[] AS v FROM image_embeddings)
SELECT path, list_transform(v, lambda x: x + x) AS doubled, list_transform(v, lambda x: 5 * x) AS scaled,
       list_transform(v, lambda x: x * x + 2 * x - 5) AS curve
FROM r
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector for each image that decodes and has an embedding: height, width, mean
    blue, green and red, then the embedding.  Vectors with a null or non-finite value
    are left out."""
    decoded = img.decode_images(read_table(spark, data_dir, "image_files"))
    sizes = img.channel_means(decoded, keep=["height", "width"])
    both = sizes.join(_embedded(spark, data_dir, full_width=False), "path")
    parts = [F.array(F.col("height").cast("double"), F.col("width").cast("double")), F.col("means"), F.col("embedding").cast("array<double>")]
    finite = F.forall("features", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return both.select("path", F.concat(*parts).alias("features")).where(finite).dropDuplicates(["path"])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dimension z-scores with the population deviation (0 for constant dimensions)."""
    return vectors.standardize(_embedded(spark, data_dir), "path", "embedding", "z")


def pca_project(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Centred embeddings projected on their ``k`` leading principal directions,
    with the share of variance those directions explain."""
    rows = _embedded(spark, data_dir)
    k = min(k, rows.count(), WIDTH)
    mean, axes, explained = vectors.principal_axes(rows, "embedding", k)
    return vectors.project(rows, "path", "embedding", mean, axes, "proj").withColumn(
        "explained", F.lit(explained)
    )


def embedding_projection_map(spark: SparkSession, data_dir: str, thumb: int = 50) -> DataFrame:
    """Two standardised principal coordinates per image with a small RGB
    thumbnail in [0, 1] (null when the file does not decode)."""
    rows = _embedded(spark, data_dir)
    mean, axes, _ = vectors.principal_axes(rows, "embedding", 2)
    proj = vectors.project(rows, "path", "embedding", mean, axes, "_p").select(
        "path", F.col("_p")[0].alias("p1"), F.col("_p")[1].alias("p2")
    )
    stats = proj.agg(
        F.avg("p1").alias("m1"), F.stddev_pop("p1").alias("s1"),
        F.avg("p2").alias("m2"), F.stddev_pop("p2").alias("s2"),
    ).first()

    def z(c, m, s):
        return (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)

    coords = proj.select("path", z("p1", stats["m1"], stats["s1"]).alias("x"), z("p2", stats["m2"], stats["s2"]).alias("y"))
    files = read_table(spark, data_dir, "image_files").join(coords.select("path"), "path", "left_semi")
    thumbs = img.preprocess_images(img.decode_images(files), thumb, "unit", "thumbnail")
    return coords.join(thumbs, "path", "left").select("path", "x", "y", "thumbnail")


def approx_similar_images(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every embedded image, its ``k`` most similar images by cosine, found
    among signature-order neighbours instead of all pairs."""
    rows = _embedded(spark, data_dir, full_width=False)
    return vectors.signature_neighbours(rows, "path", "embedding", k)


def embedding_tsne_map(spark: SparkSession, data_dir: str, neighbours: int = 10, rounds: int = 20) -> DataFrame:
    """A neighbour-preserving nonlinear 2-D layout of the embeddings: points
    that are near by cosine are pulled together, random points pushed apart."""
    from labelflow.operators.layout import neighbour_layout

    rows = _embedded(spark, data_dir)
    return neighbour_layout(rows, "path", "embedding", neighbours, rounds)


def _landmark_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path``, ``embedding`` and ``landmark_id`` (null without a label) of all images with
    a full, finite vector."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    photos = _embedded(spark, data_dir).where(finite).withColumn("id", F.regexp_replace(base_name("path"), r"\.jpg\z", ""))
    labels = read_table(spark, data_dir, "landmark_labels").where(F.col("landmark_id").isNotNull())
    labels = labels.groupBy("id").agg(F.min("landmark_id").alias("landmark_id"))
    return photos.join(labels, "id", "left").select("path", "embedding", "landmark_id")


def unlabelled_landmark_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landmark of each photo without a label: that of the most similar labelled photo."""
    photos = _landmark_photos(spark, data_dir).where(F.col("path").startswith("file:/data/landmarks/"))
    columns = [F.col("path").alias("key"), F.col("embedding").alias("vector")]
    known = photos.where(F.col("landmark_id").isNotNull())
    found = nearest_items(photos.where(F.col("landmark_id").isNull()).select(*columns), known.select(*columns))
    labels = known.select(F.col("path").alias("match"), "landmark_id")
    return found.join(labels, "match", "left").select(F.col("key").alias("path"), F.col("match").alias("match_path"), "landmark_id", "cosine")


_LANDMARK_PHOTOS_SQL = f"""
l AS (SELECT id, min(landmark_id) AS landmark_id FROM landmark_labels WHERE landmark_id IS NOT NULL GROUP BY id),
p AS (SELECT path, embedding::DOUBLE[] AS v, landmark_id
      FROM image_embeddings LEFT JOIN l ON l.id = regexp_replace(regexp_extract(path, '[^/]*$'), '[.]jpg$', '')
      WHERE len(embedding) = {WIDTH} AND len(list_filter(embedding, lambda x: coalesce(isfinite(x), false))) = {WIDTH}),
u AS (SELECT path, landmark_id, list_transform(v, lambda x: x / greatest(sqrt(list_dot_product(v, v)), 1e-300)) AS v FROM p)
"""

UNLABELLED_LANDMARK_MATCH_SQL = f"""
WITH {_LANDMARK_PHOTOS_SQL},
m AS (SELECT * FROM u WHERE starts_with(path, 'file:/data/landmarks/'))
SELECT q.path, k.path AS match_path, k.landmark_id, list_dot_product(q.v, k.v) AS cosine
FROM m q LEFT JOIN m k ON k.landmark_id IS NOT NULL
WHERE q.landmark_id IS NULL
QUALIFY row_number() OVER (PARTITION BY q.path ORDER BY round(list_dot_product(q.v, k.v), 12) DESC, k.path) = 1
"""


def landmark_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the photos of each landmark are, among themselves and to all others.

    The cosines of all pairs between two sets add up to the inner product of the sets'
    sums of unit vectors, so one sum for each landmark gives every mean and no pair is built."""
    photos = _landmark_photos(spark, data_dir).where(F.col("landmark_id").isNotNull())
    unit = Normalizer(inputCol="v", outputCol="unit").transform(photos.select("landmark_id", array_to_vector("embedding").alias("v")))
    own = F.count_if(F.aggregate(vector_to_array("unit"), F.lit(0.0), lambda a, x: a + x * x) > 0)
    sums = unit.groupBy("landmark_id").agg(F.count("*").alias("n"), own.alias("own"), Summarizer.sum(F.col("unit")).alias("total"))
    sums = cut_lineage(sums.select("landmark_id", "n", "own", vector_to_array("total").alias("total")), "landmark_sums")
    whole = sums.select(Summarizer.sum(array_to_vector("total")), F.lit(1)).first()[0]
    n_all = sums.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    to_own = dot("total", "total")
    to_all = dot("total", F.lit(whole.toArray().tolist() if n_all else []))
    pairs = F.col("n") * (F.col("n") - 1)
    return sums.select(
        "landmark_id", F.col("n").alias("n_images"),
        F.when(F.col("n") > 1, (to_own - F.col("own")) / pairs).alias("within"),
        F.when(F.col("n") < n_all, (to_all - to_own) / (F.col("n") * (n_all - F.col("n")))).alias("across"),
    )


LANDMARK_SIMILARITY_REPORT_SQL = f"""
WITH {_LANDMARK_PHOTOS_SQL},
k AS (SELECT * FROM u WHERE landmark_id IS NOT NULL)
SELECT a.landmark_id, count(DISTINCT a.path)::BIGINT AS n_images,
       avg(list_dot_product(a.v, b.v)) FILTER (a.landmark_id = b.landmark_id AND a.path <> b.path) AS within,
       avg(list_dot_product(a.v, b.v)) FILTER (a.landmark_id <> b.landmark_id) AS across
FROM k a CROSS JOIN k b GROUP BY a.landmark_id
"""
