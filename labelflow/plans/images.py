"""Image-set jobs: decode and preprocess the file table, size and label the
trees, split and sample the pet images, lay out and bundle the landmark sample,
augment training images and embed images with a caller-supplied network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw_sql
from labelflow.functions.paths import PETS_ROOT, image_tree
from labelflow.operators import images as img
from labelflow.operators.labels import base_name, name_label
from labelflow.operators.photos import decode_by_content, photo_set
from labelflow.operators.splits import draw_cutoffs, pages_per_class, quota_parts, sample_per_group, within_cutoff
from labelflow.plans.landmarks import landmark_sample_subset
from labelflow.session import job_dir, read_table
from labelflow.sources import files as file_io

PET_PREFIX = f"{PETS_ROOT}/train/"
HOLDOUT_SEED = 1
SAMPLE_SEED = 2
AUGMENT_SEED = 3
TRAINING_SAMPLE = 1000
VALIDATION_SAMPLE = 500


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def image_decode_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty file decoded by its bytes; undecodable ones stay visible
    as invalid rows."""
    return decode_by_content(_files(spark, data_dir))


def image_preprocess(spark: SparkSession, data_dir: str, size: int = 160, mode: str = "unit") -> DataFrame:
    """Valid images resized to ``size x size`` by nearest neighbour and scaled."""
    return img.preprocess_images(image_decode_scan(spark, data_dir), size, mode)


def image_folder_dataset(spark: SparkSession, data_dir: str, size: int = 160, out_dir: str | None = None) -> DataFrame:
    """The photos of the folder-labelled set, decoded, numbered by class and resized.
    Files without a complete image are reported in ``<out_dir>/undecodable``."""
    out_dir = out_dir or job_dir(spark, "image_folder_dataset")
    photos, broken = photo_set(read_table(spark, data_dir, "folder_images"), size)
    broken.write.mode("overwrite").parquet(f"{out_dir}/undecodable")
    return photos


def channel_average_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean blue, green and red value of each valid image."""
    return img.channel_means(image_decode_scan(spark, data_dir))


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count and decimal megabytes per image tree, plus a total row."""
    files = _files(spark, data_dir).select(image_tree("path", "other").alias("tree"), "length")
    return file_io.rollup_counts(files, ["tree"], "length").select("tree", "n_files", "mb")


DATASET_SIZE_SQL = """
WITH f AS (SELECT CASE WHEN starts_with(path, 'file:/data/landmarks/') THEN 'landmarks'
                       WHEN starts_with(path, 'file:/data/pets/') THEN 'pets' ELSE 'other' END AS tree, length
           FROM image_files)
SELECT tree, count(*)::BIGINT AS n_files, sum(length) / 1000000.0 AS mb FROM f GROUP BY ROLLUP (tree)
"""


def pet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, base, label)`` of flat pet files whose base name contains 'cat'
    (first) or 'dog', case-sensitively; other files are dropped."""
    pets = _files(spark, data_dir).where(F.col("path").startswith(PET_PREFIX)).select("path")
    named = pets.withColumn("base", base_name("path"))
    return named.withColumn("label", name_label("base")).where(F.col("label").isNotNull())


def filename_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet files labelled by their names."""
    return pet_labels(spark, data_dir).select("path", "base", "label")


def class_preview_page(spark: SparkSession, data_dir: str, page: int = 1, size: int = 8) -> DataFrame:
    """One page of files of each pet class in the order of their names, to look at
    examples side by side.  ``pos`` is a file's number in its class, from 1."""
    shown = pages_per_class(pet_labels(spark, data_dir), "label", ["base", "path"], (page - 1) * size, size)
    return shown.select("label", F.col("pos").cast("long"), "base", "path")


_PET_LABEL_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS base,
       CASE WHEN contains(regexp_extract(path, '[^/]*$'), 'cat') THEN 'cats'
            WHEN contains(regexp_extract(path, '[^/]*$'), 'dog') THEN 'dogs' END AS label
FROM image_files WHERE starts_with(path, 'file:/data/pets/train/')
"""

FILENAME_LABEL_SQL = f"SELECT * FROM ({_PET_LABEL_SQL}) WHERE label IS NOT NULL"

CLASS_PREVIEW_PAGE_SQL = f"""
SELECT label, pos, base, path FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY base, path)::BIGINT AS pos FROM ({FILENAME_LABEL_SQL}))
WHERE pos <= 8
"""


def _anchor_quota(labelled: DataFrame, anchor: str, fraction: float) -> int:
    n = labelled.where(F.col("label") == anchor).count()
    return int(fraction * n)


def balanced_holdout(
    spark: SparkSession, data_dir: str, anchor: str = "cats", fraction: float = 0.2, seed=HOLDOUT_SEED
) -> DataFrame:
    """Every class gives ``floor(fraction * anchor count)`` files to 'holdout'
    by a seeded draw; the rest 'keep'.  A class that is too small is an error."""
    labelled = pet_labels(spark, data_dir)
    q = _anchor_quota(labelled, anchor, fraction)
    return quota_parts(labelled, "path", "label", q, seed, "holdout", "keep").select("path", "label", "split")


_PET_SPLIT_SQL = f"""
WITH l AS ({FILENAME_LABEL_SQL}),
q AS (SELECT floor(0.2 * count(*)) AS q FROM l WHERE label = 'cats'),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {uniform_draw_sql(HOLDOUT_SEED, 'path')}, path) AS rk FROM l)
SELECT path, label, CASE WHEN rk <= q THEN '{{held}}' ELSE '{{kept}}' END AS split FROM r, q
"""

BALANCED_HOLDOUT_SQL = _PET_SPLIT_SQL.replace("{held}", "holdout").replace("{kept}", "keep")


def pet_split(spark: SparkSession, data_dir: str, seed=HOLDOUT_SEED) -> DataFrame:
    """``(path, base, label, split)``: a fifth of the cat count of each class
    moved to 'validation', the rest 'training'."""
    labelled = pet_labels(spark, data_dir)
    q = _anchor_quota(labelled, "cats", 0.2)
    return quota_parts(labelled, "path", "label", q, seed, "validation", "training")


PET_SPLIT_ROWS_SQL = _PET_SPLIT_SQL.replace("{held}", "validation").replace("{kept}", "training")


def _with_sample_sizes(split: DataFrame, train_k: int | None, val_k: int | None) -> DataFrame:
    """``split`` with ``_k``, the files to sample from each class: without a size, 1,000
    training and 500 validation files, or the split's smaller class if that has fewer."""
    per_class = [F.count_if(F.col("label") == label) for label in ("cats", "dogs")]
    smaller = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.least(*per_class).alias("n")).collect()}
    k = F.lit(0)
    for part, given, usual in (("training", train_k, TRAINING_SAMPLE), ("validation", val_k, VALIDATION_SAMPLE)):
        n = smaller.get(part, 0)
        if part in smaller and given is not None and given > n:
            raise ValueError(f"a class has {n} {part} files, fewer than the {given} to sample")
        k = F.when(F.col("split") == part, F.lit(min(usual, n) if given is None else given)).otherwise(k)
    return split.withColumn("_k", k)


def _with_sample(split: DataFrame, train_k: int | None, val_k: int | None, seed=SAMPLE_SEED) -> DataFrame:
    """Flag the sampled files of each class."""
    return sample_per_group(_with_sample_sizes(split, train_k, val_k), "path", ["split", "label"], "_k", seed).drop("_k")


def pet_files(spark: SparkSession, data_dir: str, train_k: int | None = None, val_k: int | None = None, sample: bool = False) -> DataFrame:
    """The labelled pet files with their bytes: ``path``, ``base``, ``label``, ``split``,
    ``in_sample``, ``length`` and ``content``.  Splits are decided in the scan by one cut-off
    for each class, so no file content is moved."""
    labelled = pet_labels(spark, data_dir)
    held = labelled.withColumn("_k", F.lit(_anchor_quota(labelled, "cats", 0.2)))
    rows = _files(spark, data_dir).where(F.col("path").startswith(PET_PREFIX)).withColumn("base", base_name("path"))
    rows = rows.withColumn("label", name_label("base")).where(F.col("label").isNotNull())
    rows = rows.join(F.broadcast(draw_cutoffs(held, "path", ["label"], "_k", HOLDOUT_SEED, "_held")), "label", "left")
    rows = rows.withColumn("split", F.when(within_cutoff("_held", "path", HOLDOUT_SEED), "validation").otherwise("training"))
    if sample:
        sized = _with_sample_sizes(pet_split(spark, data_dir), train_k, val_k)
        chosen = draw_cutoffs(sized, "path", ["split", "label"], "_k", SAMPLE_SEED, "_chosen")
        rows = rows.join(F.broadcast(chosen), ["split", "label"], "left").withColumn("in_sample", within_cutoff("_chosen", "path", SAMPLE_SEED))
    else:
        rows = rows.withColumn("in_sample", F.lit(False))
    return rows.select("path", "base", "label", "split", "in_sample", "length", "content")


def pet_image_split(
    spark: SparkSession,
    data_dir: str,
    train_k: int | None = None,
    val_k: int | None = None,
    sample: bool = True,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """The split tool: label pets by name, hold out a fifth of the cat count
    from each class, optionally draw exactly ``train_k`` / ``val_k`` files per
    class and split (a class short of a given size is an error; the usual sizes
    shrink to the smaller class), and copy the files into
    ``<split>/<class>`` and ``sample/<split>/<class>`` folders."""
    rows = pet_split(spark, data_dir)
    rows = _with_sample(rows, train_k, val_k) if sample else rows.withColumn("in_sample", F.lit(False))
    folder = F.concat_ws("/", F.when(F.col("split") == "training", "train").otherwise("validation"), "label", "base")
    places = F.when(F.col("in_sample"), F.array(folder, F.concat(F.lit("sample/"), folder))).otherwise(F.array(folder))
    with file_io.replaced_folder(spark, out_dir or job_dir(spark, "pet_image_split"), overwrite) as made:
        files = pet_files(spark, data_dir, train_k, val_k, sample)
        file_io.write_loose_files(files.withColumn("rel", F.explode(places)), made, "rel").count()
    return rows.select("path", "label", "split", "in_sample")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """File counts of the pet split by (split, label), by split and overall."""
    rows = pet_split(spark, data_dir)
    return file_io.rollup_counts(rows, ["split", "label"]).select("split", "label", "n_files")


SPLIT_SUMMARY_SQL = f"""
SELECT split, label, count(*)::BIGINT AS n_files FROM ({PET_SPLIT_ROWS_SQL}) GROUP BY ROLLUP (split, label)
"""


def per_class_sample(
    spark: SparkSession, data_dir: str, train_k: int | None = None, val_k: int | None = None, seed=SAMPLE_SEED
) -> DataFrame:
    """Exactly ``train_k`` training and ``val_k`` validation files per class by
    a seeded draw; a class with fewer files than a given size is an error."""
    sampled = _with_sample(pet_split(spark, data_dir), train_k, val_k, seed)
    return sampled.where(F.col("in_sample")).select("path", "label", "split")


def pet_split_summary_json(
    spark: SparkSession,
    data_dir: str,
    sample: bool = False,
    train_k: int | None = None,
    val_k: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """The split tool's dataset summary: totals and class counts for training
    and validation, and the sample's split counts when a sample is drawn; also
    written as ``dataset.json``.  As in the tool, the sample is opt-in."""
    out_dir = out_dir or job_dir(spark, "pet_split_summary")
    rows = pet_split(spark, data_dir)
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("total_images"),
        F.count_if(F.col("label") == "cats").cast("long").alias("cats"),
        F.count_if(F.col("label") == "dogs").cast("long").alias("dogs"),
    )
    section = F.when(F.col("split") == "training", F.lit("training")).otherwise(F.lit("validation"))
    folder = F.when(F.col("split") == "training", F.lit("train")).otherwise(F.lit("validation"))
    summary = counts.select(
        section.alias("section"),
        F.concat(F.lit(out_dir + "/"), folder).alias("path"),
        "total_images", "cats", "dogs",
        F.lit(None).cast("long").alias("train"),
        F.lit(None).cast("long").alias("validation"),
    )
    if sample:
        s = _with_sample(rows, train_k, val_k).where(F.col("in_sample")).agg(
            F.count(F.lit(1)).cast("long").alias("total_images"),
            F.count_if(F.col("split") == "training").cast("long").alias("train"),
            F.count_if(F.col("split") == "validation").cast("long").alias("validation"),
        )
        summary = summary.unionByName(
            s.select(
                F.lit("sample").alias("section"), F.lit(out_dir + "/sample").alias("path"),
                "total_images", F.lit(None).cast("long").alias("cats"), F.lit(None).cast("long").alias("dogs"),
                "train", "validation",
            )
        )
    sections = summary.collect()
    doc = {
        r["section"]: {k: r[k] for k in ("path", "total_images", "cats", "dogs", "train", "validation") if r[k] is not None}
        for r in sections
    }
    file_io.write_json_document(spark, doc, f"{out_dir}/dataset.json")
    return spark.createDataFrame(sections, summary.schema)


def landmark_sample_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False, files_per_shard: int = 1000
) -> DataFrame:
    """Write the sampled landmark images to ``<out>/<split>/<landmark_id>/<id>.jpg``
    (bytes unchanged), pack them into zstd Parquet bundles, and return counts
    and decimal megabytes by (split, class), by split and overall."""
    out_dir = out_dir or job_dir(spark, "landmark_sample_export")
    chosen = landmark_sample_subset(spark, data_dir).where(F.col("file_found"))
    files = _files(spark, data_dir).select(F.col("path").alias("source_path"), "length", "content")
    rows = chosen.join(files, "source_path").withColumn(
        "rel", F.concat_ws("/", "split", F.col("landmark_id").cast("string"), F.concat("id", F.lit(".jpg")))
    )
    with file_io.replaced_folder(spark, out_dir, overwrite) as made:
        file_io.write_loose_files(rows, f"{made}/files", "rel").count()
        file_io.write_bundles(rows, f"{made}/bundles", "rel", files_per_shard=files_per_shard)
    return file_io.rollup_counts(rows, ["split", "landmark_id"], "length").select("split", "landmark_id", "n_files", "mb")


def _pet_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return img.decode_images(pet_files(spark, data_dir).where(F.col("split") == "training"))


def augment_affine(spark: SparkSession, data_dir: str, copies: int = 2, seed=AUGMENT_SEED) -> DataFrame:
    """Randomly rotated (±40°), shifted (±20%), sheared, zoomed (0.8-1.2) and
    flipped copies of the training pet images, nearest-edge fill."""
    return img.augment_images(_pet_training_images(spark, data_dir), copies, seed)


def augment_flip_rotate(spark: SparkSession, data_dir: str, copies: int = 2, seed=AUGMENT_SEED) -> DataFrame:
    """Copies of the training pet images with a random horizontal flip and a
    rotation within a fifth of a turn (±72°), reflect fill."""
    return img.augment_images(
        _pet_training_images(spark, data_dir), copies, seed,
        rotation=72.0, shift=0.0, shear=0.0, zoom=(1.0, 1.0), flip=True, fill="reflect",
    )
