"""Streaming jobs over the study's tables read as streams of appended rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.plans.training import review_sentiment_training
from labelflow.session import job_dir
from labelflow.streaming import jobs


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landmark_class_count_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running row counts per landmark class over the label rows as they arrive."""
    out_dir = out_dir or job_dir(spark, "landmark_class_count_stream")
    return jobs.class_count_stream(spark, _table_path(data_dir, "landmark_labels"), out_dir)


def image_file_stream_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A manifest of image files as they land, each path once."""
    out_dir = out_dir or job_dir(spark, "image_file_stream_manifest")
    return jobs.file_manifest_stream(spark, _table_path(data_dir, "image_files"), out_dir)


def review_stream_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score arriving e-book reviews with a saved sentiment model (one is fitted
    and saved first when no model path is given)."""
    out_dir = out_dir or job_dir(spark, "review_stream_scoring")
    if model_path is None:
        review_sentiment_training(spark, data_dir, "lr_tf", f"{out_dir}/model_job")
        model_path = f"{out_dir}/model_job/models/lr_tf"
    return jobs.review_scoring_stream(spark, _table_path(data_dir, "book_reviews"), model_path, f"{out_dir}/stream")


def review_incremental_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reader's current review of each book, merged as reviews arrive."""
    out_dir = out_dir or job_dir(spark, "review_incremental_upsert")
    return jobs.review_upsert_stream(spark, _table_path(data_dir, "book_reviews"), out_dir)


LANDMARK_CLASS_COUNT_STREAM_SQL = """
SELECT landmark_id, count(*)::BIGINT AS n FROM landmark_labels WHERE landmark_id IS NOT NULL GROUP BY landmark_id
"""

IMAGE_FILE_STREAM_MANIFEST_SQL = """
WITH f AS (SELECT DISTINCT path, length, regexp_extract(path, '[^/]*$') AS base FROM image_files)
SELECT path,
  CASE WHEN starts_with(path, 'file:/data/landmarks/') THEN 'landmarks' WHEN starts_with(path, 'file:/data/pets/') THEN 'pets' END AS tree,
  CASE WHEN starts_with(path, 'file:/data/pets/') THEN
            CASE WHEN contains(base, 'cat') THEN 'cats' WHEN contains(base, 'dog') THEN 'dogs' END
       WHEN starts_with(path, 'file:/data/landmarks/') THEN regexp_replace(base, '\\.jpg$', '') END AS label,
  length
FROM f
"""

REVIEW_INCREMENTAL_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM book_reviews),
k AS (SELECT *, row_number() OVER (PARTITION BY reviewerID, asin ORDER BY unixReviewTime DESC, row_id DESC) AS rk,
             count(*) OVER (PARTITION BY reviewerID, asin) AS versions FROM r)
SELECT reviewerID, asin, row_id, overall, reviewText, unixReviewTime, versions::BIGINT AS versions FROM k WHERE rk = 1
"""
