"""Restart laws of the streaming jobs: rows arriving over several runs of the
same job are counted once, replays add nothing, and late rows do not replace
newer versions."""

import os
import tempfile

from pyspark.sql import functions as F

from labelflow.sources.ingest import BOOK_REVIEW_SCHEMA, LANDMARK_LABEL_SCHEMA
from labelflow.streaming import jobs


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, f"{name}.parquet"))


def test_class_counts_survive_restart_without_double_counting(spark):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    first = [("a" * 16, 1), ("b" * 16, 1), ("c" * 16, 2), ("d" * 16, None)]
    second = [("a" * 16, 1), ("e" * 16, 2), ("f" * 16, 3)]
    _land(spark, first, LANDMARK_LABEL_SCHEMA, src, "part1")
    got1 = {r["landmark_id"]: r["n"] for r in jobs.class_count_stream(spark, src, out).collect()}
    assert got1 == {1: 2, 2: 1}
    _land(spark, second, LANDMARK_LABEL_SCHEMA, src, "part2")
    got2 = {r["landmark_id"]: r["n"] for r in jobs.class_count_stream(spark, src, out).collect()}
    assert got2 == {1: 3, 2: 2, 3: 1}
    again = {r["landmark_id"]: r["n"] for r in jobs.class_count_stream(spark, src, out).collect()}
    assert again == got2


def test_manifest_lists_each_path_once_across_runs(spark):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    schema = jobs.IMAGE_FILE_SCHEMA
    import datetime

    t = datetime.datetime(2014, 1, 1)
    files = [("file:/data/pets/train/dog_cat.1.jpg", t, 3, b"abc"), ("file:/data/landmarks/train/a/b/c/abc.jpg", t, 0, b"")]
    _land(spark, files, schema, src, "part1")
    jobs.file_manifest_stream(spark, src, out)
    _land(spark, files[:1] + [("file:/data/other/x.bin", t, 1, b"x")], schema, src, "part2")
    rows = {r["path"]: r for r in jobs.file_manifest_stream(spark, src, out).collect()}
    assert len(rows) == 3
    assert rows["file:/data/pets/train/dog_cat.1.jpg"]["label"] == "cats"
    assert rows["file:/data/landmarks/train/a/b/c/abc.jpg"]["label"] == "abc"
    assert rows["file:/data/other/x.bin"]["tree"] is None


def _review(row_id, reviewer, asin, t, text="x"):
    # Made-up review rows for the test.
    return (row_id, asin, "[0, 0]", 5, text, "01 1, 2014", reviewer, "n", "s", t)


def test_upsert_keeps_newest_version_whatever_the_arrival_order(spark):
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    _land(spark, [_review(1, "r1", "b1", 100, "old"), _review(2, "r1", "b1", 300, "new")], BOOK_REVIEW_SCHEMA, src, "p1")
    jobs.review_upsert_stream(spark, src, out)
    # A late, older version and an exact repeat arrive afterwards.
    _land(spark, [_review(3, "r1", "b1", 200, "late"), _review(2, "r1", "b1", 300, "new"), _review(4, "r2", "b1", 50)],
          BOOK_REVIEW_SCHEMA, src, "p2")
    got = {(r["reviewerID"], r["asin"]): r for r in jobs.review_upsert_stream(spark, src, out).collect()}
    assert got[("r1", "b1")]["row_id"] == 2 and got[("r1", "b1")]["reviewText"] == "new"
    assert got[("r1", "b1")]["versions"] == 3
    assert got[("r2", "b1")]["versions"] == 1


def test_prepared_arrivals_match_batch_preparation(spark):
    from labelflow.plans.reviews import prepare

    rows = spark.createDataFrame([_review(1, "r", "b", 1, "RT Great http://x book!"), _review(2, None, "b", 1)], BOOK_REVIEW_SCHEMA)
    a = {r["row_id"]: (r["reviewText"], r["label"]) for r in jobs.prepared_arrivals(rows).collect()}
    b = {r["row_id"]: (r["reviewText"], r["label"]) for r in prepare(rows).collect()}
    assert a == b == {1: ("great  book", 1)}
    assert rows.where(F.col("reviewerID").isNull()).count() == 1


def test_stream_reads_a_table_stored_as_a_folder(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="src-"), "landmark_labels.parquet")
    rows = [("a" * 16, 1), ("b" * 16, 1), ("c" * 16, 2)]
    spark.createDataFrame(rows, LANDMARK_LABEL_SCHEMA).repartition(3).write.parquet(table)
    got = jobs.class_count_stream(spark, table, tempfile.mkdtemp(prefix="out-")).collect()
    assert {r["landmark_id"]: r["n"] for r in got} == {1: 2, 2: 1}
