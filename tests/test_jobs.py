"""Laws of the jobs whose results SQL cannot state exactly, checked on the
small table sets."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from oracle import data_root
from labelflow.operators import tuning
from labelflow.plans import embeddings, evaluation, images, landmarks, reviews, sequences


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.01")


def test_product_sequences_split_sizes_and_shapes(spark, small):
    rows = sequences.product_review_sequences(spark, small).collect()
    n = len(rows)
    counts = {s: sum(r["split"] == s for r in rows) for s in ("train", "validation", "test")}
    assert counts["train"] == math.floor(0.85 * n)
    assert counts["validation"] == math.floor(0.93 * n) - math.floor(0.85 * n)
    assert all(len(r["sequence"]) == 10 for r in rows)
    hot = {"positive": [1, 0, 0], "neutral": [0, 1, 0], "negative": [0, 0, 1]}
    assert all(r["one_hot"] == hot[r["label"]] for r in rows)


def test_hotel_sequences_two_class_targets(spark, small):
    rows = sequences.hotel_review_sequences(spark, small).collect()
    assert all(len(r["sequence"]) == 8 for r in rows)
    assert all(r["one_hot"] == ([0, 1] if r["label"] == "negative" else [1, 0]) for r in rows)


def test_decoded_words_encode_back_to_the_sequence(spark, small):
    rows, index = sequences.product_sequence_rows(spark, small)
    ids = {r["word"]: r["word_id"] for r in index.collect()}
    seqs = {r["Id"]: [i for i in r["sequence"] if i != 0] for r in rows.collect()}
    for r in sequences.decode_ids(spark, small).collect():
        assert [ids[w] for w in r["words"]] == seqs[r["Id"]]


def test_hashed_counts_sum_to_token_counts(spark, small):
    hashed = reviews.hashing_tf(spark, small).groupBy("id").agg(F.sum("count").alias("n"))
    tokens = reviews.remove_stopwords(spark, small).select("id", F.size("filtered").alias("n"))
    joined = tokens.join(hashed, "id", "left").select(tokens["n"], F.coalesce(hashed["n"], F.lit(0)).alias("h"))
    assert joined.where(F.col("n") != F.col("h")).count() == 0


def test_holdout_share_and_written_sides(spark, small, tmp_path):
    out = str(tmp_path / "split")
    rows = reviews.review_holdout_split(spark, small, out_dir=out).collect()
    n = len(rows)
    share = sum(r["split"] == "train" for r in rows) / n
    assert abs(share - 0.8) <= 4 / math.sqrt(n)
    train = spark.read.parquet(f"{out}/train.parquet")
    valid = spark.read.parquet(f"{out}/validation.parquet")
    assert train.columns == ["id", "reviewText", "label"]
    assert train.count() + valid.count() == n


def test_pca_laws(spark, small):
    rows = embeddings.pca_project(spark, small, k=5).collect()
    proj = np.array([r["proj"] for r in rows])
    explained = rows[0]["explained"]
    assert 0 < explained <= 1
    var = proj.var(axis=0)
    assert (np.diff(var) <= 1e-9 * max(var.max(), 1)).all()
    cov = np.cov(proj, rowvar=False)
    off = cov - np.diag(np.diag(cov))
    assert np.abs(off).max() <= 1e-6 * max(var.max(), 1)


def test_standardize_laws(spark, small):
    z = np.array([r["z"] for r in embeddings.standardize(spark, small).collect()])
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    v = z.var(axis=0)
    assert np.all(np.isclose(v, 1, atol=1e-6) | np.isclose(v, 0, atol=1e-12))


def test_projection_map_coordinates_are_standardised(spark, small):
    rows = embeddings.embedding_projection_map(spark, small).collect()
    xy = np.array([(r["x"], r["y"]) for r in rows])
    assert np.allclose(xy.mean(axis=0), 0, atol=1e-9) and np.allclose(xy.var(axis=0), 1, atol=1e-9)
    assert abs(np.corrcoef(xy.T)[0, 1]) < 1e-6
    assert all(r["thumbnail"] is None or len(r["thumbnail"]) == 50 * 50 * 3 for r in rows)


def test_sketches_are_within_their_bounds(spark, small):
    est = landmarks.approx_distinct_classes(spark, small).first()
    labels = spark.read.parquet(f"{small}/landmark_labels.parquet")
    exact = labels.agg(F.count_distinct("landmark_id").alias("c"), F.count_distinct("id").alias("i")).first()
    assert abs(est["est_classes"] - exact["c"]) <= 0.05 * exact["c"]
    assert abs(est["est_ids"] - exact["i"]) <= 0.05 * exact["i"]
    sizes = sorted(r["n"] for r in landmarks.class_counts(spark, small).collect())
    k = len(sizes)
    for r in landmarks.approx_class_size_quantiles(spark, small).collect():
        ranks = [i + 1 for i, v in enumerate(sizes) if v == r["value"]]
        assert any(abs(rank - r["p"] * k) <= 0.01 * k + 1 for rank in ranks)


def test_decoded_images_have_consistent_sizes(spark, small):
    for r in images.image_decode_scan(spark, small).collect():
        if r["valid"]:
            assert len(r["data"]) == r["height"] * r["width"] * 3
        else:
            assert (r["height"], r["width"], r["n_channels"], r["data"]) == (-1, -1, -1, b"")


def test_training_curve_steps_are_gap_free(spark, small):
    rows = evaluation.training_curve_report(spark, small).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], []).append(r)
    for run_rows in by_run.values():
        assert sorted(r["step"] for r in run_rows) == list(range(1, len(run_rows) + 1))
        assert sum(r["boundary"] for r in run_rows) == (1 if any(r["phase"] == "fine_tune" for r in run_rows) else 0)


def test_landmark_export_writes_bytes_and_keeps_existing_output(spark, small, tmp_path):
    out = str(tmp_path / "export")
    summary = images.landmark_sample_export(spark, small, out_dir=out).collect()
    total = [r for r in summary if r["split"] is None and r["landmark_id"] is None][0]
    written = [os.path.join(d, f) for d, _, fs in os.walk(os.path.join(out, "files")) for f in fs if f.endswith(".jpg")]
    assert len(written) == total["n_files"]
    files = {r["path"]: bytes(r["content"]) for r in spark.read.parquet(f"{small}/image_files.parquet").collect()}
    sample = landmarks.landmark_sample_subset(spark, small).where("file_found").collect()
    by_rel = {f"{r['split']}/{r['landmark_id']}/{r['id']}.jpg": files[r["source_path"]] for r in sample}
    for path in written:
        rel = os.path.relpath(path, os.path.join(out, "files"))
        assert open(path, "rb").read() == by_rel[rel]
    assert spark.read.parquet(f"{out}/bundles").count() == total["n_files"]
    with pytest.raises(FileExistsError):
        images.landmark_sample_export(spark, small, out_dir=out)
    images.landmark_sample_export(spark, small, out_dir=out, overwrite=True)


def test_pet_split_with_small_samples_lays_out_files(spark, small, tmp_path):
    out = str(tmp_path / "pets")
    rows = images.pet_image_split(spark, small, train_k=3, val_k=2, out_dir=out).collect()
    cats = sum(r["label"] == "cats" for r in rows)
    for label in ("cats", "dogs"):
        held = sum(r["label"] == label and r["split"] == "validation" for r in rows)
        assert held == math.floor(0.2 * cats)
        for split, k in (("training", 3), ("validation", 2)):
            assert sum(r["label"] == label and r["split"] == split and r["in_sample"] for r in rows) == k
    laid = {os.path.relpath(os.path.join(d, f), out) for d, _, fs in os.walk(out) for f in fs}
    assert sum(p.startswith("sample/") for p in laid) == 2 * (3 + 2)
    assert sum(not p.startswith("sample/") for p in laid) == len(rows)
    with pytest.raises(ValueError):
        images.per_class_sample(spark, small, train_k=10_000, val_k=1)


def test_usual_sample_shrinks_to_the_smaller_class(spark, small):
    sizes = {(r["split"], r["label"]): r["n_files"] for r in images.split_summary(spark, small).collect()}
    drawn = images.per_class_sample(spark, small).groupBy("split", "label").count().collect()
    for r in drawn:
        assert r["count"] == min(sizes[r["split"], "cats"], sizes[r["split"], "dogs"])
    assert len(drawn) == 4


def test_assembled_features_start_with_size_and_colour(spark, small):
    rows = {r["path"]: r["features"] for r in embeddings.assemble_features(spark, small).collect()}
    sizes = {r["path"]: [r["height"], r["width"]] for r in images.image_decode_scan(spark, small).where("valid").collect()}
    means = {r["path"]: r["means"] for r in images.channel_average_pool(spark, small).collect()}
    vector = {r["path"]: r["embedding"] for r in spark.read.parquet(f"{small}/image_embeddings.parquet").collect()}
    assert rows and set(rows) <= set(sizes) & set(vector)
    assert all(f == sizes[p] + means[p] + vector[p] for p, f in rows.items())


def test_review_ingest_quarantine_and_rerun(spark, small, tmp_path):
    out = str(tmp_path / "ingest")
    first = reviews.review_csv_ingest(spark, small, out_dir=out)
    valid = {r["row_id"] for r in first.collect()}
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r["reason"] for r in bad} <= {"bad_rating", "no_text"}
    assert not valid & {r["row_id"] for r in bad}
    distinct_ids = spark.read.parquet(f"{small}/book_reviews.parquet").select("row_id").distinct().count()
    assert len(valid) + len(bad) == distinct_ids
    again = reviews.review_csv_ingest(spark, small, out_dir=out)
    assert again.count() == len(valid) and again.select("row_id").distinct().count() == len(valid)


def test_regularisation_is_chosen_on_training_rows(spark):
    """Made-up rows whose label is the feature's sign, so that the weakest strength fits best."""
    rows = [(k, float(k % 2), Vectors.dense([1.0 if k % 2 else -1.0])) for k in range(100)]
    train, lr = spark.createDataFrame(rows, ["id", "y", "features"]), LogisticRegression(labelCol="y")
    assert tuning.regularisation_by_loss(train, lr, (1.0, 0.01, 0.3), "id") == 0.01
    assert tuning.regularisation_by_loss(train, lr, (0.01, 1.0), "id", share=0.0) == 1.0


def test_copies_of_reviews_are_found_after_the_shuffle(spark, tmp_path, monkeypatch):
    """Before it, a task would hold all texts of its part of the file in memory."""
    spark.createDataFrame([], reviews.BOOK_REVIEW_SCHEMA).write.parquet(f"{tmp_path}/book_reviews.parquet")
    seen = []
    monkeypatch.setattr(reviews, "dense_number", lambda df, *_: seen.append(df) or df.withColumn("id", F.lit(1)))
    reviews.review_prep(spark, str(tmp_path))
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange")[-1]
