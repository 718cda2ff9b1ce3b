"""Exports, splits of files, upserts by bucket and model tuning."""

import os
import re

import numpy as np
import pytest

from labelflow.operators import tuning
from labelflow.operators.profile import exact_quantiles
from labelflow.functions.text import clean_review_text
from labelflow.plans import images, reviews
from labelflow.sources.ingest import BOOK_REVIEW_SCHEMA
from labelflow.streaming.jobs import review_upsert_stream


def names_below(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, files in os.walk(folder) for f in files if not f.endswith(".crc"))


def test_pet_folders_hold_the_split_and_the_sample(spark, sf001, tmp_path):
    out = tmp_path / "pets"
    rows = images.pet_image_split(spark, sf001, train_k=3, val_k=1, out_dir=str(out)).collect()
    part = {"training": "train", "validation": "validation"}
    name = lambda r: f"{part[r['split']]}/{r['label']}/{r['path'].rsplit('/', 1)[1]}"
    assert names_below(out) == sorted([name(r) for r in rows] + [f"sample/{name(r)}" for r in rows if r["in_sample"]])


def test_splitting_files_moves_no_content(spark, sf001):
    files = images.pet_files(spark, sf001, 3, 1, sample=True)
    plan = files._jdf.queryExecution().optimizedPlan().toString()
    kept = {r["path"]: (r["split"], r["in_sample"]) for r in files.collect()}
    assert kept == {r["path"]: (r["split"], r["in_sample"]) for r in images._with_sample(images.pet_split(spark, sf001), 3, 1).collect()}
    assert "content" in plan
    executed = files._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in executed.splitlines() if re.search(r"(?<!Broadcast)Exchange", line) and "content" in line]
    assert "SortMergeJoin" not in executed.split("Initial Plan")[0]


def test_a_small_batch_rewrites_only_its_buckets(spark, tmp_path):
    # Made-up review rows.
    row = lambda i, time: (i, f"book{i % 50}", "[0, 0]", 5, "fine", "01 1, 2014", f"reader{i % 50}", "n", "s", time)
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([row(i, 1) for i in range(50)], BOOK_REVIEW_SCHEMA).coalesce(1).write.parquet(source)
    first = review_upsert_stream(spark, source, out, buckets=16)
    assert first.count() == 50
    before = {n: os.stat(f"{out}/current/{n}").st_mtime_ns for n in names_below(f"{out}/current") if "bucket=" in n}
    spark.createDataFrame([row(57, 2)], BOOK_REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    second = review_upsert_stream(spark, source, out, buckets=16)
    changed = {n.split("/")[1] for n in names_below(f"{out}/current") if "bucket=" in n and n not in before}
    assert len(changed) == 1
    assert all(os.stat(f"{out}/current/{n}").st_mtime_ns == t for n, t in before.items())
    assert {r["row_id"]: r["versions"] for r in second.collect()} == {i: 1 for i in range(50) if i != 7} | {57: 2}


def test_quantiles_equal_numpy(spark):
    values = np.random.default_rng(0).integers(0, 90, 1001) ** 2.0
    counts = spark.createDataFrame([(float(v), int(c)) for v, c in zip(*np.unique(values, return_counts=True))], "v double, c long")
    assert exact_quantiles(counts, [0, 0.1, 0.25, 0.75, 1]) == pytest.approx(np.quantile(values, [0, 0.1, 0.25, 0.75, 1]))


def test_a_page_moves_no_other_text(spark, sf001):
    page = reviews.preview_page(spark, sf001, 3, 4)
    assert [r["pos"] for r in page.orderBy("pos").collect()] == [4, 5, 6, 7]
    assert "PushedFilters: [In(row_id" in page._jdf.queryExecution().executedPlan().toString()


def test_links_need_text_after_their_slashes(spark):
    cases = {"see http:// now": "see http now", "RT Don't see http://x.y café!": "dont see  caf", "rt rt a": "rt a", None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", clean_review_text("t").alias("c")).collect()
    assert {r["t"]: r["c"] for r in rows} == cases


def labelled(spark, n=240):
    """Made-up reviews whose words tell their label, with noise."""
    rng = np.random.default_rng(5)
    words = lambda y: " ".join(rng.choice([f"{'good' if y else 'bad'}{k}" for k in range(8)] + [f"w{k}" for k in range(30)], 12))
    rows = [(i, i, words(y), int(y)) for i, y in enumerate(rng.random(n) < 0.6)]
    return spark.createDataFrame(rows, "id int, row_id long, reviewText string, label int")
