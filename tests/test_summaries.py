"""Summaries and stems compared with plain Python over the same rows."""

import json
import os
from collections import Counter

import pytest
from labelflow.plans import images, sequences


def test_length_histogram_counts_every_list_up_to_24_ids(spark, sf001):
    found = {(r["dataset"], r["bin"]): r["n"] for r in sequences.length_histogram(spark, sf001).collect()}
    expected = Counter({(name, b): 0 for name in ("product", "hotel") for b in range(24)})
    for name, build in (("product", sequences.product_sequence_rows), ("hotel", sequences.hotel_sequence_rows)):
        lengths = [len(r["ids"]) for r in build(spark, sf001)[0].select("ids").collect()]
        expected.update((name, min(n, 23)) for n in lengths if n <= 24)
    assert found == dict(expected)


@pytest.mark.parametrize("sample", [False, True])
def test_split_summary_holds_the_class_counts(spark, sf001, tmp_path, sample):
    sizes = {"train_k": 2, "val_k": 1} if sample else {}
    rows = images.pet_split_summary_json(spark, sf001, sample=sample, out_dir=str(tmp_path), **sizes).collect()
    got = {r["section"]: r.asDict() for r in rows}
    labels = Counter(r["label"] for r in images.pet_labels(spark, sf001).collect())
    held = labels["cats"] // 5
    counts = {name: (r["cats"], r["dogs"], r["total_images"]) for name, r in got.items() if name != "sample"}
    left = (labels["cats"] - held, labels["dogs"] - held)
    assert counts == {"training": (*left, sum(left)), "validation": (held, held, 2 * held)}
    assert {name: os.path.basename(r["path"]) for name, r in got.items()} | {"sample": "sample"} == {
        "training": "train", "validation": "validation", "sample": "sample"}
    assert ("sample" in got) == sample
    if sample:
        assert (got["sample"]["train"], got["sample"]["validation"], got["sample"]["total_images"]) == (4, 2, 6)
    written = next(os.path.join(folder, f) for folder, _, files in os.walk(tmp_path) for f in files if f.endswith("dataset.json"))
    assert set(json.load(open(written))) == set(got)
