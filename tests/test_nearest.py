"""Exact nearest vectors against brute force, on made-up vectors."""

import numpy as np
import pytest

from labelflow.operators import nearest
from labelflow.operators.nearest import nearest_items, unit_rows

SCHEMA = "key string, vector array<float>"


def table(spark, vectors, name):
    return spark.createDataFrame([(f"{name}{i:04}", v.tolist()) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("block", [16, 512])
def test_nearest_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12))
    items, queries = (centres[rng.integers(8, size=n)] + 0.3 * rng.normal(size=(n, 12)) for n in (300, 90))
    items[::3] = items[0]  # a third are copies, some at another length
    items[::9] *= 4
    items[5] = queries[4] = 0
    queries[7] = -items[0]
    got = {r["key"]: r for r in nearest_items(table(spark, queries, "q"), table(spark, items, "i")).collect()}
    cosine = unit_rows(queries.astype(np.float32)) @ unit_rows(items.astype(np.float32)).T
    for k, row in enumerate(cosine):
        found = got[f"q{k:04}"]
        assert found["match"] == f"i{row.round(12).argmax():04}"
        assert found["cosine"] == pytest.approx(row.max(), abs=1e-9)
    assert len(got) == 90


def test_far_blocks_are_not_compared(spark, monkeypatch):
    compared = []
    plain = nearest._best_in_blocks
    monkeypatch.setattr(nearest, "BLOCK", 20)
    monkeypatch.setattr(nearest, "_best_in_blocks", lambda pairs, q, i: compared.append(pairs.count()) or plain(pairs, q, i))
    rng = np.random.default_rng(4)
    centres = 10 * np.eye(10)
    items, queries = (np.repeat(centres, n, 0) + 0.1 * rng.normal(size=(10 * n, 10)) for n in (40, 5))
    assert nearest_items(table(spark, queries, "q"), table(spark, items, "i")).count() == 50
    assert sum(compared) < 50 * 20 / 2


def test_without_items_there_is_no_match(spark):
    rows = nearest_items(table(spark, np.ones((2, 3)), "q"), spark.createDataFrame([], SCHEMA)).collect()
    assert [(r["match"], r["cosine"]) for r in rows] == [(None, None)] * 2
