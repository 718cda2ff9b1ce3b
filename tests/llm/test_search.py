"""Vector search and periodic runs against brute force, on rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelflow.llm import topk
from labelflow.llm.negatives import hard_negatives, rotation, score_bounds, sign_codes, turned_anchors
from labelflow.llm.runs import all_runs, collapse_runs, runs_of_texts
from labelflow.llm.topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string, slot int, id string"


def vector_rows(n=300, width=12):
    """Random vectors with ties: every fifth one is the same, and one component in four is zero."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n, width)) * (rng.random((n, width)) > 0.25)
    vectors[::5] = vectors[0]
    rows = [(i, v.tolist(), int(rng.integers(3)), "x", 1, "y") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [1.0], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [0.0] * width]
    rows += [(n + i, v, i % 3, "x", 1, "y") for i, v in enumerate(odd)]
    return rows + [(None, [1.0] * width, 1, "x", 1, "y"), (7 * n, [0.5] * width, None, "x", 1, "y")]


def whole(rows, width=12):
    """The usable vectors by id, as whole numbers."""
    held = {}
    for i, v, *_ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            held[i] = [math.floor(256 * x) for x in v] + [0] * (width - len(v))
    return held


def nearest(held, i):
    scores = {j: sum(a * b for a, b in zip(held[i], v)) for j, v in held.items() if j != i}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))


@pytest.mark.parametrize("k, block", [(5, 4096), (1, 7), (1000, 4096)])
def test_top_k_equals_brute_force(spark, monkeypatch, k, block):
    monkeypatch.setattr(topk, "query_blocks", lambda queries, make=topk.query_blocks: make(queries, block))
    rows = vector_rows()
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0, k)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    held = whole(rows)
    want = [(i, r, j, s) for i in held if i % 20 == 0 for r, (j, s) in enumerate(nearest(held, i)[:k], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_top_k_of_large_components_is_exact(spark):
    rows = [(i, [float(10**6 + i), 3.0 * i], 0, "x", 1, "y") for i in range(40)]
    held = {i: [int(256 * np.float32(x)) for x in v] for i, v, *_ in rows}
    got = exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 3, 4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == nearest(held, 3)[:4]


def test_hard_negatives_equal_brute_force(spark):
    rows = vector_rows()
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    labels = {r[0]: r[2] for r in rows if r[2] is not None}
    held, want = {i: v for i, v in whole(rows).items() if i in labels}, []
    for i in held:
        if i % 10 == 0:
            near = nearest(held, i)
            for p, s in [x for x in near if labels[x[0]] == labels[i]][:5]:
                fit = [(j, t) for j, t in near if labels[j] != labels[i] and 50 * s <= 100 * t <= 95 * s]
                want += [(i, p, r, j, s, t) for r, (j, t) in enumerate(fit[:3], 1)]
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_code_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 128)).round(1) * 256 * rng.choice([0, 0.01, 1, 100], (200, 1))
    turn = rotation(128)
    low, high = score_bounds(turned_anchors(vectors[:50], turn), *sign_codes(vectors, turn))
    exact = vectors[:50] @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    length = np.linalg.norm(vectors, axis=1)
    assert (high - low <= 0.5 * np.outer(length[:50], length) + 1).all()


def test_searches_of_an_empty_table_are_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(none, F.lit(True)).count() == 0
    assert hard_negatives(none, F.lit(True)).count() == 0


def every_run(words, least, periods):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            smallest = not any(part[p:] == part[:-p] for p in range(1, q))
            if j > i and len(part) >= max(least, periods * q) and smallest:
                found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        phrase = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 9))]
        words += (phrase * 40)[: rng.randint(1, 40)] + [rng.choice([b"d", b"e", b"a"]) for _ in range(rng.randint(0, 9))]
    return words


@pytest.mark.parametrize("least, periods", [(24, 3), (4, 2), (9, 3), (12, 4)])
def test_runs_equal_brute_force(least, periods):
    rng = random.Random(least)
    for _ in range(100):
        texts = [repetitive(rng) for _ in range(rng.randint(0, 4))]
        got = runs_of_texts(texts, least, periods)
        assert [[tuple(r) for r in g.tolist()] for g in got] == [every_run(w, least, periods) for w in texts]


def test_runs_of_one_word_and_of_long_periods():
    assert all_runs([0, *[2] * 5000, 1], 3).tolist() == [[1, 5000, 1]]
    phrase = list(range(2, 1002))
    assert all_runs([0, *phrase * 4, 1], 1002).tolist() == [[1, 4000, 1000]]


def test_collapse_keeps_each_phrase_once(spark, corpus, no_docs):
    rows = [(1, "so  " + "it goes on " * 20 + "until\nthe end"), (1, None), (None, "ha " * 24), (2, "ha " * 23), (3, " \t"), (3, "Ünï 漢字")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {(r.doc_id, r.collapsed, len(r.runs)) for r in got}
    assert left == {(1, "so it goes on until the end", 1), (1, "", 0), (None, "ha", 1), (2, " ".join(["ha"] * 23), 0), (3, "", 0), (3, "Ünï 漢字", 0)}
    assert collapse_runs(corpus).count() == corpus.count()
    assert collapse_runs(no_docs).count() == 0
