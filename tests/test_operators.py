"""Edge cases, laws and cross-checks of the operators on small hand-built rows."""

import math
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.functions.keys import uniform_draw
from labelflow.functions.text import clean_review_text, filter_words, pad_left
from labelflow.operators import  profile, vectors
from labelflow.operators.numbering import cumulative_sums, dense_number, rank_within_groups
from labelflow.operators.splits import (
    batch_ids,
    head_batches_split,
    quota_parts,
    stratified_parts,
)
from labelflow.plans import sequences
from labelflow.plans.landmarks import VALID_ID


def test_clean_text_example(spark):
    # The example sentence is made up for the test.
    df = spark.createDataFrame([("RT Don't see http://x.y café!",), (None,), ("rt rt x",)], "t string")
    got = [r[0] for r in df.select(clean_review_text("t")).collect()]
    assert got == ["dont see  caf", None, "rt x"]


def test_filter_words_example(spark):
    df = spark.createDataFrame([("The well-made, 2nd room!",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(filter_words("t", ["the"])).collect()]
    assert got == [["well-made", "room"], None, []]


def test_pad_left_examples(spark):
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5],), ([],)], "a array<int>")
    got = [r[0] for r in df.select(pad_left("a", 4)).collect()]
    assert got == [[0, 0, 1, 2], [1, 2, 3, 4], [0, 0, 0, 0]]


def test_dense_number_gap_free_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    a = dense_number(df.repartition(13), [F.col("k")], "pos", num_partitions=7)
    b = dense_number(df.repartition(3), [F.col("k")], "pos", num_partitions=5)
    ra = {r["k"]: r["pos"] for r in a.collect()}
    rb = {r["k"]: r["pos"] for r in b.collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 5001))
    order = sorted(ra, key=ra.get)
    assert order == sorted(ra)


def test_rank_within_groups_with_a_hot_group(spark):
    # A third of the rows share one group.
    rows = [(0 if i % 3 == 0 else i % 17, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k int")
    ranked = rank_within_groups(df, ["g"], [F.col("k")], "r", "n", num_partitions=6).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append((r["k"], r["r"], r["n"]))
    for g, items in by_group.items():
        items.sort()
        assert [r for _, r, _ in items] == list(range(1, len(items) + 1))
        assert all(n == len(items) for _, _, n in items)


def test_cumulative_sums_match_pandas(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), int(o), int(v)) for g, o, v in zip(rng.integers(0, 3, 400), rng.permutation(400), rng.integers(0, 9, 400))]
    df = spark.createDataFrame(rows, "g int, o int, v long")
    got = {(r["g"], r["o"]): r["v_cum"] for r in cumulative_sums(df, ["g"], [F.col("o")], ["v"], num_partitions=5).collect()}
    p = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o"])
    p["c"] = p.groupby("g")["v"].cumsum()
    assert got == {(g, o): c for g, o, c in zip(p["g"], p["o"], p["c"])}


def test_stratified_split_exact_sizes_and_stable(spark):
    sizes = {"a": 1, "b": 2, "c": 3, "d": 7}
    rows = [(f"{c}{i}", c) for c, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id string, label string")
    one = stratified_parts(df, "id", "label", 0.8, 1).collect()
    two = stratified_parts(df.repartition(4), "id", "label", 0.8, 1).collect()
    train = {}
    for r in one:
        train[r["label"]] = train.get(r["label"], 0) + (r["split"] == "train")
    assert train == {"a": 1, "b": 2, "c": 2, "d": 6}
    assert {(r["id"], r["split"]) for r in one} == {(r["id"], r["split"]) for r in two}


def test_balanced_quota_and_short_class(spark):
    rows = [(f"c{i}", "cats") for i in range(10)] + [(f"d{i}", "dogs") for i in range(20)]
    df = spark.createDataFrame(rows, "path string, label string")
    out = quota_parts(df, "path", "label", 2, 7, "holdout", "keep").collect()
    held = {}
    for r in out:
        held[r["label"]] = held.get(r["label"], 0) + (r["split"] == "holdout")
    assert held == {"cats": 2, "dogs": 2}
    with pytest.raises(ValueError):
        quota_parts(df, "path", "label", 11, 7, "holdout", "keep")


def test_batch_holdout_sizes(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("pos"))
    out = head_batches_split(batch_ids(df, "pos", 32), "batch_id")
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert out.select(F.max("batch_id")).first()[0] == 31
    assert counts == {"test": 192, "validation": 808}


def test_uniform_draw_is_uniform_and_seeded(spark):
    df = spark.range(0, 20000)
    u = df.select(uniform_draw(13, "id").alias("u"), uniform_draw(14, "id").alias("v"))
    s = u.agg(F.avg("u"), F.min("u"), F.max("u"), F.corr("u", "v")).first()
    assert abs(s[0] - 0.5) < 0.01 and s[1] >= 0 and s[2] < 1 and abs(s[3]) < 0.03


def test_distinct_median_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 5, 5, 5, 9, None]], "s int")
    r = profile.distinct_median(df, "s").first()
    assert r["median"] == 3.5 and r["n_distinct"] == 4


def test_histogram_constant_and_closed_last_bin(spark):
    df = spark.createDataFrame([(5,), (5,)], "n int")
    rows = profile.equal_width_histogram(df, "n", 10).orderBy("bin").collect()
    assert sum(r["n_classes"] for r in rows) == 2 and len(rows) == 10
    df2 = spark.createDataFrame([(v,) for v in [0, 5, 10]], "n int")
    rows2 = {r["bin"]: r["n_classes"] for r in profile.equal_width_histogram(df2, "n", 10).collect()}
    assert rows2[1] == 1 and rows2[6] == 1 and rows2[10] == 1


def _bmp(width, height, pixels_bgr, top_down=False):
    stride = (width * 3 + 3) // 4 * 4
    body = b""
    rows = pixels_bgr if top_down else pixels_bgr[::-1]
    for row in rows:
        raw = bytes(v for px in row for v in px)
        body += raw + b"\0" * (stride - len(raw))
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, width, -height if top_down else height, 1, 24, 0, len(body), 0, 0, 0, 0)
    return header + dib + body


def test_probe_cosine_and_dot_against_numpy(spark):
    rows = [("a", [1.0, 2.0, 3.0]), ("b", [4.0, 5.0, 6.0]), ("z", [0.0, 0.0, 0.0]), ("w", [1.0, 1.0])]
    df = spark.createDataFrame(rows, "path string, v array<float>")
    probes = [("a", [1.0, 2.0, 3.0]), ("b", [4.0, 5.0, 6.0])]
    dots = {(r["probe"], r["path"]): r["score"] for r in vectors.probe_scores(df, "path", "v", probes, False).collect()}
    assert dots[("a", "a")] == 14 and dots[("a", "b")] == 32 and dots[("b", "b")] == 77 and dots[("a", "w")] is None
    cos = {(r["probe"], r["path"]): r["score"] for r in vectors.probe_scores(df, "path", "v", probes, True).collect()}
    assert math.isclose(cos[("a", "a")], 1.0) and cos[("a", "z")] == 0.0
    assert math.isclose(cos[("a", "b")], 32 / math.sqrt(14 * 77))


def test_standardize_and_pca_against_numpy(spark):
    rng = np.random.default_rng(1)
    m = rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))
    m[:, 5] = 2.0
    df = spark.createDataFrame([(str(i), m[i].tolist()) for i in range(60)], "path string, v array<double>")
    z = {r["path"]: r["z"] for r in vectors.standardize(df, "path", "v").collect()}
    sd = m.std(axis=0)
    want = np.where(sd == 0, 0.0, (m - m.mean(axis=0)) / np.where(sd == 0, 1, sd))
    assert np.allclose(np.array([z[str(i)] for i in range(60)]), want)
    mean, axes, explained = vectors.principal_axes(df, "v", 2)
    cov = np.cov(m, rowvar=False)
    w, u = np.linalg.eigh(cov)
    top = u[:, ::-1][:, :2]
    for j in range(2):
        assert abs(abs(top[:, j] @ axes[:, j]) - 1) < 1e-6
        assert axes[np.argmax(np.abs(axes[:, j])), j] > 0
    assert math.isclose(explained, w[::-1][:2].sum() / w.sum(), rel_tol=1e-6)


def test_no_row_at_a_time_python_udfs_in_text_plans(spark):
    df = spark.createDataFrame([(1, "Some text, here!")], "k int, t string")
    plan = df.select(filter_words("t"), clean_review_text("t"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_signature_neighbours_recall_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 32))
    m = np.vstack([c + 0.3 * rng.normal(size=(40, 32)) for c in centres])
    # A block of identical vectors and a zero vector are odd rows on purpose.
    m = np.vstack([m, np.tile(m[:1], (30, 1)), np.zeros((1, 32))])
    rows = [(f"p{i:04d}", m[i].tolist()) for i in range(len(m))]
    df = spark.createDataFrame(rows, "path string, v array<double>")
    got = vectors.signature_neighbours(df, "path", "v", k=5).collect()
    found = {}
    for r in got:
        found.setdefault(r["path"], set()).add(r["neighbour"])
    unit = m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-12)
    sims = unit @ unit.T
    np.fill_diagonal(sims, -np.inf)
    hits = total = 0
    for i in range(len(m) - 1):
        best = sims[i].max()
        truth = {f"p{j:04d}" for j in np.argsort(-sims[i])[:5] if sims[i, j] >= best - 1.0}
        hits += len(truth & found.get(f"p{i:04d}", set()))
        total += len(truth)
    assert f"p{len(m) - 1:04d}" not in found
    assert all(len(v) <= 5 for v in found.values())
    assert hits / total >= 0.8


@pytest.mark.parametrize("n", [500, 20_000])
def test_neighbour_recall_holds_as_the_table_grows(spark, n):
    rng = np.random.default_rng(9)
    m = np.repeat(rng.normal(size=(n // 10, 32)), 10, axis=0) + 0.3 * rng.normal(size=(n, 32))
    df = spark.createDataFrame(list(enumerate(m.tolist())), "path long, v array<double>")
    near = np.full((n, 5), -1)
    for r in vectors.signature_neighbours(df, "path", "v").collect():
        near[r["path"], r["rank"] - 1] = r["neighbour"]
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    asked = np.arange(0, n, max(n // 500, 1))
    score = unit[asked] @ unit.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(best, near[asked])]) >= 0.9


def test_neighbours_of_mixed_widths_lose_no_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(f"{w}-{i}", rng.normal(size=w).tolist()) for w in (3, 8) for i in range(20)]
    rows += [("zero", [0.0] * 8), ("empty", []), ("null", None), ("hole", [1.0, None, 2.0])]
    got = vectors.signature_neighbours(spark.createDataFrame(rows, "path string, v array<double>"), "path", "v").collect()
    assert len(got) == 40 * 5
    assert all(r["path"].split("-")[0] == r["neighbour"].split("-")[0] for r in got)


def test_more_probes_than_one_block(spark):
    df = spark.createDataFrame([("a", [3.0, 4.0])], "path string, v array<double>")
    probes = [(str(i), [float(i), 0.0]) for i in range(vectors.PROBE_BLOCK + 5)]
    got = {r["probe"]: r["score"] for r in vectors.probe_scores(df, "path", "v", probes, cosine=False).collect()}
    assert got == {str(i): 3.0 * i for i in range(vectors.PROBE_BLOCK + 5)}


def test_neighbour_layout_preserves_neighbourhoods(spark):
    from labelflow.operators.layout import neighbour_layout, neighbour_preservation

    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 24)) * 3
    m = np.vstack([c + rng.normal(size=(30, 24)) for c in centres])
    df = spark.createDataFrame([(f"p{i:03d}", m[i].tolist()) for i in range(len(m))], "path string, v array<double>")
    got = {r["path"]: (r["x"], r["y"]) for r in neighbour_layout(df, "path", "v", neighbours=8, rounds=15).collect()}
    layout = np.array([got[f"p{i:03d}"] for i in range(len(m))])
    assert np.isfinite(layout).all()
    kept = neighbour_preservation(m, layout, 10)
    random_kept = neighbour_preservation(m, rng.normal(size=layout.shape), 10)
    assert kept > 3 * random_kept and kept > 0.3


def test_vector_arithmetic(spark):
    from labelflow.functions.arrays import dot, polynomial, vector_add, vector_scale

    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    rows = df.select(vector_add("a", "b").alias("s"), vector_scale("a", 5).alias("m"),
                     polynomial("a", [-5.0, 2.0, 1.0]).alias("p"), dot("a", "b").alias("d")).collect()
    assert rows[0]["s"] == [5.0, 7.0, 9.0] and rows[0]["m"] == [5.0, 10.0, 15.0]
    assert rows[0]["p"] == [-2.0, 3.0, 10.0] and rows[0]["d"] == 32.0
    assert rows[1]["s"] is None and rows[1]["d"] is None


def test_pages_per_class(spark):
    from labelflow.operators.splits import pages_per_class

    rows = [(f"{c}.{i}", c) for c in ("cats", "dogs") for i in range(20)]
    df = spark.createDataFrame(rows, "path string, label string")
    page = pages_per_class(df, "label", [F.col("path")], offset=8, size=8).collect()
    by = {}
    for r in page:
        by.setdefault(r["label"], []).append(r["path"])
    for c in ("cats", "dogs"):
        want = sorted(f"{c}.{i}" for i in range(20))[8:16]
        assert sorted(by[c]) == want


def test_csv_reader_keeps_quoted_fields_intact(spark, tmp_path):
    from labelflow.sources.ingest import read_csv

    # A made-up two-row export with doubled quotes and a quoted line break.
    path = tmp_path / "export.csv"
    path.write_text('id,text\n1,"he said ""hi"", ok"\n2,"first line\nsecond line"\n')
    rows = {r["id"]: r["text"] for r in read_csv(spark, str(path), T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])).collect()}
    assert rows == {1: 'he said "hi", ok', 2: "first line\nsecond line"}
    inferred = read_csv(spark, str(path)).schema
    assert [f.name for f in inferred.fields] == ["id", "text"]


def test_library_has_no_row_at_a_time_python_udfs():
    import pathlib

    import labelflow

    root = pathlib.Path(labelflow.__file__).parent
    for path in root.rglob("*.py"):
        src = path.read_text()
        assert "F.udf(" not in src and "@udf" not in src and ".rdd." not in src, path


def test_numbering_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("k"))
    numbered = dense_number(df, [F.col("k")], "pos", num_partitions=4)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_punctuation_before_a_final_line_break_stays(spark):
    df = spark.createDataFrame([("good!\n (bad)",)], "t string")
    assert df.select(filter_words("t", [])).first()[0] == ["good!\n", "bad"]


def test_id_that_ends_in_a_line_break_is_invalid(spark):
    df = spark.createDataFrame([("0123456789abcdef",), ("0123456789abcdef\n",)], "id string")
    assert df.where(F.col("id").rlike(VALID_ID)).count() == 1


def test_normalised_reviews_keep_their_scores_without_a_join_of_the_reviews(spark, tmp_path):
    reviews = [(1, 5.0, "Good", "dogs run"), (2, None, "Bad", "1st"), (3, 2.0, "Bad", None)]
    spark.createDataFrame(reviews, "Id long, Score double, Summary string, Text string").write.parquet(f"{tmp_path}/product_reviews.parquet")
    spark.createDataFrame([("dogs", "n", "dog")], "word string, pos string, lemma string").write.parquet(f"{tmp_path}/lemma_lexicon.parquet")
    found = sequences.normalized_product(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(1, 5.0, "good dog run"), (2, None, "bad"), (3, 2.0, None)}
    # The lexicon is the only table that is looked up.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_vectors_are_mapped_a_few_at_a_time():
    keys = pa.array(range(600))
    batch = pa.record_batch([keys, pa.array([[float(i), 1.0] for i in range(600)])], ["k", "v"])
    found = list(vectors.mapped_slices([batch], lambda v: v * 2, ["k", "out"]))
    assert max(part.num_rows for part in found) == vectors.VECTORS_AT_ONCE
    assert [v for part in found for v in part["out"].to_pylist()] == [[2.0 * i, 2.0] for i in range(600)]
