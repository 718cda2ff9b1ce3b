"""Near copies, repeated strings and repeated lines against brute force."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np

import corpus_pipeline
from labelflow.llm import lines as lines_module
from labelflow.llm.components import connected_components
from labelflow.llm.lines import _confirmed, line_keys, remove_repeated_lines
from labelflow.llm.neardup import REGISTERS, estimated_similarity, near_duplicates, sketch
from labelflow.llm.repeats import remove_repeats

LAST = 2**63


def test_components_reach_the_smallest_item(spark):
    links = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 22), (7, 7), (None, 3)] + [(100 + i, 101 + i) for i in range(40)]
    got = {r.item: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20, 22: 20} | {i: 100 for i in range(100, 141)}


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = sketch(items[:2000]), sketch(items[500:2500])
    got = estimated_similarity(a[None], b[None], np.array([2000]), np.array([2000]))[0]
    assert abs(got - 0.6) < 5 * (0.6 * 0.4 / REGISTERS) ** 0.5


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def test_near_duplicates_equal_brute_force(corpus):
    rows = [(r.doc_id, shingles(r.text, 4)) for r in corpus.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (doc, _) in zip(group, rows, strict=True):
        least[g] = min(x for x in (least.get(g, LAST), LAST if doc is None else doc))
    want = Counter((doc, len(s), None if least[g] == LAST else least[g]) for g, (doc, s) in zip(group, rows, strict=True))
    got = near_duplicates(corpus, width=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(300)]
    rows = [(k, " ".join(base[:k] + ["new"] + base[k + 1 :])) for k in range(250)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_repeated_strings_equal_brute_force(corpus):
    rows = sorted(((LAST if r.doc_id is None else r.doc_id, (r.text or "").encode(), r.doc_id) for r in corpus.collect()), key=lambda r: r[0])
    first = {}
    for order, data, _ in rows:
        for p in range(len(data) - 99):
            first.setdefault(data[p : p + 100], order)
    want = Counter()
    for order, data, doc in rows:
        seen, gone = set(), np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if first[window] < order or window in seen:
                gone[p : p + 100] = True
            seen.add(window)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want[doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeats(corpus).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_fuzzy_lines_keep_the_first_occurrence(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank today"
    close = line.replace("lazy", "sleepy")
    other = "an entirely different line about ships and harbours in the north sea"
    rows = [(1, f"{line}\nshort one"), (2, f"{other}\n{close}\nshort one"), (3, line.upper() + "!"), (4, None), (5, ""), (5, "")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"{other}\nshort one", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_line_similarity_limit_is_inclusive(spark):
    text = "".join(chr(200 + i) for i in range(20))
    codes = [(n * 10 + edits, "x" * edits + text[edits:n]) for n in (5, 10, 20) for edits in range(6) if edits <= n]
    pairs = [(n * 10, n * 10 + edits) for n in (5, 10, 20) for edits in range(1, 6)]
    got = _confirmed(spark.createDataFrame(pairs, "a long, b long"), spark.createDataFrame(codes, "line long, codes string"), 80)
    assert {(r.a, r.b) for r in got.collect()} == {(a, b) for a, b in pairs if 5 * (b - a) <= a // 10}


def test_lines_at_the_least_similarity_share_a_key():
    rng = np.random.default_rng(3)
    for n in (5, 6, 10, 15, 18, 20, 40, 100):
        lines = []
        for _ in range(1000):
            words = rng.integers(0, 10**9, n)
            changed = words.copy()
            changed[rng.choice(n, n // 5, replace=False)] = rng.integers(10**9, 2 * 10**9, n // 5)
            lines += [" ".join(map(str, x)).encode() for x in (words, changed)]
        keys = [set(combinations(x, 2)) for x in line_keys(lines)[3].T.tolist()]
        found = sum(bool(a & b) for a, b in zip(keys[::2], keys[1::2], strict=True))
        assert found == 1000 if n < 20 else found >= 950, (n, found)


def test_all_lines_of_a_common_key_are_compared(spark, monkeypatch):
    """Lines that share their longest words and differ in the others, and a few pairs among them."""
    monkeypatch.setattr(lines_module, "BLOCK", 40)
    rng = np.random.default_rng(6)
    common = " ".join(f"commonword{k}" for k in range(5))
    texts = [f"{common} " + " ".join(f"{x:x}" for x in rng.integers(10**6, size=20)) for _ in range(150)]
    texts += [texts[k].rsplit(" ", 3)[0] + " a b c" for k in (3, 70, 149)]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in got.where("n_removed_lines > 0").collect()} == {150, 151, 152}


def test_unlike_lines_of_a_common_key_do_not_leave_the_tasks(spark, monkeypatch):
    """Lines of the same words in other orders share all keys and are not similar, but for two."""
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.permutation([f"longword{k:02}" for k in range(20)])) for _ in range(150)]
    texts.append(texts[7] + " end")
    sizes, confirmed = [], lines_module._confirmed
    monkeypatch.setattr(lines_module, "_confirmed", lambda pairs, *rest: sizes.append(pairs.count()) or confirmed(pairs, *rest))
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in got.where("n_removed_lines > 0").collect()] == [150]
    assert sizes[-1] == 0 and max(sizes) <= 20 * len(texts)


def test_edit_distances_of_one_line_to_others():
    rng = np.random.default_rng(5)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for most in range(8):
        words = rng.integers(0, 4, 20)
        sizes = rng.integers(20 - most, 21 + most, 30)
        others = [np.where(rng.random(n) < 0.1, 9, np.resize(words, n)) for n in sizes]
        got = lines_module._edit_distances(words, np.concatenate(others), np.cumsum(sizes) - sizes, sizes, most)
        want = np.array([distance(words, x) for x in others])
        assert ((got == want) | ((got > most) & (want > most))).all()


def test_fuzzy_lines_equal_brute_force(spark):
    """Pairs at the least similarity, and many lines that share a key and differ."""
    rng = np.random.default_rng(4)
    word = lambda: f"w{rng.integers(10**9)}"
    lines = []
    for n in (5, 10, 15, 20, 40):
        for _ in range(30):
            words = [word() for _ in range(n)]
            changed = words.copy()
            for i in rng.choice(n, n // 5, replace=False):
                changed[i] = word()
            lines += [words, changed]
    for _ in range(20):
        words = [*"abc", *(word() for _ in range(7))]
        lines += [words, [*words[:5], word(), *words[6:8], word(), words[9]]]
    rows = [(i, " ".join(x)) for i, x in enumerate(lines)]
    got = {r.doc_id for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.n_removed_lines}
    want = set(range(1, len(rows), 2))
    assert got <= want and len(want - got) <= 3


def test_rows_with_null_or_repeated_ids_are_told_apart(spark, tmp_path):
    line = lambda k: " ".join(f"{k}{i}" for i in range(12))
    docs = [(i, f"{line(a)}\n{line(b)}") for i, a, b in [(None, "a", "b"), (None, "c", "d"), (7, "e", "b"), (7, "f", "g"), (8, "h", "f")]]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = remove_repeated_lines(table).collect()
    assert sorted(r.text for r in got) == [docs[0][1], docs[1][1], line("e"), docs[3][1], line("h")]
    spark.createDataFrame([(1, line("c"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(t for _, t in docs if line("c") not in t)
    copies = spark.createDataFrame([*docs, (None, docs[0][1]), (3, docs[1][1]), (8, docs[3][1])], table.schema)
    left = corpus_pipeline.drop_near_copies(spark, copies, "").collect()
    assert sorted(r.text for r in left) == sorted(t for _, t in docs)
    assert [r.doc_id for r in left if r.text == docs[1][1]] == [3]


def test_empty_tables_and_other_columns(corpus, no_docs):
    for operator in (near_duplicates, remove_repeats, remove_repeated_lines):
        assert operator(no_docs).count() == 0
    assert remove_repeated_lines(corpus).columns == [*corpus.columns, "n_removed_lines"]
    assert remove_repeated_lines(corpus).count() == corpus.count()
