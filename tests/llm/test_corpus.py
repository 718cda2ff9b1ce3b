"""Rules, packing, sharding, leaks, quality, language and page text."""

import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from labelflow import session
from labelflow.llm import language, leaks, packing, quality, rules, sharding, wrappers

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_rule_statistics_equal_brute_force(corpus, no_docs):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    got = rules.apply_rules(corpus).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter((r.doc_id, *expected(r.text)) for r in corpus.collect())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert rules.apply_rules(no_docs).count() == 0


def test_plan_uses_every_piece_once_and_is_nearly_full():
    counts = np.bincount(np.random.default_rng(2).integers(1, 257, 5000), minlength=257)
    plan = packing.packing_plan(counts)
    used = np.zeros(257, int)
    for repeats, held in plan:
        assert sum(n * k for n, k in held) <= 256
        for n, k in held:
            used[n] += repeats * k
    assert (used == counts).all()
    assert sum(r for r, _ in plan) <= 1.01 * (counts * np.arange(257)).sum() / 256 + 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_packed_sequences_round_trip(corpus, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want, tokens = Counter(), Counter()
    for row in corpus.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            want[row.doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
            tokens[row.doc_id, piece, tuple(part)] += 1
    made = packing.sequences(packing.pack(packing.token_pieces(corpus, TOKENIZER))).cache()
    held = [(p.doc_id, p.piece, tuple(r.tokens[p.offset : p.offset + p.length])) for r in made.collect() for p in r.pieces]
    assert Counter(held) == tokens and sum(len(r.tokens) for r in made.collect()) == sum(len(t) for *_, t in held)
    got = packing.piece_checksums(made).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack(packing.token_pieces(no_docs, TOKENIZER)).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("broadcast_tasks", [0, packing.BROADCAST_TASKS])
def test_pieces_of_several_tasks_are_written_once_and_share_no_place(spark, monkeypatch, broadcast_tasks):
    written, write = [], session.write_and_read
    monkeypatch.setattr(session, "write_and_read", lambda df, path: written.append(df.columns) or write(df, path))
    monkeypatch.setattr(packing, "BROADCAST_TASKS", broadcast_tasks)
    docs = spark.range(300, numPartitions=5).selectExpr("id as doc_id", "repeat('word ', cast(id % 7 * 400 as int)) as text")
    got = packing.pack(packing.token_pieces(docs, TOKENIZER)).select("sequence_id", "offset", "length", "doc_id", "piece").collect()
    assert sum("ids" in columns for columns in written) == 1
    assert len({(r.doc_id, r.piece) for r in got}) == len(got) and sum(r.length for r in got) == sum(k % 7 * 400 + 1 for k in range(300))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 2048


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_pieces_that_fill_a_sequence_are_not_moved(spark):
    docs = spark.range(4, numPartitions=2).selectExpr("id as doc_id", "repeat('word ', 2047 + cast(id % 2 * 100 as int)) as text")
    packed = packing.pack(packing.token_pieces(docs, TOKENIZER))
    assert dict(packed.dtypes)["ids"] == "binary"
    assert sorted(len(r.ids) for r in packed.collect()) == [200, 200, *[4096] * 4]  # two bytes a token
    moved = packed.where("not full").count()
    assert moved == 2 and sorted(len(r.tokens) for r in packing.sequences(packed).collect()) == [200, *[2048] * 4]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR is not set")
def test_sequences_go_on_from_one_batch_to_the_next(spark, monkeypatch):
    monkeypatch.setattr(packing, "SOME_PIECES", 2)
    docs = spark.range(200, numPartitions=3).selectExpr("id as doc_id", "repeat('word ', cast(id % 9 * 90 as int)) as text")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        made = packing.sequences(packing.pack(packing.token_pieces(docs, TOKENIZER))).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len({r.sequence_id for r in made}) == len(made) and sorted(p.doc_id for r in made for p in r.pieces) == list(range(200))
    assert all(len(r.tokens) == sum(p.length for p in r.pieces) <= 2048 for r in made)


def test_transfers_move_as_little_as_possible():
    sizes, capacities = [90, 10, 0, 20], [30, 30, 30, 30]
    blocks = sharding.cheapest_transfers(sizes, capacities)
    assert sum(n for i, j, n in blocks if i != j) == 60
    assert [sum(n for i, _, n in blocks if i == k) for k in range(4)] == sizes
    price = np.array([[0, 5, 1], [5, 0, 1], [1, 1, 0]])  # through the third shard is cheaper
    assert sum(price[i, j] * n for i, j, n in sharding.cheapest_transfers([20, 10, 0], [10, 10, 10], price)) == 10


def test_rebalanced_shards_are_even_and_gapless(corpus, no_docs):
    from pyspark.sql import functions as F

    docs = corpus.where("text is null or length(text) < 5000")
    rows = sharding.rebalance(docs, F.when(F.coalesce("doc_id", F.lit(0)) % 3 == 0, 0).otherwise(2), 4, 5).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    held = defaultdict(list)
    for r in rows:
        held[r.shard].append(r)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in held.values())
    total = [sum(r["size"] for r in part) for part in held.values()]
    assert len(total) == 5 and max(total) - min(total) <= 2 * max(r["size"] for r in rows)
    assert sharding.rebalance(no_docs, F.lit(0), 1, 2).count() == 0


def test_rewritten_shards_keep_every_row(corpus, no_docs, tmp_path):
    """Also rows whose ids are null or repeated."""
    from pyspark.sql import functions as F

    docs = corpus.where("text is null or length(text) < 5000")
    placed = sharding.rebalance(docs, F.when(F.coalesce("doc_id", F.lit(0)) % 3 == 0, 0).otherwise(2), 4, 5)
    rows = sharding.rewrite_affected(placed, f"{tmp_path}/shards").collect()
    assert Counter(r.row for r in rows) == Counter(docs.collect())
    assert Counter((r.row.doc_id, r.shard, r.slot) for r in rows) == Counter((r.doc_id, r.shard, r.slot) for r in placed.collect())
    same = sharding.rewrite_affected(sharding.rebalance(docs, F.lit(0), 1, 1), f"{tmp_path}/same").collect()
    assert len(same) == docs.count() and not any(r.rewritten for r in same)
    assert sharding.rewrite_affected(sharding.rebalance(no_docs, F.lit(0), 1, 2), f"{tmp_path}/none").count() == 0


def test_leaks_find_whole_items_only(spark, corpus, no_docs):
    items = [(1, "What is the tall grey tower by the harbour called? It is the lantern of saint brennan."), (2, " ".join(f"q{i}" for i in range(200))), (3, None), (4, "hi")]
    docs = [(10, "before. " + items[0][1] + " after"), (11, "x " * 500 + items[1][1]), (12, items[0][1][:50] + " something else entirely"), (13, None), (14, "hi"), (10, items[0][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), table)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(10, 1), (11, 2)]
    assert leaks.find_leaks(corpus, table).count() == leaks.find_leaks(no_docs, table).count() == 0
    assert leaks.find_leaks(corpus, table.limit(0)).count() == 0


def test_quality_scores_separate_held_out_rows(spark, no_docs):
    good = "the ship of the line and a crew that was in port for days with no wind at all on the sea "
    rows = [(i, good + f"word{i} " * (i % 3)) if i % 2 else (i, "buy | now | ### " * 9 + str(i)) for i in range(400)]
    docs, labels = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    got = [r for r in quality.quality_scores(docs, labels).collect() if r.doc_id is not None]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.held_out) and all(0 <= r.score <= 1 for r in got)
    assert quality.quality_scores(no_docs, labels).count() == 0


def test_language_uses_text_and_other_evidence(spark):
    en, de = "the cat and the dog went to the house with them ", "der hund und die katze gehen nicht in das haus "
    model = language.trigram_model(spark.createDataFrame([("en", en * 5), ("de", de * 5), (None, en), ("en", None)], "lang string, text string"))
    pages = [(k, f"http://a.example/{k}", f'<html lang="de"><p>{de}</p>') for k in range(9)] + [(10, "http://a.example/x", ""), (11, "http://b.test/", f"<p>{en}"), (12, None, None)]
    got = {r.page_id: r for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert [got[k].lang for k in (0, 10, 11)] == ["de", "de", "en"] and len(got) == 12


def test_wrappers_and_main_text(spark):
    assert wrappers.fold("aabbba") == ["a+", "b+", "a"]
    assert wrappers.align(["head", "p+", "foot"], ["head", "note", "p", "foot"]) == ["head", "note?", "p+", "foot"]
    page = '<nav>menu</nav><div class="ad">buy<article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four<div class="comments"><p>reader</p></div></article><footer>f</footer>'
    plain = "<div><div id='x1'>Same on all pages</div><div id='x2'>Story {}</div></div>"
    rows = [(1, "http://h.example/1", page), (2, None, None), (3, "http://h.example/2", "")] + [(k, "http://p.example/", plain.format(k)) for k in (10, 11, 12)]
    got = {r.page_id: r.text for r in wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\none two three\nfour", 2: "", 3: "", 10: "Story 10", 11: "Story 11", 12: "Story 12"}


def test_copies_of_one_page_keep_their_text(spark):
    page = "<div><div id='x1'>A title</div><div id='x2'>The only story</div></div>"
    rows = [(k, f"http://c.example/{k}", page) for k in range(5)]
    got = wrappers.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["A title\nThe only story"] * 5


def test_special_tokens_get_their_own_ids():
    plain, encoder = Tokenizer.from_file(TOKENIZER), packing.WordEncoder(TOKENIZER)
    for text in ("one <|endoftext|> two", "a<|endoftext|>b", "<|EndOfText|> three", "<|startoftext|>", "< |endoftext| >", "plain, text.",
                 "it's. o'n, Größe!? é... İ. İ, ΑΣ. ΑΣ 漢字, e\u0301. x÷. 3.5% a1b2;;'s 's. \u00a0a\u2003b\x1cc\x85d", " \x0b\f", "", None):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broken", ["<!--", "<script ", "<div", "<div>x"])
def test_broken_pages_are_read_once(broken):
    page, began = f"one &lt; two {broken * (10**6 // len(broken))}", time.perf_counter()
    assert language._HIDDEN.sub(" ", page).startswith("one &lt; two")
    assert time.perf_counter() - began < 1
    assert language._HIDDEN.sub("", "a < b <b>c</b> <!-- x > y --> d") == "a < b c  d"


def test_patterns_of_many_lengths_take_little_memory():
    tracemalloc.start()
    patterns = packing._exact_patterns(np.ones(2049, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(patterns) > 300_000 and (patterns.sum(1) == 2048).all()
    assert peak < 40_000_000
