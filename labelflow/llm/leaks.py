"""Find benchmark items inside training documents.

The items form a BM25 index, and every passage of every document is a query against it.
Scores are taken relative to an item's score for its own text, so one threshold suits
short and long items.  As in block-max WAND, bounds come first: the best score of each
term in the whole index rules out most passages, its best score in a block of items
rules out most blocks, and only what remains is scored.  Hits are then confirmed by the
share of the item's question and answer that the passage holds word for word.

Long items are indexed in chunks of half a passage, and passages overlap by half, so
each chunk lies whole within some passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.words import mix, slices, word_hashes

STRIDE = 64
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
ITEMS_PER_PASS = 20_000
BLOCK = 16
K1, B = 1.2, 0.75
_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def _words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([(t or b"").translate(_PUNCTUATION) for t in texts])


def _grams(words: np.ndarray) -> np.ndarray:
    """Hashes of every three words in a row."""
    return mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges ``first[i] .. first[i] + count[i]``: the owner i and each position."""
    owner = np.repeat(np.arange(len(first)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner]


def _sums(keys: np.ndarray, values: np.ndarray, least: float) -> np.ndarray:
    """Keys whose values add up to ``least`` or more."""
    if not len(keys):
        return keys
    order = np.argsort(keys, kind="stable")
    start = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
    return keys[order][start[np.add.reduceat(values[order], start) >= least]]


class ItemIndex:
    """BM25 postings of item chunks, with the largest impact per term and per block."""

    def __init__(self, texts: list[str]):
        self.parts, chunks = [], []
        for item, text in enumerate(texts):
            question, answer = _split(text)
            words, at = _words([question.encode(), answer.encode()])
            for start in range(0, max(len(words), 1), STRIDE):
                part = words[start : start + STRIDE]
                if len(part) > 2:
                    # Word groups that end in the answer belong to it.
                    grams, cut = _grams(part), max(int(at[1]) - start - 2, 0)
                    self.parts.append((item, start // STRIDE, np.unique(grams[:cut]), np.unique(grams[cut:])))
                    chunks.append(part)
        chunk = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        self.vocabulary, term = np.unique(np.concatenate(chunks) if chunks else np.empty(0, np.uint64), return_inverse=True)
        pair, tf = np.unique(term.astype(np.int64) * max(len(chunks), 1) + chunk, return_counts=True)
        self.term, self.chunk = np.divmod(pair, max(len(chunks), 1))
        df = np.bincount(self.term, minlength=len(self.vocabulary))
        length = np.bincount(chunk, minlength=len(chunks))
        idf = np.log1p((len(chunks) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean() if len(length) else 1, 1))
        impact = idf[self.term] * tf * (K1 + 1) / (tf + norm[self.chunk])
        self.impact = impact / np.bincount(self.chunk, impact, len(chunks))[self.chunk]
        self.most = np.zeros(len(self.vocabulary))
        np.maximum.at(self.most, self.term, self.impact)
        self.blocks = len(chunks) // BLOCK + 1
        key = self.term * self.blocks + self.chunk // BLOCK
        self.block_key, self.block_first, self.block_count = np.unique(key, return_index=True, return_counts=True)
        self.block_most = np.maximum.reduceat(self.impact, self.block_first) if len(key) else self.impact
        self.term_first = np.searchsorted(self.block_key, np.arange(len(self.vocabulary)) * self.blocks)
        self.term_count = np.diff(np.append(self.term_first, len(self.block_key)))

    def hits(self, passage: np.ndarray, term: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Passages and chunks that score ``least`` or more; each pair of ``passage``
        and ``term`` is given once."""
        held = np.isin(passage, _sums(passage, self.most[term], least))
        passage, term = passage[held], term[held]
        owner, at = _expand(self.term_first[term], self.term_count[term])
        block = passage[owner] * self.blocks + self.block_key[at] % self.blocks
        held = np.isin(block, _sums(block, self.block_most[at], least))
        owner, at = owner[held], at[held]
        entry, posting = _expand(self.block_first[at], self.block_count[at])
        n = max(len(self.parts), 1)
        return np.divmod(_sums(passage[owner[entry]] * n + self.chunk[posting], self.impact[posting], least - 1e-9), n)


def _split(text: str) -> tuple[str, str]:
    """An item's question and answer: its last sentence is the answer."""
    cut = [m.end() for m in re.finditer(r"[.?!:]\s+|\n", text.strip())]
    return (text.strip()[: cut[-1]], text.strip()[cut[-1] :]) if cut else (text, "")


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_col``,
    ``question_overlap`` and ``answer_overlap`` (shares from 0 to 1; a missing part
    counts as found).  Documents without a hit have no row.

    Null texts, and items of fewer than three words, match nothing.  Repeated rows give one
    row.  The index is broadcast in parts of at most 20,000 items, each with a pass over
    the documents of its own.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, {item_col} {item_type}, part int, q long, a long, q_all long, a_all long"
    listed = items.where(F.col(text_col).isNotNull()).select(item_col, text_col).distinct()
    passes = -(-listed.count() // ITEMS_PER_PASS) or 1
    found = None
    for k in range(passes):
        rows = listed.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(passes)) == k).collect()
        index = spark.sparkContext.broadcast((ItemIndex([r[1] for r in rows]), pa.array([r[0] for r in rows])))

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            postings, ids = index.value
            totals = np.zeros((len(ids) + 1, 2), np.int64)
            for item, _, question, answer in postings.parts:
                totals[item] += len(question), len(answer)
            for batch in batches:
                texts, out = batch.column(1).cast(pa.large_binary()).to_pylist(), []
                for a, b in slices(texts):
                    out += [(a + doc, *rest) for doc, *rest in _search(postings, texts[a:b])]
                row, item, part, q, x = np.array(out, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), ids.take(pa.array(item)) if len(ids) else pa.nulls(0, ids.type),
                     pa.array(part.astype(np.int32)), *map(pa.array, (q, x, totals[item, 0], totals[item, 1]))],
                    [id_col, item_col, "part", "q", "a", "q_all", "a_all"],
                )

        hits = docs.select(id_col, text_col).mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    parts = found.groupBy(id_col, item_col, "q_all", "a_all", "part").agg(F.max("q").alias("q"), F.max("a").alias("a"))
    share = lambda n, of: F.when(F.col(of) > 0, F.sum(n) / F.col(of)).otherwise(1.0)
    whole = parts.groupBy(id_col, item_col, "q_all", "a_all").agg(share("q", "q_all").alias("question_overlap"), share("a", "a_all").alias("answer_overlap"))
    held = (F.col("question_overlap") >= LEAST_OVERLAP) & (F.col("answer_overlap") >= LEAST_OVERLAP)
    return whole.where(held).groupBy(id_col, item_col).agg(F.max("question_overlap").alias("question_overlap"), F.max("answer_overlap").alias("answer_overlap"))


def _search(index: ItemIndex, texts: list[bytes | None]) -> list[tuple[int, int, int, int, int]]:
    """(text number, item, chunk, question and answer word groups found) of all hits."""
    words, at = _words(texts)
    if not len(index.vocabulary) or not len(words):
        return []
    term = np.minimum(np.searchsorted(index.vocabulary, words), len(index.vocabulary) - 1)
    where = np.flatnonzero(index.vocabulary[term] == words)
    passages = np.diff(at) // STRIDE + 1
    base = np.cumsum(passages) - passages
    doc = np.searchsorted(at, where, "right") - 1
    step = (where - at[doc]) // STRIDE
    passage = np.concatenate((base[doc] + step, (base[doc] + step - 1)[step > 0]))
    size = len(index.vocabulary)
    passage, term = np.divmod(np.unique(passage * size + np.concatenate((term[where], term[where][step > 0]))), size)
    out = []
    for p, c in zip(*index.hits(passage, term, LEAST_SCORE), strict=True):
        doc = int(np.searchsorted(base, p, "right")) - 1
        start = at[doc] + (p - base[doc]) * STRIDE
        grams = _grams(words[start : min(start + 2 * STRIDE, at[doc + 1])])
        item, part, question, answer = index.parts[c]
        out.append((doc, item, part, int(np.isin(question, grams).sum()), int(np.isin(answer, grams).sum())))
    return out
