"""Periodic runs of words: stretches that repeat a phrase over and over.

Most texts hold none, and a run repeats windows of its words, so only stretches of
repeated windows are looked at closely.  For these, and for their reversal, Ukkonen's
algorithm builds a suffix tree.  A walk around the tree lists its leaves, with the depth of
the lowest common ancestor of neighbours; the least depth between two leaves, found in
constant time, is how far two places agree, forwards or backwards.

Every run holds a Lyndon word as long as its period, which starts somewhere and ends where the
next smaller (or next greater) suffix starts.  So there are at most two candidates for each
word, and each is extended as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labelflow.llm.words import BATCH_BYTES, mix, powers, slices

LEAST_WORDS, LEAST_PERIODS = 24, 3
# Words for which one tree is built; a longer stretch has a tree of its own.
TREE_WORDS = 1 << 15


def suffix_tree(text: list[int], letters: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``text``, numbers below ``letters`` of which the last occurs once.

    Returns the edges, ``parent * letters + first number`` to child, and where each node's
    edge starts and ends in the text.  Leaves end at the text's end and are numbered in the
    order of their suffixes.
    """
    n = len(text)
    start, end, link, edges = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, letter in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            child = edges.get(node * letters + text[edge])
            if child is None:
                edges[node * letters + text[edge]] = len(start)
                top = node
            else:
                size = (end[child] if end[child] < i else i) - start[child]
                if length >= size:
                    edge, length, node = edge + size, length - size, child
                    continue
                at = start[child] + length
                if text[at] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                top = len(start)
                edges[node * letters + text[edge]] = top
                start.append(start[child])
                end.append(at)
                link.append(0)
                start[child] = at
                edges[top * letters + text[at]] = child
                edges[top * letters + letter] = top + 1
            start.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = top
            unlinked = top
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, start, end


class CommonPrefixes:
    """How far any two suffixes of a text agree, in constant time."""

    def __init__(self, text: list[int], letters: int):
        edges, start, end = suffix_tree(text, letters)
        n, keys = len(text), np.fromiter(edges, np.int64, len(edges))
        child = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.lexsort((-(keys % letters), keys // letters))
        parent, child = (keys // letters)[order], child[order].tolist()
        first = np.searchsorted(parent, np.arange(len(start) + 1)).tolist()
        suffixes, shared, depth, branch = [], [], [0] * len(start), 0
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:  # another child of this node follows
                branch = depth[~node]
                continue
            if end[node] == n:
                suffixes.append(n - depth[node])
                shared.append(branch)
                continue
            here = depth[node]
            children = child[first[node] : first[node + 1]]
            for k, c in enumerate(children):
                depth[c] = here + end[c] - start[c]
                if k:
                    stack.append(~node)
                stack.append(c)
        self.rank = np.empty(n + 1, np.int64)
        self.rank[suffixes] = np.arange(n)
        self.rank[n] = -1
        self.least = [np.array(shared, np.int32)]
        while 2 << len(self.least) - 1 <= n:
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words of the suffixes at ``i`` and at ``j``, which differ."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the end."""
    out, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return np.array(out)


def all_runs(text: list[int], letters: int, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``text`` with at least ``least`` numbers and
    ``periods`` periods.  The first and the last number occur once each."""
    n = len(text)
    forward = CommonPrefixes(text, letters)
    rank = forward.rank[:n]
    i = np.tile(np.arange(n), 2)
    j = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    held = (i > 0) & (j < n)
    i, j = i[held], j[held]
    after = forward(i, j)
    # A run of at least 2 periods around this Lyndon word takes that many words in all.
    backward = CommonPrefixes(text[::-1], letters)
    before = backward(n - i, n - j)
    length, period = before + after + j - i, j - i
    held = (length >= least) & (length >= periods * period)
    return np.unique(np.stack([i - before, length, period], 1)[held], axis=0)


def _repeating(hashes: np.ndarray, ends: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """``(text, start, end)`` of each stretch of words in which windows of ``width`` words
    recur within their text.  ``ends`` has the end of each text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return
    up, down = powers(len(hashes) + 1)
    total = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)]))
    text = np.searchsorted(ends, np.arange(n), "right")
    inside = np.flatnonzero(np.arange(n) + width <= ends[text])
    window = mix((total[inside + width] - total[inside]) * down[inside]) + mix(text[inside].astype(np.uint64))
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return
    near = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
    found = inside[twice[near] == window]
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, found, 1)
    np.add.at(edge, found + width, -1)
    covered = np.cumsum(edge[:-1]) > 0
    new = np.ones(len(covered), bool)
    new[1:] = covered[1:] != covered[:-1]
    new[ends[ends < len(covered)]] = True
    starts = np.flatnonzero(new)
    for a, b in zip(starts, np.append(starts[1:], len(covered)), strict=True):
        if covered[a]:
            yield int(np.searchsorted(ends, a, "right")), int(a), int(b)


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """Rows (start, length, period) of the runs in each list of words, sorted."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    ends = np.cumsum([len(words) for words in texts])
    hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, ends[-1] if len(ends) else 0).view(np.uint64)
    # Of a run, all but one period recur, which is at least this many words.
    stretches = [s for s in _repeating(hashes, ends, least - least // periods) if s[2] - s[1] >= least]
    while stretches:
        size = np.cumsum([b - a for _, a, b in stretches])
        take = max(1, int(np.searchsorted(size, TREE_WORDS, "right")))
        some, stretches = stretches[:take], stretches[take:]
        known: dict[bytes, int] = {}
        text, places = [0], []
        for k, (t, a, b) in enumerate(some):
            first = int(ends[t]) - len(texts[t])
            places.append(len(text))
            text += [known.setdefault(w, take + 1 + len(known)) for w in texts[t][a - first : b - first]]
            text.append(k + 1)
        runs = all_runs(text, take + 1 + len(known), least, periods)
        of = np.searchsorted(places, runs[:, 0], "right") - 1
        for k in np.unique(of):
            t, a, _ = some[k]
            mine = runs[of == k] - [places[k] - a + int(ends[t]) - len(texts[t]), 0, 0]
            found[t] = np.concatenate([found[t], mine])
    return [r[np.lexsort((r[:, 2], r[:, 0]))] for r in found]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed``, the text with each repeated phrase kept once.

    Words are split at white space.  A run is a stretch of words in which words one period
    apart are equal, as long as can be, with its smallest period; ``runs`` lists those of at
    least ``least`` words and ``periods`` periods as (start, length, period) by start, then
    period.  From the text go the words of each run after its first period; the others are
    joined by single spaces.

    A null or empty text has no runs and becomes empty.  Rows are handled one by one, so null or
    repeated ids and repeated rows change nothing, and other columns are not read.  Memory
    grows with the longest text: a few hundred bytes for each word of a repeating stretch.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            for a, b in slices(texts, BATCH_BYTES):
                split = [(t or b"").split() for t in texts[a:b]]
                found, left = runs_of_texts(split, least, periods), []
                for words, runs in zip(split, found, strict=True):
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs.tolist():
                        gone[start + period : start + length] = True
                    left.append(b" ".join(words if not len(runs) else [words[k] for k in np.flatnonzero(~gone)]))
                start, length, period = (pa.array(x) for x in np.concatenate(found).T)
                offsets = np.cumsum([0] + [len(r) for r in found]).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), runs, pa.array(left, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(collapse, schema).withColumnRenamed("id", id_col)
