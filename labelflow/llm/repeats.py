"""Find long strings that repeat anywhere in a corpus, within or across documents.

Every 100-byte window of a text is represented by its anchor: of the k-byte strings
inside it, the one with the smallest hash.  Equal windows have equal anchors, so only
windows whose anchor occurs twice can repeat.  Neighbouring windows mostly share an
anchor; such a run is one row, about one for every forty bytes of text.

Runs with the same content are settled together: all but the earliest repeat.  What is
left are runs that share an anchor but not their content, mostly at the edges of
repeated passages.  They are looked at again with longer anchors, and at last window
by window.  All grouping is by hash with partial results before each shuffle, so a
passage in a third of all documents costs no more per row than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.words import mix, powers, running_hash, size_slices
from labelflow.session import cut_lineage, release

LENGTH = 100
ANCHORS = (24, 80, 100)
_PLACE = np.uint64((1 << 28) - 1)
_RUN = "text_id long, anchor long, content long, start long, n long"


def _window_anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash among ``width`` neighbours, for each window."""
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return ((np.minimum(low[: len(low) - rest], low[rest:]) if rest else low) & _PLACE).astype(np.int64)


def _runs(pieces: list[bytes], anchor: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: piece number, anchor and content hash, first
    window and number of windows."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    total, back = running_hash(data), powers(len(data) + 1)[1]
    hashes = mix((total[anchor:] - total[:-anchor]) * back[: len(data) + 1 - anchor])
    at = _window_anchors(hashes, length - anchor + 1)
    size = np.array([len(p) for p in pieces])
    low = np.cumsum(size) - size
    high = np.maximum(low, low + size - length + 1)
    edge = np.zeros(len(at) + 1, bool)
    edge[1:-1] = at[1:] != at[:-1]
    edge[low[low < len(at)]] = edge[high[high <= len(at)]] = edge[-1] = True
    edge = np.flatnonzero(edge)
    start, end = edge[:-1], edge[1:]
    piece = np.searchsorted(low, start, "right") - 1
    held = start < high[piece]
    start, n, piece = start[held], (end - start)[held], piece[held]
    where = at[start]
    content = mix((total[start + n + length - 1] - total[start]) * back[start])
    content = mix(content + (where - start).astype(np.uint64) * np.uint64(4096) + n.astype(np.uint64))
    return piece, hashes[where], content, start - low[piece], n


def _asked_ranges(asked: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and end of the windows asked for, with neighbouring ranges joined."""
    row = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
    low, n = (asked.flatten().field(k).to_numpy() for k in (0, 1))
    order = np.lexsort((low, row))
    row, low, high = row[order], low[order], (low + n)[order]
    first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (low[1:] != high[:-1]))))
    return row[first], low[first], high[np.append(first[1:], len(row)) - 1]


def _read_runs(texts: DataFrame, anchor: int, length: int) -> DataFrame:
    """Runs of every text, or of the ranges asked for.  Where a text has the same run
    twice, the later one is marked as a repeat by a null anchor."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, pieces = batch.column(0).to_numpy(), batch.column(1).cast(pa.large_binary()).to_pylist()
            row, low = np.arange(len(pieces)), np.zeros(len(pieces), np.int64)
            if batch.num_columns > 2:
                row, low, high = _asked_ranges(batch.column(2))
                pieces = [pieces[r][a : b + length - 1] for r, a, b in zip(row.tolist(), low.tolist(), high.tolist(), strict=True)]
            size = np.bincount(row, [len(x or b"") for x in pieces], batch.num_rows)
            for first, last in size_slices(size.tolist()):  # a text's pieces stay together
                a, b = np.searchsorted(row, (first, last))
                piece, key, content, start, n = _runs([x or b"" for x in pieces[a:b]], anchor, length)
                text, start = row[a:b][piece], start + low[a:b][piece]
                order = np.lexsort((start, content, text))
                again = np.zeros(len(text), bool)
                again[order[1:]] = (text[order][1:] == text[order][:-1]) & (content[order][1:] == content[order][:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(key.view(np.int64), mask=again), *map(pa.array, (content.view(np.int64), start, n))],
                    ["text_id", "anchor", "content", "start", "n"],
                )

    return texts.mapInArrow(read, _RUN)


def repeated_windows(docs: DataFrame, length: int, anchors: tuple[int, ...], id_col: str, text_col: str) -> DataFrame:
    """Windows of distinct texts that also start earlier, as ``text_id``, ``start``
    and ``n``, the number of neighbouring windows."""
    text_id = F.xxhash64(text_col)
    first = cut_lineage(docs.groupBy(text_id.alias("text_id")).agg(F.min(id_col).alias("first")), "texts")
    texts = docs.where(F.octet_length(text_col) >= length).select(text_id.alias("text_id"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    found, ranges = [], None
    for anchor in anchors:
        if ranges is None:
            read = texts.select("text_id", "text")
        else:
            asked = ranges.groupBy("text_id").agg(F.collect_list(F.struct("start", "n")).alias("ranges")).join(first, "text_id")
            read = texts.join(asked, (texts["text_id"] == asked["text_id"]) & texts["id"].eqNullSafe(asked["first"]))
            read = read.select(texts["text_id"], "text", "ranges")
        runs = cut_lineage(_read_runs(read, anchor, length), "runs")
        found.append(cut_lineage(runs.where("anchor is null").select("text_id", "start", "n"), "again"))
        twice = runs.where("anchor is not null").groupBy("anchor").agg(F.count("*").alias("c")).where("c > 1").select("anchor")
        shared = runs.join(twice, "anchor").distinct().join(first, "text_id")
        shared = cut_lineage(shared.select("text_id", "anchor", "content", "start", "n", F.coalesce("first", F.lit(2**63 - 1)).alias("first")), "shared")
        release(runs)
        earliest = shared.groupBy("content").agg(F.min("first").alias("earliest"), F.min("anchor").alias("key"))
        open_keys = earliest.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select(F.col("key").alias("anchor"))
        settled = shared.join(earliest.select("content", "earliest"), "content")
        found.append(cut_lineage(settled.where("first > earliest").select("text_id", "start", "n"), "later"))
        ranges = settled.where("first = earliest").join(open_keys, "anchor", "left_semi").select("text_id", "start", "n")
        ranges = cut_lineage(ranges, "open")
        release(shared)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, anchors: tuple[int, ...] = ANCHORS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that also starts earlier:
    in a row with a smaller id, or before it in the same text.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and ``kept``, the bytes that stay.  Strings are judged on the
    input, and matches never cross rows.  A null text counts as empty.  Rows that share
    an id do not remove each other's text; rows without an id come last.
    """
    windows = repeated_windows(docs, length, anchors, id_col, text_col)
    spans = windows.groupBy("text_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    first = docs.groupBy(F.xxhash64(text_col).alias("text_id")).agg(F.min(id_col).alias("first"), F.count("*").alias("c")).where("c > 1")
    found = first.join(spans, "text_id", "full")
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_id")).join(found, "text_id", "left")
    copy = F.col("c").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("first"))
    schema = docs.select(id_col).schema.simpleString()[7:-1]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, is_copy, spans in zip(*(batch.column(c) for c in ("text", "copy", "spans")), strict=True):
                data = (text.as_py() or "").encode()
                low, high = np.empty(0, np.int64), np.empty(0, np.int64)
                if is_copy.as_py() and len(data) >= length:
                    low, high = np.array([0]), np.array([len(data)])
                elif spans.is_valid:
                    start, n = (spans.values.field(k).to_numpy() for k in (0, 1))
                    order = np.argsort(start)
                    low, high = start[order], np.maximum.accumulate((start + n + length - 1)[order])
                    first = np.flatnonzero(np.concatenate(([True], low[1:] > high[:-1])))
                    low, high = low[first], high[np.append(first[1:], len(low)) - 1]
                kept = b"".join(data[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(data)], strict=True))
                out.append((len(data), len(data) - len(kept), len(low), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, types, strict=True))],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return rows.select(id_col, "text", copy.alias("copy"), "spans").mapInArrow(
        cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
