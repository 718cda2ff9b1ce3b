"""Hard negatives by one-bit codes.

All vectors are rotated by one random rotation and replaced by the signs of their
components: a one-bit code.  Stored beside it is its alignment, the inner product of code
and vector.  What the code leaves over is rotated again and gets a code of its own, a few
times.  For an anchor, cut to six bits a component, counting common bits gives the inner
product with each code, and the Cauchy-Schwarz inequality bounds what the rest can add.
So every score lies in a known interval, and only rows whose interval reaches the wanted
range are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm.vectors import firsts, of_items, query_blocks, score_kind, whole_vectors
from labelflow.session import cut_lineage, release

LEVELS = 4
PLANES = 6
ANCHORS = 2048
PAIRS = 1 << 19


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation of ``width`` dimensions."""
    return np.linalg.qr(np.random.default_rng(20_240_521).standard_normal((width, width)))[0]


def turned_anchors(anchors: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The anchors as each level of codes sees them: rotated once more for each."""
    out = [anchors @ turn]
    for _ in range(LEVELS - 1):
        out.append(out[-1] @ turn)
    return np.stack(out)


def sign_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the bits of its codes, as 64-bit words by level, and its numbers: the
    alignment of each code, then the length of what all codes leave over."""
    root, rest, codes, numbers = np.sqrt(len(turn)), vectors, [], []
    for _ in range(LEVELS):
        rest = rest @ turn
        bits = rest > 0
        along = np.abs(rest).sum(1) / root
        rest = rest - np.where(bits, 1, -1) * (along / root)[:, None]
        codes.append(np.packbits(bits, axis=1).view(np.uint64))
        numbers.append(along)
    return np.stack(codes, 1), np.stack([*numbers, np.linalg.norm(rest, axis=1)], 1)


def score_bounds(turned: np.ndarray, codes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest possible inner product of each anchor, as given by
    :func:`turned_anchors`, with each coded vector."""
    width, top = turned.shape[2], (1 << PLANES) - 1
    length = np.linalg.norm(turned[0], axis=1)[:, None]
    middle = np.zeros((turned.shape[1], len(codes)))
    # What the last codes leave over, and rounding.
    reach = length * (numbers[:, LEVELS] + 1e-9 * numbers.sum(1)) + 1e-6
    for level, anchors in enumerate(turned):
        step = np.maximum(np.abs(anchors).max(1), 1e-9)[:, None] * 2 / top
        parts = np.clip(np.rint(anchors / step + top / 2), 0, top).astype(np.uint8)
        ones = np.bitwise_count(codes[:, level]).sum(1, dtype=np.int64)
        common = np.zeros(middle.shape, np.int32)
        for p in range(PLANES):
            plane = np.packbits(parts >> p & 1, axis=1).view(np.uint64)
            for word in range(codes.shape[2]):
                common += np.bitwise_count(plane[:, None, word] & codes[None, :, level, word]).astype(np.int32) << p
        signed = 2 * common - parts.sum(1, dtype=np.int64)[:, None] - top / 2 * (2 * ones - width)
        middle += signed * step * (numbers[:, level] / np.sqrt(width))
        reach += np.linalg.norm(anchors - step * (parts - top / 2), axis=1)[:, None] * numbers[:, level]
    return middle - reach, middle + reach


def _coded(rows: DataFrame, width: int) -> DataFrame:
    """The usable rows with their ``codes`` and ``numbers``."""
    turn = rows.sparkSession.sparkContext.broadcast(rotation(width))

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, vectors = whole_vectors(batch.column("vector"), width)
            codes, numbers = sign_codes(vectors, turn.value)
            columns = [batch.column(c).take(pa.array(held)) for c in ("id", "vector", "label")]
            columns += [pa.array([x.tobytes() for x in part], pa.binary()) for part in (codes, numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "label", "codes", "numbers"])

    label = rows.schema["label"].dataType.simpleString()
    vector = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(code, f"id long, vector {vector}, label {label}, codes binary, numbers binary")


def _search(index: DataFrame, width: int, anchors: dict, same_label: bool, k: int) -> DataFrame:
    """``slot``, ``item`` and ``score`` of the first ``k`` rows in each slot of each anchor.

    ``anchors`` has ``id``, ``label``, ``vector``, ``turned`` from :func:`turned_anchors`, and
    the score ranges of each anchor's slots, ``low`` and ``high``.  Slots are numbered
    through all anchors.
    """
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        n, slots = a["low"].shape
        best = [np.empty(0, np.int64)] * 3
        step = max(1, PAIRS // n)
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                vectors = whole_vectors(batch.column("vector"), width)[1]
                ids = batch.column("id").to_numpy()
                codes, numbers = (b"".join(batch.column(c).to_pylist()) for c in ("codes", "numbers"))
                codes = np.frombuffer(codes, np.uint64).reshape(len(ids), LEVELS, -1)
                least, most = score_bounds(a["turned"], codes, np.frombuffer(numbers).reshape(len(ids), -1))
                wanted = (a["label"][:, None] == batch.column("label").to_numpy()) == same_label
                wanted &= a["id"][:, None] != ids
                # A row is of no use below the kth score that its slot has so far.
                so_far = a["low"].astype(float)
                full, first, count = np.unique(best[0], return_index=True, return_counts=True)
                kth = best[1][first + count - 1]
                so_far.flat[full[count == k]] = kth[count == k]
                reached = np.zeros(wanted.shape, bool)
                for slot in range(slots):
                    reached |= (most >= so_far[:, slot, None]) & (least <= a["high"][:, slot, None])
                if same_label and len(ids) > k:
                    # Nor below the kth lower end among these rows.
                    sure = np.partition(np.where(wanted, least, -np.inf), -k, axis=1)[:, -k]
                    reached &= most >= sure[:, None]
                anchor, item = np.nonzero(reached & wanted)
                longest = np.linalg.norm(a["vector"], axis=1).max() * np.linalg.norm(vectors, axis=1).max(initial=0)
                kind = score_kind(longest)
                left, right, exact = a["vector"].astype(kind), vectors.astype(kind), np.empty(len(anchor), np.int64)
                for x in range(0, len(anchor), PAIRS // 8):
                    these = slice(x, x + PAIRS // 8)
                    exact[these] = np.einsum("ij,ij->i", left[anchor[these]], right[item[these]])
                inside = (exact[:, None] >= a["low"][anchor]) & (exact[:, None] <= a["high"][anchor])
                pair, slot = np.nonzero(inside)
                found = (anchor[pair] * slots + slot, exact[pair], ids[item[pair]])
                best = [np.concatenate(x) for x in zip(best, found, strict=True)]
                held = firsts(*best, k)
                best = [x[held] for x in best]
        yield pa.RecordBatch.from_arrays([pa.array(best[x]) for x in (0, 2, 1)], ["slot", "item", "score"])

    found = index.mapInArrow(search, "slot long, item long, score long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as rows of its own.

    For each anchor, the ``positives`` closest other rows of its label; for each of these, the
    ``negatives`` closest rows of other labels whose score is within ``percent`` of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A score is the inner product of components
    taken as ``floor(256 * x)``; ties go to the smaller id.  Labels are whole numbers.

    The margin keeps out rows that are as close as a positive, which often belong to the
    anchor's label.  Rows without an id or label, and vectors that are null or hold a null or
    non-finite component, take no part; a shorter vector counts as if zeros followed.  Rows that
    repeat an id are candidates one by one and one anchor, never their own positive.  A
    positive with a negative score has no negatives.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    label = F.col(label_col).cast("long").alias("label")
    rows, anchors = (of_items(x, id_col, vector_col, label).where("label is not null") for x in (vectors, vectors.where(is_anchor)))
    width = -(-(rows.agg(F.max(F.size("vector"))).first()[0] or 1) // 64) * 64
    turn, index, results = rotation(width), cut_lineage(_coded(rows, width), "codes"), []
    for block in query_blocks(anchors, ANCHORS):
        usable, asked = whole_vectors(block.column("vector").combine_chunks(), width)
        n, far = len(usable), np.iinfo(np.int64)
        if not n:
            continue
        shared = {c: block.column(c).to_numpy()[usable] for c in ("id", "label")} | {"vector": asked, "turned": turned_anchors(asked, turn)}
        whole = {"low": np.full((n, 1), far.min), "high": np.full((n, 1), far.max)}
        near = _search(index, width, shared | whole, True, positives).collect()
        low, high = np.ones((n, positives), np.int64), np.zeros((n, positives), np.int64)
        known = []
        for slot, item, score, rank in near:
            low[slot, rank - 1], high[slot, rank - 1] = -(-percent[0] * score // 100), percent[1] * score // 100
            known.append((slot * positives + rank - 1, int(shared["id"][slot]), item, score))
        known = spark.createDataFrame(known, "slot long, anchor_id long, positive_id long, positive_score long")
        found = _search(index, width, shared | {"low": low, "high": high}, False, negatives)
        results.append(cut_lineage(found.join(known, "slot"), "negatives"))
    release(index)
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, results).select(
        "anchor_id", "positive_id", "rank", F.col("item").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
