"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles.  A sketch holds, for each of a
fixed number of hash functions, the smallest hash of the set, stored as its count of
leading zeros and the mantissa bits after them: two bytes instead of eight.  Documents
whose registers agree on a whole band become candidates, the sketches estimate their
similarity, and what remains is confirmed on the full sets.

Exact copies share one node, so only distinct sets are sketched into bands.  In each
band every node is first compared with the band's two ends; that links a large group
of near copies with a number of comparisons in proportion to its size.  Only nodes of
one band that are then still in different groups are compared pair by pair, and only
if enough of their shingles occur in other documents at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.components import connected_components
from labelflow.llm.words import mix, shingle_sets, slices
from labelflow.session import cut_lineage

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
# Two unrelated sets of equal size agree on a register this often (see Yu and Weber,
# "HyperMinHash: MinHash in LogLog space").
COLLISIONS = 0.169919 / (1 << MANTISSA)
# Six standard deviations of the estimate at the threshold.
MARGIN = 0.18
BLOCK = 1024

_RANDOM = np.random.default_rng(20_170_823)
_FACTOR = _RANDOM.integers(0, 1 << 31, (REGISTERS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, (REGISTERS, 1), np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    items = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(items), 1024):
        np.minimum(low, (items[at : at + 1024] * _FACTOR + _SHIFT).min(1), out=low)
    part, exponent = np.frexp(low.astype(np.float64) + 1)
    return ((32 - np.minimum(exponent, 32)) << MANTISSA | ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of registers, less the agreements expected by
    chance, which depend on the sizes of the sets."""
    chance = COLLISIONS * 4 * n_a * n_b / (n_a + n_b).astype(float) ** 2
    return ((a == b).mean(1) - chance) / (1 - chance)


def _signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary()).to_pylist()
            n, node, registers = [], [], []
            for a, b in slices(texts):
                for s in shingle_sets(texts[a:b], width):
                    n.append(len(s))
                    node.append(_node(s) if len(s) else None)
                    registers.append(sketch(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(registers, pa.binary())],
                ["id", "n_shingles", "node", "registers"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sign, f"id {id_type}, n_shingles long, node long, registers binary")


def _node(shingles: np.ndarray) -> int:
    total = np.array([shingles.sum(), np.bitwise_xor.reduce(shingles), len(shingles)], np.uint64)
    return int(mix(mix(mix(total[:1]) + total[1:2]) + total[2:]).view(np.int64)[0])


def _band_keys(registers: np.ndarray) -> np.ndarray:
    registers = registers.reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(mix(np.arange(BANDS, dtype=np.uint64)), registers.shape[:2]).copy()
    for k in range(ROWS):
        key = mix(key + registers[:, :, k])
    return key.view(np.int64)


def _bands(nodes: DataFrame) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(_band_keys(_registers(batch.column(2))).ravel())] + [pa.array(batch.column(c).to_numpy().repeat(BANDS)) for c in (0, 1)],
                ["band", "node", "n"],
            )

    return nodes.select("node", "n", "registers").mapInArrow(cut, "band long, node long, n long")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs whose sketches allow a similarity of ``least``."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                a, b = (_registers(batch.column(c)) for c in ("r_a", "r_b"))
                held = (estimated_similarity(a, b, n_a, n_b) >= least - MARGIN) & (np.minimum(n_a, n_b) >= least * np.maximum(n_a, n_b) - 1)
                yield batch.select(["a", "b"]).filter(pa.array(held))

    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(keep, "a long, b long")


def _similar(a: bytes, b: bytes, percent: int) -> bool:
    both = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in (a, b)]), kind="stable")
    same = int((both[1:] == both[:-1]).sum())
    return 100 * same >= percent * (len(both) - same)


def _sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """The full shingle sets of the nodes in ``wanted``, as bytes of sorted hashes."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary()).to_pylist()
            for a, b in slices(texts):
                sets = [s for s in shingle_sets(texts[a:b], width) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "items"]
                )

    ids = nodes.join(wanted, "node", "left_semi").select(F.col("id").alias("_id")).distinct()
    texts = docs.select(id_col, text_col).join(ids, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi").select(text_col)
    sets = texts.mapInArrow(read, "node long, items binary").join(wanted, "node", "left_semi")
    return cut_lineage(sets.dropDuplicates(["node"]), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with ``100 * intersection >= percent * union`` on their full sets."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for a, b in zip(batch.column("s_a"), batch.column("s_b"), strict=True):
                held.append(_similar(a.as_buffer(), b.as_buffer(), percent))
            yield batch.select(["a", "b"]).filter(pa.array(held, pa.bool_()))

    side = lambda x: sets.select(F.col("node").alias(x), F.col("items").alias(f"s_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "s_a", "s_b").mapInArrow(compare, "a long, b long")


def _private_shingles(sets: DataFrame) -> DataFrame:
    """How many of a node's shingles no other node of ``sets`` has (no row for none)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("items")]
            if items:
                owner = batch.column("node").to_numpy().repeat([len(x) for x in items])
                item, first, n = np.unique(np.concatenate(items), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, owner[first], n)], ["item", "node", "n"])

    seen = sets.mapInArrow(count, "item long, node long, n long")
    alone = seen.groupBy("item").agg(F.sum("n").alias("n"), F.min("node").alias("node")).where("n = 1")
    return alone.groupBy("node").agg(F.count("*").alias("private"))


def _links_between_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Links of nodes that share a band but not a group.  ``placed`` has ``band``,
    ``node``, ``n``, ``group``, ``common``, ``registers`` and ``items``.

    The nodes of a band are dealt into blocks, and each task compares two blocks, so a
    large band takes more tasks, not larger ones.  Only links leave a task.
    """
    blocks = placed.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    mine, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    dealt = placed.join(blocks, "band").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("mine", other)).withColumn("high", F.greatest("mine", other))

    def compare(table: pa.Table) -> pa.Table:
        band, node, n, group, common, mine, low, high = (
            table.column(c).to_numpy() for c in ("band", "node", "n", "group", "common", "mine", "low", "high")
        )
        registers, items = _registers(table.column("registers")), table.column("items").to_pylist()
        this = int((_band_keys(registers[:1])[0] == band[0]).argmax())
        found = []
        for k in np.flatnonzero(mine == low[0]):
            rest = (group != group[k]) & ((mine == high[0]) if low[0] != high[0] else (node > node[k]))
            most = np.minimum(common, common[k])
            at = np.flatnonzero(rest & (100 * most >= percent * (n + n[k] - most)))
            same = registers[at] == registers[k]
            first = same.reshape(-1, BANDS, ROWS).all(2).argmax(1)  # a pair is compared in one band only
            likely = estimated_similarity(registers[at], registers[k], n[at], n[k]) >= percent / 100 - MARGIN
            found += [(node[k], node[j]) for j in at[(first == this) & likely] if _similar(items[k], items[j], percent)]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("band", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id that links of at least ``percent`` % similarity reach) and ``kept``,
    true for the row that carries that id.

    A text shorter than ``width`` words is one shingle.  Texts without words, and null
    texts, are linked with nothing and kept.  Repeated rows are copies of each other.
    Rows with a null id take part; they are kept only where no row with an id is in
    their group.  Other columns are not read.  A pair exactly at the threshold is
    missed by all bands with a probability below 1 in 10,000.
    """
    signed = cut_lineage(_signatures(docs, width, id_col, text_col), "sketches")
    nodes = cut_lineage(
        signed.where("node is not null").groupBy("node").agg(
            F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("registers").alias("registers")
        ),
        "nodes",
    )
    bands = _bands(nodes)
    # The exclusive or with the band's own hash gives each band another order of nodes,
    # so a large group is compared with many different members.
    order = F.col("node").bitwiseXOR(F.col("band"))
    ends = bands.groupBy("band").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low < high")
    ends = ends.select("band", *[F.col(c).bitwiseXOR(F.col("band")).alias(e) for c, e in (("low", "first"), ("high", "last"))])
    shared = cut_lineage(bands.join(ends, "band"), "bands")
    in_order = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    pairs = shared.select(F.explode(F.array("first", "last")).alias("end"), "node").where("end != node")
    pairs = pairs.select(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b")).distinct()
    pairs = cut_lineage(_likely(pairs, nodes, percent / 100), "pairs")
    wanted = pairs.select("a").union(pairs.select("b")).toDF("node").distinct()
    links = _confirmed(pairs, _sets(wanted, nodes, docs, width, id_col, text_col), percent)
    groups = connected_components(cut_lineage(links, "links"))

    placed = shared.select("band", "node", "n").join(groups.withColumnRenamed("item", "node"), "node", "left")
    placed = placed.select("band", "node", "n", F.coalesce("component", "node").alias("group"))
    apart = placed.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("band")
    placed = cut_lineage(placed.join(apart, "band", "left_semi"), "apart")
    sets = _sets(placed.select("node").distinct(), nodes, docs, width, id_col, text_col)
    # What a node shares with any other is at most what is not its own alone.
    placed = placed.join(_private_shingles(sets), "node", "left").select(
        "band", "node", "n", "group", (F.col("n") - F.coalesce("private", F.lit(0))).alias("common")
    ).where(100 * F.col("common") >= percent * F.col("n"))
    apart = placed.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("band")
    placed = placed.join(apart, "band", "left_semi").join(nodes.select("node", "registers"), "node").join(sets, "node")
    more = _links_between_groups(placed, percent)
    groups = connected_components(groups.toDF("a", "b").union(cut_lineage(more, "links")))

    grouped = nodes.select("node", "id").join(groups.withColumnRenamed("item", "node"), "node", "left")
    grouped = grouped.select("node", "id", F.coalesce("component", "node").alias("group"))
    least = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    reached = grouped.join(least, "group").select("node", "component_id")
    out = signed.select("id", "n_shingles", "node").join(reached, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
