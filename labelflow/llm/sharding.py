"""Rebalance shards by moving as few bytes as possible.

The sizes of the old shards and the capacities of the new ones form a transport
problem: bytes that stay in their shard cost nothing, bytes that move cost their
price.  The solution is a short list of blocks (old shard, new shard, bytes).  Each
old shard's rows, in a fixed order, are then cut into these blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.numbering import in_order, running_sums

ROW_OVERHEAD = 16


def cheapest_transfers(
    sizes: Sequence[int], capacities: Sequence[int], price: np.ndarray | None = None
) -> list[tuple[int, int, int]]:
    """Blocks ``(old, new, bytes)`` of a minimum-cost flow from ``sizes`` to
    ``capacities``, whose sums must be equal.

    ``price[i, j]`` is the cost of one byte from old shard i to new shard j; by
    default 1, and 0 where i equals j.  Each step sends as much as it can along the
    cheapest path, which may take back bytes that an earlier step sent.
    """
    left, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if left.sum() != room.sum():
        raise ValueError("the capacities must add up to the sizes")
    cost = (1.0 - np.eye(len(left), len(room))) if price is None else np.asarray(price, float)
    sent = np.zeros(cost.shape, np.int64)
    while left.any():
        at_old, via = np.where(left > 0, 0.0, np.inf), np.full(len(left), -1)
        at_new, from_old = np.full(len(room), np.inf), np.full(len(room), -1)
        while True:
            to_new = at_old[:, None] + cost
            better = to_new.min(0) < at_new - 1e-9
            from_old[better], at_new[better] = to_new.argmin(0)[better], to_new.min(0)[better]
            back = np.where(sent > 0, at_new[None, :] - cost, np.inf)
            better = back.min(1) < at_old - 1e-9
            if not better.any():
                break
            via[better], at_old[better] = back.argmin(1)[better], back.min(1)[better]
        j = int(np.where(room > 0, at_new, np.inf).argmin())
        path, i = [(int(from_old[j]), j, 1)], int(from_old[j])
        while via[i] >= 0:
            k = int(via[i])
            path += [(i, k, -1), (int(from_old[k]), k, 1)]
            i = int(from_old[k])
        n = min([left[i], room[j], *(sent[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            sent[a, b] += way * n
        left[i] -= n
        room[j] -= n
    return [(int(i), int(j), int(sent[i, j])) for i, j in zip(*np.nonzero(sent), strict=True)]


def rebalance(
    docs: DataFrame, old_shard: Column, n_old: int, n_new: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row to one of ``n_new`` shards of nearly equal bytes.

    ``old_shard`` gives each row's present shard, 0 to ``n_old`` - 1.  Returns
    ``id_col``, ``row`` (all columns of the input row), ``size`` (UTF-8 bytes of the text plus a fixed overhead; a null text
    has no bytes), ``text_crc32``, ``old_shard``, ``shard`` and ``slot``, the row's
    gapless place in its shard.  Repeated rows are placed one by one.  Rows are
    ordered with the largest first, so cuts fall between small rows, and a shard
    differs from its capacity by about half a small row per block.  Only shard sizes
    and blocks, whose number depends on the shard counts, reach the driver.
    """
    rows = docs.select(
        F.col(id_col),
        F.struct(*[F.col(c) for c in docs.columns]).alias("row"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        old_shard.cast("int").alias("old_shard"),
        F.lit(1).cast("long").alias("nth"),
    )
    sizes = [0] * n_old
    for shard, size in rows.groupBy("old_shard").agg(F.sum("size")).collect():
        sizes[shard] = size
    total = sum(sizes)
    capacities = [total // n_new + (j < total % n_new) for j in range(n_new)]
    blocks, upto = [], [0] * n_old
    for i, j, n in sorted(cheapest_transfers(sizes, capacities), key=lambda b: (b[0], b[0] != b[1], b[1])):
        blocks.append((i, j, upto[i], upto[i] + n))
        upto[i] += n
    spark = docs.sparkSession
    table = spark.createDataFrame(blocks, "old_shard int, shard int, low long, high long")
    stored = in_order(rows, ["old_shard", F.desc("size"), F.col(id_col), F.col("text_crc32")])
    ordered = running_sums(stored.select("_lf_pid", "_lf_idx", "old_shard", "size", "nth"), ["old_shard"], ["size", "nth"])
    middle = F.col("size_cum") - F.expr("size div 2") - 1
    placed = ordered.join(F.broadcast(table), "old_shard").where((middle >= F.col("low")) & (middle < F.col("high")))
    # Each block is a stretch of stored rows in one or more partitions: there are at most as
    # many stretches as blocks and partitions, and only they meet the whole rows.
    stretch = placed.groupBy("old_shard", "shard", "_lf_pid").agg(F.min("_lf_idx").alias("from"), F.max("_lf_idx").alias("to"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("old_shard", "_lf_pid").rowsBetween(Window.unboundedPreceding, -1)
    stretch = stretch.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("old_shard", "n")
    inside = (F.col("_lf_idx") >= F.col("from")) & (F.col("_lf_idx") <= F.col("to"))
    return stored.join(F.broadcast(stretch.withColumnRenamed("_lf_pid", "_pid")), (F.col("_lf_pid") == F.col("_pid")) & inside).select(
        id_col, "row", "size", "text_crc32", "old_shard", "shard", (F.col("base") + F.col("_lf_idx") - F.col("from")).alias("slot")
    )


def rewrite_affected(placed: DataFrame, path: str) -> DataFrame:
    """Write the new files of every shard that gains or loses rows under
    ``path/shard=<n>``, each file in the order of its slots, and return the rows of all shards:
    ``row``, ``old_shard``, ``slot``, ``shard`` and ``rewritten``.

    ``placed`` comes from :func:`rebalance`.  Rows of the written shards are read back
    from there.  Shards that keep exactly their rows are not written; their present files
    remain valid.
    """
    moved = placed.where("shard != old_shard")
    touched = [r[0] for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect()]
    rows = placed.select("row", "old_shard", F.col("slot").cast("long").alias("slot"), "shard")
    # The rows of a block already lie together, so they are written from where they are.
    new = rows.where(F.col("shard").isin(touched)).sortWithinPartitions("shard", "slot")
    new.write.partitionBy("shard").parquet(path)
    written = placed.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns, F.lit(True).alias("rewritten"))
    return written.union(rows.where(~F.col("shard").isin(touched)).withColumn("rewritten", F.lit(False)))
