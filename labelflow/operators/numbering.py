"""Gap-free positions and running sums without funnelling rows through one task.

A global ``row_number()`` window puts every row in one partition.  Instead:

1. range-partition on the full sort key (ties broken by the caller's key columns,
   so even a key value shared by a third of the rows spreads over many tasks),
   sort inside each partition and tag every row with its partition id and its
   index inside the partition;
2. write that tagged table under the shared checkpoint folder and read it back,
   so the tags are data, identical on every later read and after any executor
   loss;
3. count rows per partition (one tiny row per partition), turn the counts into
   offsets, broadcast them and add them to the in-partition index.

Per-group ranks reuse the global numbering over ``(group, order)``: a group
occupies one contiguous run of positions, so its rank is the position minus the
group's first position.  A hot group is therefore numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import cut_lineage

_PID = "_lf_pid"
_IDX = "_lf_idx"


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged_and_tagged(df: DataFrame, order_cols, num_partitions) -> DataFrame:
    order = _cols(order_cols)
    n = _num_partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    tagged = ranged.withColumn(_PID, pid).withColumn(
        _IDX, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    return cut_lineage(tagged, "ranked")


def dense_number(
    df: DataFrame,
    order_cols: Sequence,
    out: str = "pos",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order_cols`` (ascending
    unless a column says otherwise).  The order must be total (end it with a
    unique key) for the numbering to be reproducible."""
    tagged = _ranged_and_tagged(df, order_cols, num_partitions)
    # One count per range partition: a bounded list, turned into offsets on the
    # driver and broadcast back as a small literal table.
    counts = sorted(
        (r[0], r[1]) for r in tagged.groupBy(_PID).agg(F.count(F.lit(1))).collect()
    )
    running, table = 0, []
    for pid, n in counts:
        table.append((pid, running))
        running += n
    offsets = df.sparkSession.createDataFrame(table or [(0, 0)], f"{_PID} int, _lf_off long")
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(out, (F.col("_lf_off") + F.col(_IDX) + F.lit(start)).cast("long"))
        .drop(_PID, _IDX, "_lf_off")
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    out: str = "rank",
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1..n inside each group, following ``order_cols``; optionally
    also the group size as ``size_col``.  Group columns must be non-null names."""
    group_cols = list(group_cols)
    numbered = dense_number(df, [*group_cols, *order_cols], "_lf_g", 0, num_partitions)
    aggs = [F.min("_lf_g").alias("_lf_first")]
    if size_col:
        aggs.append(F.count(F.lit(1)).alias(size_col))
    firsts = numbered.groupBy(*group_cols).agg(*aggs)
    joined = numbered.join(firsts, group_cols)
    rank = (F.col("_lf_g") - F.col("_lf_first") + 1).cast("long")
    return joined.withColumn(out, rank).drop("_lf_g", "_lf_first")


def cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    value_cols: Sequence[str],
    suffix: str = "_cum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sums of ``value_cols`` inside each group, in ``order_cols`` order
    (which must be total inside a group).  A group may span many range
    partitions; each partition sums its own part and adds the totals of the
    group's earlier partitions."""
    group_cols = list(group_cols)
    tagged = _ranged_and_tagged(df, [*group_cols, *_cols(order_cols)], num_partitions)
    return running_sums(tagged, group_cols, value_cols, suffix).drop(_PID, _IDX)


def in_order(df: DataFrame, order_cols: Sequence, num_partitions: int | None = None) -> DataFrame:
    """``df`` stored in the order of ``order_cols``, with each row's place: ``_lf_pid``, the
    partition, and ``_lf_idx``, its number there.  Sums over few columns (see
    :func:`running_sums`) then tell about whole rows by their places, without moving them."""
    return _ranged_and_tagged(df, order_cols, num_partitions)


def running_sums(tagged: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], suffix: str = "_cum") -> DataFrame:
    """:func:`cumulative_sums` of rows that :func:`in_order` has placed by group, then order."""
    group_cols = list(group_cols)
    totals = tagged.groupBy(_PID, *group_cols).agg(
        *[F.sum(v).alias(f"_lf_t_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        _PID,
        *group_cols,
        *[F.coalesce(F.sum(f"_lf_t_{v}").over(before), F.lit(0)).alias(f"_lf_o_{v}") for v in value_cols],
    )
    within = Window.partitionBy(_PID, *group_cols).orderBy(F.col(_IDX)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = tagged
    for v in value_cols:
        out = out.withColumn(f"_lf_w_{v}", F.sum(v).over(within))
    out = out.join(offsets, [_PID, *group_cols], "left")
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_lf_w_{v}") + F.col(f"_lf_o_{v}"))
    return out.drop(*[f"_lf_w_{v}" for v in value_cols], *[f"_lf_o_{v}" for v in value_cols])
