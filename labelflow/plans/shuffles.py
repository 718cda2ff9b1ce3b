"""Reproducible random splits, shuffles, positional cuts and batches over the
product reviews, keyed by ``Id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw_sql
from labelflow.operators.numbering import dense_number
from labelflow.operators.splits import (
    batch_ids,
    head_batches_split,
    positional_parts,
    seeded_positions,
    weighted_split,
)
from labelflow.session import read_table

RANDOM_SPLIT_SEED = 13
SHUFFLE_SEED = 1024


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews").select("Id")


def random_split(
    spark: SparkSession, data_dir: str, weights=(0.8, 0.2), names=("train", "test"), seed=RANDOM_SPLIT_SEED
) -> DataFrame:
    """Each row in one part with probability equal to its weight, by a draw on
    ``(seed, Id)`` alone."""
    return weighted_split(_ids(spark, data_dir), "Id", weights, names, seed, "part")


RANDOM_SPLIT_SQL = f"""
SELECT Id, CASE WHEN {uniform_draw_sql(RANDOM_SPLIT_SEED, 'Id')} < 0.8 THEN 'train' ELSE 'test' END AS part FROM product_reviews
"""


def seeded_shuffle(spark: SparkSession, data_dir: str, seed=SHUFFLE_SEED) -> DataFrame:
    """A random order of all rows as positions 1..N, fixed by the seed."""
    return seeded_positions(_ids(spark, data_dir), "Id", seed, "pos").select("Id", "pos")


_SHUFFLE_SQL = f"""
SELECT Id, row_number() OVER (ORDER BY {uniform_draw_sql(SHUFFLE_SEED, 'Id')}, Id)::BIGINT AS pos FROM product_reviews
"""
SEEDED_SHUFFLE_SQL = _SHUFFLE_SQL


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled positions cut at floor(0.85N) and floor(0.93N) into train,
    validation and test."""
    shuffled = seeded_shuffle(spark, data_dir)
    return positional_parts(shuffled, "pos", [0.85, 0.93], ["train", "validation", "test"]).select(
        "Id", "pos", "split"
    )


POSITIONAL_SPLIT_SQL = f"""
WITH s AS ({_SHUFFLE_SQL}), n AS (SELECT count(*) AS n FROM s)
SELECT Id, pos, CASE WHEN pos <= floor(0.85 * n) THEN 'train' WHEN pos <= floor(0.93 * n) THEN 'validation'
                     ELSE 'test' END AS split FROM s, n
"""


def assign_batches(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Consecutive batches of ``size`` rows in the shuffled order, from batch 0."""
    return batch_ids(seeded_shuffle(spark, data_dir), "pos", size).select("Id", "pos", "batch_id")


ASSIGN_BATCHES_SQL = f"""
SELECT Id, pos, ((pos - 1) // 32)::BIGINT AS batch_id FROM ({_SHUFFLE_SQL})
"""


def batch_holdout(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Validation and test rows of the positional split, renumbered 1..M by
    position and batched; the first fifth of the batches (rounded down) become
    the test set, once and disjointly."""
    held = positional_split(spark, data_dir).where(F.col("split") != "train")
    renumbered = dense_number(held.select("Id", F.col("pos").alias("_old")), [F.col("_old")], "pos")
    batched = batch_ids(renumbered, "pos", size)
    return head_batches_split(batched, "batch_id").select("Id", "batch_id", "split")


BATCH_HOLDOUT_SQL = f"""
WITH p AS ({POSITIONAL_SPLIT_SQL}),
r AS (SELECT Id, row_number() OVER (ORDER BY pos) AS pos FROM p WHERE split <> 'train'),
b AS (SELECT Id, ((pos - 1) // 32)::BIGINT AS batch_id FROM r),
nb AS (SELECT max(batch_id) + 1 AS B FROM b)
SELECT Id, batch_id, CASE WHEN batch_id < B // 5 THEN 'test' ELSE 'validation' END AS split FROM b, nb
"""
