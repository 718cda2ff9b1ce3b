"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it kept,
and the folder of the tables.  Its result is written as a table and read back, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import leaks, lines, neardup, packing, rules
from labelflow.session import cut_lineage, read_table, row_key


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality thresholds."""
    return rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those left without text go."""
    left = lines.remove_repeated_lines(docs)
    left = left.where((F.col("n_removed_lines") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; a repeated row stays once."""
    docs = docs.withColumn("_row", row_key())
    groups = neardup.near_duplicates(docs, id_col="_row").select("_row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = docs.select("doc_id", "_row").join(groups, "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return docs.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = docs.withColumn("_row", row_key())
    found = leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"), id_col="_row").select("_row").distinct()
    return docs.join(found, "_row", "left_anti").drop("_row")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of all documents, packed into sequences of at most 2,048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.sequences(packing.pack(packing.token_pieces(docs, tokenizer)))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
