"""The corpus jobs: each applies one operator to a whole table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import language, leaks, lines, neardup, packing, quality, repeats, rules, sharding, topk, wrappers
from labelflow.session import cut_lineage, job_dir, read_table

SHARDS = 40


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents laid out by source, rebalanced into 40 shards of nearly equal bytes.
    The files of the shards that change are written, and the result is read from them."""
    docs = read_table(spark, data_dir, "documents")
    by_source = F.pmod(F.xxhash64(F.col("source")), F.lit(SHARDS))
    placed = sharding.rebalance(docs, by_source, SHARDS, SHARDS)
    rows = sharding.rewrite_affected(placed, job_dir(spark, "shards"))
    text = F.coalesce("row.text", F.lit(""))
    return rows.select(
        "row.doc_id", (F.octet_length(text) + sharding.ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens are in the sequences of at most 2,048, with their checksum there."""
    packed = packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), _tokenizer()))
    return packing.piece_checksums(cut_lineage(packing.sequences(packed), "sequences"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by exact search."""
    return topk.exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether it passes the threshold table."""
    return rules.apply_rules(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by shingles of four words."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), width=4)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes seen earlier."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.quality_scores(docs, labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    docs, items = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return leaks.find_leaks(docs, items)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's language, with a text model learnt from the labelled documents."""
    model = language.trigram_model(read_table(spark, data_dir, "documents"))
    return language.page_languages(read_table(spark, data_dir, "pages"), model)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's article text."""
    return wrappers.main_text(read_table(spark, data_dir, "pages"))


def fuzzy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and what remains."""
    kept = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return kept.select(
        "doc_id", "n_removed_lines", F.length(text).cast("long").alias("n_kept_chars"), F.crc32(text.cast("binary")).alias("kept_crc32")
    )
