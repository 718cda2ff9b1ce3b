"""Restartable Structured Streaming jobs over arriving label rows, image files
and reviews.

Every job keeps its progress and state in a checkpoint folder under its output
folder, so a stopped or failed job restarted with the same ``out_dir`` resumes
where it left off: each micro-batch is written with its batch id, replacing any
partial output of the same batch, which makes a replayed batch a no-op.  The
jobs run with ``availableNow`` triggers (process what has arrived, then stop);
the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelflow.functions.paths import image_tree
from labelflow.functions.text import clean_review_text
from labelflow.operators.labels import base_name, name_label, threshold_label
from labelflow.sources.ingest import BOOK_REVIEW_SCHEMA, LANDMARK_LABEL_SCHEMA

IMAGE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in folder ``source`` as a stream (explicit schema).
    ``source`` may name a folder (also a table stored as one), a single file, or
    ``folder/pattern`` to take only the files matching a glob inside it."""
    reader = spark.readStream.schema(schema)
    folder, _, pattern = source.rstrip("/").rpartition("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    is_glob = any(ch in pattern for ch in "*?[")
    if is_glob or path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", pattern)
        source = folder
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def class_count_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Running row counts per non-null class.  The counts live in the stream's
    state; every micro-batch rewrites the counts table (bounded by the number
    of classes) from that state, so a replayed batch writes the same table."""
    rows = read_arrivals(spark, source, LANDMARK_LABEL_SCHEMA, max_files)
    counts = rows.where(F.col("landmark_id").isNotNull()).groupBy("landmark_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    table = f"{out_dir}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out_dir}/checkpoint")
    return spark.read.parquet(table).select("landmark_id", F.col("n").cast("long"))


def _append_by_batch(table: str):
    """A sink writing each micro-batch to ``<table>/batch=<id>``: a replayed
    batch replaces its own earlier attempt instead of adding rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def file_manifest_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """A manifest of arriving image files: tree, label hint and length, each
    path once (a stateful de-duplication on path)."""
    files = read_arrivals(spark, source, IMAGE_FILE_SCHEMA, max_files).select("path", "length")
    base = base_name("path")
    tree = image_tree("path")
    label = (
        F.when(tree == "pets", name_label(base))
        .when(tree == "landmarks", F.regexp_replace(base, "\\.jpg$", ""))
    )
    manifest = files.dropDuplicates(["path"]).select("path", tree.alias("tree"), label.alias("label"), "length")
    table = f"{out_dir}/manifest"
    _run(manifest.writeStream.foreachBatch(_append_by_batch(table)), f"{out_dir}/checkpoint")
    return spark.read.parquet(table).select("path", "tree", "label", "length")


def prepared_arrivals(rows: DataFrame) -> DataFrame:
    """Arriving reviews cleaned and labelled as the batch job prepares them;
    rows with a null in any source column are skipped."""
    complete = rows.na.drop(how="any", subset=[f.name for f in BOOK_REVIEW_SCHEMA.fields])
    return complete.select(
        "row_id",
        clean_review_text("reviewText").alias("reviewText"),
        threshold_label("overall", 4).alias("label"),
    )


def review_scoring_stream(
    spark: SparkSession, source: str, model_path: str, out_dir: str, max_files: int | None = None
) -> DataFrame:
    """Score arriving reviews with a fixed saved model; each row_id is scored
    and appended once (stateful de-duplication), surviving restarts."""
    model = PipelineModel.load(model_path)
    rows = read_arrivals(spark, source, BOOK_REVIEW_SCHEMA, max_files)
    prepared = prepared_arrivals(rows).dropDuplicates(["row_id"])
    scored = model.transform(prepared).select("row_id", "label", "prediction")
    table = f"{out_dir}/scores"
    _run(scored.writeStream.foreachBatch(_append_by_batch(table)), f"{out_dir}/checkpoint")
    return spark.read.parquet(table).select("row_id", "label", "prediction")


def _bucket_folders(spark: SparkSession, table: str, before: int | None = None) -> dict[str, list[str]]:
    """For each key bucket of a table its folders, the newest first.  Every batch writes the
    buckets it changes below ``<table>/v=<batch>``; unfinished ones are skipped, and so are
    batches from ``before`` on."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    found: dict[str, list[str]] = {}
    if not fs.exists(path(table)):
        return found
    versions = {int(s.getPath().getName()[2:]): s.getPath() for s in fs.listStatus(path(table)) if s.getPath().getName().startswith("v=")}
    for version in sorted(versions, reverse=True):
        if (before is None or version < before) and fs.exists(path(versions[version], "_SUCCESS")):
            for status in fs.listStatus(versions[version]):
                if status.isDirectory():
                    found.setdefault(status.getPath().getName(), []).append(status.getPath().toString())
    return found


def review_upsert_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Keep each reader's current review of each book as reviews arrive in any
    order.  Per key the stream's state holds the newest version (greatest
    unixReviewTime, then row_id) and the number of distinct row_ids.

    The table lies in ``buckets`` by the hash of the key.  A micro-batch merges its changed
    keys into their buckets and writes only these anew; other buckets' files stay as they are.
    It never reads what it or a later batch wrote, so a replay gives the same table.  Copies
    that a newer one has replaced are deleted by the run that wrote them."""
    rows = read_arrivals(spark, source, BOOK_REVIEW_SCHEMA, max_files).dropDuplicates(["row_id"])
    newest = F.max(F.struct("unixReviewTime", "row_id", "overall", "reviewText"))
    state = rows.groupBy("reviewerID", "asin").agg(newest.alias("cur"), F.count(F.lit(1)).alias("versions"))
    updates = state.select(
        "reviewerID", "asin", F.col("cur.row_id").alias("row_id"), F.col("cur.overall").alias("overall"),
        F.col("cur.reviewText").alias("reviewText"), F.col("cur.unixReviewTime").alias("unixReviewTime"),
        F.col("versions").cast("long").alias("versions"),
    )
    table, written = f"{out_dir}/current", set()

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(buckets))).persist()
        present = _bucket_folders(session, table, before=batch_id)
        touched = [f"bucket={r['bucket']}" for r in batch.select("bucket").distinct().collect()]
        merged = batch.drop("bucket")
        if old := [present[b][0] for b in touched if b in present]:
            merged = session.read.schema(merged.schema).parquet(*old).join(batch, ["reviewerID", "asin"], "left_anti").unionByName(merged)
        merged = merged.withColumn("bucket", F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(buckets)))
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/v={batch_id}")
        batch.unpersist()
        # A replay of this batch needs the newest copy from before it, and no older one.
        for folder in (f for folders in present.values() for f in folders[1:] if f.split("/v=")[1].split("/")[0] in written):
            path = session._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)
        written.add(str(batch_id))

    _run(updates.writeStream.outputMode("update").foreachBatch(merge), f"{out_dir}/checkpoint")
    folders = [f[0] for f in _bucket_folders(spark, table).values()]
    return spark.read.schema(updates.schema).parquet(*folders) if folders else spark.createDataFrame([], updates.schema)
