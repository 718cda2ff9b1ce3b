"""Session-level helpers: table loading and shared storage for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Folders that cut_lineage made in this process.
_STEPS: set[str] = set()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash of id and text, which tells rows apart whose ids are null or repeated."""
    return F.xxhash64(F.col(id_col).isNull(), id_col, text_col)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, models and streaming checkpoints below it, so every
    executor and a restarted driver see the same files.  The folder also becomes
    the SparkContext checkpoint folder when none is set.  Only a local session
    with no setting gets a private folder of its own; a cluster session without
    the setting is an error, since a machine-local folder would not survive the
    loss of that machine.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
        if checkpoint.isDefined():
            root = checkpoint.get()
    if root is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write tables or checkpoints"
            )
        root = tempfile.mkdtemp(prefix="labelflow-")
    checkpoint = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not checkpoint.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_root` for one run of job ``name``."""
    return f"{shared_root(spark)}/labelflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Materialise ``df`` as a table in a fresh folder under the shared
    checkpoint folder and return it read back, cutting its lineage.

    Used where a result feeds several later jobs (fit, score, write), so the
    plan that produced it is not re-run, a lost executor costs a re-read rather
    than a recompute of the whole chain, and values computed once (partition
    tags, random draws) stay fixed for every later reader.
    """
    return write_and_read(df, step_dir(df.sparkSession, name))


def step_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for files that only this run needs; see :func:`remove_step`."""
    path = job_dir(spark, name)
    _STEPS.add(path)
    return path


def remove_step(spark: SparkSession, path: str) -> None:
    """Delete a folder from :func:`step_dir`; any other is left alone."""
    if path in _STEPS:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _STEPS.discard(path)


def release(step: DataFrame) -> None:
    """Delete the table behind a :func:`cut_lineage` result that no later plan reads.

    Only folders that this process made are deleted; other tables are left alone.
    """
    spark = step.sparkSession
    for file in step.inputFiles()[:1]:
        folder = file.rsplit("/", 1)[0]
        made = next((p for p in _STEPS if p.rsplit("/", 1)[1] == folder.rsplit("/", 1)[1]), None)
        if made:
            remove_step(spark, made)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing an earlier attempt
    of the same step) and return the table read back: a lineage cut through the
    ordinary query path, for plans that carry Python stages."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
