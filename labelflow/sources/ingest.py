"""Loading raw exports with explicit schemas, validating rows and storing valid
and quarantined rows as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The e-book review export as its CSV job loads it.
BOOK_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
    ]
)

# The food-product review export.
PRODUCT_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("UserId", T.StringType()),
        T.StructField("ProfileName", T.StringType()),
        T.StructField("HelpfulnessNumerator", T.LongType()),
        T.StructField("HelpfulnessDenominator", T.LongType()),
        T.StructField("Score", T.LongType()),
        T.StructField("Time", T.LongType()),
        T.StructField("Summary", T.StringType()),
        T.StructField("Text", T.StringType()),
    ]
)

LANDMARK_LABEL_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("landmark_id", T.LongType())]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A header CSV with pandas-style quoting (doubled quotes, quoted line
    breaks).  Pass a schema to skip the inference pass and keep ids as text."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


# Stands for null while a file is read.  Any text that a field may hold must differ from it.
_NO_VALUE = "\x00no value\x00"


def write_exact_csv(rows: DataFrame, path: str) -> None:
    """CSV files with a header that :func:`read_exact_csv` reads back value for value: null
    is an empty field, an empty text a pair of quotes, and quotes in a text are doubled."""
    writer = rows.write.option("header", True).option("escape", '"').option("lineSep", "\n")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV files under ``path``, each with a header, with no value lost or changed.

    An empty field is null and a pair of quotes an empty text.  Quoted texts may hold
    commas, doubled quotes and line breaks; white space stays.  A header that differs from
    ``schema``, or a record that doesn't fit it, is an error.  As a text may span lines, one
    task reads a whole file, so a large export should be several files."""
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
    reader = reader.option("multiLine", True).option("lineSep", "\n").option("escape", '"').option("nullValue", _NO_VALUE)
    return reader.option("maxColumns", len(schema.fields) + 1).csv(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet, optionally read against an explicit schema (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def validate_and_store(
    rows: DataFrame,
    reason: Column,
    out_dir: str,
    key_cols: Sequence[str],
    quarantine_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Split ``rows`` by ``reason`` (null means valid): write valid rows to
    ``<out_dir>/valid`` and the others, with their reason, to
    ``<out_dir>/quarantine``; both overwrite, so a rerun or a restarted job
    leaves exactly one copy.  Returns the valid table as written."""
    tagged = rows.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    if quarantine_cols is not None:
        bad = bad.select(*quarantine_cols, "reason")
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return rows.sparkSession.read.parquet(f"{out_dir}/valid")
