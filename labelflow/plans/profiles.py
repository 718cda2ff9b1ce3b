"""Whole-table profiles across the study's tables: repeated rows and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelflow.operators import profile
from labelflow.session import read_table

DUPLICATE_TABLES = ("landmark_labels", "book_reviews", "training_history", "predictions")
MISSING_TABLES = ("book_reviews", "hotel_reviews", "landmark_labels")


def duplicate_count(spark: SparkSession, data_dir: str, tables=DUPLICATE_TABLES) -> DataFrame:
    """Per table: rows and rows that repeat an earlier row exactly (null equals
    null, NaN equals NaN)."""
    parts = [(t, profile.duplicate_rows(read_table(spark, data_dir, t))) for t in tables]
    return profile.union_profiles(parts, "table_name")


DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows FROM {t}"
    for t in DUPLICATE_TABLES
)


def null_profile(spark: SparkSession, data_dir: str, tables=MISSING_TABLES) -> DataFrame:
    """Per (table, column): missing values (null, or NaN in float columns) and
    their share of the table's rows."""
    parts = [(t, profile.missing_profile(read_table(spark, data_dir, t))) for t in tables]
    return profile.union_profiles(parts, "table_name")


# Columns of the profiled tables, float columns marked, for the reference SQL.
_PROFILED_COLUMNS = {
    "book_reviews": "row_id asin helpful overall reviewText reviewTime reviewerID reviewerName summary unixReviewTime",
    "hotel_reviews": "review_id Hotel_Address Review_Date Hotel_Name Reviewer_Nationality Negative_Review "
    "Review_Total_Negative_Word_Counts Positive_Review Review_Total_Positive_Word_Counts "
    "Reviewer_Score:f Tags lat:f lng:f",
    "landmark_labels": "id landmark_id",
}


def _missing_sql(table: str, spec: str) -> str:
    name, _, kind = spec.partition(":")
    miss = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if kind == "f" else "")
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
        f"count(*) FILTER (WHERE {miss})::BIGINT AS total, "
        f"(count(*) FILTER (WHERE {miss}) / count(*))::DOUBLE AS percent FROM {table}"
    )


NULL_PROFILE_SQL = " UNION ALL ".join(
    _missing_sql(t, spec) for t, cols in _PROFILED_COLUMNS.items() for spec in cols.split()
)
