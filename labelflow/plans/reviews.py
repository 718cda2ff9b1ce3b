"""E-book review jobs: cleaning, labels, dense numbering, holdout split, ingest
with quarantine, and the bag-of-words feature stages in long form.

The prepared table (``review_prep``) is numbered once and materialised under the
shared checkpoint folder, so every later feature, fit and write reads the same
ids instead of re-running the preparation.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw, uniform_draw_sql
from labelflow.functions.text import clean_review_text
from labelflow.functions.wordlists import SPARK_ENGLISH_STOP_WORDS_181
from labelflow.operators import features
from labelflow.operators import text as text_ops
from labelflow.operators.labels import threshold_label as threshold_expr
from labelflow.operators.numbering import dense_number
from labelflow.session import cut_lineage, job_dir, read_table
from labelflow.sources.ingest import BOOK_REVIEW_SCHEMA, PRODUCT_REVIEW_SCHEMA, read_exact_csv, read_parquet, validate_and_store

BOOKS = "book_reviews"
SOURCE_COLUMNS = [f.name for f in BOOK_REVIEW_SCHEMA.fields]
SPLIT_SEED = 13
VOCAB_SIZE = 10_000
MIN_DOCS = 5
MIN_DF = 8

# DuckDB spelling of the cleaning rule (RE2 has no vertical tab in \s).
_WS_SQL = r" \t\n\x0B\f\r"
CLEAN_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(lower({c}), '^rt ', ''), "
    f"'https?://[^{_WS_SQL}]+', '', 'g'), '[^a-zA-Z0-9{_WS_SQL}]', '', 'g')"
)


def books(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    """The review export (or the named columns of it) with exact repeated rows
    counted once.  Rows equal in row_id are copies, so de-duplicating the
    projected columns is the same as keeping one row per row_id, and it is a
    hash aggregation over only the columns a job reads."""
    rows = read_table(spark, data_dir, BOOKS)
    return (rows.select(*cols) if cols else rows).distinct()


def books_with_ids(spark: SparkSession, data_dir: str, ids: list[int]) -> DataFrame:
    """The distinct rows of a few row_ids; the filter reaches the scan."""
    return read_table(spark, data_dir, BOOKS).where(F.col("row_id").isin(ids)).distinct()


def prepare(raw: DataFrame) -> DataFrame:
    """Drop rows with a null in any source column, clean the text and derive
    the binary label; ``id`` is added by :func:`review_prep`.  The null test is
    row-local, so it runs before any de-duplication and only three columns
    travel on."""
    complete = raw.na.drop(how="any", subset=SOURCE_COLUMNS)
    return complete.select(
        clean_review_text("reviewText").alias("reviewText"),
        threshold_expr("overall", 4).alias("label"),
        "row_id",
    )


def review_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, labelled, complete reviews numbered 1..N by row_id (gap-free,
    the same on any partitioning)."""
    # Copies are told apart after the shuffle: before it, a task would hold all texts of its part of the file.
    prepared = prepare(read_table(spark, data_dir, BOOKS)).repartition("row_id").distinct()
    numbered = dense_number(prepared, [F.col("row_id")], "id")
    return numbered.select(F.col("id").cast("int"), "reviewText", "label", "row_id")


_NOT_NULL_SQL = " AND ".join(f'"{c}" IS NOT NULL' for c in SOURCE_COLUMNS)

REVIEW_PREP_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS id, {CLEAN_SQL.format(c='reviewText')} AS reviewText,
       CASE WHEN overall < 4 THEN 0 ELSE 1 END::INTEGER AS label, row_id
FROM (SELECT DISTINCT * FROM book_reviews) WHERE {_NOT_NULL_SQL}
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review text of each distinct row (null stays null)."""
    rows = books(spark, data_dir, ["row_id", "reviewText"])
    return rows.select("row_id", clean_review_text("reviewText").alias("clean"))


CLEAN_TEXT_SQL = f"""
SELECT row_id, {CLEAN_SQL.format(c='reviewText')} AS clean FROM (SELECT DISTINCT * FROM book_reviews)
"""


def threshold_label(spark: SparkSession, data_dir: str, t: int = 4) -> DataFrame:
    """Binary label of each distinct row: below ``t`` stars is 0, otherwise
    (null and out-of-range ratings included) 1."""
    rows = books(spark, data_dir, ["row_id", "overall"])
    return rows.select("row_id", "overall", threshold_expr("overall", t).alias("label"))


THRESHOLD_LABEL_SQL = """
SELECT row_id, overall, CASE WHEN overall < 4 THEN 0 ELSE 1 END::INTEGER AS label
FROM (SELECT DISTINCT * FROM book_reviews)
"""


def dense_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row_ids numbered 1..N in ascending order, without a global window."""
    ids = books(spark, data_dir, ["row_id"])
    return dense_number(ids, [F.col("row_id")], "id").select("row_id", "id")


DENSE_ROW_ID_SQL = """
SELECT row_id, row_number() OVER (ORDER BY row_id)::BIGINT AS id FROM (SELECT DISTINCT row_id FROM book_reviews)
"""


def preview_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 5) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` in row_id order with their position.
    The page's keys are found first, a bounded top-(offset+size) per task; then only its
    rows are read, so no other text is moved."""
    keys = books(spark, data_dir, ["row_id"]).orderBy("row_id").offset(offset).limit(size)
    page = books_with_ids(spark, data_dir, [r["row_id"] for r in keys.collect()])
    pos = (F.row_number().over(Window.orderBy("row_id")) + F.lit(offset)).cast("long")
    return page.select(pos.alias("pos"), *SOURCE_COLUMNS)


PREVIEW_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY row_id)::BIGINT AS pos, * FROM (SELECT DISTINCT * FROM book_reviews)
ORDER BY row_id LIMIT 5
"""


def holdout_assignment(prepared: DataFrame, seed=SPLIT_SEED, train_share: float = 0.8) -> DataFrame:
    """'train' with probability ``train_share`` by a draw on ``(seed, row_id)``."""
    u = uniform_draw(seed, "row_id")
    return prepared.withColumn(
        "split", F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("validation"))
    )


def write_holdout(assigned: DataFrame, out_dir: str) -> None:
    """``train.parquet`` and ``validation.parquet`` with ``id, reviewText, label``."""
    for name, part in (("train", "train"), ("validation", "validation")):
        assigned.where(F.col("split") == part).select("id", "reviewText", "label").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/{name}.parquet")


def review_holdout_split(
    spark: SparkSession, data_dir: str, seed=SPLIT_SEED, out_dir: str | None = None
) -> DataFrame:
    """Prepared reviews split 80/20 by a per-row seeded draw; both sides written."""
    out_dir = out_dir or job_dir(spark, "review_holdout_split")
    assigned = holdout_assignment(review_prep(spark, data_dir), seed)
    write_holdout(assigned, out_dir)
    return assigned.select("id", "row_id", "split")


REVIEW_HOLDOUT_SPLIT_SQL = f"""
WITH p AS ({REVIEW_PREP_SQL})
SELECT id, row_id, CASE WHEN {uniform_draw_sql(SPLIT_SEED, 'row_id')} < 0.8 THEN 'train' ELSE 'validation' END AS split FROM p
"""


def review_date_col(seconds: str):
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def review_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the export with an explicit schema (no inference), keep one row per
    row_id, write valid rows (rating 1..5 and some text) to a table and the rest
    to a quarantine table with reason 'bad_rating' (checked first) or 'no_text'."""
    out_dir = out_dir or job_dir(spark, "review_csv_ingest")
    raw = read_parquet(spark, f"{data_dir.rstrip('/')}/{BOOKS}.parquet", BOOK_REVIEW_SCHEMA)
    rows = raw.select(
        "row_id", "asin", "overall", "reviewText", "reviewerID", "unixReviewTime",
        review_date_col("unixReviewTime").alias("review_date"),
    ).distinct()
    reason = (
        F.when(F.col("overall").isNull() | ~F.col("overall").between(1, 5), F.lit("bad_rating"))
        .when(F.col("reviewText").isNull(), F.lit("no_text"))
    )
    return validate_and_store(rows, reason, out_dir, key_cols=["row_id"])


REVIEW_CSV_INGEST_SQL = """
SELECT row_id, asin, overall, reviewText, reviewerID, unixReviewTime,
       (DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER)) AS review_date
FROM (SELECT DISTINCT * FROM book_reviews)
WHERE overall BETWEEN 1 AND 5 AND reviewText IS NOT NULL
"""


def review_csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The product reviews in the CSV files of ``csv_dir``, value for value."""
    return read_exact_csv(spark, csv_dir, PRODUCT_REVIEW_SCHEMA)


def tokens_of(prepared: DataFrame) -> DataFrame:
    """Spark ML's tokenizer: lower-case, split at each white-space character."""
    return Tokenizer(inputCol="reviewText", outputCol="tokens").transform(prepared)


def filtered_of(tokenized: DataFrame) -> DataFrame:
    """Spark ML's stop-word remover with its default English list."""
    return StopWordsRemover(inputCol="tokens", outputCol="filtered").transform(tokenized)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each prepared review."""
    return tokens_of(review_prep(spark, data_dir)).select("id", "tokens")


_TOKENS_SQL = (
    f"CASE WHEN reviewText = '' THEN [''] "
    f"WHEN regexp_replace(reviewText, '[{_WS_SQL}]+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace(reviewText, '[{_WS_SQL}]+$', ''), '[{_WS_SQL}]') END"
)

TOKENIZE_SQL = f"""
SELECT id, {_TOKENS_SQL} AS tokens FROM ({REVIEW_PREP_SQL})
"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token lists without the default English stop words; order, repeats and
    empty tokens kept."""
    return filtered_of(tokens_of(review_prep(spark, data_dir))).select("id", "filtered")


_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in SPARK_ENGLISH_STOP_WORDS_181) + "]"

REMOVE_STOPWORDS_SQL = f"""
SELECT id, list_filter({_TOKENS_SQL}, lambda w: NOT list_contains({_STOP_SQL}, lower(w))) AS filtered
FROM ({REVIEW_PREP_SQL})
"""


def _filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return filtered_of(tokens_of(review_prep(spark, data_dir))).select("id", "filtered")


def count_vectorize(
    spark: SparkSession, data_dir: str, size: int = VOCAB_SIZE, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Counts of vocabulary terms per review: the ``size`` most frequent terms
    found in at least ``min_docs`` reviews (ties by term)."""
    # Term counts feed both the vocabulary and the final join: written once.
    counts = cut_lineage(features.term_counts(_filtered(spark, data_dir), "id", "filtered"), "term_counts")
    vocab = features.frequent_vocabulary(counts, size, min_docs)
    return features.vocabulary_counts(counts, vocab, "id")


_COUNTS_SQL = f"""
f AS ({REMOVE_STOPWORDS_SQL}),
tc AS (SELECT id, term, count(*) AS cnt FROM (SELECT id, unnest(filtered) AS term FROM f) GROUP BY ALL),
v AS (SELECT term, (row_number() OVER (ORDER BY total DESC, term) - 1)::INTEGER AS term_index FROM (
        SELECT term, sum(cnt) AS total FROM tc GROUP BY term HAVING count(*) >= {MIN_DOCS}
        ORDER BY total DESC, term LIMIT {VOCAB_SIZE}))
"""

COUNT_VECTORIZE_SQL = f"""
WITH {_COUNTS_SQL}
SELECT tc.id, tc.term, v.term_index, tc.cnt::BIGINT AS count FROM tc JOIN v USING (term)
"""


def tf_idf(spark: SparkSession, data_dir: str, min_df: int = MIN_DF) -> DataFrame:
    """Vocabulary counts weighted by ``ln((D + 1) / (df + 1))``, 0 below ``min_df``."""
    prepared = review_prep(spark, data_dir)
    counts = cut_lineage(features.term_counts(filtered_of(tokens_of(prepared)), "id", "filtered"), "term_counts")
    vocab = features.frequent_vocabulary(counts, VOCAB_SIZE, MIN_DOCS)
    return features.idf_weights(counts, vocab, "id", prepared.count(), min_df)


TF_IDF_SQL = f"""
WITH {_COUNTS_SQL},
cv AS (SELECT tc.id, tc.term, tc.cnt FROM tc JOIN v USING (term)),
d AS (SELECT count(*) AS D FROM f),
df AS (SELECT term, count(*) AS df FROM cv GROUP BY term)
SELECT cv.id, cv.term, CASE WHEN df.df < {MIN_DF} THEN 0.0 ELSE cv.cnt * ln((d.D + 1.0) / (df.df + 1.0)) END AS weight
FROM cv JOIN df USING (term) CROSS JOIN d
"""


def hashing_tf(spark: SparkSession, data_dir: str, n: int = VOCAB_SIZE) -> DataFrame:
    """Token counts per hash bucket, as Spark ML's hashed term frequencies."""
    hashed = features.hashed_counts(_filtered(spark, data_dir), "id", "filtered", n)
    return hashed.select(F.col("id").cast("int"), F.col("bucket").cast("int"), F.col("count").cast("long"))


def stem_corpus(spark: SparkSession, data_dir: str, stemmer=text_ops.suffix_stem) -> DataFrame:
    """Each prepared review's stop-word-filtered tokens mapped to their stems:
    every distinct word is stemmed once by ``stemmer`` and only stems longer
    than two characters are kept."""
    return text_ops.stem_corpus(_filtered(spark, data_dir), "id", "filtered", stemmer, 3, "stems")
