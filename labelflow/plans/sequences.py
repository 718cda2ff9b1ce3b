"""Review-to-sequence jobs of the product (three-class) and hotel (two-class)
sentiment studies: join text fields, normalise words, label by the median of
the distinct scores, build the word index, encode and pad, and split 85/8/7 by
a seeded shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.text import concat_fields as concat_expr
from labelflow.functions.text import filter_words, pad_left
from labelflow.functions.text import strip_placeholders as strip_expr
from labelflow.functions.wordlists import ASCII_PUNCTUATION, ENGLISH_STOP_WORDS_179
from labelflow.operators import profile
from labelflow.operators import text as text_ops
from labelflow.operators.labels import median_band, one_hot
from labelflow.operators.splits import positional_parts, seeded_positions
from labelflow.session import cut_lineage, job_dir, read_table

SHUFFLE_SEED = 1024
THREE_CLASSES = ("positive", "neutral", "negative")
TWO_CLASSES = ("not_negative", "negative")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lemma_lexicon")


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(Id, Score, review)`` with review = Summary + ' ' + Text (null if either is)."""
    p = read_table(spark, data_dir, "product_reviews")
    return p.select("Id", "Score", concat_expr("Summary", "Text").alias("review"))


def hotel_text(spark: SparkSession, data_dir: str, strip: bool = True) -> DataFrame:
    """``(review_id, Reviewer_Score, review)``: both sides joined by a space, the
    empty-side placeholders deleted."""
    h = read_table(spark, data_dir, "hotel_reviews")
    review = concat_expr("Negative_Review", "Positive_Review")
    return h.select("review_id", "Reviewer_Score", (strip_expr(review) if strip else review).alias("review"))


def concat_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both datasets' joined review text, unchanged otherwise."""
    p = product_text(spark, data_dir).select(F.lit("product").alias("dataset"), F.col("Id").alias("row_key"), "review")
    h = hotel_text(spark, data_dir, strip=False).select(
        F.lit("hotel").alias("dataset"), F.col("review_id").alias("row_key"), "review"
    )
    return p.unionByName(h)


CONCAT_FIELDS_SQL = """
SELECT 'product' AS dataset, Id AS row_key, Summary || ' ' || Text AS review FROM product_reviews
UNION ALL SELECT 'hotel', review_id, Negative_Review || ' ' || Positive_Review FROM hotel_reviews
"""


def strip_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel review text without 'No Negative' / 'No Positive' placeholders."""
    return hotel_text(spark, data_dir).select("review_id", "review")


STRIP_PLACEHOLDERS_SQL = """
SELECT review_id, replace(replace(Negative_Review || ' ' || Positive_Review, 'No Negative', ''), 'No Positive', '') AS review
FROM hotel_reviews
"""


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product review words: lower-cased, edge punctuation stripped, words with
    digits, stop words and empties dropped."""
    return product_text(spark, data_dir).select("Id", filter_words("review").alias("tokens"))


_PUNCT_RE = "[" + "".join("\\" + c for c in ASCII_PUNCTUATION) + "]"
_STOPS_179_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS_179) + "]"
_PUNCT_SQL = _PUNCT_RE.replace("\\'", "''")


def _filter_sql(c: str) -> str:
    """DuckDB spelling of :func:`filter_words` applied to SQL expression ``c``."""
    return (
        f"list_filter(list_transform(string_split(lower({c}), ' '), "
        f"lambda w: regexp_replace(w, '^{_PUNCT_SQL}+|{_PUNCT_SQL}+$', '', 'g')), "
        f"lambda w: w <> '' AND NOT regexp_matches(w, '[0-9]') AND NOT list_contains({_STOPS_179_SQL}, w))"
    )


FILTER_TOKENS_SQL = f"""
SELECT Id, {_filter_sql("(Summary || ' ' || Text)")} AS tokens FROM product_reviews
"""


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered product words replaced by their noun lemma where the lexicon has one."""
    words = filter_tokens(spark, data_dir)
    return text_ops.lemmatize(words, "Id", "tokens", _lexicon(spark, data_dir), "lemmas")


_LEX_SQL = "lex AS (SELECT word, any_value(lemma) AS lemma FROM lemma_lexicon WHERE pos = 'n' GROUP BY word)"

LEMMATIZE_TOKENS_SQL = f"""
WITH {_LEX_SQL},
t AS (SELECT Id, {_filter_sql("(Summary || ' ' || Text)")} AS tokens FROM product_reviews),
e AS (SELECT Id, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS pos FROM t),
m AS (SELECT e.Id, list(coalesce(lex.lemma, e.w) ORDER BY e.pos) AS lemmas FROM e LEFT JOIN lex ON lex.word = e.w GROUP BY e.Id)
SELECT t.Id, CASE WHEN t.tokens IS NULL THEN NULL ELSE coalesce(m.lemmas, []::VARCHAR[]) END AS lemmas
FROM t LEFT JOIN m USING (Id)
"""


def normalized_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(Id, Score, normalized)`` for every product review (null text stays null)."""
    rows = product_text(spark, data_dir)
    return text_ops.normalize_text(rows, "Id", "review", _lexicon(spark, data_dir), keep=["Score"])


def normalized_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, Reviewer_Score, normalized)`` for every hotel review."""
    rows = hotel_text(spark, data_dir)
    return text_ops.normalize_text(rows, "review_id", "review", _lexicon(spark, data_dir), keep=["Reviewer_Score"])


def normalize_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence normaliser over both datasets."""
    p = normalized_product(spark, data_dir).select(
        F.lit("product").alias("dataset"), F.col("Id").alias("row_key"), "normalized"
    )
    h = normalized_hotel(spark, data_dir).select(
        F.lit("hotel").alias("dataset"), F.col("review_id").alias("row_key"), "normalized"
    )
    return p.unionByName(h)


NORMALIZE_REVIEW_SQL = f"""
WITH {_LEX_SQL},
src AS (SELECT 'product' AS dataset, Id AS row_key, Summary || ' ' || Text AS review FROM product_reviews
        UNION ALL SELECT 'hotel', review_id,
        replace(replace(Negative_Review || ' ' || Positive_Review, 'No Negative', ''), 'No Positive', '') FROM hotel_reviews),
t AS (SELECT dataset, row_key, {_filter_sql("review")} AS tokens FROM src),
e AS (SELECT dataset, row_key, unnest(tokens) AS w, generate_subscripts(tokens, 1) AS pos FROM t),
m AS (SELECT e.dataset, e.row_key, list(coalesce(lex.lemma, e.w) ORDER BY e.pos) AS lemmas
      FROM e LEFT JOIN lex ON lex.word = e.w GROUP BY e.dataset, e.row_key)
SELECT t.dataset, t.row_key,
       CASE WHEN t.tokens IS NULL THEN NULL
            ELSE array_to_string(list_filter(coalesce(m.lemmas, []::VARCHAR[]), lambda w: length(w) > 1), ' ') END AS normalized
FROM t LEFT JOIN m USING (dataset, row_key)
"""


def tagged_review_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged reviews as normalised text, each word lemmatised by its part of speech."""
    rows = read_table(spark, data_dir, "tagged_reviews")
    return text_ops.normalize_tagged(rows, "review_id", "tokens", read_table(spark, data_dir, "lemma_lexicon"))


TAGGED_REVIEW_NORMALIZE_SQL = """
WITH e AS (SELECT review_id, unnest(tokens) AS t, generate_subscripts(tokens, 1) AS place FROM tagged_reviews),
c AS (SELECT review_id, place, t.word AS word,
             CASE left(t.tag, 1) WHEN 'J' THEN 'a' WHEN 'R' THEN 'r' WHEN 'V' THEN 'v' ELSE 'n' END AS pos
      FROM e WHERE t.word IS NOT NULL),
l AS (SELECT c.review_id, c.place, coalesce(x.lemma, c.word) AS lemma
      FROM c LEFT JOIN (SELECT DISTINCT word, pos, lemma FROM lemma_lexicon) x USING (word, pos)),
j AS (SELECT review_id, string_agg(lemma, ' ' ORDER BY place) AS normalized FROM l WHERE length(lemma) > 1 GROUP BY review_id)
SELECT review_id, CASE WHEN tokens IS NOT NULL THEN coalesce(normalized, '') END AS normalized
FROM tagged_reviews LEFT JOIN j USING (review_id)
"""


def distinct_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of the distinct non-null scores per dataset."""
    p = read_table(spark, data_dir, "product_reviews")
    h = read_table(spark, data_dir, "hotel_reviews")
    return profile.union_profiles(
        [("product", profile.distinct_median(p, "Score")), ("hotel", profile.distinct_median(h, "Reviewer_Score"))],
        "dataset",
    ).select("dataset", F.col("n_distinct").cast("long"), "median")


DISTINCT_MEDIAN_SQL = """
SELECT 'product' AS dataset, count(*)::BIGINT AS n_distinct, median(v)::DOUBLE AS median
FROM (SELECT DISTINCT Score::DOUBLE AS v FROM product_reviews WHERE Score IS NOT NULL)
UNION ALL
SELECT 'hotel', count(*)::BIGINT, median(v)::DOUBLE
FROM (SELECT DISTINCT Reviewer_Score AS v FROM hotel_reviews WHERE Reviewer_Score IS NOT NULL)
"""


def _median_of_distinct(df: DataFrame, col: str) -> float | None:
    return profile.distinct_median(df, col).first()["median"]


def median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel reviews labelled against the median of the distinct scores."""
    h = read_table(spark, data_dir, "hotel_reviews").select("review_id", "Reviewer_Score")
    m = _median_of_distinct(h, "Reviewer_Score")
    return h.select("review_id", "Reviewer_Score", median_band("Reviewer_Score", m).alias("label"))


_HOTEL_MEDIAN_SQL = "(SELECT median(v) FROM (SELECT DISTINCT Reviewer_Score AS v FROM hotel_reviews WHERE Reviewer_Score IS NOT NULL))"

MEDIAN_LABEL_SQL = f"""
SELECT review_id, Reviewer_Score,
  CASE WHEN Reviewer_Score IS NULL THEN NULL WHEN Reviewer_Score < {_HOTEL_MEDIAN_SQL} THEN 'negative'
       WHEN Reviewer_Score = {_HOTEL_MEDIAN_SQL} THEN 'neutral' ELSE 'positive' END AS label
FROM hotel_reviews
"""


def one_hot_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median labels as three-class and two-class one-hot lists."""
    labelled = median_label(spark, data_dir)
    return labelled.select(
        "review_id", "label",
        one_hot("label", THREE_CLASSES).alias("three"),
        one_hot("label", TWO_CLASSES, other_index=0).alias("two"),
    )


ONE_HOT_LABEL_SQL = f"""
WITH l AS ({MEDIAN_LABEL_SQL})
SELECT review_id, label,
  CASE WHEN label IS NULL THEN NULL ELSE [(label = 'positive')::INTEGER, (label = 'neutral')::INTEGER, (label = 'negative')::INTEGER] END AS three,
  CASE WHEN label = 'negative' THEN [0, 1] ELSE [1, 0] END AS two
FROM l
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the normalised product reviews: ids from 1 by descending
    count, ties by first appearance in Id order."""
    return text_ops.build_word_index(normalized_product(spark, data_dir), "Id", "normalized")


_VOCAB_RE = "[" + "".join("\\" + c for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~") + "\\t\\n]"


def _word_index_sql(norm_sql: str) -> str:
    return f"""
v AS (SELECT row_key, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM (
        SELECT row_key, list_filter(string_split(lower(regexp_replace(normalized, '{_VOCAB_RE.replace("'", "''")}', ' ', 'g')), ' '), lambda w: w <> '') AS words
        FROM ({norm_sql}) WHERE dataset = 'product' AND normalized IS NOT NULL)),
wi AS (SELECT word, row_number() OVER (ORDER BY count(*) DESC, min(row_key), arg_min(pos, row_key * 1000000 + pos), word)::INTEGER AS word_id,
              count(*)::BIGINT AS count FROM v GROUP BY word)
"""


WORD_INDEX_SQL = f"""
WITH {_word_index_sql(NORMALIZE_REVIEW_SQL)}
SELECT word, word_id, count FROM wi
"""


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null normalised product review as word ids, unknown words dropped."""
    norm = cut_lineage(normalized_product(spark, data_dir), "normalized")
    index = text_ops.build_word_index(norm, "Id", "normalized")
    return text_ops.encode_words(norm, "Id", "normalized", index, "ids")


ENCODE_TOKENS_SQL = f"""
WITH {_word_index_sql(NORMALIZE_REVIEW_SQL)},
n AS (SELECT row_key AS Id, list_filter(string_split(normalized, ' '), lambda w: w <> '') AS words
      FROM ({NORMALIZE_REVIEW_SQL}) WHERE dataset = 'product' AND normalized IS NOT NULL),
e AS (SELECT Id, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM n),
m AS (SELECT e.Id, list(wi.word_id ORDER BY e.pos) AS ids FROM e JOIN wi ON wi.word = e.w GROUP BY e.Id)
SELECT n.Id, coalesce(m.ids, []::INTEGER[]) AS ids FROM n LEFT JOIN m USING (Id)
"""


def pad_sequences(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Encoded product reviews cut to their first ``length`` ids, left-padded with 0."""
    enc = encode_tokens(spark, data_dir)
    return enc.select("Id", pad_left("ids", length).alias("padded"))


PAD_SEQUENCES_SQL = f"""
WITH x AS ({ENCODE_TOKENS_SQL})
SELECT Id, list_concat(list_transform(range(greatest(10 - len(ids), 0)), lambda i: 0), ids[1:10]) AS padded FROM x
"""


def build_sequences(
    rows: DataFrame,
    key: str,
    score: str,
    maxlen: int,
    two_class: bool,
    seed=SHUFFLE_SEED,
) -> tuple[DataFrame, DataFrame]:
    """From ``(key, score, normalized)`` rows: median labels, one-hot targets, the word
    index, encoded ids (before padding, as ``ids``), padded ``sequence`` and the 85/8/7
    positional split after a seeded shuffle.  Returns ``(rows, word_index)``.  The index
    covers all reviews; those without text or score are then dropped."""
    every = cut_lineage(rows, "normalized")
    index = cut_lineage(text_ops.build_word_index(every, key, "normalized"), "word_index")
    rows = every.where(F.col("normalized").isNotNull() & F.col(score).isNotNull())
    m = _median_of_distinct(rows, score)
    labelled = rows.withColumn("label", median_band(score, m))
    if two_class:
        labelled = labelled.withColumn("one_hot", one_hot("label", TWO_CLASSES, other_index=0))
    else:
        labelled = labelled.withColumn("one_hot", one_hot("label", THREE_CLASSES))
    encoded = text_ops.encode_words(labelled, key, "normalized", index, "ids", keep=["label", "one_hot"])
    shuffled = seeded_positions(encoded, key, seed, "pos")
    split = positional_parts(shuffled, "pos", [0.85, 0.93], ["train", "validation", "test"])
    out = split.select(key, "label", "one_hot", "ids", "pos", "split").withColumn("sequence", pad_left("ids", maxlen))
    # The rows feed several writes and the caller: computed once.
    return cut_lineage(out, "sequences"), index


def _write_sequence_tables(rows: DataFrame, index: DataFrame, key: str, out_dir: str) -> None:
    index.write.mode("overwrite").parquet(f"{out_dir}/word_index")
    for part in ("train", "validation", "test"):
        rows.where(F.col("split") == part).select(key, "label", "one_hot", "sequence").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/{part}")


def product_sequence_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return build_sequences(normalized_product(spark, data_dir), "Id", "Score", 10, two_class=False)


def hotel_sequence_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return build_sequences(normalized_hotel(spark, data_dir), "review_id", "Reviewer_Score", 8, two_class=True)


def product_review_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three-class labels and 10-long id sequences of the product reviews, split
    85/8/7; the word index and the three parts are written as tables."""
    out_dir = out_dir or job_dir(spark, "product_review_sequences")
    rows, index = product_sequence_rows(spark, data_dir)
    _write_sequence_tables(rows, index, "Id", out_dir)
    return rows.select("Id", "label", "one_hot", "sequence", "split")


def hotel_review_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels and 8-long id sequences with two-class targets of the hotel
    reviews, split 85/8/7; the word index and the three parts are written."""
    out_dir = out_dir or job_dir(spark, "hotel_review_sequences")
    rows, index = hotel_sequence_rows(spark, data_dir)
    _write_sequence_tables(rows, index, "review_id", out_dir)
    return rows.select("review_id", "label", "one_hot", "sequence", "split")


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded product sequences back to words through their word index."""
    rows, index = product_sequence_rows(spark, data_dir)
    return text_ops.decode_ids(rows, "Id", "sequence", index, "words")


def length_histogram(spark: SparkSession, data_dir: str, top: int = 24) -> DataFrame:
    """Encoded lengths (before padding) in unit bins 0..23, 23 also holding 24;
    longer lists left out; empty bins included."""
    p, _ = product_sequence_rows(spark, data_dir)
    h, _ = hotel_sequence_rows(spark, data_dir)
    lengths = p.select(F.lit("product").alias("dataset"), F.size("ids").alias("L")).unionByName(
        h.select(F.lit("hotel").alias("dataset"), F.size("ids").alias("L"))
    )
    counts = (
        lengths.where(F.col("L") <= top)
        .select("dataset", F.least(F.col("L"), F.lit(top - 1)).alias("bin"))
        .groupBy("dataset", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.createDataFrame(
        [(d, b) for d in ("product", "hotel") for b in range(top)], "dataset string, bin int"
    )
    return grid.join(counts, ["dataset", "bin"], "left").select(
        "dataset", "bin", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
