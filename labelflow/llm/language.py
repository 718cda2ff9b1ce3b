"""Page language from several kinds of evidence.

Four sources are combined by Bayes' rule: the text, under a byte-trigram model learnt
from labelled documents; the language that the markup declares; the last part of the
host name; and what the host's other pages are written in.  A host with few pages
falls back on its suffix, and a rare suffix on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.session import cut_lineage

BUCKETS = 8192
TEXT_WEIGHT = 60
PRIOR_PAGES = 5.0
# What is never closed hides the rest of the page, so each page is read once, however broken.
_HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"


def _trigrams(text: bytes) -> np.ndarray:
    """Counts of the text's byte trigrams, hashed into buckets."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(BUCKETS, np.int64)
    return np.bincount(((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def trigram_model(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram bucket in each of them.

    Counts cover all rows; each task sums its own before the shuffle.  The driver gets
    one row of counts for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(c).to_pylist() for c in (0, 1)), strict=True):
                total[lang] = total.get(lang, 0) + _trigrams(text.encode())
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(set(counts["lang"]))
    table = np.full((len(langs), BUCKETS), 0.5)
    table[[langs.index(x) for x in counts["lang"]], counts["bucket"].astype(int)] += counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(1, keepdims=True))


def _normal(scores: Column) -> Column:
    """Probabilities from an array of log scores."""
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def page_languages(
    pages: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per input row: ``id_col``, ``url_col``, ``lang``, ``probability``, and the
    evidence: ``text_lang``, ``declared``, ``suffix`` and ``host``.

    Evidence that is missing, as for null or empty pages and urls, leaves the decision
    to the rest.  A page does not count in its own host's prior.  With no known
    language, ``lang`` is null.
    """
    langs, table = model
    types = pages.select(id_col, url_col).schema.simpleString()[7:-1]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for html in batch.column(3):
                n = _trigrams(_HIDDEN.sub(" ", html.as_py() or "").encode())
                scores.append((table @ n * min(1.0, TEXT_WEIGHT / max(n.sum(), 1))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.list_(pa.float64()))], [id_col, url_col, "declared", "text"])

    declared = F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), _DECLARED, 1))
    known = F.when(declared.isin(langs), declared).otherwise("") if langs else F.lit("")
    read = pages.select(id_col, url_col, known.alias("declared"), html_col).mapInArrow(weigh, f"{types}, declared string, text array<double>")
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    read = read.withColumn("host", host).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1))
    if not langs:
        return read.select(id_col, url_col, *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"))], "declared", "suffix", "host")
    read = cut_lineage(read.withColumn("own", _normal(F.col("text"))), "evidence")

    own = [F.col("own")[k] for k in range(len(langs))]

    everywhere = read.agg(*[F.sum(x) for x in own]).first()
    joined = read.withColumn("n_all", F.array(*[F.lit(float(n or 0)) for n in everywhere]))
    for key in ("declared", "suffix", "host"):
        joined = joined.join(read.groupBy(key).agg(F.array(*[F.sum(x) for x in own]).alias(f"n_{key}")), key)

    def share(counts: str, fallback: Column) -> Column:
        """Languages of the other pages in a group, smoothed with the wider group's."""
        rest = F.zip_with(counts, "own", lambda n, x: F.greatest(n - x, F.lit(0.0)))
        total = F.aggregate(rest, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(rest, fallback, lambda n, p: (n + PRIOR_PAGES * p) / (total + PRIOR_PAGES))

    even = F.array(*[F.lit(1 / len(langs))] * len(langs))
    joined = joined.withColumn("p_all", share("n_all", even))
    joined = joined.withColumn("p_suffix", share("n_suffix", F.col("p_all")))
    joined = joined.withColumn("p_host", share("n_host", F.col("p_suffix")))
    # How much likelier each language is among pages that declare the same.
    joined = joined.withColumn("lift", F.zip_with(share("n_declared", F.col("p_all")), "p_all", lambda p, q: p / q))
    prior = F.zip_with("p_host", "lift", lambda p, q: F.log(p) + F.log(q))
    joined = joined.withColumn("p", _normal(F.zip_with("text", prior, lambda a, b: a + b)))
    names = F.array(*map(F.lit, langs))
    best = lambda p: names[(F.array_position(p, F.array_max(p)) - 1).cast("int")]
    return joined.select(
        id_col, url_col, best(F.col("p")).alias("lang"), F.array_max("p").alias("probability"), best(F.col("own")).alias("text_lang"),
        "declared", "suffix", "host",
    )
