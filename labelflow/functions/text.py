"""Text column expressions: cleaning, word filtering, placeholders, padding.

All are built-in Spark SQL expressions (JVM-side, codegen-friendly); lambdas run
over arrays inside the row, never through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelflow.functions.wordlists import (
    ASCII_PUNCTUATION,
    ENGLISH_STOP_WORDS_179,
    HOTEL_PLACEHOLDERS,
    VOCAB_FILTER_CHARS,
)

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = " \\t\\n\\x0B\\f\\r"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_review_text(c) -> Column:
    """Bag-of-words cleaning: lower-case; drop a leading ``rt ``; drop each
    ``http://`` / ``https://`` that text follows, with all of it up to white space; drop every
    character that is not an ASCII letter, digit or white space.  No trimming,
    so double spaces survive and accented letters vanish."""
    x = F.lower(_c(c))
    x = F.regexp_replace(x, "^rt ", "")
    x = F.regexp_replace(x, f"https?://[^{_WS}]+", "")
    return F.regexp_replace(x, f"[^a-zA-Z0-9{_WS}]", "")


def concat_fields(a, b) -> Column:
    """``a + ' ' + b``, null when either side is null (``concat`` semantics)."""
    return F.concat(_c(a), F.lit(" "), _c(b))


def strip_placeholders(c, phrases: Sequence[str] = HOTEL_PLACEHOLDERS) -> Column:
    """Delete every literal, case-sensitive occurrence of each phrase, in order."""
    x = _c(c)
    for p in phrases:
        x = F.replace(x, F.lit(p), F.lit(""))
    return x


def filter_words(c, stop_words: Sequence[str] = ENGLISH_STOP_WORDS_179) -> Column:
    """Lower-case, split on single spaces, strip ASCII punctuation from both ends
    of each word, then drop words with a digit, stop words and empty words.
    Order and repeats are kept; a null text gives null."""
    words = F.split(F.lower(_c(c)), " ", -1)
    stripped = F.transform(words, lambda w: F.btrim(w, F.lit(ASCII_PUNCTUATION)))
    stops = list(stop_words)
    return F.filter(
        stripped,
        lambda w: (w != F.lit("")) & ~w.rlike("[0-9]") & ~w.isin(stops),
    )


def vocabulary_words(c) -> Column:
    """Words as the vocabulary builder sees them: punctuation other than the
    apostrophe, tab and line feed become spaces; lower-case; split on spaces;
    empty words dropped."""
    spaced = F.translate(_c(c), VOCAB_FILTER_CHARS, " " * len(VOCAB_FILTER_CHARS))
    return F.filter(F.split(F.lower(spaced), " ", -1), lambda w: w != F.lit(""))


def space_words(c) -> Column:
    """Split on single spaces and drop empty words."""
    return F.filter(F.split(_c(c), " ", -1), lambda w: w != F.lit(""))


def pad_left(c, length: int, value: int = 0) -> Column:
    """Keep the first ``length`` items and left-pad with ``value`` to ``length``."""
    a = _c(c)
    pad = F.array_repeat(F.lit(value), F.greatest(F.lit(length) - F.size(a), F.lit(0)))
    return F.concat(pad, F.slice(a, 1, length))
