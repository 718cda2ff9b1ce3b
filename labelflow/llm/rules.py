"""Quality rules: one Spark projection compiled from a threshold table.

Every statistic is a built-in expression, so the check runs inside the scan's own
stage: no user function, no shuffle, one pass over the text.  A null text counts as
empty and fails the length rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not this are or from at which "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur "
    "que el y los se del las por con no una su para es al lo como"
).split()

# (statistic, lowest allowed, highest allowed); None leaves that side open.
BASE_THRESHOLDS = (
    ("n_words", 20, None),
    ("repeat_word_ratio", None, 0.3),
)
THRESHOLDS = (
    ("mean_word_chars", 2.0, 25.0),
    ("symbol_ratio", None, 0.3),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` reads it
    inside a lambda (a plain reference would be computed again per element)."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""

    def covered(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        starts = F.filter(
            F.transform(ordered, lambda x, i: F.when(same(x, i), x["at"])), lambda at: at.isNotNull()
        )
        return let(
            F.sort_array(starts),
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    unique = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(unique, F.lit(0).cast("long")).otherwise(let(ordered, covered))


def text_statistics(text: Column) -> Column:
    """A struct of counts and ratios over the whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE, "") != "")

    def counts(w: Column) -> Column:
        n = F.size(w)
        starts = F.when(n >= WINDOW, F.sequence(F.lit(1), n - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
        return F.struct(
            n.cast("long").alias("n_words"),
            F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(full_lines, lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")
            )).alias("lines"),
            let(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW))), _words_in_repeats).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    def ratios(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols")],
            c["lines"]["dup"].alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            (c["word_chars"] / n).alias("mean_word_chars"),
            (c["n_symbols"] / n).alias("symbol_ratio"),
            (c["n_stop_words"] / n).alias("stop_word_ratio"),
            (c["lines"]["dup"] / F.greatest(c["lines"]["n"], F.lit(1))).alias("dup_line_ratio"),
            (c["n_repeat_words"] / n).alias("repeat_word_ratio"),
            (c["n_distinct_words"] / n).alias("distinct_word_ratio"),
        )

    return let(let(words, counts), ratios)


def within(stats: Column, thresholds: Sequence[tuple]) -> Column:
    """True where every statistic lies inside its row of the threshold table."""
    held = F.lit(True)
    for name, low, high in thresholds:
        if low is not None:
            held = held & (stats[name] >= low)
        if high is not None:
            held = held & (stats[name] <= high)
    return held


def apply_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    base: Sequence[tuple] = BASE_THRESHOLDS,
    thresholds: Sequence[tuple] = THRESHOLDS,
) -> DataFrame:
    """One row per input row: ``id_col``, the statistics, ``base_failed`` and
    ``kept``.  Other input columns are not read.  Repeated rows are judged alike."""
    stats = docs.select(F.col(id_col), text_statistics(F.col(text_col)).alias("s"))
    base_held = within(F.col("s"), base)
    return stats.select(
        id_col, "s.*", (~base_held).alias("base_failed"), (base_held & within(F.col("s"), thresholds)).alias("kept")
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The input rows, all columns, that pass both threshold tables."""
    both = (*BASE_THRESHOLDS, *THRESHOLDS)
    return docs.where(let(text_statistics(docs[text_col]), lambda s: within(s, both)))
