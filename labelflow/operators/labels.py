"""Label derivation: thresholds, median bands, one-hot lists, class indices and
file-name labels.  All are column expressions over the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.numbering import dense_number


def threshold_label(rating, t: float = 4) -> Column:
    """0 when the rating is below ``t``, else 1; a null rating is not below ``t``
    and so gets 1."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r < F.lit(t), F.lit(0)).otherwise(F.lit(1)).cast("int")


def median_band(score, m) -> Column:
    """'negative' below ``m``, 'neutral' equal, 'positive' above; null score gives null."""
    s = F.col(score) if isinstance(score, str) else score
    m = F.lit(m) if not isinstance(m, Column) else m
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < m, F.lit("negative"))
        .when(s == m, F.lit("neutral"))
        .otherwise(F.lit("positive"))
    )


def one_hot(label, classes: Sequence[str], other_index: int | None = None) -> Column:
    """An int list with 1 at the position of ``label`` in ``classes``.  With
    ``other_index`` every label not in ``classes`` (null included) puts its 1
    there; without it a null label gives a null list."""
    lab = F.col(label) if isinstance(label, str) else label
    if other_index is None:
        arr = F.array(*[(lab == F.lit(c)).cast("int") for c in classes])
        return F.when(lab.isNull(), F.lit(None)).otherwise(arr)
    hits = []
    known = F.coalesce(lab.isin(list(classes)), F.lit(False))
    for i, c in enumerate(classes):
        hit = F.coalesce(lab == F.lit(c), F.lit(False))
        if i == other_index:
            hit = hit | ~known
        hits.append(hit.cast("int"))
    return F.array(*hits)


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def name_label(name, words: Sequence[tuple[str, str]] = (("cat", "cats"), ("dog", "dogs"))) -> Column:
    """The label of the first word (case-sensitive substring) found in ``name``,
    else null."""
    n = F.col(name) if isinstance(name, str) else name
    expr = None
    for word, label in words:
        cond = n.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def text_sorted_index(df: DataFrame, value_col: str, name_col: str = "class_name", out: str = "class_index") -> DataFrame:
    """Distinct non-null values numbered 0..K-1 in the order of their decimal
    text (so '10' precedes '9'), as folder-labelled image sets number classes."""
    names = (
        df.where(F.col(value_col).isNotNull())
        .select(value_col)
        .distinct()
        .withColumn(name_col, F.col(value_col).cast("string"))
    )
    numbered = dense_number(names, [F.col(name_col), F.col(value_col)], out, start=0)
    return numbered.select(name_col, value_col, F.col(out).cast("int").alias(out))
