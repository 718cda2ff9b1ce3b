"""A text-quality classifier made of readable rules.

Shallow trees are grown on text statistics, every path of a tree becomes a rule (a
conjunction of thresholds), and a logistic regression with a lasso penalty keeps the
few rules that matter.  The result is a single Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.rules import text_statistics
from labelflow.session import cut_lineage

FEATURES = (
    "n_words", "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_word_ratio",
    "distinct_word_ratio", "capital_ratio",
)
TRAINING_ROWS = 200_000
Rule = tuple[tuple[str, str, float], ...]


def _paths(node, features: Sequence[str], held: Rule = ()) -> list[Rule]:
    """Rules for every node below ``node`` of a fitted tree."""
    found = [held] if held else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, at = features[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), features, (*held, (name, "<=", at)))
        found += _paths(node.rightChild(), features, (*held, (name, ">", at)))
    return found


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, sign, at in rule:
        out = out & (F.col(name) <= at if sign == "<=" else F.col(name) > at)
    return out.cast("double")


def fit_rules(rows: DataFrame, label: str = "label", features: Sequence[str] = FEATURES, penalty: float = 0.001) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and weighted rules for rows with non-null ``features`` and a 0/1
    ``label``.  With one class only, there are no rules and the intercept decides."""
    n, ones = rows.agg(F.count("*"), F.sum(label)).first()
    if not n or ones in (0, n):
        return (0.0 if not n else 4.0 if ones else -4.0), []
    vectors = VectorAssembler(inputCols=list(features), outputCol="vector").transform(rows)
    forest = RandomForestClassifier(featuresCol="vector", labelCol=label, numTrees=20, maxDepth=3, seed=7).fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _paths(tree._call_java("rootNode"), features)))
    if not rules:
        return 0.0, []
    held = rows.select(F.col(label), F.array(*map(_holds, rules)).alias("held"))
    from pyspark.ml.functions import array_to_vector

    model = LogisticRegression(featuresCol="rules", labelCol=label, elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        held.select(label, array_to_vector("held").alias("rules"))
    )
    return model.intercept, [(float(w), r) for w, r in zip(model.coefficients, rules, strict=True) if w]


def score(intercept: float, rules: list[tuple[float, Rule]]) -> Column:
    """The probability of label 1 as an expression over the statistics."""
    total = F.lit(intercept)
    for weight, rule in rules:
        total = total + weight * _holds(rule)
    return 1 / (1 + F.exp(-total))


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the classifier's inputs; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    named = docs.select(F.col(id_col), text_statistics(text).alias("s"), (capitals / F.greatest(F.length(text), F.lit(1))).alias("capital_ratio"))
    return named.select(id_col, "capital_ratio", *[F.col(f"s.{c}").alias(c) for c in FEATURES if c != "capital_ratio"])


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.3, training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """One row per input row: ``id_col``, ``held_out``, ``score`` and ``predicted``.

    A fifth of the ids, by checksum, is held out and never trained on; rows without an
    id are held out.  Training uses about ``training_rows`` labelled rows at most,
    chosen by hash.  Ids with contradicting labels count by their mean.
    """
    rows = cut_lineage(statistics(docs, id_col, text_col), "statistics")
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5, F.lit(0)) == 0
    known = labels.groupBy(id_col).agg(F.round(F.avg(label_col)).cast("double").alias("label")).where("label is not null")
    known = known.where(~held_out)
    share = min(1.0, training_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    intercept, rules = fit_rules(cut_lineage(rows.join(known, id_col), "training"))
    out = rows.select(id_col, held_out.alias("held_out"), score(intercept, rules).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
