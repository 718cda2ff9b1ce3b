"""Choosing a model's regularisation on its training rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.keys import uniform_draw
from labelflow.operators import features, metrics, models
from labelflow.session import cut_lineage, release


def with_fold(rows: DataFrame, key: str, folds: int, seed) -> DataFrame:
    """``rows`` with ``fold``, 0 to ``folds`` - 1, by a draw on ``(seed, key)`` alone."""
    return rows.withColumn("fold", F.floor(uniform_draw(f"{seed}-fold", key) * folds).cast("int"))


def fold_vocabularies(rows: DataFrame, key: str, tokens: str, folds: int, size: int, min_docs: int) -> list[list[str]]:
    """For each fold the vocabulary of all other folds.

    Terms are counted once, for each fold; the counts of the others are the total less the
    fold's own."""
    counts = features.term_counts(rows.select(F.struct("fold", key).alias("row"), tokens), "row", tokens)
    by_fold = counts.groupBy("term", F.col("row.fold").alias("fold")).agg(F.count("*").alias("docs"), F.sum("count").alias("total"))
    stats = by_fold.groupBy("term").pivot("fold", list(range(folds))).agg(F.sum("docs").alias("docs"), F.sum("total").alias("total"))
    stats = cut_lineage(stats.na.fill(0), "fold_terms")
    every = lambda name: reduce(lambda a, b: a + b, [F.col(f"{k}_{name}") for k in range(folds)])
    out = []
    for k in range(folds):
        others = stats.select("term", *[(every(c) - F.col(f"{k}_{c}")).alias(c) for c in ("docs", "total")])
        out.append([r["term"] for r in features.top_terms(others, size, min_docs).orderBy("term_index").collect()])
    release(stats)
    return out


def cross_validated_f1(
    train: DataFrame, stages: DataFrame, params: DataFrame, recipe: str, values: Sequence[float], folds: int = 3, seed=13,
    key: str = "id", draw_key: str = "row_id", label: str = "label", vocab_size: int = 10_000, min_docs: int = 5,
) -> DataFrame:
    """``reg_param``, ``mean_f1`` and ``chosen`` for each regularisation strength in ``values``.

    Each fold is scored by a model, vocabulary included, of the other folds; ``mean_f1`` is the
    plain mean of the folds' support-weighted F1.  The highest is chosen, and of equal ones
    the larger strength.  The recipe's features are counts over a vocabulary.
    """
    steps, settings = models.recipe_config(stages, params, recipe)
    *before, counting = steps
    if counting["stage"] != "vectorizer":
        raise ValueError(f"recipe {recipe!r} does not end in counts over a vocabulary")
    words = PipelineModel([models.feature_stage(s) for s in before]).transform(with_fold(train, draw_key, folds, seed))
    words = cut_lineage(words.select(key, label, "fold", counting["input_col"]), "fold_words")
    scored = []
    for fold, terms in enumerate(fold_vocabularies(words, key, counting["input_col"], folds, vocab_size, min_docs)):
        counter = CountVectorizerModel.from_vocabulary(terms or [""], inputCol=counting["input_col"], outputCol=counting["output_col"])
        counted = cut_lineage(counter.transform(words).select(key, label, "fold", counting["output_col"]), "fold_counts")
        for value in values:
            classifier = models.classifier_for(recipe, settings | {"regParam": value}, counting["output_col"], label)
            found = classifier.fit(counted.where(F.col("fold") != fold)).transform(counted.where(F.col("fold") == fold))
            scored.append(found.select(F.concat_ws("|", F.lit(value), F.lit(fold)).alias("run"), label, "prediction"))
    f1 = metrics.run_summaries(metrics.confusion(reduce(DataFrame.union, scored), "run", label, "prediction"))
    by_value = f1.groupBy(F.split("run_id", r"\|")[0].cast("double").alias("reg_param")).agg(F.avg("weighted_f1").alias("mean_f1"))
    rows = [tuple(r) for r in by_value.collect()]
    best = max(rows, key=lambda r: (r[1], r[0]))
    return train.sparkSession.createDataFrame([(*r, r == best) for r in rows], "reg_param double, mean_f1 double, chosen boolean")


def regularisation_by_loss(
    train: DataFrame, classifier: LogisticRegression, values: Sequence[float], key: str, share: float = 0.2, seed=13
) -> float:
    """The strength in ``values`` with the lowest mean log loss on a ``share`` of the training rows.

    Those rows are drawn by ``key`` and left out of the trial fits.  Of equal losses, and where no
    row is drawn, the largest strength is taken.
    """
    label = classifier.getLabelCol()
    drawn = train.withColumn("_checked", uniform_draw(f"{seed}-loss", key) < share)
    loss = metrics.clipped_log_loss(vector_to_array("probability"), F.col(label).cast("int"))
    losses = []
    for value in sorted(values, reverse=True):
        model = classifier.copy({classifier.regParam: value}).fit(drawn.where("not _checked"))
        found = model.transform(drawn.where("_checked")).agg(F.avg(loss)).first()[0]
        losses.append((float("inf") if found is None else found, value))
    return min(losses, key=lambda x: x[0])[1]
