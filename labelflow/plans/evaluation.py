"""Model evaluation over the scored-rows table, training logs and curve samples.

Every metric works for any run in ``predictions``: exact repeated rows are
counted once, rows without a label are left out, and each run is evaluated on
its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators import metrics
from labelflow.operators.numbering import rank_within_groups
from labelflow.session import read_table


def _scored(spark: SparkSession, data_dir: str, cols=("run_id", "id", "label", "prediction", "probability")) -> DataFrame:
    """Scored rows with a label, exact repeats once.  Repeated rows are exact
    copies, so de-duplicating only the columns a metric reads is the same and
    keeps the unused logits out of the shuffle."""
    rows = read_table(spark, data_dir, "predictions").where(F.col("label").isNotNull())
    return rows.select(*cols).distinct()


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir, ("run_id", "id", "label", "prediction"))
    return metrics.confusion(scored, "run_id", "label", "prediction")


_DEDUP = "(SELECT DISTINCT * FROM predictions) p WHERE label IS NOT NULL"

_TALLIES_SQL = f"""
conf AS (SELECT run_id, label::DOUBLE AS label, prediction, count(*) AS cnt FROM {_DEDUP} GROUP BY ALL),
cls AS (SELECT run_id, label AS cls FROM conf UNION SELECT run_id, prediction FROM conf),
t AS (SELECT cls.run_id, cls.cls,
        coalesce((SELECT sum(cnt) FROM conf c WHERE c.run_id = cls.run_id AND c.label = cls.cls), 0) AS lab,
        coalesce((SELECT sum(cnt) FROM conf c WHERE c.run_id = cls.run_id AND c.prediction = cls.cls), 0) AS prd,
        coalesce((SELECT sum(cnt) FROM conf c WHERE c.run_id = cls.run_id AND c.label = cls.cls AND c.prediction = cls.cls), 0) AS tp
      FROM cls),
m AS (SELECT *, CASE WHEN prd = 0 THEN 0 ELSE tp / prd END AS precision,
                CASE WHEN lab = 0 THEN 0 ELSE tp / lab END AS recall FROM t),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             sum(lab) OVER (PARTITION BY run_id) AS n, sum(tp) OVER (PARTITION BY run_id) AS correct FROM m)
"""


def per_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class of every run."""
    m = metrics.per_class_metrics(_confusion(spark, data_dir))
    return m.select("run_id", "label", "precision", "recall", "f1")


PER_LABEL_METRICS_SQL = f"""
WITH {_TALLIES_SQL}
SELECT run_id, cls AS label, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1 FROM f
"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted fpr, tpr, F1, precision and recall per run."""
    s = metrics.run_summaries(_confusion(spark, data_dir))
    return s.select(
        "run_id", "accuracy", "weighted_fpr", "weighted_tpr", "weighted_f1",
        "weighted_precision", "weighted_recall",
    )


WEIGHTED_METRICS_SQL = f"""
WITH {_TALLIES_SQL}
SELECT run_id, (any_value(correct) / any_value(n))::DOUBLE AS accuracy,
  sum(lab / n * CASE WHEN n - lab = 0 THEN 0 ELSE (prd - tp) / (n - lab) END)::DOUBLE AS weighted_fpr,
  sum(lab / n * recall)::DOUBLE AS weighted_tpr, sum(lab / n * f1)::DOUBLE AS weighted_f1,
  sum(lab / n * precision)::DOUBLE AS weighted_precision, sum(lab / n * recall)::DOUBLE AS weighted_recall
FROM f GROUP BY run_id
"""


def holdout_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 per run: the sentiment job's headline score."""
    s = metrics.run_summaries(_confusion(spark, data_dir))
    return s.select("run_id", "n", "weighted_f1")


HOLDOUT_F1_SQL = f"""
WITH {_TALLIES_SQL}
SELECT run_id, any_value(n)::BIGINT AS n, sum(lab / n * f1)::DOUBLE AS weighted_f1 FROM f GROUP BY run_id
"""


def _binary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    width = scored.groupBy("run_id").agg(F.max(F.size("probability")).alias("k"))
    binary = width.where(F.col("k") == 2).select("run_id")
    return scored.join(binary, "run_id", "left_semi").withColumn(
        "score", F.element_at("probability", 2)
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each binary run's class-1 probability."""
    return metrics.roc_points(_binary(spark, data_dir), "run_id", "label", "score")


_BINARY_SQL = f"""
b AS (SELECT run_id, label, probability[2] AS score FROM {_DEDUP}
      AND run_id IN (SELECT run_id FROM predictions GROUP BY run_id HAVING max(len(probability)) = 2)),
g AS (SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM b GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, row_number() OVER w AS step,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             count(*) OVER (PARTITION BY run_id) AS D
      FROM g WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_CURVE_SQL = f"""
WITH {_BINARY_SQL}
SELECT run_id, step::INTEGER AS step, score AS threshold, cn / N AS fpr, cp / P AS tpr FROM c
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0.0, 0.0 FROM c
UNION ALL SELECT DISTINCT run_id, (D + 1)::INTEGER, NULL, 1.0, 1.0 FROM c
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each binary run's ROC curve (ties in score form one step)."""
    return metrics.roc_area(_binary(spark, data_dir), "run_id", "label", "score")


ROC_AUC_SQL = f"""
WITH {_BINARY_SQL}
SELECT run_id, (sum(neg * (2 * (cp - pos) + pos)) / (2.0 * any_value(P) * any_value(N)))::DOUBLE AS auc
FROM c GROUP BY run_id
"""


def loss_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean clipped cross-entropy of each run's probabilities."""
    scored = _scored(spark, data_dir)
    return scored.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"),
        F.avg(metrics.clipped_log_loss(F.col("probability"), F.col("label"))).alias("loss"),
    )


LOSS_ACCURACY_SQL = f"""
SELECT run_id, count(*)::BIGINT AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       avg(-ln(least(greatest(probability[label + 1], 1e-7), 1 - 1e-7)))::DOUBLE AS loss
FROM {_DEDUP} GROUP BY run_id
"""


def softmax_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities from logits and the first-largest class index."""
    rows = read_table(spark, data_dir, "predictions").select("run_id", "id", "rawPrediction").distinct()
    z = F.col("rawPrediction")
    return rows.select("run_id", "id", metrics.softmax(z).alias("probs"), metrics.first_argmax(z).alias("argmax"))


SOFTMAX_ARGMAX_SQL = """
WITH r AS (SELECT DISTINCT run_id, id, rawPrediction AS z FROM predictions),
e AS (SELECT run_id, id, z, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM r)
SELECT run_id, id, list_transform(e, lambda v: v / list_sum(e)) AS probs,
       (list_position(z, list_max(z)) - 1)::INTEGER AS argmax FROM e
"""


def sigmoid_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logit, its probability and class (exactly one half is class 1)."""
    rows = (
        read_table(spark, data_dir, "predictions")
        .where(F.size("rawPrediction") == 2)
        .select("run_id", "id", "rawPrediction")
        .distinct()
    )
    z = F.element_at("rawPrediction", 2) - F.element_at("rawPrediction", 1)
    p = metrics.sigmoid(z)
    return rows.select(
        "run_id", "id", z.alias("z"), p.alias("p"),
        F.when(p < 0.5, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("cls"),
    )


SIGMOID_THRESHOLD_SQL = """
WITH r AS (SELECT DISTINCT run_id, id, rawPrediction[2] - rawPrediction[1] AS z FROM predictions WHERE len(rawPrediction) = 2)
SELECT run_id, id, z, 1 / (1 + exp(-z)) AS p, CASE WHEN 1 / (1 + exp(-z)) < 0.5 THEN 0 ELSE 1 END::INTEGER AS cls FROM r
"""


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the mean squared distance of y from x² + 2x − 5."""
    pts = read_table(spark, data_dir, "curve_points").where(F.col("y").isNotNull())
    x = F.col("x").cast("double")
    pred = x * x + 2 * x - 5
    return pts.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.pow(F.col("y").cast("double") - pred, 2)).alias("mse"),
    )


MEAN_SQUARED_ERROR_SQL = """
SELECT series_id, count(*)::BIGINT AS n,
       avg(pow(y::DOUBLE - (x::DOUBLE * x::DOUBLE + 2 * x::DOUBLE - 5), 2)) AS mse
FROM curve_points WHERE y IS NOT NULL GROUP BY series_id
"""


def training_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One continuous learning curve per run: steps 1.. ordered by phase
    ('initial' first) then epoch, with the first fine-tuning row marked."""
    logs = read_table(spark, data_dir, "training_history").drop("logged_at").distinct()
    logs = logs.withColumn("_phase_order", F.when(F.col("phase") == "initial", 0).otherwise(1))
    ranked = rank_within_groups(logs, ["run_id"], [F.col("_phase_order"), F.col("epoch"), F.col("phase")], "step")
    first_ft = (
        ranked.where(F.col("phase") == "fine_tune").groupBy("run_id").agg(F.min("step").alias("_ft"))
    )
    return ranked.join(first_ft, "run_id", "left").select(
        "run_id", "phase", "epoch", F.col("step").cast("int"),
        "loss", "accuracy", "val_loss", "val_accuracy",
        F.coalesce(F.col("step") == F.col("_ft"), F.lit(False)).alias("boundary"),
    )


TRAINING_CURVE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT run_id, phase, epoch, loss, accuracy, val_loss, val_accuracy FROM training_history),
s AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY CASE WHEN phase = 'initial' THEN 0 ELSE 1 END, epoch, phase) AS step FROM l)
SELECT run_id, phase, epoch, step::INTEGER AS step, loss, accuracy, val_loss, val_accuracy,
       coalesce(step = (SELECT min(step) FROM s s2 WHERE s2.run_id = s.run_id AND s2.phase = 'fine_tune'), false) AS boundary
FROM s
"""
