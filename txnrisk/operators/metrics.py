"""Classifier metrics as DataFrame aggregations.

Weighted precision, recall and F1 come from the confusion counts, a table of
at most (classes x classes) rows. The exact ROC AUC counts, for every
positive, the negatives scored below it (ties counting one half); the running
count over scores is split into equal-depth score buckets so no task ever
holds more than one bucket of distinct scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from txnrisk.session import cut_lineage

METRIC_SCHEMA = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])


def confusion_counts(preds: DataFrame, label: str = "fraud_label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted class), labelled rows only."""
    return (preds.filter(F.col(label).isNotNull())
            .groupBy(F.col(label).cast("double").alias("label"),
                     F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def _per_class(counts: DataFrame) -> DataFrame:
    """Per true class: n, true positives, rows predicted as it, and N."""
    truth = counts.groupBy("label").agg(
        F.sum("rows").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"))
    predicted = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("p"))
    total = counts.select(F.sum("rows")).scalar()
    return truth.join(predicted, "label", "left").select(
        "label", "n", "tp", F.coalesce("p", F.lit(0)).alias("p"), total.alias("_total"))


def _weighted(counts: DataFrame, per_class_value) -> DataFrame:
    c = _per_class(counts)
    return c.agg(F.sum(F.col("n") / F.col("_total") * per_class_value).alias("value"))


def _precision():
    return F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(0.0)


def _recall():
    return F.col("tp") / F.col("n")


def weighted_precision(counts: DataFrame) -> DataFrame:
    return _weighted(counts, _precision())


def weighted_recall(counts: DataFrame) -> DataFrame:
    return _weighted(counts, _recall())


def weighted_f1(counts: DataFrame) -> DataFrame:
    p, r = _precision(), _recall()
    return _weighted(counts, F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0))


def auc_exact(scored: DataFrame, score: str = "fraud_probability", label: str = "fraud_label",
              buckets: int = 1024) -> DataFrame:
    """Exact tie-averaged ROC AUC, one row; NULL when a class is empty.

    Rows are reduced to (score, positives, negatives). Distinct scores are cut
    into ``buckets`` equal-depth ranges; the negatives below each score are
    the negatives of earlier buckets (a running total over at most
    ``buckets`` numbers) plus earlier scores of its own bucket (a window per
    bucket). The pair count is summed as an exact integer before the one
    final division.
    """
    d = (scored.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
         .groupBy(F.col(score).cast("double").alias("s"))
         .agg(F.sum((F.col(label) == 1).cast("long")).alias("pos"),
              F.sum((F.col(label) == 0).cast("long")).alias("neg")))
    d = cut_lineage(d)
    fractions = [i / buckets for i in range(1, buckets)]
    # At most ``buckets - 1`` numbers reach the driver, however large the data.
    row = d.select(F.percentile_approx("s", fractions, 10 * buckets).alias("q")).first()
    edges = sorted({x for x in row["q"] or [] if math.isfinite(x)})
    if edges:
        cut = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="s", outputCol="b", handleInvalid="keep")
        d = cut.transform(d).withColumn("b", F.col("b").cast("int"))
    else:
        d = d.withColumn("b", F.lit(0))
    # Negatives per bucket: at most ``buckets`` numbers; their running total
    # becomes a literal lookup, so no window spans all buckets.
    per_bucket = {r["b"]: r["bneg"] for r in
                  d.groupBy("b").agg(F.sum("neg").alias("bneg")).collect()}
    offsets, run = [], 0
    for b in range(max(per_bucket, default=-1) + 1):
        offsets.append(run)
        run += per_bucket.get(b, 0)
    nb = F.element_at(F.array(*[F.lit(int(o)) for o in offsets or [0]]), F.col("b") + 1)
    within = d.select("b", "s", "pos", "neg", F.coalesce(F.sum("neg").over(
        Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("nw"))
    pairs = within.withColumn("nb", nb.cast("long")).select(
        "pos", "neg",
        (F.col("pos").cast("decimal(38,0)") * (2 * (F.col("nb") + F.col("nw")) + F.col("neg"))
         .cast("decimal(38,0)")).alias("twice_pairs"))
    agg = pairs.agg(F.sum("twice_pairs").alias("t"), F.sum("pos").alias("P"),
                    F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("t").cast("double")
                             / (F.lit(2.0) * F.col("P").cast("double") * F.col("N").cast("double")))
                      .alias("value"))


def auc_binned(scored: DataFrame, score: str = "fraud_probability", label: str = "fraud_label",
               bins: int = 1000) -> DataFrame:
    """ROC AUC as Spark's evaluator computes it by default: the curve is
    reduced to at most ``bins`` points. Equal to the exact AUC when there are
    at most ``bins`` distinct scores. One row."""
    data = (scored.filter(F.col(label).isin(0, 1) & F.col(score).isNotNull())
            .select(F.col(score).cast("double").alias("raw"),
                    F.col(label).cast("double").alias("label")))
    spark = scored.sparkSession
    # Undefined, so NULL, unless both classes occur.
    value = None
    if data.select("label").distinct().count() == 2:
        value = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                              metricName="areaUnderROC", numBins=bins).evaluate(data)
    return spark.createDataFrame([(value,)], StructType([StructField("value", DoubleType())]))


def auc_roc(scored: DataFrame, bins: int = 1000, score: str = "fraud_probability",
            label: str = "fraud_label") -> DataFrame:
    """ROC AUC: binned to ``bins`` curve points as Spark's evaluator does by
    default, or exact (ties averaged) with ``bins=0``."""
    if bins == 0:
        return auc_exact(scored, score, label)
    return auc_binned(scored, score, label, bins)


def _value_or_null(fn: Callable[[], DataFrame]) -> float | None:
    try:
        row = fn().first()
        return None if row is None else row["value"]
    except Exception:
        return None


def evaluate_scores(scored: DataFrame, label: str = "fraud_label", prediction: str = "prediction",
                    score: str = "fraud_probability") -> DataFrame:
    """weightedPrecision, weightedRecall, f1 and areaUnderROC as rows; a metric
    that fails is NULL and does not stop the others."""
    counts = confusion_counts(scored, label, prediction).cache()
    values = [
        ("weightedPrecision", _value_or_null(lambda: weighted_precision(counts))),
        ("weightedRecall", _value_or_null(lambda: weighted_recall(counts))),
        ("f1", _value_or_null(lambda: weighted_f1(counts))),
        ("areaUnderROC", _value_or_null(lambda: auc_exact(scored, score, label))),
    ]
    counts.unpersist()
    return scored.sparkSession.createDataFrame(values, METRIC_SCHEMA)
