"""Fraud classifier: category index, one-hot block, feature vector, forest.

All stages are Spark ML estimators, so fitting and scoring run on the
executors; only the category vocabulary and the fitted trees live in the
driver, and both are bounded by model size, not by data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.scores import positive_probability
from txnrisk.operators.metrics import METRIC_SCHEMA
from txnrisk.schemas import NUMERIC_FEATURES

LABEL = "fraud_label"
TYPE_KEY = "tx_type_key"
TYPE_INDEX = "tx_type_idx"
TYPE_VECTOR = "tx_type_vec"
# The empty category is kept as a category of its own, but a one-hot slot
# cannot be named by the empty string; it is indexed under this key, which no
# real text contains and which sorts where the empty string does.
EMPTY_KEY = "\u0000"
BINS = 32
WEIGHT = "row_weight"
# Features with more values than a forest has bins.
CONTINUOUS = ("amount", "tx_velocity", "card_merchant_dist")
INPUTS = ("transaction_type", *NUMERIC_FEATURES, LABEL)
CELL = tuple(f"{c}_bin" if c in CONTINUOUS else c for c in NUMERIC_FEATURES)


def category_key(col: str = "transaction_type", out: str = TYPE_KEY) -> SQLTransformer:
    """Copy the category, with the empty string replaced by ``EMPTY_KEY``."""
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN `{col}` = '' THEN char(0) ELSE `{col}` END AS `{out}` FROM __THIS__"))


def label_name(key: str) -> str:
    return "" if key == EMPTY_KEY else key


def index_category(col: str = TYPE_KEY, out: str = TYPE_INDEX) -> StringIndexer:
    """Categories numbered by falling frequency, ties alphabetical; unseen and
    NULL values get the next index."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def one_hot(col: str = TYPE_INDEX, out: str = TYPE_VECTOR) -> OneHotEncoder:
    """One slot per known category; the unseen bucket is the dropped last slot."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True)


def assemble_features(cols: Sequence[str] = (*NUMERIC_FEATURES, TYPE_VECTOR),
                      out: str = "features") -> VectorAssembler:
    """Seven numeric features then the one-hot block; rows with a NULL or NaN
    input are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip")


def forest(num_trees: int = 30, max_depth: int = 8, seed: int = 42,
           label: str = LABEL) -> RandomForestClassifier:
    """Binary random forest: gini impurity, 32 bins, bootstrap, default subsets."""
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed, impurity="gini", maxBins=BINS)


def train_forest(df: DataFrame, num_trees: int = 30, max_depth: int = 8, seed: int = 42,
                 label: str = LABEL):
    """Fit the forest alone on rows that already carry a ``features`` vector."""
    return forest(num_trees, max_depth, seed, label).fit(stable_layout(df))


def encoding_pipeline() -> Pipeline:
    return Pipeline(stages=[category_key(), index_category(), one_hot(), assemble_features()])


def fit_encoding(df: DataFrame) -> PipelineModel:
    return encoding_pipeline().fit(df)


def fit_cells(df: DataFrame, rows_each: float) -> tuple[PipelineModel, DataFrame]:
    """(encoding, training vectors with their weight) for more rows than can be fitted one by one.

    A forest tells values apart by bin only, so rows that agree in every bin,
    type and label are one cell to it. Each cell is counted and given as equal
    parts of at most ``rows_each`` rows, which the bootstrap draws one by one.
    The weights add up to the number of rows without a missing feature.
    """
    bins = QuantileDiscretizer(numBuckets=BINS, inputCols=list(CONTINUOUS), outputCols=[f"{c}_bin" for c in CONTINUOUS],
                               handleInvalid="skip")
    encoding = Pipeline(stages=[category_key(), index_category(), bins, one_hot(), assemble_features((*CELL, TYPE_VECTOR))]).fit(df)
    binned, vectors = PipelineModel(encoding.stages[:3]), PipelineModel(encoding.stages[3:])
    cells = binned.transform(df).groupBy(*CELL, TYPE_INDEX, LABEL).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.ceil(F.col("_n") / rows_each)
    split = vectors.transform(cells).select(
        *CELL, TYPE_INDEX, F.col(LABEL).cast("double").alias(LABEL), "features", (F.col("_n") / parts).alias(WEIGHT),
        F.explode(F.sequence(F.lit(1), parts.cast("int"))).alias("_part"))
    return encoding, split


def stable_layout(df: DataFrame, keys: Sequence[str] = ("transaction_id", "timestamp"),
                  rows_per_partition: int = 100_000) -> DataFrame:
    """Deterministic partitioning for fitting.

    Forest bootstraps are drawn per partition, so the same rows must land in
    the same partitions in the same order for the seed to fix the trees. The
    partition count follows the row count, so it grows with the data. A task
    keeps its rows with their draws for every tree in memory, a few hundred
    bytes each, and every level of the trees passes over them.
    """
    n = max(1, math.ceil(df.count() / rows_per_partition))
    cols = list(keys) + [c for c in df.columns if c not in keys]
    return df.repartition(n, *keys).sortWithinPartitions(*cols)


def fit_pipeline(train: DataFrame, num_trees: int = 30, max_depth: int = 8, seed: int = 42,
                 numeric: Sequence[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit index, one-hot, assembler and forest on the training rows only."""
    stages = [category_key(), index_category(), one_hot(), assemble_features((*numeric, TYPE_VECTOR)),
              forest(num_trees, max_depth, seed)]
    return Pipeline(stages=stages).fit(stable_layout(train))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_transactions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Model output plus ``fraud_probability`` (class-1 share of the votes).

    ``prediction`` is 1.0 when the class-1 probability is above one half.
    Rows with an incomplete feature vector are dropped by the assembler.
    """
    scored = model.transform(df)
    p = positive_probability(F.col("probability"))
    return (scored.withColumn("fraud_probability", p)
            .withColumn("prediction", F.when(F.col("fraud_probability") > 0.5, 1.0).otherwise(0.0)))


def encode_feature_vectors(features: DataFrame, encoding: PipelineModel | None = None) -> DataFrame:
    """Feature rows as arrays of 7 numeric values and the one-hot type block."""
    model = encoding or fit_encoding(features)
    out = model.transform(features)
    return out.select("transaction_id", "timestamp",
                      F.col(TYPE_INDEX).alias("type_index"),
                      vector_to_array(F.col("features")).alias("features"),
                      F.col(LABEL).cast("double").alias("label"))


def _metric(fn) -> float | None:
    try:
        return float(fn())
    except Exception:
        return None


def area_under_roc(preds: DataFrame, label: str = LABEL) -> float | None:
    """Area under the ROC curve of the class-1 raw score; None if it cannot be computed."""
    binary = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                           metricName="areaUnderROC")
    return _metric(lambda: binary.evaluate(preds))


def evaluate_model(preds: DataFrame, label: str = LABEL) -> DataFrame:
    """weightedPrecision, weightedRecall, f1 and areaUnderROC of the class-1
    raw score, computed by Spark's evaluators, one row each; a metric that
    fails is NULL. ``preds`` should be materialised: each metric reads it."""
    rows = preds.filter(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    multi = [(name, MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                                      metricName=name))
             for name in ("weightedPrecision", "weightedRecall", "f1")]
    values = [(name, _metric(lambda e=e: e.evaluate(rows))) for name, e in multi]
    values.append(("areaUnderROC", area_under_roc(rows, label)))
    return preds.sparkSession.createDataFrame(values, METRIC_SCHEMA)


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """Normalised impurity-decrease importance per feature slot, ranked."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    rf = model.stages[-1]
    names = list(NUMERIC_FEATURES) + [f"type={label_name(t)}" for t in indexer.labelsArray[0]]
    imp = rf.featureImportances.toArray().tolist()
    slots = list(zip(names, imp + [0.0] * (len(names) - len(imp))))
    order = sorted(range(len(slots)), key=lambda i: (-slots[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(slots[i][0], float(slots[i][1]), rank[i]) for i in range(len(slots))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
