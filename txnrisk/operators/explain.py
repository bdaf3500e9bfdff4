"""Why a forest suspects a transaction: what each feature adds to its fraud probability.

At every split on a row's way through a tree, the share of fraud among the
training rows changes from that of the node to that of the child taken. The
change is credited to the split's feature. Averaged over the trees, the share
at the roots and all credits add up to the forest's fraud probability.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import model as ML
from txnrisk.schemas import NUMERIC_FEATURES

#: The numeric features, then the transaction type for all slots of its one-hot block.
REASONS = (*NUMERIC_FEATURES, "transaction_type")


@dataclasses.dataclass
class Trees:
    """All nodes of a forest in arrays; children are places in them, -1 at a leaf."""

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    #: Rows go left up to this value, or for a category if its bit is set.
    threshold: np.ndarray
    categories: np.ndarray
    fraud_share: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Trees:
        """From a saved pipeline whose last stage is a forest. Its size is the model's, whatever the data's."""
        nodes = (spark.read.parquet(f"{path}/stages/*RandomForestClassifier*/data").select("treeID", "nodeData.*")
                 .orderBy("treeID", "id").collect())
        place = {(n.treeID, n.id): i for i, n in enumerate(nodes)}
        child = lambda name: np.array([place.get((n.treeID, n[name]), -1) for n in nodes])
        splits = [n.split for n in nodes]
        ordered = [s.numCategories < 0 and len(s.leftCategoriesOrThreshold) > 0 for s in splits]
        return cls(np.array([i for i, n in enumerate(nodes) if n.id == 0]), child("leftChild"), child("rightChild"),
                   np.array([s.featureIndex for s in splits]),
                   np.array([s.leftCategoriesOrThreshold[0] if o else np.nan for s, o in zip(splits, ordered)]),
                   np.array([0 if o else sum(1 << int(c) for c in s.leftCategoriesOrThreshold) for s, o in zip(splits, ordered)], np.int64),
                   np.array([n.impurityStats[1] / sum(n.impurityStats) for n in nodes]))

    def credits(self, rows: np.ndarray) -> np.ndarray:
        """What each of the REASONS adds to the fraud probability of each row of features."""
        found = np.zeros((len(rows), len(REASONS)))
        for root in self.roots:
            at, node = np.arange(len(rows)), np.full(len(rows), root)
            while len(at := at[self.left[node] >= 0]):
                node = node[self.left[node] >= 0]
                value, limit = rows[at, self.feature[node]], self.threshold[node]
                bit = np.left_shift(1, np.where(np.isnan(limit), value, 0).astype(np.int64))
                goes_left = np.where(np.isnan(limit), (self.categories[node] & bit) != 0, value <= limit)
                after = np.where(goes_left, self.left[node], self.right[node])
                found[at, np.minimum(self.feature[node], len(REASONS) - 1)] += self.fraud_share[after] - self.fraud_share[node]
                node = after
        return found / len(self.roots)


def explain_scores(model: PipelineModel, trees: Trees, rows: DataFrame) -> DataFrame:
    """Fraud probability of each row, the forest's base, what each feature adds, and the feature that adds most.

    ``trees`` are those of ``model``. Rows that the model cannot score are left out.
    """
    names = [f"by_{r}" for r in REASONS]
    base = float(trees.fraud_share[trees.roots].mean())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("values")
            found = trees.credits(values.flatten().to_numpy().reshape(len(values), -1)) if len(values) else np.zeros((0, len(names)))
            main = pa.array(REASONS).take(pa.array(found.argmax(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.full(len(values), base)), *map(pa.array, found.T.copy()), main],
                ["transaction_id", "timestamp", "fraud_probability", "base_probability", *names, "main_reason"])

    scored = ML.score_transactions(model, rows).select(
        "transaction_id", "timestamp", "fraud_probability", vector_to_array("features").alias("values"))
    return scored.mapInArrow(run, "transaction_id string, timestamp timestamp, fraud_probability double, base_probability double, "
                             + "".join(f"{n} double, " for n in names) + "main_reason string")
