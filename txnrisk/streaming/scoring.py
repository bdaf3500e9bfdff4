"""Alert scoring of transactions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.alerts import ALERT_THRESHOLD, project_scores, select_alerts
from txnrisk.operators.features import build_features
from txnrisk.operators.model import score_transactions
from txnrisk.plans.modeling import load_or_train
from txnrisk.schemas import SCORES_SCHEMA
from txnrisk.session import work_root
from txnrisk.streaming.derived import follow_silver


def stream_score_alerts(spark: SparkSession, folder: str, root: str | None = None,
                        min_probability: float = ALERT_THRESHOLD,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts of all transactions so far, scored with the saved model.

    Scores are kept for every row, so an alert also goes when late rows change
    its features.
    """
    model = load_or_train(spark, folder)
    scores = follow_silver(spark, folder, root or work_root(spark, folder, "streams"), "stream_scores",
                           lambda silver: project_scores(score_transactions(model, build_features(silver))),
                           look_back=True, max_files_per_trigger=max_files_per_trigger)
    return select_alerts(scores if scores is not None else spark.createDataFrame([], SCORES_SCHEMA), min_probability)
