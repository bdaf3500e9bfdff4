"""Jobs that score the feature table, live rows, or held-out rows with the saved model."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, data_dir, spark_rows
from txnrisk.operators.alerts import project_scores, select_alerts
from txnrisk.operators.model import score_transactions
from txnrisk.operators.sampling import assign_split
from txnrisk.plans import layers, modeling
from txnrisk.streaming.scoring import stream_score_alerts


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def scored(spark, folder):
    """Every feature row scored by the saved model."""
    model = modeling.load_or_train(spark, folder)
    return project_scores(score_transactions(model, layers.features_frame(spark, folder))).cache()


def test_feature_table_is_scored_once_per_key(spark, folder, scored):
    got = modeling.score_features_table(spark, folder)
    assert_same_bag(spark_rows(got), spark_rows(scored))
    assert got.count() == got.select("transaction_id", "timestamp").distinct().count()


def test_streamed_alerts_equal_batch_alerts(spark, folder, scored):
    limit = scored.agg(F.percentile("fraud_probability", 0.9)).first()[0]
    want = spark_rows(select_alerts(scored, limit))
    assert want
    assert_same_bag(spark_rows(stream_score_alerts(spark, folder, min_probability=limit)), want)


def test_split_first_keeps_keys_apart_and_reports_metrics(spark, folder):
    sides = assign_split(layers.features_frame(spark, folder), (0.8, 0.2), modeling.SEED)
    assert sides.groupBy("transaction_id", "timestamp").agg(F.count_distinct("split").alias("n")).filter("n > 1").count() == 0
    metrics = {r.metric: r.value for r in modeling.retrain_split_first(spark, folder).collect()}
    assert set(metrics) == {"weightedPrecision", "weightedRecall", "f1", "areaUnderROC"}
    assert all(0 <= v <= 1 for v in metrics.values())


def test_alert_precision_has_a_row_per_source(spark, folder, scored):
    rows = modeling.alert_precision_by_source(spark, folder).collect()
    sources = {r.source_tag for r in rows}
    assert len(rows) == len(sources) and sources <= {r.source_tag for r in scored.select("source_tag").distinct().collect()}
    for r in rows:
        assert r.true_alerts <= min(r.alerts, r.fraud_rows) and r.labelled_rows >= r.fraud_rows
