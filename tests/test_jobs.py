"""Jobs without reference SQL, checked against brute-force versions or bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tests.test_graph_sketches import union_find
from txnrisk.plans import layers, modeling, wallet


def key(r):
    return (r.transaction_id, r.timestamp)


def test_gold_repeats_fraud_and_keeps_legit_once(spark):
    folder = data_dir("sf0.01")
    features = {key(r): tuple(r) for r in layers.features_frame(spark, folder).collect()}
    gold = Counter(tuple(r) for r in layers.gold_frame(spark, folder).collect())
    fraud = [v for v in features.values() if v[4] == 1]
    known = set(features.values())
    for row, copies in gold.items():
        assert row in known
        if row[4] == 0:
            assert copies == 1
        assert row[4] in (0, 1)
    assert sum(1 for v in features.values() if v[4] == 0) == sum(
        c for r, c in gold.items() if r[4] == 0)
    n = len(fraud)
    mean = sum(gold.get(r, 0) for r in fraud) / n
    assert abs(mean - 5) <= 4 * math.sqrt(5 / n)


def test_downsample_and_split_bounds(spark):
    folder = data_dir("sf0.01")
    n = layers.features_frame(spark, folder).count()
    kept = modeling.downsample_rows(spark, folder).count()
    assert abs(kept - 0.15 * n) <= 4 * math.sqrt(0.1275 * n)
    split = modeling.train_test_split(spark, folder)
    assert split.count() == n
    test = split.filter("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_scoring_counts_and_importance(spark):
    folder = data_dir("sf0.001")
    counts = modeling.score_transactions(spark, folder).first()
    gold = layers.gold_frame(spark, folder)
    expected = gold.filter(F.col("timestamp").isNotNull() & ~F.isnan("card_merchant_dist")).count()
    assert counts.scored == expected and 0 <= counts.alerts <= counts.scored
    imp = modeling.feature_importance(spark, folder).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert sorted(r.rank for r in imp) == list(range(1, len(imp) + 1))
    metrics = {r.metric: r.value for r in modeling.train_fraud_model(spark, folder).collect()}
    assert set(metrics) == {"weightedPrecision", "weightedRecall", "f1", "areaUnderROC"}
    assert all(v is None or 0.0 <= v <= 1.0 for v in metrics.values())
    reload = modeling.model_reload_consistency(spark, folder).first()
    assert reload.differing == 0 and reload.compared > 0


def test_transfer_components_match_union_find(spark):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(f"{folder}/wallet_txns.parquet").filter(
        F.col("type").isin("TRANSFER", "CASH_OUT") & F.col("nameOrig").isNotNull()).collect()
    comp = union_find([(r.nameOrig, r.nameDest) for r in rows])
    got = {r.account: r for r in wallet.transfer_ring_components(spark, folder).collect()}
    assert {a: r.component for a, r in got.items()} == comp
    sizes = Counter(comp.values())
    fraud = Counter(comp[r.nameOrig] for r in rows if r.isFraud == 1)
    for a, r in got.items():
        assert r.component_size == sizes[comp[a]] and r.fraud_edges == fraud.get(comp[a], 0)
