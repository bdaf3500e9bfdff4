"""Alert and metric operators on small rows built by the tests."""

import datetime as dt
import itertools
import random

import pytest
from txnrisk.operators import alerts as A
from txnrisk.operators import metrics as M

SCORE_COLS = ("transaction_id string, timestamp timestamp, amount double, transaction_type string, "
              "source_tag string, fraud_probability double, prediction double")
T0 = dt.datetime(2019, 1, 1)


def scores(spark, rows):
    return spark.createDataFrame(rows, SCORE_COLS)


def test_alert_threshold_is_inclusive(spark):
    s = scores(spark, [("a", T0, 1.0, "x", "t", 0.75, 1.0), ("b", T0, 1.0, "x", "t", 0.7499, 1.0),
                       ("c", T0, 1.0, "x", "t", 0.9, 0.0)])
    assert [r.transaction_id for r in A.select_alerts(s).collect()] == ["a"]


def test_alerted_transactions_keeps_feature_repeats_and_matches_null(spark):
    features = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("b", 4), (None, 5)], "transaction_id string, v int")
    alerts = spark.createDataFrame([("a",), ("a",), (None,)], "transaction_id string")
    got = sorted(r.v for r in A.alerted_transactions(features, alerts).collect())
    assert got == [1, 2, 3, 5]


def test_kpi_summary_is_zero_without_scores(spark):
    features = spark.createDataFrame([(10.0,), (5.5,)], "amount double")
    empty = scores(spark, [])
    row = A.kpi_summary(features, empty, empty).first()
    assert tuple(row) == (0, 0, 0.0, 0.0)


def test_probability_buckets_round_halves_to_even(spark):
    s = scores(spark, [(str(i), T0, 1.0, "x", "t", p, 0.0)
                       for i, p in enumerate([0.05, 0.15, 0.25, 0.75, 0.95, None])])
    got = {r.bucket: (r.label, r.rows) for r in A.probability_histogram(s).collect()}
    assert got == {0.0: ("Prob 0.0", 1), 0.2: ("Prob 0.2", 2), 0.8: ("Prob 0.8", 1),
                   1.0: ("Prob 1.0", 1)}


def test_top_alerts_breaks_ties_and_limits(spark):
    s = scores(spark, [(str(i), T0, 1.0, "x", "t", 0.8 if i % 2 else 0.9, 1.0) for i in range(6)])
    got = [r.transaction_id for r in A.top_alerts(s, k=4).collect()]
    assert got == ["0", "2", "4", "1"]


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return won / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_equals_pair_count(spark, seed):
    rnd = random.Random(seed)
    # Scores on a coarse grid so ties occur; a few NULL labels and scores.
    rows = [(rnd.choice([None, 0.1 * rnd.randint(0, 20)]), rnd.choice([0, 1, 1, 0, 0, None, 2]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "fraud_probability double, fraud_label int")
    clean = [(s, y) for s, y in rows if s is not None and y in (0, 1)]
    got = M.auc_exact(df, buckets=4).first().value
    assert got == pytest.approx(brute_auc(clean), abs=1e-12)
    binned = M.auc_binned(df).first().value
    assert binned == pytest.approx(brute_auc(clean), abs=1e-12)


def test_exact_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 1), (0.4, 1)], "fraud_probability double, fraud_label int")
    assert M.auc_exact(df).first().value is None


def test_weighted_metrics_match_definitions(spark):
    labels = [0] * 6 + [1] * 4
    preds = [0, 0, 0, 0, 1, 1, 1, 1, 0, 0]
    df = spark.createDataFrame([(y, float(p)) for y, p in zip(labels, preds)],
                               "fraud_label int, prediction double")
    counts = M.confusion_counts(df)
    n = {0: 6, 1: 4}
    tp = {0: 4, 1: 2}
    predicted = {0: 6, 1: 4}
    prec = {c: tp[c] / predicted[c] for c in n}
    rec = {c: tp[c] / n[c] for c in n}
    f1 = {c: 2 * prec[c] * rec[c] / (prec[c] + rec[c]) for c in n}
    w = {c: n[c] / 10 for c in n}
    assert M.weighted_precision(counts).first().value == pytest.approx(sum(w[c] * prec[c] for c in n))
    assert M.weighted_recall(counts).first().value == pytest.approx(0.6)
    assert M.weighted_f1(counts).first().value == pytest.approx(sum(w[c] * f1[c] for c in n))


def test_class_never_predicted_scores_zero_precision(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 0.0)], "fraud_label int, prediction double")
    assert M.weighted_precision(M.confusion_counts(df)).first().value == pytest.approx(0.25)


def test_threshold_sweep_counts_in_one_pass(spark):
    s = spark.createDataFrame([(0.6, 1.0, 1), (0.8, 1.0, 0), (0.95, 1.0, 1), (0.4, 0.0, 1)],
                              "fraud_probability double, prediction double, fraud_label int")
    got = {r.threshold: (r.alerts, r.true_alerts) for r in A.alert_threshold_sweep(s).collect()}
    assert got[0.5] == (3, 2) and got[0.8] == (2, 1) and got[0.95] == (1, 1)


def test_hotspot_points_pair_first_present_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (None, 2.0, 3.0), (1.5, 2.5, None)],
                               "lat double, long double, merch_long double")
    got = [tuple(r) for r in A.hotspot_points(df).collect()]
    assert got == [(1.0, 3.0)]


def test_alert_quality_by_source(spark):
    rows = [("a", 0.9, 1.0, 1), ("a", 0.8, 1.0, 0), ("a", 0.2, 0.0, 1), ("b", 0.1, 0.0, 0),
            ("b", 0.95, 1.0, None)]
    s = spark.createDataFrame(rows, "source_tag string, fraud_probability double, "
                                    "prediction double, fraud_label int")
    got = {r.source_tag: tuple(r)[1:] for r in A.alert_quality_by_source(s).collect()}
    assert got["a"] == (3, 2, 2, 1, 0.5, 0.5)
    assert got["b"] == (1, 0, 0, 0, None, None)
