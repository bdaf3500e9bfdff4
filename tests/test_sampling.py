"""Reproducible rebalancing, sampling and splitting."""

import math

from pyspark.sql import functions as F

from txnrisk.functions.draws import poisson_thresholds
from txnrisk.operators.sampling import (
    assign_split,
    downsample,
    oversample_minority,
    rebalance_classes,
)


def frame(spark, n=20000):
    rows = [(f"t{i}", i % 97, 1 if i % 10 == 0 else (0 if i % 53 else None)) for i in range(n)]
    return spark.createDataFrame(rows, "transaction_id string, v int, fraud_label int")


def test_poisson_thresholds_are_a_cdf():
    t = poisson_thresholds(5.0)
    assert abs(t[0] - math.exp(-5)) < 1e-15 and all(a < b for a, b in zip(t, t[1:]))
    assert 1 - t[-1] < 1e-15


def test_rebalance_keeps_legit_once_and_repeats_fraud(spark):
    df = frame(spark)
    out = rebalance_classes(df)
    legit = df.filter("fraud_label = 0").count()
    assert out.filter("fraud_label = 0").count() == legit
    assert out.filter("fraud_label IS NULL").count() == 0
    copies = out.filter("fraud_label = 1").groupBy("transaction_id").count()
    n = df.filter("fraud_label = 1").count()
    mean = copies.agg(F.sum("count")).first()[0] / n
    assert abs(mean - 5) <= 4 * math.sqrt(5 / n)
    zero = n - copies.count()
    assert abs(zero / n - 0.0067) <= 4 * math.sqrt(0.0067 / n)


def test_draws_do_not_depend_on_partitioning(spark):
    df = frame(spark, 3000)
    for op in (rebalance_classes, downsample, oversample_minority):
        a = sorted(tuple(r) for r in op(df).collect())
        b = sorted(tuple(r) for r in op(df.repartition(7)).collect())
        assert a == b


def test_downsample_fraction(spark):
    df = frame(spark)
    n = downsample(df, 0.15).count()
    assert abs(n - 0.15 * 20000) <= 4 * math.sqrt(0.1275 * 20000)


def test_split_is_disjoint_complete_and_independent_of_sampling(spark):
    df = frame(spark)
    tagged = assign_split(df)
    assert tagged.count() == df.count()
    test = tagged.filter("split = 'test'").count()
    assert abs(test - 0.2 * 20000) <= 4 * math.sqrt(0.16 * 20000)
    sampled = assign_split(downsample(df, 0.15))
    share = sampled.filter("split = 'test'").count() / sampled.count()
    assert 0.15 < share < 0.25
