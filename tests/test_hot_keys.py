"""Operators stay exact when one key holds a third of all rows."""

import datetime as dt
import random


from txnrisk.operators.clean import dedupe_transactions
from txnrisk.operators.conform import number_copies
from txnrisk.operators.sequence import previous_row, prior_totals
from txnrisk.operators.windows import trailing_totals
from txnrisk.schemas import CONFORMED_SCHEMA


def test_copy_numbering_splits_large_groups_into_chunks(spark):
    rows = [("hot", 1.0)] * 2500 + [("cold", 2.0)] * 3 + [("one", 3.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    got = number_copies(df, chunk=1000).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.k, []).append(r._occurrence)
    assert sorted(by_key["hot"]) == list(range(1, 2501))
    assert sorted(by_key["cold"]) == [1, 2, 3] and by_key["one"] == [1]


def test_dedupe_with_a_hot_key(spark):
    t = dt.datetime(2019, 1, 1)
    rnd = random.Random(3)
    rows = [("hot", t, float(rnd.randint(1, 500)), "x", rnd.choice([0, 1, None]), "s",
             None, None, None, None) for _ in range(3000)]
    rows += [(f"k{i}", t, 1.0, "x", 0, "s", None, None, None, None) for i in range(6000)]
    df = spark.createDataFrame(rows, CONFORMED_SCHEMA).repartition(8)
    out = dedupe_transactions(df)
    assert out.count() == 6001
    hot = out.filter("transaction_id = 'hot'").first()
    best = max((r for r in rows if r[0] == "hot"),
               key=lambda r: (r[4] is not None, r[4] or 0, r[2]))
    assert (hot.fraud_label, hot.amount) == (best[4], best[2])


def test_windows_with_a_hot_key(spark):
    rnd = random.Random(5)
    rows = [("hot", 1000 + rnd.randint(0, 40000), f"h{i}") for i in range(3000)]
    rows += [(f"c{i % 50}", rnd.randint(0, 40000), f"c{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, t long, tie string").repartition(8)
    tot = {(r.k, r.t): r.window_rows
           for r in trailing_totals(df, ["k"], "t", 3600, bucket=7200).collect()}
    hot_times = sorted(t for k, t, _ in rows if k == "hot")
    for t in hot_times[::97]:
        assert tot[("hot", t)] == sum(1 for u in hot_times if t - 3600 <= u <= t)
    prior = {r.tie: r.prior_rows for r in prior_totals(df, ["k"], "t", "tie", day=5000).collect()}
    prev = {r.tie: r.prev_tie for r in previous_row(df, ["k"], "t", "tie", [], day=5000).collect()}
    hot = sorted((t, tie) for k, t, tie in rows if k == "hot")
    for i, (_, tie) in enumerate(hot):
        assert prior[tie] == i
        assert prev[tie] == (hot[i - 1][1] if i else None)


def test_velocity_join_with_salted_hot_keys(spark):
    from tests.helpers import assert_same_bag, data_dir, spark_rows
    from txnrisk.operators.features import build_features
    from txnrisk.plans.layers import silver_frame
    silver = silver_frame(spark, data_dir("sf0.001"))
    # A tiny threshold makes every busy (cell, second) hot, so the salted path runs.
    assert_same_bag(spark_rows(build_features(silver, hot_rows=3)),
                    spark_rows(build_features(silver, hot_rows=10 ** 9)))
