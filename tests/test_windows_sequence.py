"""Bounded window operators equal brute-force counts on rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.sequence import previous_row, prior_totals
from txnrisk.operators.windows import trailing_totals

SCHEMA = "k string, t long, tie string, x decimal(20,2)"


def make_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(["a", "b", None])
        t = rnd.choice([None] + [rnd.randint(0, 20000)] * 3)
        rows.append((k, t, f"id{i:04d}", rnd.randint(0, 9999) / 100))
    return rows


def brute_trailing(rows, span):
    out = {}
    for k, t, _, _ in rows:
        if t is None:
            n = sum(1 for k2, t2, _, _ in rows if k2 == k and t2 is None)
            s = sum(x for k2, t2, _, x in rows if k2 == k and t2 is None)
        else:
            n = sum(1 for k2, t2, _, _ in rows if k2 == k and t2 is not None and t - span <= t2 <= t)
            s = sum(x for k2, t2, _, x in rows if k2 == k and t2 is not None and t - span <= t2 <= t)
        out[(k, t)] = (n, round(s, 2))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_trailing_totals_equal_brute_force(spark, seed):
    rows = make_rows(seed)
    from decimal import Decimal
    df = spark.createDataFrame([(k, t, i, Decimal(str(x))) for k, t, i, x in rows], SCHEMA)
    # A small bucket forces many buckets and carried rows.
    got = trailing_totals(df, ["k"], "t", 3600, bucket=5000, sums={"s": F.col("x")})
    have = {(r.k, r.t): (r.window_rows, round(float(r.s), 2)) for r in got.collect()}
    assert have == brute_trailing(rows, 3600)


def test_trailing_totals_fixture_cell(spark):
    rows = [("c", 0), ("c", 0), ("c", 3600), ("c", 3601), ("c", None), ("c", None),
            (None, 5), (None, 6)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.t): r.window_rows for r in trailing_totals(df, ["k"], "t", 3600).collect()}
    assert got == {("c", 0): 2, ("c", 3600): 3, ("c", 3601): 2, ("c", None): 2,
                   (None, 5): 1, (None, 6): 2}


@pytest.mark.parametrize("seed", [2, 3])
def test_prior_totals_and_previous_row_equal_brute_force(spark, seed):
    rows = make_rows(seed, 300)
    from decimal import Decimal
    df = spark.createDataFrame([(k, t, i, Decimal(str(x))) for k, t, i, x in rows], SCHEMA)
    got = prior_totals(df, ["k"], "t", "tie", sums={"s": F.col("x")}, day=1000)
    prev = previous_row(df, ["k"], "t", "tie", ["x"], day=1000)
    have = {r.tie: (r.prior_rows, None if r.s is None else round(float(r.s), 2))
            for r in got.collect()}
    have_prev = {r.tie: r.prev_tie for r in prev.collect()}
    for k, t, tie, _ in rows:
        if t is None:
            assert have[tie] == (None, None) and have_prev[tie] is None
            continue
        earlier = sorted((t2, i2, x2) for k2, t2, i2, x2 in rows
                         if k2 == k and t2 is not None and (t2, i2) < (t, tie))
        assert have[tie] == (len(earlier), round(sum(x for _, _, x in earlier), 2))
        assert have_prev[tie] == (earlier[-1][1] if earlier else None)


def test_rows_are_read_once_for_their_totals(spark, tmp_path):
    rows = [("a", None), ("a", None), (None, 90), ("a", 95), ("a", 103), ("a", 103), ("a", 250)]
    spark.createDataFrame(rows, "k string, t long").write.parquet(str(tmp_path / "rows"))
    totals = trailing_totals(spark.read.parquet(str(tmp_path / "rows")), ["k"], "t", 10, bucket=100)
    assert totals._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert {(r.k, r.t): r.window_rows for r in totals.collect()} == {
        ("a", None): 2, (None, 90): 1, ("a", 95): 1, ("a", 103): 3, ("a", 250): 1}
