"""Conforming, cleaning and feature edge cases on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.geo import haversine_km
from txnrisk.functions.ids import composite_id
from txnrisk.functions.timecols import offset_timestamp
from txnrisk.operators.clean import dedupe_transactions, flag_outlier, impute_defaults
from txnrisk.operators.conform import conform_card_anon
from txnrisk.operators.features import calendar_features
from txnrisk.operators.quality import dedupe_conflicts, rows_of_repeated_keys
from txnrisk.schemas import ANON_CARD_SCHEMA, CONFORMED_SCHEMA


def test_offsets_truncate_and_ignore_daylight_saving(spark):
    df = spark.createDataFrame([(1.9, 2400)], "s double, h int")
    r = df.select(offset_timestamp(F.col("s"), "second").alias("a"),
                  offset_timestamp(F.col("h"), "hour").alias("b")).first()
    assert r.a == dt.datetime(2019, 1, 1, 0, 0, 1) and r.b == dt.datetime(2019, 4, 11)


def test_composite_id_without_separator(spark):
    df = spark.createDataFrame([(1, "C7"), (1, None)], "step int, name string")
    got = [r[0] for r in df.select(composite_id(F.col("step"), F.col("name"))).collect()]
    assert got == ["1C7", None]


def test_identical_anonymised_rows_get_distinct_stable_ids(spark):
    row = tuple([12.7] + [0.5] * 28 + [3.25, 0])
    df = spark.createDataFrame([row, row, row], ANON_CARD_SCHEMA)
    ids1 = sorted(r.transaction_id for r in conform_card_anon(df).collect())
    ids2 = sorted(r.transaction_id for r in conform_card_anon(df.repartition(3)).collect())
    assert len(set(ids1)) == 3 and ids1 == ids2
    assert conform_card_anon(df).first().timestamp == dt.datetime(2019, 1, 1, 0, 0, 12)


def rows(spark, data):
    return spark.createDataFrame(data, CONFORMED_SCHEMA)


def test_impute_fills_null_and_nan_but_not_empty(spark):
    t = dt.datetime(2019, 1, 1)
    df = rows(spark, [("a", t, None, None, 0, "s", None, None, None, None),
                      ("b", t, float("nan"), "", 0, "s", None, None, None, None)])
    got = {r.transaction_id: (r.amount, r.transaction_type) for r in impute_defaults(df).collect()}
    assert got == {"a": (0.0, "UNKNOWN"), "b": (0.0, "")}


def test_outlier_threshold_is_strict(spark):
    t = dt.datetime(2019, 1, 1)
    df = rows(spark, [("a", t, 50000.0, "x", 0, "s", None, None, None, None),
                      ("b", t, 50000.01, "x", 0, "s", None, None, None, None)])
    got = {r.transaction_id: r.is_outlier for r in flag_outlier(df).collect()}
    assert got == {"a": 0, "b": 1}


def test_dedupe_keys_and_survivor(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2)
    df = rows(spark, [
        ("a", t1, 5.0, "x", 0, "s", None, None, None, None),
        ("a", t2, 5.0, "x", 0, "s", None, None, None, None),
        (None, t1, 1.0, "x", 0, "s", None, None, None, None),
        (None, t1, 2.0, "x", 0, "s", None, None, None, None),
        ("k", t1, 9.0, "z", None, "s", None, None, None, None),
        ("k", t1, 3.0, "y", 1, "s", None, None, None, None),
        ("k", t1, 3.0, "b", 1, "s", None, None, None, None),
    ])
    out = dedupe_transactions(df).collect()
    assert len(out) == 4
    kept = {(r.transaction_id, r.timestamp): (r.amount, r.transaction_type) for r in out}
    assert kept[(None, t1)] == (2.0, "x") and kept[("k", t1)] == (3.0, "b")


def test_only_repeated_keys_are_compared(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(f"once{i}", t, 1.0, "a", 0, "s", None, None, None, None) for i in range(2000)]
    rows += [(key, time, amount, "a", label, "s", None, None, None, None)
             for key, time in (("twice", t), (None, t), ("twice", None)) for amount, label in ((1.0, 0), (2.0, None), (2.0, None))]
    df = spark.createDataFrame(rows, CONFORMED_SCHEMA)
    assert rows_of_repeated_keys(df, ["transaction_id", "timestamp"]).count() == 9
    found = dedupe_conflicts(df).collect()
    assert {tuple(r)[:2] for r in found} == {("twice", t), (None, t), ("twice", None)}
    assert {tuple(r)[3:] for r in found} == {(3, 2, 2, 2, 1.0, 0)}


def test_calendar_of_sunday_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 13),), (None,)], "timestamp timestamp")
    got = [(r.day_of_week, r.is_weekend, r.hour_of_day) for r in calendar_features(df).collect()]
    assert got == [(1, 1, 13), (None, 0, None)]


def test_haversine_edges(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, None, 0.0), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(*[F.col(c) for c in "abcd"])).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == 0.0 and got[2] == pytest.approx(20015.087, abs=1e-3)


def test_dedupe_moves_each_value_once(spark):
    rows = spark.createDataFrame([("a", 1, 2.5, "x"), ("a", 1, 7.5, None), ("a", None, 9.0, "y"), (None, 0, -0.5, "z")],
                                 "transaction_id string, fraud_label int, amount double, place string")
    kept = dedupe_transactions(rows, ["transaction_id"])
    assert kept.dtypes == rows.dtypes
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", 1, 7.5, None), (None, 0, -0.5, "z")]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert aggregate.count("place#") == 2  # whether it is NULL, and its value
