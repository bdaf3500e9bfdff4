"""The fraud forest learns a planted signal, reloads identically and encodes
categories as the index does. The rows are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from txnrisk.operators import model as ML
from txnrisk.schemas import FEATURE_SCHEMA


def planted(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = 1 if rnd.random() < 0.2 else 0
        amount = rnd.uniform(500, 900) if fraud else rnd.uniform(1, 400)
        kind = rnd.choice(["a", "b", "", "c"])
        ts = dt.datetime(2019, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 10 ** 6))
        rows.append((f"t{i}", ts, amount, kind, fraud, "s", None, None, None, None,
                     0, ts.hour, (ts.weekday() + 1) % 7 + 1, 0, 1, 0.0))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_forest_learns_reloads_and_scores_in_range(spark, tmp_path):
    df = planted(spark)
    model = ML.fit_pipeline(df, num_trees=10, max_depth=4)
    path = str(tmp_path / "model")
    ML.save_model(model, path)
    a = ML.score_transactions(model, df).select("transaction_id", "fraud_probability", "prediction")
    b = ML.score_transactions(ML.load_model(path), df).select(
        "transaction_id", F.col("fraud_probability").alias("p2"), F.col("prediction").alias("d2"))
    j = a.join(b, "transaction_id")
    assert j.filter((F.col("fraud_probability") != F.col("p2")) | (F.col("prediction") != F.col("d2"))).count() == 0
    assert j.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    metrics = {r.metric: r.value for r in ML.evaluate_model(ML.load_model(path).transform(df)).collect()}
    assert metrics["areaUnderROC"] > 0.95 and metrics["weightedRecall"] > 0.9
    names = [r.feature for r in ML.feature_importance(model, spark).collect()]
    assert names[:7] == ["amount", "hour_of_day", "day_of_week", "is_weekend", "tx_velocity",
                         "is_outlier", "card_merchant_dist"] and "type=" in names


def test_training_is_reproducible(spark):
    df = planted(spark, 800)
    p1 = ML.score_transactions(ML.fit_pipeline(df, num_trees=5, max_depth=3), df)
    p2 = ML.score_transactions(ML.fit_pipeline(df.repartition(5), num_trees=5, max_depth=3), df)
    a = sorted((r.transaction_id, r.fraud_probability) for r in p1.collect())
    b = sorted((r.transaction_id, r.fraud_probability) for r in p2.collect())
    assert a == b


def test_vectors_drop_incomplete_rows_and_zero_unseen_types(spark):
    df = planted(spark, 200)
    enc = ML.fit_encoding(df)
    n_types = 4
    odd = spark.createDataFrame(
        [("u", dt.datetime(2019, 1, 1), 1.0, "unseen", 0, "s", None, None, None, None, 0, 0, 1, 1, 1, 0.0),
         ("v", dt.datetime(2019, 1, 1), 1.0, "a", 0, "s", None, None, None, None, 0, 0, 1, 1, 1,
          float("nan")),
         ("w", None, 1.0, None, 0, "s", None, None, None, None, 0, None, None, 0, 1, 0.0)],
        FEATURE_SCHEMA)
    got = {r.transaction_id: r for r in ML.encode_feature_vectors(odd, enc).collect()}
    assert set(got) == {"u"}
    assert got["u"].type_index == n_types and got["u"].features[7:] == [0.0] * n_types


def test_no_fitting_task_holds_many_rows(spark):
    rows = spark.range(450_000).selectExpr("id AS transaction_id", "id % 7 AS timestamp")
    sizes = [r[1] for r in ML.stable_layout(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 450_000 and max(sizes) < 110_000
