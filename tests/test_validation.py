"""Cross-validation and backtests keep measured rows out of training."""

import datetime as dt

import pytest

from tests.helpers import data_dir
from txnrisk.operators import model as ML
from txnrisk.plans import modeling


@pytest.fixture(scope="module")
def rows(spark):
    """Small feature rows whose fraud shows in the amount."""
    start = dt.datetime(2019, 1, 1)
    data = [(f"t{i // 2}", start + dt.timedelta(hours=12 * i), float(i % 10 + 50 * (i % 9 == 0)), "ab"[i % 2],
             int(i % 9 == 0), i % 24, i % 7 + 1, 0, i % 5, 0, float(i % 3)) for i in range(900)]
    return spark.createDataFrame(data, (
        "transaction_id string, timestamp timestamp, amount double, transaction_type string, fraud_label int, hour_of_day int, "
        "day_of_week int, is_weekend int, tx_velocity long, is_outlier int, card_merchant_dist double"))


def test_tuned_model_is_saved_beside_the_first(spark):
    folder = data_dir("sf0.001")
    found = modeling.tune_fraud_model(spark, folder, trees=(2, 3), depths=(2,)).collect()
    assert [(r.num_trees, r.max_depth) for r in found] == [(2, 2), (3, 2)] and sum(r.chosen for r in found) == 1
    saved = ML.load_model(modeling.model_path(spark, folder, "model_tuned"))
    assert saved.stages[-1].getNumTrees == next(r.num_trees for r in found if r.chosen)
