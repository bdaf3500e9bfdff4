"""Erased cards leave no trace in any layer, also when the job is stopped halfway."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, data_dir, spark_rows
from txnrisk.operators.features import build_features
from txnrisk.operators.model import load_model, score_transactions
from txnrisk.operators.alerts import project_scores
from txnrisk.operators.sampling import rebalance_classes
from txnrisk.plans import batch, erasure
from txnrisk.plans.layers import silver_from_feeds
from txnrisk.session import cut_lineage
from txnrisk.sources.feeds import read_feeds


def test_erased_cards_are_gone_everywhere(spark, tmp_path, monkeypatch):
    folder, root = data_dir("sf0.001"), str(tmp_path / "batch")
    batch.run_fraud_batch(spark, folder, root)
    feeds = read_feeds(spark, folder)
    raw = feeds["card_swipes"]
    cards = raw.filter(F.col("cc_num") % 3 == 0).select("cc_num")
    rest = raw.filter(F.col("cc_num") % 3 != 0)
    assert 0 < rest.count() < raw.count()

    def stop(*args, **kw):
        raise KeyboardInterrupt

    for step in ("build_layers", "remove_own_folder"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(erasure, step, stop)
            erasure.erase_cards(spark, root, cards)
    counts = {r.layer: r.rows_after for r in erasure.erase_cards(spark, root, cards).collect()}
    stored = spark.read.parquet(f"{root}/bronze/card_swipes").drop("source_tag").select(raw.columns)
    assert_same_bag(spark_rows(stored), spark_rows(rest))
    silver = cut_lineage(silver_from_feeds(rest, feeds["anon_card_txns"], feeds["wallet_txns"]))
    gold = rebalance_classes(build_features(silver))
    scores = project_scores(score_transactions(load_model(f"{root}/model"), gold))
    for layer, want in (("silver", silver), ("gold", gold), ("scores", scores)):
        got = spark.read.parquet(f"{root}/{layer}").select(want.columns)
        assert_same_bag(spark_rows(got), spark_rows(want))
        assert counts[layer] == got.count()
    assert not (tmp_path / "batch/staging/kept_card_swipes").exists()

    # The same cards again, or unknown ones: nothing is written.
    monkeypatch.setattr(erasure, "write_partitioned", stop)
    for again in (cards, spark.createDataFrame([(-1,), (None,)], "cc_num long")):
        assert all(r.rows_before == r.rows_after == counts[r.layer] for r in erasure.erase_cards(spark, root, again).collect())
