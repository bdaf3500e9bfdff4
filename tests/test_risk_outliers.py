"""Risk spread over accounts, unusual rows and scores from a card's past, against plain versions."""

import random

import numpy as np
import pytest

from tests.helpers import data_dir
from txnrisk.operators import card_history, outliers, risk_spread
from txnrisk.operators.cards import card_amount_zscore, card_velocity_hourly, dedupe_swipes
from txnrisk.operators.wallet import dest_fan_in, originator_step_velocity
from txnrisk.plans.cards import raw_swipes

WALLET = "step int, type string, amount double, nameOrig string, nameDest string, isFraud int"


def test_risk_solves_its_equations(spark):
    """Made-up moves: a crowded part, a long chain, a pair without fraud, and moves that don't count."""
    draw = random.Random(3)
    rows = [(k, draw.choice(["TRANSFER", "CASH_OUT"]), 1.0, f"C{draw.randint(0, 40)}", f"C{draw.randint(0, 40)}", int(k % 40 == 0))
            for k in range(200)]
    rows += [(1, "TRANSFER", 1.0, f"L{k}", f"L{k + 1}", int(k == 0)) for k in range(12)]
    rows += [(1, "TRANSFER", 1.0, "far", "away", 0), (1, "PAYMENT", 1.0, "C1", "shop", 1), (1, "TRANSFER", 1.0, None, "C2", 1),
             (1, "TRANSFER", 1.0, "self", "self", 1), rows[0]]
    moves = [r for r in set(rows) if r[1] != "PAYMENT" and r[3] and r[3] != r[4]]
    names = sorted({a for r in moves for a in r[3:5]})
    n = np.zeros((len(names), len(names)))
    for r in moves:
        a, b = names.index(r[3]), names.index(r[4])
        n[a, b] += 1
        n[b, a] += 1
    seed = np.array([any(r[4] == a and r[5] == 1 for r in moves) for a in names])
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * n / n.sum(0), 0.15 * seed / seed.sum())
    got = {r.account: r for r in risk_spread.spread_wallet_risk(spark.createDataFrame(rows, WALLET)).collect()}
    assert sorted(got) == names
    assert [got[a].moves for a in names] == n.sum(0).tolist() and [got[a].is_seed for a in names] == seed.tolist()
    assert np.allclose([got[a].risk for a in names], want, rtol=5e-3, atol=0)
    assert got["far"].risk == 0.0 and got["L12"].risk > 0


def test_no_fraud_means_no_risk(spark):
    rows = spark.createDataFrame([(1, "TRANSFER", 1.0, "a", "b", 0)], WALLET)
    assert [r.risk for r in risk_spread.spread_wallet_risk(rows).collect()] == [0.0, 0.0]
    assert risk_spread.spread_wallet_risk(rows.limit(0)).count() == 0


def test_distance_takes_correlation_into_account(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(500, 4)) @ draw.normal(size=(4, 4)) * [1, 1e6, 1e-6, 1] + [0, 3e7, 0, 9]
    x[3] = x[4]
    odd = [[float("nan"), 0.0, 0.0, 0.0], [0.0, float("inf"), 0.0, 0.0], [None, 0.0, 0.0, 0.0]]
    cols = ["a", "b", "c", "d"]
    rows = spark.createDataFrame([(k, *map(lambda v: None if v is None else float(v), r)) for k, r in enumerate([*x.tolist(), *odd])],
                                 "id int, a double, b double, c double, d double")
    found = outliers.add_distance(rows, cols, outliers.standardising_weights(rows, cols))
    got = [r.distance for r in found.orderBy("id").collect()]
    centred = x - x.mean(0)
    assert np.allclose(got[:500], np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x.T)), centred)), rtol=1e-6)
    assert got[3] == got[4] and got[500:] == [None] * 3
    for flat in (rows.withColumn("d", rows.a + rows.b), rows.withColumn("d", rows.a * 0), rows.limit(4), rows.limit(0)):
        assert outliers.standardising_weights(flat, cols) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_anonymised_rows_keep_their_ids(spark, scale):
    from txnrisk.plans import activity, layers
    folder = data_dir(scale)
    found = activity.unusual_anon_rows(spark, folder).cache()
    same = layers.conform_card_anon(spark, folder).select("transaction_id", "timestamp", "amount", "fraud_label")
    assert found.drop("distance").exceptAll(same).isEmpty() and found.count() == same.count()
    squares = [r.distance ** 2 for r in found.collect() if r.distance is not None]
    assert not squares or abs(sum(squares) / (28 * (len(squares) - 1)) - 1) < 1e-6


def test_cards_are_scored_by_forests_that_never_saw_them(spark, monkeypatch):
    rows = dedupe_swipes(raw_swipes(spark, data_dir("sf0.001"))).cache()
    features = card_history.history_features(rows).cache()
    labelled = rows.filter("is_fraud IN (0, 1)").count()
    assert features.count() == labelled
    trained, fit = [], card_history.fit

    def noted(train, **kw):
        trained.append({r.cc_num for r in train.select("cc_num").distinct().collect()})
        return fit(train, **kw)

    monkeypatch.setattr(card_history, "fit", noted)
    scored = card_history.score_unseen_cards(features)[0].collect()
    assert len(scored) == labelled and {r.fold for r in scored} == {1, 2, 3}
    assert all(r.cc_num not in trained[r.fold - 1] and 0 <= r.fraud_probability <= 1 for r in scored)
    again = card_history.score_unseen_cards(features.repartition(5))[0].collect()
    assert sorted(again) == sorted(scored)
    # Without fraud there is nothing to learn from.
    honest, model = card_history.score_unseen_cards(features.filter("fraud_label = 0"))
    assert model is None and honest.filter("fraud_probability IS NOT NULL").isEmpty() and not honest.isEmpty()


def test_amounts_below_a_cent_and_very_large_ones(spark):
    swipes = spark.createDataFrame([("a", 1, 10, 0.004), ("b", 1, 20, 0.004), ("c", 1, 30, 0.008), ("d", 2, 10, 1e19), ("e", 2, 20, 1e19),
                                    ("f", 2, 30, 3e19), ("g", 2, 40, 2e19)], "trans_num string, cc_num long, unix_time long, amt double")
    spent = {r.trans_num: r.card_amt_1h for r in card_velocity_hourly(swipes).collect()}
    assert spent == pytest.approx({"a": 0.004, "b": 0.008, "c": 0.016, "d": 1e19, "e": 2e19, "f": 5e19, "g": 7e19})
    score = {r.trans_num: r for r in card_amount_zscore(swipes).collect()}
    assert score["c"].prior_mean == 0.004 and score["c"].amt_zscore is None and score["f"].amt_zscore is None
    assert score["g"].amt_zscore == pytest.approx((2 - 5 / 3) / np.std([1, 1, 3], ddof=1))
    wallet = spark.createDataFrame([(1, "TRANSFER", 0.004, "a", "C", 0), (1, "TRANSFER", 1e19, "b", "C", 0), (2, "TRANSFER", 0.004, "a", "D", 0)], WALLET)
    assert dest_fan_in(wallet).first().total_amount == 1e19
    assert originator_step_velocity(wallet).filter("nameOrig = 'a' AND step = 2").first().amount_24h == pytest.approx(0.008)


def test_risk_settles_after_few_steps(spark, monkeypatch):
    """A made-up chain: adding up walks of growing length until they no longer matter takes more than 50 steps."""
    rows = spark.createDataFrame([(1, "TRANSFER", 1.0, f"L{k}", f"L{k + 1}", int(k == 0)) for k in range(16)], WALLET)
    stored, store = [], risk_spread.cut_lineage
    monkeypatch.setattr(risk_spread, "cut_lineage", lambda df: stored.append(df.columns) or store(df))
    assert risk_spread.spread_wallet_risk(rows).count() == 17
    rounds = sum(c[:2] == ["account", "risk"] for c in stored) - 1
    assert 0 < rounds * risk_spread.STEPS_STORED <= 40
