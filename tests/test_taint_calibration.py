"""Stolen funds and calibrated scores against plain versions."""

import random

from txnrisk.operators import calibration, taint


def test_stolen_funds_equal_a_plain_search(spark, monkeypatch):
    """Made-up moves with cycles, moves within one step and a chain longer than the tables kept open."""
    monkeypatch.setattr(taint, "OPEN_TABLES", 2)
    draw = random.Random(4)
    rows = [(draw.randint(1, 12), draw.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]), draw.choice([None, 1.25, 3.0]),
             f"C{draw.randint(0, 60)}", f"C{draw.randint(0, 60)}", int(draw.random() < 0.03)) for _ in range(150)]
    rows += [(5, "TRANSFER", 2.0, f"L{k}", f"L{(k + 1) % 9}", int(k == 0)) for k in range(9)]
    rows += [(4, "TRANSFER", 2.0, "L3", "early", 0), (3, "TRANSFER", 2.0, None, "L3", 1), (6, "transfer", 2.0, "L3", "case", 0), rows[0]]
    moves = [r for r in dict.fromkeys(rows) if r[1] in ("TRANSFER", "CASH_OUT") and r[3] is not None]
    tainted = {m for m in moves if m[5] == 1}
    while more := {m for m in moves if m not in tainted and any(t[4] == m[3] and t[0] <= m[0] for t in tainted)}:
        tainted |= more
    want = {a: (min(m[0] for m in tainted if m[4] == a), sum(m[4] == a for m in tainted),
                sum(m[2] or 0 for m in tainted if m[4] == a)) for a in {m[4] for m in tainted}}
    wallet = spark.createDataFrame(rows, "step int, type string, amount double, nameOrig string, nameDest string, isFraud int")
    assert {r[0]: tuple(r)[1:] for r in taint.trace_stolen_funds(wallet).collect()} == want
    assert "L8" in want and "early" not in want and "case" not in want
    assert taint.trace_stolen_funds(wallet.filter("isFraud = 0")).count() == 0


def test_calibration_is_the_best_rising_fit(spark):
    draw = random.Random(9)
    rows = [(round(draw.random(), 3), None) for _ in range(4000)]
    rows = [(p, int(draw.random() < p * p)) for p, _ in rows]
    scores = spark.createDataFrame([*rows, (0.5, None), (None, 1), (float("nan"), 1)], "fraud_probability double, fraud_label int").repartition(7)
    fitted = calibration.fit_calibration(scores).cache()
    # Repeatedly averaging any falling neighbours gives the same fit.
    pools = [[p, p, sum(q == p for q, _ in rows), sum(y for q, y in rows if q == p)] for p in sorted({p for p, _ in rows})]
    while at := next((i for i in range(len(pools) - 1) if pools[i][3] * pools[i + 1][2] >= pools[i + 1][3] * pools[i][2]), -1) + 1:
        a, b = pools[at - 1], pools.pop(at)
        pools[at - 1] = [a[0], b[1], a[2] + b[2], a[3] + b[3]]
    assert [list(r)[:4] for r in fitted.orderBy("low").collect()] == pools
    found = calibration.calibrate(scores.filter("fraud_label IS NOT NULL"), fitted).collect()
    value = {r.fraud_probability: r.calibrated_probability for r in found if r.fraud_probability == r.fraud_probability}
    assert value.pop(None) is None
    assert abs(sum(value[p] for p, _ in rows) - sum(y for _, y in rows)) < 1e-6
    assert all(value[p] == k / n for low, high, n, k in pools for p in value if low <= p <= high)


def test_later_scores_take_the_step_below_them(spark):
    fitted = spark.createDataFrame([(0.2, 0.3, 10, 1, 0.1), (0.7, 0.9, 10, 5, 0.5)],
                                   calibration.POOL + ", calibrated double")
    later = spark.createDataFrame([(x,) for x in (0.0, 0.2, 0.69, 0.7, 1.0)], "fraud_probability double")
    assert [r[1] for r in sorted(calibration.calibrate(later, fitted).collect())] == [0.1, 0.1, 0.1, 0.5, 0.5]
    assert calibration.fit_calibration(later.selectExpr("fraud_probability", "0 AS fraud_label").limit(0)).count() == 0
