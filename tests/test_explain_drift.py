"""Reasons add up to the score; drift equals the exact distance between two samples."""

from collections import Counter

from tests.helpers import data_dir
from txnrisk.operators import explain
from txnrisk.plans import modeling
from txnrisk.plans.layers import features_frame


def test_reasons_and_base_add_up_to_the_score(spark):
    folder = data_dir("sf0.001")
    rows = modeling.explain_scores(spark, folder).collect()
    scores = {(r.transaction_id, r.timestamp): r.fraud_probability for r in modeling.score_features_table(spark, folder).collect()}
    assert len(rows) == len(scores) > 0 and len({r.base_probability for r in rows}) == 1
    for r in rows:
        parts = [r[f"by_{name}"] for name in explain.REASONS]
        assert abs(r.base_probability + sum(parts) - scores[r.transaction_id, r.timestamp]) < 1e-9
        assert r.main_reason == explain.REASONS[parts.index(max(parts))]
    assert len({r.main_reason for r in rows}) > 2


def test_drift_equals_the_exact_distance(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        rows = [r for r in features_frame(spark, folder).collect() if r.timestamp]
        start = lambda r: r.timestamp.date().replace(day=1, month=(r.timestamp.month - 1) // 3 * 3 + 1)
        quarters = sorted({start(r) for r in rows})
        found = {(r.quarter_start, r.feature): r for r in modeling.feature_drift(spark, folder).collect()}
        assert len(found) == 8 * (len(quarters) - 1)
        for (quarter, feature), r in found.items():
            old = Counter(x[feature] for x in rows if start(x) < quarter)
            new = Counter(x[feature] for x in rows if start(x) == quarter)
            a, b = old.total(), new.total()
            assert (r.history_rows, r.quarter_rows) == (a, b)
            if feature == "transaction_type":
                want = sum(abs(old[v] / a - new[v] / b) for v in old | new) / 2
            else:
                want, x, y = 0, 0, 0
                for v in sorted(v for v in old | new if v is not None):
                    x, y = x + old[v], y + new[v]
                    want = max(want, abs(x / a - y / b))
            assert abs(r.distance - want) < 1e-9, (quarter, feature)
