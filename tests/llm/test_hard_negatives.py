"""Hard negatives against scoring every pair."""

import math

import numpy as np
import pytest

from txnrisk.llm import hard_negatives


def every_pair(rows, every=50):
    seen = {}
    for i, label, x in rows:
        if i is not None and label is not None and x and len(x) == 8 and all(v is not None and math.isfinite(v) for v in x):
            seen.setdefault(i, (label, [math.floor(256 * v) for v in x]))
    out = set()
    for a, (label, x) in seen.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in seen.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fit)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with ties, repeats and unusable ones."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(7, 8))
    found = [(i, i % 4, (centres[i % 7] * rng.uniform(0.2, 3) + rng.normal(scale=0.3, size=8)).tolist()) for i in range(1200)]
    found += [(2000 + i, i % 3, found[7 * i][2]) for i in range(60)] + [found[0], found[100]]
    odd = [[0.0] * 8, [5e5] + [0.0] * 7, None, [], [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [None] + [1.0] * 7, [-1e-9] * 8]
    found += [(3000 + 50 * i, i % 2, x) for i, x in enumerate(odd)] + [(4000, None, [1.0] * 8), (None, 1, [1.0] * 8), (4050, 9, [1.0] * 8)]
    return found


def test_negatives_equal_scoring_every_pair(spark, rows, monkeypatch):
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    want = every_pair(rows)
    assert len(want) > 200
    for part, block, run in ((16_384, 4096, 64), (200, 7, 5)):
        monkeypatch.setattr(hard_negatives, "PART_ROWS", part)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
        monkeypatch.setattr(hard_negatives, "RUN_ROWS", run)
        assert {tuple(r) for r in hard_negatives.mine_hard_negatives(table).collect()} == want


def test_windows_hold_all_scores_and_leave_rows_out():
    import pandas as pd

    rng = np.random.default_rng(4)
    centres = 300 * rng.normal(size=(6, 8))
    x = np.floor(centres[np.arange(900) % 6] * rng.uniform(0.9, 1.1, (900, 1)) + rng.normal(scale=9, size=(900, 8)))
    length = np.linalg.norm(x, axis=1)
    angles = hard_negatives.angles_to(x, length, centres / np.linalg.norm(centres, axis=1)[:, None])
    rows = hard_negatives.Rows(pd.DataFrame({
        "vec_id": np.arange(900), "label": 0, "vector": [v.tobytes() for v in x.astype(np.int64)], "length": length,
        "angles": [v.tobytes() for v in angles]}))
    widths = []
    for run in rows.runs(by_label=False):
        low, high = rows.window(rows, run)
        scores = x @ x[run].T
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        widths.append((high - low) / (length * length.max()))
    assert np.median(widths) < 0.5


def test_empty_table(spark, rows):
    table = spark.createDataFrame(rows[:3], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(1)).count() == 0
