"""Repeated passages, near copies and near vectors against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import linking, near_duplicates, repeated_spans, vector_neighbors

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ta", "vo", "xi", "é")]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, edited copies, shared passages, and empty and very short ones."""
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(WORDS, 80)) for _ in range(8)]
    found = [*base, base[0], base[0].upper(), base[1] + " end", base[2][:200] + base[3][:90], None, "", " ", "ka lo", "ka lo"]
    for _ in range(25):
        words = base[4].split()
        for i in rng.integers(0, 80, rng.integers(1, 6)):
            words[i] = "edit"
        found.append(" ".join(words))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, x, 0, "z") for i, x in enumerate(texts)], "doc_id long, text string, n_chars int, block string")


def components(links, n):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies_equal_brute_force(docs, texts, monkeypatch):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and x and 100 * len(x & y) >= 75 * len(x | y)]
    want = components(links, len(texts))
    for limit in (1_000_000, 300):
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", limit)
        rows = near_duplicates.near_duplicates(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
            i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_repeated_bytes_equal_brute_force(docs, texts):
    seen = {}
    rows = {r.doc_id: r for r in repeated_spans.repeat_report(docs).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 49):
            if seen.setdefault(data[a:a + 50], i) < i:
                gone[a:a + 50] = True
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(data), gone.sum())
    kept = {r.doc_id: r for r in repeated_spans.without_repeats(docs).collect()}
    assert kept[8].text == "" and kept[0].text == texts[0] and kept[0].n_chars == len(texts[0]) and kept[0].block == "z"


def test_repeats_are_found_however_spark_cuts_batches(spark):
    rng = np.random.default_rng(4)
    base = [" ".join(rng.choice(WORDS, 300)) for _ in range(20)]
    rows = [(i, x, "z" * int(n)) for i, (x, n) in enumerate(zip(base + base, rng.integers(0, 5000, 40)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").coalesce(1)
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "9000")
    try:
        kept = {r.doc_id: r.text for r in repeated_spans.without_repeats(docs).collect()}
    finally:
        spark.conf.set(limit, before)
    assert kept == {i: x if i < 20 else "" for i, (_, x, _) in enumerate(rows)}


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(centres[i % 6] + rng.normal(scale=0.1, size=16)).tolist() for i in range(120)]
    rows += [rows[0], None, [0.0] * 16, [float("nan")] * 16, [1.0] * 3]
    good = np.array(rows[:121])
    good /= np.linalg.norm(good, axis=1)[:, None]
    near = good @ good.T >= 0.9
    want = components([(a, b) for a, b in zip(*np.nonzero(near)) if a < b], len(rows))
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    for limit in (3000, 12):
        monkeypatch.setattr(vector_neighbors, "BLOCK_VECTORS", limit)
        found = {r.vec_id: r for r in vector_neighbors.near_vectors(frame).collect()}
        assert [found[i].n_links for i in range(len(rows))] == [*(near.sum(axis=1) - 1).tolist(), 0, 0, 0, 0]
        assert [found[i].component_id for i in range(len(rows))] == want


def test_near_vectors_find_the_links_of_a_large_group(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(100_000, 64))
    rows[::3] = rng.normal(size=64) + rng.normal(scale=0.28, size=(33_334, 64))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.FixedSizeListArray.from_arrays(rows.ravel(), 64).cast(pa.list_(pa.float64()))})
    found = vector_neighbors.near_vectors(spark.createDataFrame(table)).toPandas().set_index("vec_id").sort_index()
    some = np.arange(0, len(rows), 150)
    want = (unit[some] @ unit.T >= 0.9).sum(axis=1) - 1
    assert want.min() > 1000
    assert (found.n_links[some] <= want).all() and found.n_links[some].sum() > 0.99 * want.sum()
    assert found.component_id[::3].nunique() == 1


def test_spanning_links_connect_without_listing_all_pairs():
    u, v = linking.spanning_links(500, lambda i, rest: abs(rest - i) <= 3)
    assert len(u) == 499


def test_empty_tables_give_no_rows(docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    assert repeated_spans.repeat_report(docs.limit(0)).count() == 0
