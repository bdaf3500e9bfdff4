"""The whole batch reruns to the same result, and audits report what they find."""

import os
import tempfile

from tests.helpers import FEEDS, data_dir
from txnrisk.plans import batch, layers
from txnrisk.sources.feeds import read_feeds


def test_batch_reruns_identically_and_audits(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="batch-", dir=os.environ.get("TMPDIR", "/tmp"))
    first = sorted(tuple(r) for r in batch.run_fraud_batch(spark, folder, root).collect())
    audit1 = {r.layer: r.row_count for r in batch.audit_layers(spark, root).collect()}
    second = sorted(tuple(r) for r in batch.run_fraud_batch(spark, folder, root).collect())
    audit2 = {r.layer: (r.status, r.row_count) for r in batch.audit_layers(spark, root).collect()}
    assert first == second
    assert all(s == "success" for s, _ in audit2.values())
    assert {k: v for k, (_, v) in audit2.items()} == audit1
    assert audit1["bronze_card_swipes"] == spark.read.parquet(f"{folder}/card_swipes.parquet").count()
    for p in first:
        assert 0.75 <= p[5] <= 1.0 and p[6] == 1.0
    cols = batch.audit_columns(spark, root)
    assert cols.filter("NOT matches_declared").count() == 0


def test_columns_are_listed_when_only_bronze_was_landed(spark):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="landed-")
    batch.ingest_bronze(spark, folder, root).collect()
    found = batch.inspect_layer_schemas(spark, folder, root).collect()
    assert {r.layer for r in found} == set(batch.layer_paths(root)) and all(r.matches_declared for r in found)


def test_audit_reports_missing_corrupt_and_empty(spark):
    root = tempfile.mkdtemp(prefix="audit-")
    paths = batch.layer_paths(root)
    spark.createDataFrame([], "a int").write.parquet(paths["silver"])
    os.makedirs(paths["gold"])
    with open(os.path.join(paths["gold"], "part-0.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately damaged data for the test
    got = {r.layer: (r.status, r.row_count) for r in batch.audit_layers(spark, root).collect()}
    assert got["silver"] == ("success", 0)
    assert got["gold"] == ("corrupt", None)
    assert got["scores"] == ("missing", None)


def test_freshness_reports_lag_and_missing_layers(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="fresh-")
    batch.ingest_bronze(spark, folder, root).collect()
    paths = batch.layer_paths(root)
    silver = layers.silver_frame(spark, folder)
    newest = silver.agg({"timestamp": "max"}).first()[0]
    silver.filter(silver.timestamp < newest).write.parquet(paths["silver"])
    got = {r.layer: r for r in batch.freshness(spark, read_feeds(spark, folder), paths).collect()}
    assert set(got) == set(paths)
    assert all(got[f"bronze_{f}"].lag_seconds == 0 for f in FEEDS)
    assert got["silver"].lag_seconds == (newest - got["silver"].newest_event).total_seconds() > 0
    assert got["gold"].newest_event is None and got["gold"].lag_seconds is None
    assert got["gold"].newest_raw == newest
