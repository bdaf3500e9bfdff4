"""Streams and batch jobs over feeds that grow, come as folders, or hold no faulty rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag, spark_rows
from txnrisk.functions.aggs import money_sum
from txnrisk.plans import batch, layers, quality
from txnrisk.streaming import aggregates, ingest, silver, tables, velocity

FEEDS = ("card_swipes", "anon_card_txns", "wallet_txns")


@pytest.fixture
def landing(spark, small):
    """A landing folder with each feed stored as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name in FEEDS:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_feeds_stored_as_folders(spark, landing):
    want = {r.source_tag: r.rows_written for r in batch.ingest_bronze(spark, landing).collect()}
    got = {r[0]: r[1] for r in ingest.stream_ingest_bronze(spark, landing).select("source_tag", "rows_written").collect()}
    assert got == want and min(want.values()) > 0


def test_rows_delivered_again_after_growth_stay_single(spark, landing, monkeypatch):
    root = tempfile.mkdtemp(prefix="streams-")
    monkeypatch.setattr(tables, "input_bytes", lambda *_: 9 * 10**9)
    silver.stream_build_silver(spark, landing, root)
    monkeypatch.setattr(tables, "input_bytes", lambda *_: 10**12)
    spark.read.parquet(f"{landing}/card_swipes.parquet").write.parquet(f"{landing}/card_swipes-2.parquet")
    got = silver.stream_build_silver(spark, landing, root)
    want = layers.build_silver(spark, landing)
    keys = lambda df: df.filter(F.col("source_tag") != "x").select("transaction_id", "timestamp")
    assert keys(got).count() == keys(want).count()
    assert keys(got).exceptAll(keys(want)).count() == 0


def test_no_account_with_several_payers_gives_no_rows(spark, small):
    folder, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="streams-")
    spark.read.parquet(f"{small}/wallet_txns.parquet").limit(1).write.parquet(f"{folder}/wallet_txns.parquet")
    assert aggregates.stream_dest_fan_in(spark, folder, root).count() == 0


def test_clean_feeds_give_an_empty_quarantine(spark, small):
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name in ("card_swipes", "wallet_txns"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert quality.quarantine_invalid_rows(spark, folder).count() == 0


def test_audit_reports_a_missing_layer_and_passes_an_empty_one(spark, small):
    folder, root = tempfile.mkdtemp(prefix="feeds-"), f"{tempfile.mkdtemp(prefix='layers-')}/batch"
    for name in FEEDS:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        (rows.limit(0) if name == "anon_card_txns" else rows).write.parquet(f"{folder}/{name}.parquet")
    batch.ingest_bronze(spark, folder, root).collect()
    found = {r.layer: (r.status, r.row_count) for r in batch.validate_layers(spark, folder, root).collect()}
    assert found["bronze_anon_card_txns"] == ("success", 0)
    assert found["alerts"] == ("missing", None)


def test_tables_derived_from_silver_take_in_later_rows(spark, small):
    folder, root = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="streams-")
    for name in FEEDS:
        spark.read.parquet(f"{small}/{name}.parquet").limit(300).write.parquet(f"{folder}/{name}-1.parquet")
    before = aggregates.stream_hourly_volume(spark, folder, root).agg(F.sum("rows")).first()[0]
    velocity.stream_cell_velocity(spark, folder, root)
    for name in ("card_swipes", "wallet_txns"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}-2.parquet")
    silver_now = layers.build_silver(spark, folder)
    volume = aggregates.stream_hourly_volume(spark, folder, root)
    assert volume.agg(F.sum("rows")).first()[0] > before
    assert_same_bag(spark_rows(volume), spark_rows(aggregates.hourly_volume(silver_now)))
    assert_same_bag(spark_rows(velocity.stream_cell_velocity(spark, folder, root)),
                    spark_rows(velocity.cell_velocity(silver_now)))


def test_a_replay_finishes_a_swap_that_was_cut_off(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="table-")
    rows = lambda *x: spark.createDataFrame([(0, v) for v in x], "part int, v int")
    merge = lambda old, new: new if old is None else old.unionByName(new, allowMissingColumns=True).select("part", "v")
    tables.rewrite_partitions(spark, f"{root}/t", rows(1), ["part"], merge, f"{root}/stage-0")
    swap = tables.swap_in

    def stopped(staged, path, cols):
        swap(staged.limit(1), path, cols)  # the old rows are gone, the new ones not all there
        raise InterruptedError

    monkeypatch.setattr(tables, "swap_in", stopped)
    with pytest.raises(InterruptedError):
        tables.rewrite_partitions(spark, f"{root}/t", rows(2, 3), ["part"], merge, f"{root}/stage-1")
    monkeypatch.setattr(tables, "swap_in", swap)
    tables.rewrite_partitions(spark, f"{root}/t", rows(2, 3), ["part"], merge, f"{root}/stage-1")
    assert sorted(r.v for r in spark.read.parquet(f"{root}/t").collect()) == [1, 2, 3]


def test_small_and_large_amounts_are_summed_unrounded(spark):
    rows = spark.createDataFrame([("a", 0.004)] * 3 + [("b", 1e19), ("b", float("nan"))], "k string, amount double")
    assert dict(rows.groupBy("k").agg(money_sum(F.col("amount"))).collect()) == {"a": 0.012, "b": 1e19}
