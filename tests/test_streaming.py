"""Streaming jobs reach the batch result whatever the batching and restarts."""

import tempfile

import pyarrow.parquet as pq

from tests.helpers import assert_same_bag, data_dir, spark_rows
from txnrisk.operators.wallet import dest_fan_in
from txnrisk.plans import layers
from txnrisk.streaming import aggregates, ingest, silver, velocity

FEEDS = ("card_swipes", "anon_card_txns", "wallet_txns")


def land_in_waves(src: str, parts: int = 3):
    """Split every feed into files; return the landing folder and the later wave."""
    land = tempfile.mkdtemp(prefix="landing-")
    later = []
    for feed in FEEDS:
        t = pq.read_table(f"{src}/{feed}.parquet")
        cuts = [t.num_rows * i // parts for i in range(parts + 1)]
        for i in range(parts):
            path = f"{land}/{feed}-{i:03d}.parquet"
            piece = t.slice(cuts[i], cuts[i + 1] - cuts[i])
            if i == parts - 1:
                later.append((path, piece))
            else:
                pq.write_table(piece, path)
    return land, later


def test_silver_and_bronze_streams_survive_restarts(spark):
    src = data_dir("sf0.001")
    land, later = land_in_waves(src)
    root = tempfile.mkdtemp(prefix="streams-")
    silver.stream_build_silver(spark, land, root, max_files_per_trigger=1).count()
    ingest.stream_ingest_bronze(spark, land, root, max_files_per_trigger=1).collect()
    for path, table in later:
        pq.write_table(table, path)
    got = silver.stream_build_silver(spark, land, root, max_files_per_trigger=2)
    assert_same_bag(spark_rows(got), spark_rows(layers.silver_frame(spark, src)))
    # A rerun with nothing new changes nothing.
    again = silver.stream_build_silver(spark, land, root)
    assert_same_bag(spark_rows(again), spark_rows(got))
    counts = {r.source_tag: r.rows_written
              for r in ingest.stream_ingest_bronze(spark, land, root).collect()}
    assert counts == {"kaggle_primary": pq.read_metadata(f"{src}/card_swipes.parquet").num_rows,
                      "ulb_benchmark": pq.read_metadata(f"{src}/anon_card_txns.parquet").num_rows,
                      "paysim": pq.read_metadata(f"{src}/wallet_txns.parquet").num_rows}


def test_aggregate_streams_equal_batch(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="streams-")
    hourly = aggregates.stream_hourly_volume(spark, src, root)
    assert_same_bag(spark_rows(hourly),
                    spark_rows(aggregates.hourly_volume(layers.silver_frame(spark, src))))
    fan = aggregates.stream_dest_fan_in(spark, src, root)
    wallet = spark.read.parquet(f"{src}/wallet_txns.parquet")
    assert_same_bag(spark_rows(fan), spark_rows(dest_fan_in(wallet)))
    vel = velocity.stream_cell_velocity(spark, src, root)
    want = layers.features_frame(spark, src).select("transaction_id", "timestamp", "tx_velocity")
    assert_same_bag(spark_rows(vel), spark_rows(want))


def test_stream_reruns_change_nothing(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="streams-")
    first = spark_rows(aggregates.stream_hourly_volume(spark, src, root))
    again = spark_rows(aggregates.stream_hourly_volume(spark, src, root))
    assert_same_bag(again, first)
    v1 = spark_rows(velocity.stream_cell_velocity(spark, src, root))
    v2 = spark_rows(velocity.stream_cell_velocity(spark, src, root))
    assert_same_bag(v2, v1)


def test_fine_grained_partitions_give_the_same_result(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="streams-")
    vel = velocity.stream_cell_velocity(spark, src, root, grain=("day", 3))
    want = layers.features_frame(spark, src).select("transaction_id", "timestamp", "tx_velocity")
    assert_same_bag(spark_rows(vel), spark_rows(want))
    fan = aggregates.stream_dest_fan_in(spark, src, root, buckets=3, period_days=1)
    wallet = spark.read.parquet(f"{src}/wallet_txns.parquet")
    assert_same_bag(spark_rows(fan), spark_rows(dest_fan_in(wallet)))
    path = f"{root}/silver_fine"
    q = silver.start_silver_stream(spark, src, path, f"{root}/checkpoints/silver_fine",
                                   f"{root}/staging", buckets=3, period="day")
    q.awaitTermination()
    assert_same_bag(spark_rows(silver.read_stream_silver(spark, path)),
                    spark_rows(layers.silver_frame(spark, src)))
