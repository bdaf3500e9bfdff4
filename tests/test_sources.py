"""Feed readers and layer writers round-trip rows exactly."""

import tempfile

import pytest

from tests.helpers import assert_same_bag, data_dir, spark_rows
from txnrisk.operators.sampling import split_by_label
from txnrisk.schemas import CARD_SWIPES_SCHEMA, SILVER_SCHEMA
from txnrisk.sources.feeds import CSV_OPTIONS, read_csv_feed, read_csv_glob, read_feed, tag_source
from txnrisk.sources.layers import SchemaMismatch, overwrite_layer, read_layer, write_partitioned


def test_csv_feed_round_trip_with_declared_schema(spark):
    src = read_feed(spark, f"{data_dir('sf0.001')}/card_swipes.parquet", "card_swipes")
    out = tempfile.mkdtemp(prefix="csv-")
    src.write.mode("overwrite").option("header", True).csv(out)
    back = read_csv_feed(spark, out, CARD_SWIPES_SCHEMA)
    assert back.schema == CARD_SWIPES_SCHEMA
    assert_same_bag(spark_rows(back), spark_rows(src))
    assert read_csv_glob(spark, f"{out}/part-*.csv", CARD_SWIPES_SCHEMA).count() == src.count()


def test_partitioned_write_and_schema_check(spark):
    src = tag_source(read_feed(spark, f"{data_dir('sf0.001')}/wallet_txns.parquet", "wallet_txns"),
                     "paysim")
    out = tempfile.mkdtemp(prefix="bronze-") + "/t"
    write_partitioned(src, out)
    assert read_layer(spark, out).count() == src.count()
    try:
        overwrite_layer(src, tempfile.mkdtemp(prefix="silver-") + "/s", SILVER_SCHEMA)
        raise AssertionError("a frame that is not silver was written as silver")
    except SchemaMismatch:
        pass


def test_split_by_label_drops_null_and_other_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (None,), (2,)], "fraud_label int")
    legit, fraud = split_by_label(df)
    assert [r.fraud_label for r in legit.collect()] == [0]
    assert [r.fraud_label for r in fraud.collect()] == [1]


def test_many_tasks_read_one_csv_file(spark, tmp_path):
    """Blocks of a few bytes, so that records lie across them; the text is made up."""
    texts = ["plain", "", None, 'a "quoted" word', "two\nlines", '"\n"\n\n,"', "x" * 90 + "\n" * 5 + "y" * 90, " é\r\n", "\n"]
    rows = [(k, texts[k % len(texts)], texts[k // 9 % len(texts)]) for k in range(200)]
    schema = "id int, a string, b string"
    src = spark.createDataFrame(rows, schema)
    write = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"} | {"quoteAll": "true"}
    src.coalesce(1).write.options(**write).csv(f"{tmp_path}/one")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (64, 301, 5000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            back = read_csv_feed(spark, f"{tmp_path}/one", src.schema)
            assert back.rdd.getNumPartitions() > 1
            assert_same_bag(spark_rows(back), rows)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="differs from the declared columns"):
        read_csv_feed(spark, f"{tmp_path}/one", src.select("id", "b", "a").schema).collect()
