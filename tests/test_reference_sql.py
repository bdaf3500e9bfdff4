"""Each report equals its reference SQL, run by DuckDB over the same feeds."""

import pytest

from tests.helpers import assert_same_bag, data_dir, duck, duck_rows, spark_rows
from txnrisk.plans import (
    activity,
    batch,
    batch_sql,
    cards,
    cards_sql,
    layers,
    layers_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    wallet,
    wallet_sql,
)
from txnrisk.streaming import aggregates, aggregates_sql, ingest

CASES = [
    (layers.conform_card_geo, layers_sql.CONFORM_CARD_GEO_SQL),
    (layers.conform_mobile_money, layers_sql.CONFORM_MOBILE_MONEY_SQL),
    (activity.busiest_cell_transactions, activity.BUSIEST_CELL_TRANSACTIONS_SQL),
    (activity.cell_velocity_peaks, activity.CELL_VELOCITY_PEAKS_SQL),
    (batch.ingest_bronze, batch_sql.INGEST_BRONZE_SQL),
    (ingest.stream_ingest_bronze, batch_sql.STREAM_INGEST_BRONZE_SQL),
    (aggregates.stream_hourly_volume, aggregates_sql.STREAM_HOURLY_VOLUME_SQL),
    (aggregates.stream_dest_fan_in, aggregates_sql.STREAM_DEST_FAN_IN_SQL),
]
for _mod, _sql in [(reports, reports_sql), (quality, quality_sql), (wallet, wallet_sql),
                   (cards, cards_sql)]:
    for _name in sorted(dir(_sql)):
        if _name.endswith("_SQL") and hasattr(_mod, _name[:-4].lower()):
            CASES.append((getattr(_mod, _name[:-4].lower()), getattr(_sql, _name)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_bag(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_match_reference_sql_outside_surrogate_ids(spark, scale):
    folder = data_dir(scale)
    got = layers.features_frame(spark, folder)
    con = duck(folder)
    keyed = f"SELECT * FROM ({layers_sql.FEATURES_SQL}) WHERE source_tag <> 'ulb_benchmark'"
    assert_same_bag(spark_rows(got.filter("source_tag <> 'ulb_benchmark'")), duck_rows(con, keyed))
    anon = (f"SELECT * EXCLUDE (transaction_id) FROM ({layers_sql.FEATURES_SQL}) "
            "WHERE source_tag = 'ulb_benchmark'")
    assert_same_bag(spark_rows(got.filter("source_tag = 'ulb_benchmark'").drop("transaction_id")),
                    duck_rows(con, anon))
