"""Bursts of swipes, in batch and as swipes stream in, against a plain version."""

import datetime as dt
import os
import random

from tests.helpers import assert_same_bag, data_dir, spark_rows
from txnrisk.operators.bursts import card_bursts
from txnrisk.operators.cards import dedupe_swipes
from txnrisk.plans.cards import raw_swipes
from txnrisk.schemas import CARD_SWIPES_SCHEMA
from txnrisk.streaming.bursts import stream_card_bursts


def plain_bursts(swipes, pause=3600):
    cards, found = {}, []
    for r in swipes:
        cards.setdefault(r.cc_num, []).append(r)
    for card, rows in cards.items():
        rows.sort(key=lambda r: r.unix_time)
        burst = [rows[0]]
        for r in [*rows[1:], None]:
            if r is not None and r.unix_time - burst[-1].unix_time <= pause:
                burst.append(r)
                continue
            if len(burst) > 1:
                at = [dt.datetime.fromtimestamp(b.unix_time, dt.timezone.utc).replace(tzinfo=None) for b in burst]
                found.append((card, at[0], at[-1], len(burst), len({b.merchant for b in burst}),
                              sum(b.is_fraud == 1 for b in burst), sum(b.amt for b in burst)))
            burst = [r]
    return found


def made_up_swipes(spark, rows):
    """Swipes made up for the test; columns that play no part are NULL."""
    names = [f.name for f in CARD_SWIPES_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CARD_SWIPES_SCHEMA)


def test_bursts_in_batch(spark):
    rows = dedupe_swipes(raw_swipes(spark, data_dir("sf0.001"))).cache()
    assert_same_bag(spark_rows(card_bursts(rows)), plain_bursts(rows.collect()))


def test_late_repeated_and_amended_swipes(spark, tmp_path):
    """Busy cards over several days; the second run gets a row that joins two bursts and one that moves to another card and day."""
    draw = random.Random(8)
    base = 1_600_000_000
    rows = [dict(trans_num=f"t{k}", cc_num=draw.choice([1, 1, 2, 3]), unix_time=base + draw.randint(0, 400_000), merchant=f"m{draw.randint(0, 3)}",
                 amt=draw.choice([1.5, 2.25, None, float("nan")]), is_fraud=draw.choice([0, 0, 1, None])) for k in range(150)]
    rows += [dict(trans_num=f"x{k}", cc_num=9, unix_time=base + at, merchant="m", amt=1.0, is_fraud=0) for k, at in enumerate([0, 3600, 9000, 9001])]
    rows += [dict(trans_num="alone", cc_num=10, unix_time=base - 900_000, merchant="m", amt=1.0, is_fraud=0)]
    late = [dict(trans_num="x9", cc_num=9, unix_time=base + 6000, merchant="n", amt=1.0, is_fraud=1), rows[0],
            dict(trans_num="alone", cc_num=9, unix_time=base + 9100, merchant="m", amt=1.0, is_fraud=1)]
    folder, root = str(tmp_path / "feed"), str(tmp_path / "tables")
    draw.shuffle(rows)
    for part in range(3):
        made_up_swipes(spark, rows[part::3]).coalesce(1).write.parquet(f"{folder}/card_swipes_{part}.parquet")
    options = dict(root=root, grain=("day", 2), max_files_per_trigger=1)
    every = lambda more: dedupe_swipes(made_up_swipes(spark, [*rows, *more])).collect()
    assert_same_bag(spark_rows(stream_card_bursts(spark, folder, **options)), plain_bursts(every([])))
    made_up_swipes(spark, late).coalesce(1).write.parquet(f"{folder}/card_swipes_late.parquet")
    found = spark_rows(stream_card_bursts(spark, folder, **options))
    assert_same_bag(found, plain_bursts(every(late)))
    assert [r[3] for r in found if r[0] == 9] == [6] and not [r for r in found if r[0] == 10]
    # Nothing new: nothing changes.
    assert_same_bag(spark_rows(stream_card_bursts(spark, folder, **options)), found)
    assert not os.listdir(f"{root}/staging")
