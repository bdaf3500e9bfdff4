"""Partition sizing helpers scale with the input."""

from txnrisk.session import shuffle_partitions_for
from txnrisk.streaming.tables import partition_grain


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(10 ** 6) == 200
    assert shuffle_partitions_for(100 * 2 ** 40) == 100 * 2 ** 40 // (256 * 2 ** 20)


def test_partition_grain_keeps_partitions_near_target():
    assert partition_grain(10 ** 6) == ("month", 1)
    period, buckets = partition_grain(100 * 10 ** 12)
    assert period == "day" and buckets > 100
    per_partition = 100 * 10 ** 12 / (540 * buckets)
    assert per_partition <= 512 * 2 ** 20
