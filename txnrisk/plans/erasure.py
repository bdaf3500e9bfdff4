"""Removes cardholders' data from the layers of a batch.

The card rows that stay are first written apart, complete, and only then
replace the bronze table. That copy is kept until all later layers are rebuilt,
so a job that stops at any point finishes when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.batch import build_layers, declared_schemas, layer_paths
from txnrisk.session import ensure_utc
from txnrisk.sources.layers import read_layer, write_partitioned
from txnrisk.streaming.tables import path_exists, remove_own_folder

CARD_LAYER = "bronze_card_swipes"


def count_layers(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows of each layer; 0 for one that does not exist."""
    return {layer: read_layer(spark, path, schema=declared_schemas()[layer]).count() if path_exists(spark, path) else 0
            for layer, path in layer_paths(root).items()}


def erase_cards(spark: SparkSession, root: str, cards: DataFrame) -> DataFrame:
    """Erase all swipes of ``cards`` (column ``cc_num``) from the Parquet layers under ``root``.

    Returns each layer's rows before and after. Other cards' rows stay as they
    are in bronze; the later layers are built anew from them with the saved
    model, so that no feature or score still counts an erased swipe. If none
    of the cards has a row, nothing is written.
    """
    ensure_utc(spark)
    path, schema, kept = layer_paths(root)[CARD_LAYER], declared_schemas()[CARD_LAYER], f"{root}/staging/kept_card_swipes"
    unfinished = path_exists(spark, kept)
    if path_exists(spark, f"{kept}/_SUCCESS"):
        # An earlier job may have stopped while it replaced bronze.
        write_partitioned(read_layer(spark, kept, schema=schema), path)
    before = count_layers(spark, root)
    swipes, cards = read_layer(spark, path, schema=schema), cards.select("cc_num").distinct()
    if not unfinished and swipes.join(cards, "cc_num", "left_semi").isEmpty():
        after = before
    else:
        write_partitioned(swipes.join(cards, "cc_num", "left_anti").select(*swipes.columns), kept)
        write_partitioned(read_layer(spark, kept, schema=schema), path)
        build_layers(spark, root, retrain=False)
        remove_own_folder(spark, kept)
        after = count_layers(spark, root)
    return spark.createDataFrame([(layer, n, after[layer]) for layer, n in before.items()],
                                 "layer string, rows_before bigint, rows_after bigint")
