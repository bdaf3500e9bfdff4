"""The whole batch, raw feeds to alerts, and audits of its layers.

Each step reads what the step before wrote: bronze, silver, features, gold,
model, scores and alerts live in sibling folders under one output root, so
rewriting one layer never deletes another.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.aggs import count_where
from txnrisk.operators.features import build_features
from txnrisk.operators.sampling import rebalance_classes
from txnrisk.operators.conform import event_time
from txnrisk.plans.layers import build_silver, silver_from_feeds
from txnrisk.plans.modeling import score_job, score_transactions, train_job
from txnrisk.operators.model import load_model
from txnrisk.schemas import (
    ALERTS_SCHEMA,
    FEATURE_SCHEMA,
    FEED_SCHEMAS,
    FEED_TAGS,
    GOLD_SCHEMA,
    SCORES_SCHEMA,
    SILVER_SCHEMA,
    bronze_schema,
)
from txnrisk.session import ensure_utc, work_root
from txnrisk.sources.feeds import feed_path, read_feed, read_feeds, tag_source
from txnrisk.sources.layers import overwrite_layer, read_layer, replace_layer, write_partitioned
from txnrisk.streaming.tables import path_exists

EXPECTED_ROWS = {"scores": 8008974, "alerts": 305}


def layer_paths(root: str) -> dict[str, str]:
    paths = {f"bronze_{f}": f"{root}/bronze/{f}" for f in FEED_SCHEMAS}
    paths.update({n: f"{root}/{n}" for n in ("silver", "gold", "scores", "alerts")})
    return paths


def declared_schemas() -> dict[str, StructType]:
    out = {f"bronze_{f}": bronze_schema(f) for f in FEED_SCHEMAS}
    out.update(silver=SILVER_SCHEMA, gold=GOLD_SCHEMA, scores=SCORES_SCHEMA, alerts=ALERTS_SCHEMA)
    return out


def batch_root(spark: SparkSession, folder: str) -> str:
    return work_root(spark, folder, "batch")


def land_bronze(spark: SparkSession, feeds: Mapping[str, str], root: str,
                feed_fmt: str = "parquet", fmt: str = "parquet") -> DataFrame:
    """Write each feed (declared schema) as a bronze table partitioned by its
    tag, replacing it; return rows written per source_tag.

    ``feeds`` maps feed names to paths or patterns of ``feed_fmt`` (parquet or
    csv) files; ``fmt`` is the storage format of the tables.
    """
    counts = []
    for feed, path in feeds.items():
        out = f"{root}/bronze/{feed}"
        write_partitioned(tag_source(read_feed(spark, path, feed, feed_fmt), FEED_TAGS[feed]), out, fmt=fmt)
        counts.append(read_layer(spark, out, fmt, bronze_schema(feed))
                      .agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(FEED_TAGS[feed]).alias("source_tag"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def ingest_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the three raw feeds of ``folder`` as bronze tables."""
    ensure_utc(spark)
    feeds = {f: feed_path(folder, f) for f in FEED_SCHEMAS}
    return land_bronze(spark, feeds, root or batch_root(spark, folder))


def read_bronze(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    paths = layer_paths(root)
    return {f: read_layer(spark, paths[f"bronze_{f}"], fmt, bronze_schema(f)).drop("source_tag")
            for f in FEED_SCHEMAS}


def build_layers(spark: SparkSession, root: str, fmt: str = "parquet", retrain: bool = True) -> None:
    """Bronze to alerts, each layer from the one before; without ``retrain``, scored by the model saved last."""
    b = read_bronze(spark, root, fmt)
    overwrite_layer(silver_from_feeds(b["card_swipes"], b["anon_card_txns"], b["wallet_txns"]),
                    f"{root}/silver", SILVER_SCHEMA, fmt)
    silver = read_layer(spark, f"{root}/silver", fmt, SILVER_SCHEMA)
    overwrite_layer(build_features(silver), f"{root}/features", FEATURE_SCHEMA, fmt)
    features = read_layer(spark, f"{root}/features", fmt, FEATURE_SCHEMA)
    replace_layer(rebalance_classes(features), f"{root}/gold", fmt)
    gold = read_layer(spark, f"{root}/gold", fmt, GOLD_SCHEMA)
    if retrain:
        train_job(gold, f"{root}/model")
    score_job(spark, load_model(f"{root}/model"), gold, f"{root}/scores", f"{root}/alerts", fmt)


def run_batch(spark: SparkSession, feeds: Mapping[str, str], root: str,
              feed_fmt: str = "parquet", fmt: str = "parquet") -> DataFrame:
    """Raw feeds to alerts; every step reads the previous step's output.

    The formats are those of ``land_bronze``; every layer is stored as ``fmt``.
    """
    ensure_utc(spark)
    land_bronze(spark, feeds, root, feed_fmt, fmt).collect()
    build_layers(spark, root, fmt)
    return read_layer(spark, f"{root}/alerts", fmt, ALERTS_SCHEMA)


def run_fraud_batch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole batch over the feeds in ``folder``; returns the alerts table."""
    feeds = {f: feed_path(folder, f) for f in FEED_SCHEMAS}
    return run_batch(spark, feeds, root or batch_root(spark, folder))


def _ensure_batch(spark: SparkSession, folder: str, root: str | None) -> str:
    """Run the batch if nothing of it is there; missing or damaged layers are left for the audit."""
    root = root or batch_root(spark, folder)
    if not path_exists(spark, root):
        run_fraud_batch(spark, folder, root)
    return root


def _read_stored(spark: SparkSession, layer: str, path: str, fmt: str) -> DataFrame:
    """A layer with the schema of its files, or the declared one if it is empty and has none."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_layer(spark, path, fmt, declared_schemas()[layer])


def audit_layers(spark: SparkSession, root: str,
                 expected: Mapping[str, int] | None = None, fmt: str = "parquet") -> DataFrame:
    """Per layer: success, missing or corrupt, and its row count.

    Every column of every row is decoded (hashed), since a bare count can be
    answered from file metadata without reading the data. A failing layer is
    reported, never raised.
    """
    expected = dict(EXPECTED_ROWS if expected is None else expected)
    rows = []
    for layer, path in layer_paths(root).items():
        try:
            df = _read_stored(spark, layer, path, fmt)
            r = df.agg(F.count(F.lit(1)).alias("n"),
                       F.bit_xor(F.xxhash64(*[F.col(c) for c in df.columns])).alias("h")).first()
            rows.append((layer, "success", int(r["n"])))
        except AnalysisException as e:
            missing = (e.getCondition() or "") == "PATH_NOT_FOUND"
            rows.append((layer, "missing" if missing else "corrupt", None))
        except Exception:
            rows.append((layer, "corrupt", None))
    audit = spark.createDataFrame(rows, "layer string, status string, row_count bigint")
    return check_expected_counts(audit, expected)


def check_expected_counts(audit: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Add each layer's expected row count and whether the audit matches it
    (NULL when either is unknown); expectations never fail the audit."""
    spark = audit.sparkSession
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()],
                                "layer string, expected_rows bigint")
    return audit.join(exp, "layer", "left").select(
        "layer", "status", "row_count", "expected_rows",
        (F.col("row_count") == F.col("expected_rows")).alias("count_matches"))


def validate_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Audit the seven layers of the batch over ``folder`` (running it first
    if it has not run)."""
    return audit_layers(spark, _ensure_batch(spark, folder, root))


def audit_columns(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every column of every layer: type, nullability, declared match and
    NULL count, one aggregation per layer."""
    declared = declared_schemas()
    parts = []
    for layer, path in layer_paths(root).items():
        df = _read_stored(spark, layer, path, fmt)
        want = {f.name: f.dataType.simpleString() for f in declared[layer].fields}
        counts = df.agg(*[count_where(F.col(c).isNull()).alias(f"_n{i}")
                          for i, c in enumerate(df.columns)])
        cols = F.array(*[F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(f.nullable).alias("nullable"),
            F.lit(want.get(f.name) == f.dataType.simpleString()).alias("matches_declared"),
            F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(df.schema.fields)])
        parts.append(counts.select(F.lit(layer).alias("layer"), F.explode(cols).alias("c"))
                     .select("layer", "c.*"))
    return reduce(DataFrame.unionByName, parts)


def inspect_layer_schemas(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Column listing of the seven layers of the batch over ``folder``, running it first if a layer is missing."""
    root = root or batch_root(spark, folder)
    if not all(path_exists(spark, path) for path in layer_paths(root).values()):
        run_fraud_batch(spark, folder, root)
    return audit_columns(spark, root)


def freshness(spark: SparkSession, feeds: Mapping[str, DataFrame], paths: Mapping[str, str],
              fmt: str = "parquet") -> DataFrame:
    """Per layer: its newest event, the newest one of the raw feeds behind it, and the lag between them.

    A bronze layer is compared with its own feed, the others with all feeds.
    A layer that is missing or empty, or has no event time, has no newest event and no lag.
    """
    raw = reduce(DataFrame.unionByName, [
        df.agg(F.max(event_time(feed)).alias("newest_raw")).withColumn("_behind", F.array(F.lit(f"bronze_{feed}"), F.lit("")))
        for feed, df in feeds.items()])
    raw = raw.select(F.explode("_behind").alias("_behind"), "newest_raw").groupBy("_behind").agg(
        F.max("newest_raw").alias("newest_raw"))
    newest = []
    for layer, path in paths.items():
        time = event_time(layer.removeprefix("bronze_")) if layer.startswith("bronze_") else F.col("timestamp")
        stored = (read_layer(spark, path, fmt, declared_schemas()[layer]) if path_exists(spark, path)
                  else spark.createDataFrame([], declared_schemas()[layer]))
        newest.append(stored.agg(F.max(time).alias("newest_event")).select(
            F.lit(layer).alias("layer"), F.lit(layer if layer.startswith("bronze_") else "").alias("_behind"),
            "newest_event"))
    return reduce(DataFrame.unionByName, newest).join(raw, "_behind", "left").select(
        "layer", "newest_event", "newest_raw",
        (F.unix_seconds("newest_raw") - F.unix_seconds("newest_event")).alias("lag_seconds"))


def layer_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each layer that the single jobs keep for ``folder`` lags its raw feeds (running them if none has run)."""
    ensure_utc(spark)
    own = layer_paths(work_root(spark, folder))
    landed = layer_paths(batch_root(spark, folder))
    paths = {n: landed[n] if n.startswith("bronze_") else p for n, p in own.items()}
    if not any(path_exists(spark, p) for p in paths.values()):
        ingest_bronze(spark, folder).collect()
        build_silver(spark, folder)
        score_transactions(spark, folder)
    return freshness(spark, read_feeds(spark, folder), paths)
