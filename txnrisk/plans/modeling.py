"""Training, scoring and model checks over the feature and gold layers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import model as ML
from txnrisk.operators import card_history, drift, explain, validation
from txnrisk.operators.alerts import alert_quality_by_source, project_scores, select_alerts
from txnrisk.operators.sampling import assign_split, downsample, rebalance_classes
from txnrisk.plans.cards import swipes
from txnrisk.plans.layers import build_gold, features_frame
from txnrisk.schemas import ALERTS_SCHEMA, SCORES_SCHEMA
from txnrisk.session import cut_lineage, work_root
from txnrisk.sources.layers import overwrite_layer, read_layer, replace_layer
from txnrisk.streaming.tables import path_exists

SEED = 42


def model_path(spark: SparkSession, folder: str, name: str = "model") -> str:
    return f"{work_root(spark, folder)}/{name}"


def train_job(gold: DataFrame, path: str, fraction: float = 0.15,
             seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Sample, split 80/20, fit on the training side, save, evaluate on the
    held-out side. The split is materialised once so both sides come from
    the same draw and later metric passes do not recompute it."""
    tagged = cut_lineage(assign_split(downsample(gold, fraction, seed), (0.8, 0.2), seed))
    train = tagged.filter(F.col("split") == "train").drop("split")
    test = tagged.filter(F.col("split") == "test").drop("split")
    model = ML.fit_pipeline(train, seed=seed)
    ML.save_model(model, path)
    preds = cut_lineage(ML.load_model(path).transform(test))
    return model, ML.evaluate_model(preds)


def train_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold, fit the forest on a 15% sample's 80% side, save it and
    return its held-out metrics (metric, value)."""
    gold = build_gold(spark, folder)
    return train_job(gold, model_path(spark, folder))[1]


def load_or_train(spark: SparkSession, folder: str, gold: DataFrame | None = None) -> PipelineModel:
    """The model saved by the training job, training it first if absent
    (on ``gold`` when given, else on a freshly built gold layer)."""
    path = model_path(spark, folder)
    if not path_exists(spark, path):
        train_job(gold if gold is not None else build_gold(spark, folder), path)
    return ML.load_model(path)


def score_job(spark: SparkSession, model: PipelineModel, rows: DataFrame,
              scores_path: str, alerts_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Score ``rows`` into a scores table, and alerts from the written scores."""
    overwrite_layer(project_scores(ML.score_transactions(model, rows)), scores_path, SCORES_SCHEMA, fmt)
    scores = read_layer(spark, scores_path, fmt, SCORES_SCHEMA)
    if alerts_path:
        overwrite_layer(select_alerts(scores), alerts_path, ALERTS_SCHEMA, fmt)
    return scores


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every gold row with the saved model, write scores and alerts
    beside gold, and return how many rows each holds."""
    gold = build_gold(spark, folder)
    model = load_or_train(spark, folder, gold)
    root = work_root(spark, folder)
    scores = score_job(spark, model, gold, f"{root}/scores", f"{root}/alerts")
    alerts = read_layer(spark, f"{root}/alerts", schema=ALERTS_SCHEMA)
    return scores.agg(F.count(F.lit(1)).alias("scored")).select(
        "scored", alerts.select(F.count(F.lit(1))).scalar().alias("alerts"))


def score_features_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature table before rebalancing: each transaction once."""
    model = load_or_train(spark, folder)
    return score_job(spark, model, features_frame(spark, folder),
                        f"{work_root(spark, folder)}/feature_scores")


def model_reload_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save as the training job does, reload, and count rows of the
    feature table scored differently by the two copies."""
    path = model_path(spark, folder)
    fitted, _ = train_job(build_gold(spark, folder), path)
    reloaded = ML.load_model(path)
    rows = features_frame(spark, folder)
    first = ML.score_transactions(fitted, rows).select(
        *rows.columns, F.struct("fraud_probability", "prediction").alias("_fitted"))
    both = ML.score_transactions(reloaded, first)
    differ = ~F.col("_fitted").eqNullSafe(F.struct("fraud_probability", "prediction"))
    return both.agg(F.count(F.lit(1)).alias("compared"),
                    F.count(F.when(differ, 1)).alias("differing"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each feature slot of the saved forest."""
    return ML.feature_importance(load_or_train(spark, folder), spark)


def retrain_split_first(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feature table first, rebalance and sample only the training
    side, so no copy of a test row is trained on; report test metrics."""
    seed = SEED
    tagged = cut_lineage(assign_split(features_frame(spark, folder), (0.8, 0.2), seed))
    train = downsample(rebalance_classes(tagged.filter(F.col("split") == "train").drop("split"),
                                         5.0, seed), 0.15, seed)
    test = tagged.filter((F.col("split") == "test") & F.col("fraud_label").isin(0, 1)).drop("split")
    path = model_path(spark, folder, "model_split_first")
    model = ML.fit_pipeline(train, seed=seed)
    ML.save_model(model, path)
    preds = cut_lineage(ML.load_model(path).transform(test))
    return ML.evaluate_model(preds)


def downsample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 15% Bernoulli sample of the feature table."""
    return downsample(features_frame(spark, folder), 0.15, SEED)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature row with its side of a reproducible 80/20 split."""
    return assign_split(features_frame(spark, folder), (0.8, 0.2), SEED).select(
        "transaction_id", "timestamp", "fraud_label", "source_tag", "split")


def encode_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows as the model's numeric vectors."""
    return ML.encode_feature_vectors(cut_lineage(features_frame(spark, folder)))


def alert_precision_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Alert precision and recall of the saved model per source, on the
    held-out side of the training job's split (the same hash draw)."""
    gold = build_gold(spark, folder)
    model = load_or_train(spark, folder, gold)
    test = assign_split(downsample(gold, 0.15, SEED), (0.8, 0.2), SEED) \
        .filter(F.col("split") == "test").drop("split")
    return alert_quality_by_source(ML.score_transactions(model, test))


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows known to be fraud or legitimate."""
    return features_frame(spark, folder).filter(F.col("fraud_label").isin(0, 1))


def tune_fraud_model(spark: SparkSession, folder: str, trees: tuple[int, ...] = (30, 50),
                     depths: tuple[int, ...] = (5, 8)) -> DataFrame:
    """Compare forests by threefold cross-validation, then train the best on
    all rows and save it beside the training job's model."""
    rows = cut_lineage(labelled_features(spark, folder))
    found = validation.cross_validate(rows, [(t, d) for t in trees for d in depths], seed=SEED)
    chosen = validation.best_candidate(found)
    model = ML.fit_pipeline(rebalance_classes(rows, 5.0, SEED), *chosen, seed=SEED)
    ML.save_model(model, model_path(spark, folder, "model_tuned"))
    return spark.createDataFrame([(*r, r[:2] == chosen) for r in found],
                                 "num_trees int, max_depth int, area_under_roc double, chosen boolean")


def backtest_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """For each quarter, a forest trained on everything earlier and its metrics on that quarter."""
    rows = labelled_features(spark, folder).filter("timestamp IS NOT NULL")
    return spark.createDataFrame(validation.backtest(rows, seed=SEED), (
        "quarter_start date, history_rows long, test_rows long, fraud_rows long, weighted_precision double, "
        "weighted_recall double, f1 double, area_under_roc double"))


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature adds to the fraud probability that the saved model gives each transaction."""
    model = load_or_train(spark, folder)
    return explain.explain_scores(model, explain.Trees.read(spark, model_path(spark, folder)), features_frame(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each quarter's features lie from those of all earlier rows."""
    return drift.feature_drift(features_frame(spark, folder))


def score_with_card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score every labelled swipe by its card's past, with a forest that never saw the card.

    The features are stored as table ``card_history``, and a forest fitted on
    all of them as ``model_card_history``, for swipes to come.
    """
    path = f"{work_root(spark, folder)}/card_history"
    replace_layer(card_history.history_features(swipes(spark, folder)), path)
    scored, model = card_history.score_unseen_cards(read_layer(spark, path))
    if model is not None:
        ML.save_model(model, model_path(spark, folder, "model_card_history"))
    return scored
