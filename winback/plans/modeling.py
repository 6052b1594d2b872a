"""Model jobs: train on time-ordered splits, evaluate, save, score, explain, compare."""

from __future__ import annotations

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.operators import attribution, backtest, calibration, evaluation, history, models
from winback.operators.features import FEATURE_COLUMNS
from winback.operators.labels import rolling_snapshots
from winback.plans.common import default_features, events, out_path, split_features
from winback.sources import storage

log = logging.getLogger(__name__)

SPLITS = ("train", "val", "test")


def split_feature_table(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Features of the three temporal splits, stored once per source (cuts the lineage)."""
    src = storage.join_path(source_dir, "shop_events.parquet")
    return storage.stored(
        spark, out_path(spark, source_dir, "split_features"),
        lambda: split_features(spark, source_dir), [src], refresh,
    )


def feature_table(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """Features of the default labels, stored once per source."""
    src = storage.join_path(source_dir, "shop_events.parquet")
    return storage.stored(
        spark, out_path(spark, source_dir, "features_default"),
        lambda: default_features(spark, source_dir), [src], refresh,
    )


def _train_and_score(spark: SparkSession, source_dir: str, model_type: str, name: str) -> DataFrame:
    sf = split_feature_table(spark, source_dir)
    train = sf.where(F.col("split") == "train")
    test = sf.where(F.col("split") == "test")
    model = models.fit(train, FEATURE_COLUMNS, model_type)
    models.save(model, out_path(spark, source_dir, f"model_{name}"), {
        "source": _source_state(spark, source_dir), "model_type": model_type, "seed": models.SEED,
    })
    scored = models.score(model, test, keep=("visitorid", "churned"))
    return scored.select("visitorid", "churned", "risk")


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train_and_score(spark, source_dir, "logistic", "logistic")


def train_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train_and_score(spark, source_dir, "random_forest", "random_forest")


def train_gbt(spark: SparkSession, source_dir: str) -> DataFrame:
    return _train_and_score(spark, source_dir, "gbt", "gbt")


def default_model_path(spark: SparkSession, source_dir: str) -> str:
    return out_path(spark, source_dir, "model_default")


def churn_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the default model on the train split, evaluate every split, save model and metrics."""
    sf = split_feature_table(spark, source_dir)
    model = models.fit(sf.where(F.col("split") == "train"), FEATURE_COLUMNS, models.DEFAULT_MODEL)
    models.save(model, default_model_path(spark, source_dir),
                {"source": _source_state(spark, source_dir), "model_type": models.DEFAULT_MODEL, "seed": models.SEED,
                 **models.DEFAULT_PARAMS[models.DEFAULT_MODEL]})
    scored = models.score(model, sf, keep=("split", "visitorid", "churned"))
    scored = storage.write_table(scored, out_path(spark, source_dir, "split_scores"))
    rows = []
    for s in SPLITS:
        part = scored.where(F.col("split") == s)
        auc = evaluation.roc_auc(part).collect()[0]
        ap = evaluation.average_precision(part).collect()[0][0]
        n_churned = part.where(F.col("churned") == 1).count()
        rows.append((s, int(auc["n_pos"]) + int(auc["n_neg"]), n_churned, auc["auc"], ap))
    metrics = spark.createDataFrame(
        rows, "split string, n_customers bigint, n_churned bigint, auc double, average_precision double"
    )
    return storage.write_table(metrics, out_path(spark, source_dir, "model_metrics"))


def _source_state(spark: SparkSession, source_dir: str) -> dict:
    return storage.fingerprint(spark, [storage.join_path(source_dir, "shop_events.parquet")])


def _default_model(spark: SparkSession, source_dir: str):
    """The saved default model; it is trained first if there is none or the event log has changed."""
    path = default_model_path(spark, source_dir)
    settings = models.saved_settings(spark, path)
    if settings is None or settings.get("source") != _source_state(spark, source_dir):
        churn_model_training(spark, source_dir)
    return models.load(spark, path)


def churn_batch_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the default cohort with the saved model and store risks and flags."""
    model, _ = _default_model(spark, source_dir)
    scored = models.predict_churn(models.score(model, feature_table(spark, source_dir)))
    out = storage.write_table(scored.select("visitorid", "risk", "predicted"), out_path(spark, source_dir, "scores"))
    return out


def cross_validate(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Stratified k-fold AUC of the default model; weights are fitted inside each fold."""
    feats = feature_table(spark, source_dir)
    folded = storage.write_table(models.stratified_folds(feats, k), out_path(spark, source_dir, "cv_folds"))

    def judged(f: int) -> tuple[int, int, float | None]:
        model = models.fit(folded.where(F.col("fold") != f), FEATURE_COLUMNS, models.DEFAULT_MODEL)
        held = folded.where(F.col("fold") == f)
        r = evaluation.roc_auc(models.score(model, held, keep=("visitorid", "churned"))).collect()[0]
        return f, int(r["n_pos"]) + int(r["n_neg"]), r["auc"]

    rows = models.side_by_side(spark, [partial(judged, f) for f in range(1, k + 1)])
    per_fold = spark.createDataFrame(rows, "fold int, n_customers bigint, auc double")
    stats = per_fold.agg(F.avg("auc").alias("auc_mean"), F.stddev_pop("auc").alias("auc_std"))
    return per_fold.crossJoin(stats)


def _training_folds(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The training split's rows dealt into stratified folds, stored so that every fit sees the same ones."""
    train = split_feature_table(spark, source_dir).where(F.col("split") == "train").drop("split")
    return storage.write_table(models.stratified_folds(train, k), out_path(spark, source_dir, "training_folds"))


def risk_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risks of the later test customers, as the default model gives them and as honest probabilities.

    The calibration learns from training customers only, each rated by a model that has not seen them.
    """
    held_out = storage.write_table(
        models.held_out_risks(_training_folds(spark, source_dir), FEATURE_COLUMNS), out_path(spark, source_dir, "held_out_risks")
    )
    model, _ = _default_model(spark, source_dir)
    test = split_feature_table(spark, source_dir).where(F.col("split") == "test")
    scored = models.score(model, test, keep=("visitorid", "churned"))
    return calibration.calibrated(scored, calibration.fit_calibration(held_out)).select(
        "visitorid", F.col("churned").cast("int").alias("churned"), "risk", "calibrated_risk"
    )


#: tree depths and learning rates that model tuning tries
TUNED_DEPTHS, TUNED_RATES = (3, 6), (0.05, 0.1)


def model_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choose tree depth and learning rate by cross-validation on the training customers, check once on later ones.

    Every candidate sees the same folds.  The chosen model is fitted on all training rows and saved.
    """
    grid = [{"maxDepth": depth, "stepSize": rate} for depth in TUNED_DEPTHS for rate in TUNED_RATES]
    risks = storage.write_table(
        models.held_out_risks(_training_folds(spark, source_dir), FEATURE_COLUMNS, grid), out_path(spark, source_dir, "tuning_risks")
    )
    per_fold = evaluation.roc_auc_by(risks, ["candidate", "fold"])
    found = {r.candidate: r.auc for r in per_fold.groupBy("candidate").agg(F.avg("auc").alias("auc")).collect()}
    best = max(range(len(grid)), key=lambda i: (found.get(i) or 0.0, -i))  # the grid runs from low to high

    sf = split_feature_table(spark, source_dir)
    model = models.fit(sf.where(F.col("split") == "train"), FEATURE_COLUMNS, models.DEFAULT_MODEL, **grid[best])
    models.save(model, out_path(spark, source_dir, "model_tuned"), {
        "source": _source_state(spark, source_dir), "model_type": models.DEFAULT_MODEL, "seed": models.SEED,
        **models.DEFAULT_PARAMS[models.DEFAULT_MODEL], **grid[best],
    })
    checked = models.score(model, sf.where(F.col("split") == "test"), keep=("visitorid", "churned"))
    test_auc = evaluation.roc_auc(checked).first()["auc"]
    return spark.createDataFrame(
        [(c["maxDepth"], c["stepSize"], found.get(i), test_auc if i == best else None, i == best) for i, c in enumerate(grid)],
        "max_depth int, learning_rate double, cv_auc double, test_auc double, chosen boolean",
    )


def model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the default model would have done in every past week, trained on what was known then."""
    ev = events(spark, source_dir)
    features = storage.write_table(backtest.weekly_features(ev), out_path(spark, source_dir, "weekly_features"), ["snapshot"])
    weeks = backtest.judged_weeks(rolling_snapshots(ev, backtest.BACKTEST_DAYS))
    risks = storage.write_table(backtest.replayed_risks(features, weeks), out_path(spark, source_dir, "replayed_risks"))
    return backtest.backtest_report(features, risks, weeks)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    _default_model(spark, source_dir)
    return models.feature_importance(spark, default_model_path(spark, source_dir))


def feature_attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    _default_model(spark, source_dir)
    return attribution.tree_shap(spark, default_model_path(spark, source_dir), feature_table(spark, source_dir))


def _trained(spark: SparkSession, source_dir: str, model_type: str) -> str:
    """Path of the saved model of a type; it is trained first if there is none or the event log has changed."""
    path = out_path(spark, source_dir, f"model_{model_type}")
    settings = models.saved_settings(spark, path)
    if settings is None or settings.get("source") != _source_state(spark, source_dir):
        _train_and_score(spark, source_dir, model_type, model_type)
    return path


def logistic_attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the logistic model rates each customer of the default cohort as it does."""
    return attribution.linear_attributions(spark, _trained(spark, source_dir, "logistic"), feature_table(spark, source_dir))


def forest_attributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why the random forest rates each customer of the default cohort as it does."""
    path, features = _trained(spark, source_dir, "random_forest"), feature_table(spark, source_dir)
    risks = models.score(models.load(spark, path)[0], features)
    return attribution.tree_shap(spark, path, features).join(risks, "visitorid")


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and spread of every feature in each temporal split."""
    return history.feature_drift(split_feature_table(spark, source_dir), SPLITS)


COMPARED = ("logistic", "balanced_gbt", "random_forest")


def compare_models(spark: SparkSession, source_dir: str, types: tuple[str, ...] = COMPARED) -> DataFrame:
    """Fit each model type on train, evaluate on test, rank by AUC (failed fits last)."""
    sf = split_feature_table(spark, source_dir)
    train, test = sf.where(F.col("split") == "train"), sf.where(F.col("split") == "test")
    rows = []
    for t in types:
        try:
            model = models.fit(train, FEATURE_COLUMNS, t)
        except (ValueError, CapturedException, Py4JJavaError) as exc:  # a failed fit becomes a row with its message
            log.warning("model %s failed: %s", t, exc)
            rows.append((t, None, None, None, None, None, str(exc)))
            continue
        s = storage.write_table(
            models.score(model, test, keep=("visitorid", "churned")), out_path(spark, source_dir, f"compared_{t}")
        )
        r = evaluation.evaluation_summary(s).collect()[0]
        rows.append((t, r["auc"], r["average_precision"], r["precision"], r["recall"], r["f1"], None))
    df = spark.createDataFrame(
        rows, "model string, auc double, average_precision double, precision double, recall double, f1 double, error string"
    )
    from pyspark.sql import Window

    # one row per model type: a global order over three rows
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
