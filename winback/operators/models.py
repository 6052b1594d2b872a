"""Churn models in MLlib: class weights, training, scoring, cross-validation, importance.

Model types (library defaults follow the original settings):

* ``logistic``: L2 logistic regression, ``C = 1``, up to 1,000 iterations,
  class-balanced weights, on z-scores with population deviations.
* ``random_forest``: 100 trees, depth 10, sqrt feature subsets, balanced weights.
* ``gbt``: gradient-boosted trees, 100 rounds, rate 0.1, depth 6, unweighted.
* ``balanced_gbt``: the same boosted trees with balanced weights (the default).

Every fitted model is a ``PipelineModel`` whose first stages hold the
feature names and, for the linear model, the scaler; it is saved and
loaded with MLlib's own persistence.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import partial, reduce
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.functions.ranking import ranked
from winback.sources import storage

MODEL_TYPES = ("logistic", "random_forest", "gbt", "balanced_gbt")
DEFAULT_MODEL = "balanced_gbt"
SEED = 42
#: training rows that one task holds, roughly; with fewer, starting tasks takes longer than the many short steps of a fit
ROWS_PER_PARTITION = 100_000
#: independent fits that run at the same time
PARALLEL_FITS = 5

DEFAULT_PARAMS = {
    "logistic": {"C": 1.0, "maxIter": 1000},
    "random_forest": {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "sqrt"},
    "gbt": {"maxIter": 100, "stepSize": 0.1, "maxDepth": 6},
    "balanced_gbt": {"maxIter": 100, "stepSize": 0.1, "maxDepth": 6},
}
WEIGHTED = {"logistic", "random_forest", "balanced_gbt"}


def balanced_weights(labels: DataFrame, label_col: str = "churned") -> DataFrame:
    """``weight = n / (2 * n_class)`` per row; each class's weights sum to ``n / 2``.

    The two class counts form a two-row table that is broadcast; a window
    over the class would put half the customers in one task.
    """
    counts = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("_nc"))
    total = labels.agg(F.count(F.lit(1)).alias("_n"))
    w = counts.crossJoin(total).select(label_col, (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    return labels.join(F.broadcast(w), label_col)


def _scaler_stage(train: DataFrame, cols: Sequence[str]) -> SQLTransformer:
    """Z-scores with the training rows' means and population deviations, as a saved stage."""
    r = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    parts = []
    for i, c in enumerate(cols):
        mu, sd = r[f"m{i}"], r[f"s{i}"]
        if mu is None or sd is None or sd == 0:
            parts.append(f"CAST(0.0 AS DOUBLE) AS `_z_{c}`")
        else:
            parts.append(f"(CAST(`{c}` AS DOUBLE) - ({mu!r})) / ({sd!r}) AS `_z_{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _estimator(model_type: str, params: dict, weighted: bool):
    p = {**DEFAULT_PARAMS[model_type], **params}
    common = {"featuresCol": "_features", "labelCol": "_label", "seed": SEED}
    if weighted:
        common["weightCol"] = "weight"
    if model_type == "logistic":
        c = p.pop("C")
        del common["seed"]
        return LogisticRegression(
            regParam=p.pop("_regParam", 1.0 / c), elasticNetParam=0.0, standardization=False,
            **{k: v for k, v in p.items()}, **common,
        )
    if model_type == "random_forest":
        return RandomForestClassifier(**p, **common)
    return GBTClassifier(**p, **common)


def fit(
    train: DataFrame,
    feature_cols: Sequence[str],
    model_type: str = DEFAULT_MODEL,
    label_col: str = "churned",
    **params,
) -> PipelineModel:
    """Fit one model type on ``train``; weights and scaling come from these rows only.

    A caller's parameter replaces the preset one of the same name.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; known: {MODEL_TYPES}")
    cols = list(feature_cols)
    data = train.withColumn("_label", F.col(label_col).cast("double"))
    weighted = model_type in WEIGHTED
    if weighted:
        data = balanced_weights(data, label_col)
    data = in_fixed_order(data)
    stages = []
    inputs = cols
    if model_type == "logistic":
        stages.append(_scaler_stage(data, cols))
        inputs = [f"_z_{c}" for c in cols]
        n = data.agg(F.sum("weight")).collect()[0][0] if weighted else data.count()
        params = {**params, "_regParam": 1.0 / ((params.get("C", 1.0)) * max(float(n or 1), 1.0))}
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features"))
    stages.append(_estimator(model_type, dict(params), weighted))
    return _without_summary(Pipeline(stages=stages).fit(data), train.sparkSession)


def _without_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Forget the training summary, as a saved model does.

    A summary refers to the session, which can't be sent to executors once the session has observed a query.
    """
    fitted = model.stages[-1]
    if getattr(fitted, "hasSummary", False):
        fitted._java_obj.setSummary(spark.sparkContext._jvm.scala.Option.empty())
    return model


def in_fixed_order(rows: DataFrame, key: str = "visitorid") -> DataFrame:
    """The same rows in the same partitions and order however ``rows`` was partitioned.

    MLlib draws samples per partition and row, so a fit only repeats if these do.
    """
    parts = rows.count() // ROWS_PER_PARTITION + 1
    return rows.repartition(parts, key).sortWithinPartitions(key, *sorted(c for c in rows.columns if c != key))


def model_features(model: PipelineModel) -> list[str]:
    """Feature names the model expects, in its order."""
    for st in model.stages:
        if isinstance(st, VectorAssembler):
            cols = st.getInputCols()
            return [c[3:] if c.startswith("_z_") else c for c in cols]
    raise ValueError("model has no feature assembler")


def score(model: PipelineModel, features: DataFrame, keep: Sequence[str] = ("visitorid",)) -> DataFrame:
    """Churn probability per row as ``risk``; features are matched by name, a missing one is an error."""
    need = model_features(model)
    missing = [c for c in need if c not in features.columns]
    if missing:
        raise ValueError(f"features missing for the model: {missing}")
    out = model.transform(features.select(*keep, *need))
    return out.select(*keep, vector_to_array("probability")[1].alias("risk"))


def predict_churn(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``predicted = 1`` when ``risk >= threshold``; a NULL or NaN risk gives NULL."""
    risk = F.when(F.isnan("risk"), F.lit(None)).otherwise(F.col("risk"))
    return scored.withColumn("predicted", (risk >= F.lit(threshold)).cast("int"))


def save(model: PipelineModel, path: str, settings: dict | None = None) -> None:
    """Save the model with its feature names and settings."""
    model.write().overwrite().save(path)
    meta = {"features": model_features(model), **(settings or {})}
    storage.write_text(_spark(model), storage.join_path(path, "winback_settings.json"), json.dumps(meta))


def saved_settings(spark: SparkSession, path: str) -> dict | None:
    """What was saved beside the model at ``path``; None if there is no complete model."""
    text = storage.read_text(spark, storage.join_path(path, "winback_settings.json"))
    return json.loads(text) if text else None


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(path)
    return model, saved_settings(spark, path) or {"features": model_features(model)}


def _spark(model: PipelineModel) -> SparkSession:
    return SparkSession.getActiveSession()


def stratified_folds(labels: DataFrame, k: int = 5, seed: int = SEED, label_col: str = "churned") -> DataFrame:
    """Fold 1..k per row: a seeded shuffle inside each class, dealt round-robin.

    Ranks come from a distributed global order on ``(class, seeded hash, id)``,
    so fold sizes within a class differ by at most one.
    """
    h = F.xxhash64(F.lit(seed), F.col("visitorid"))
    r, _ = ranked(labels.withColumn("_h", h), [F.col(label_col).asc(), F.col("_h").asc(), F.col("visitorid").asc()], "_r")
    first = r.groupBy(label_col).agg(F.min("_r").alias("_first"))
    return (
        r.join(F.broadcast(first), label_col)
        .withColumn("fold", (((F.col("_r") - F.col("_first")) % k) + 1).cast("int"))
        .drop("_h", "_r", "_first")
    )


def held_out_risks(
    folded: DataFrame, feature_cols: Sequence[str], candidates: Sequence[dict] = ({},), model_type: str = DEFAULT_MODEL,
) -> DataFrame:
    """Risk of every row from a model fitted on the other folds, for each candidate's settings.

    Returns ``candidate`` (its place in the list), ``fold``, ``visitorid``, ``churned`` and ``risk``.  Fits are
    independent and mostly wait for small jobs, so several run at once.
    """
    spark = folded.sparkSession
    folds = sorted(r.fold for r in folded.select("fold").distinct().collect())

    def scores(candidate: int, fold: int) -> DataFrame:
        model = fit(folded.where(F.col("fold") != fold), feature_cols, model_type, **candidates[candidate])
        risks = score(model, folded.where(F.col("fold") == fold), keep=("fold", "visitorid", "churned"))
        return risks.select(F.lit(candidate).alias("candidate"), "*")

    fits = [partial(scores, candidate, fold) for candidate in range(len(candidates)) for fold in folds]
    return reduce(DataFrame.unionAll, side_by_side(spark, fits))


def side_by_side(spark: SparkSession, fits: Sequence[Callable[[], Any]]) -> list:
    """Results of ``fits`` in their order; a few run at the same time."""
    with ThreadPool(PARALLEL_FITS) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(fit) for fit in fits])


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Node table of a saved tree ensemble: ``treeID`` and the node fields."""
    names = storage.list_names(spark, storage.join_path(model_path, "stages"))
    est = sorted(n for n in names if "GBT" in n or "RandomForest" in n or "Classifier" in n)
    if not est:
        raise ValueError("the saved model has no tree ensemble")
    base = storage.join_path(model_path, "stages", est[-1])
    return spark.read.parquet(storage.join_path(base, "data")).select("treeID", "nodeData.*")


def tree_weights(spark: SparkSession, model_path: str) -> dict[int, float]:
    names = storage.list_names(spark, storage.join_path(model_path, "stages"))
    est = sorted(n for n in names if "GBT" in n or "RandomForest" in n or "Classifier" in n)
    base = storage.join_path(model_path, "stages", est[-1])
    meta = spark.read.parquet(storage.join_path(base, "treesMetadata"))
    # written as a tuple table: (treeID, metadata, weight)
    tid, w = ("treeID", "weights") if "treeID" in meta.columns else ("_1", "_3")
    rows = meta.select(tid, w).collect()
    return {int(r[0]): float(r[1]) for r in rows}


def feature_importance(spark: SparkSession, model_path: str, top_n: int = 20) -> DataFrame:
    """Importance per feature and its share of the total, the top ``top_n`` by rank.

    Trees: total split gain, i.e. each split's impurity decrease times the
    training weight reaching the node, summed over all splits.  Linear
    model: absolute coefficient.  ``pct`` is taken before the cut.
    """
    model, meta = load(spark, model_path)
    names = meta["features"]
    est = model.stages[-1]
    name_df = spark.createDataFrame(list(enumerate(names)), "idx int, feature string")
    if hasattr(est, "coefficients"):
        coefs = [abs(float(v)) for v in est.coefficients.toArray()]
        imp = spark.createDataFrame(list(enumerate(coefs)), "idx int, importance double")
    else:
        nodes = tree_nodes(spark, model_path).where(F.col("leftChild") >= 0)
        imp = nodes.groupBy(F.col("split.featureIndex").cast("int").alias("idx")).agg(
            F.sum(F.col("gain") * F.col("impurityStats")[0]).alias("importance")
        )
    full = name_df.join(imp, "idx", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))
    total = full.agg(F.sum("importance").alias("_t"))
    # 28 rows: a global order over them is trivially small
    from pyspark.sql import Window

    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    out = full.crossJoin(total).select(
        "feature", "importance",
        F.when(F.col("_t") > 0, 100.0 * F.col("importance") / F.col("_t")).otherwise(F.lit(0.0)).alias("pct"),
        F.row_number().over(w).alias("rank"),
    )
    return out.where(F.col("rank") <= top_n).select("feature", "importance", "pct", F.col("rank").cast("int"))
