"""Short-pick risk prediction for order lines.

A logistic regression on line quantity, order urgency and the SKU's historical short-pick rate.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    exp,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from stockweave.models.storage import load_weights, log_model_metrics, save_weights
from stockweave.operators.joins import left_join, skew_join
from stockweave.plans.job import open_store
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize, materialize_counted
from stockweave.sources.store import Transaction

WEIGHTS = "short_pick_weights"
SKU_EFFECTS = "short_pick_sku_effects"

_FEATURES = ["log_qty", "urgent", "sku_effect"]
_URGENT_PRIORITY = 1
# Smoothing prior: at this many lines, a SKU's own rate has the same weight as the base rate.
_PRIOR_LINES = 8
_NUM_FOLDS = 5


def predict_short_picks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    holdout_start: date = date(2023, 11, 1),
) -> DataFrame:
    """Train on picked lines dated before ``holdout_start`` and predict ``risk`` for later ones.

    ``was_short`` is the ground-truth label. Logs the area under the ROC curve on the holdout
    set.
    """
    lines_df = (
        Warehouse(spark, source, settings)
        .dated_lines()
        .filter(
            col("status").isin(*settings.picked_statuses) & isnotnull("confirmed_qty")
        )
        .withColumn("was_short", col("confirmed_qty") < col("suggested_qty"))
    )
    is_holdout = col("generated_on") >= lit(holdout_start)
    with open_store(spark, source, store).change() as txn:
        fit(lines_df.filter(~is_holdout), txn)
        scored_df = score(lines_df.filter(is_holdout), txn)
        scored_df, has_both_classes = materialize_counted(
            scored_df.select("line_id", "order_id", "sku", "was_short", "risk"),
            (bool_or("was_short") != bool_and("was_short")).cast("int"),
        )
        auc = _area_under_roc(scored_df) if has_both_classes else None
        log_model_metrics(txn, "short_picks", settings, {"area_under_roc": auc})
    return scored_df


def fit(lines_df: DataFrame, txn: Transaction) -> None:
    """Fit the model on lines labeled with ``was_short`` and save it.

    Training uses out-of-fold target encoding for the SKU, with folds assigned by order. Including
    a line's own label would leak the target and overstate the feature's value for new lines.
    """
    fold = pmod(xxhash64("order_id"), lit(_NUM_FOLDS)).alias("fold")
    samples_df, line_count = materialize_counted(
        _with_line_features(lines_df)
        .groupBy("sku", fold, "log_qty", "urgent", "was_short")
        .count(),
        F.sum("count"),
    )
    short_lines = col("count") * col("was_short").cast("int")
    short_count = samples_df.select(F.sum(short_lines)).first()[0] or 0
    base_rate = (short_count + 1) / (line_count + 2)

    fold_stats_df = samples_df.groupBy("sku", "fold").agg(
        F.sum(short_lines).alias("short"), F.sum("count").alias("n")
    )
    overall_effect = _sku_effect(F.sum("short"), F.sum("n"), base_rate)
    txn.replace(SKU_EFFECTS, fold_stats_df.groupBy("sku").agg(overall_effect))

    weights = {"intercept": _logit(base_rate), **dict.fromkeys(_FEATURES, 0.0)}
    if 0 < short_count < line_count:
        sku_window = Window.partitionBy("sku")
        out_of_fold_counts = (
            F.sum(name).over(sku_window) - col(name) for name in ("short", "n")
        )
        effects_df = fold_stats_df.select(
            "sku", "fold", _sku_effect(*out_of_fold_counts, base_rate)
        )
        train_df = materialize(skew_join(samples_df, effects_df, ["sku", "fold"]))
        weights = _fit_logistic_regression(
            train_df.withColumn("label", col("was_short").cast("double"))
        )
    save_weights(txn, WEIGHTS, weights)


def score(lines_df: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``risk`` column. The input requires ``sku``, ``suggested_qty`` and ``priority``."""
    weights = load_weights(model, WEIGHTS)
    features_df = left_join(_with_line_features(lines_df), model[SKU_EFFECTS], "sku")
    margin = sum(
        (col(name) * weights[name] for name in _FEATURES), lit(weights["intercept"])
    )
    risk = 1 / (1 + exp(-margin))
    return (
        features_df.fillna(0.0, ["sku_effect"])
        .withColumn("risk", risk)
        .drop(*_FEATURES)
    )


def _with_line_features(lines_df: DataFrame) -> DataFrame:
    is_urgent = col("priority").eqNullSafe(_URGENT_PRIORITY).cast("double")
    return lines_df.withColumns(
        {"log_qty": F.log("suggested_qty"), "urgent": is_urgent}
    )


def _logit(rate: float) -> float:
    return log(rate / (1 - rate))


def _sku_effect(short_count: Column, line_count: Column, base_rate: float) -> Column:
    rate = (short_count + _PRIOR_LINES * base_rate) / (line_count + _PRIOR_LINES)
    return (F.log(rate / (1 - rate)) - _logit(base_rate)).alias("sku_effect")


def _fit_logistic_regression(train_df: DataFrame) -> dict[str, float]:
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, maxIter=30).fit(
        assembled_df
    )
    return {
        "intercept": model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray())),
    }


def _area_under_roc(scored_df: DataFrame) -> float:
    labeled_df = scored_df.select(
        "risk", col("was_short").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labeled_df)
