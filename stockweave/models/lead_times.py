"""Lead time prediction for production orders, in days from opening to completion.

The model is multiplicative: duration scales with a power of the order size and a per-style factor.
Both are fitted in log space, so the back-transformed mean estimates the median duration.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    nullif,
    percentile_approx,
)

from stockweave.functions.aggregates import first_by
from stockweave.functions.codes import piece_count
from stockweave.functions.times import DAY, elapsed_time, timestamp_literal
from stockweave.models.storage import load_weights, log_model_metrics, save_weights
from stockweave.operators.joins import left_join
from stockweave.plans.job import open_store
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize
from stockweave.sources.store import Transaction

WEIGHTS = "lead_time_weights"
STYLE_EFFECTS = "lead_time_style_effects"

# Shrinkage prior: each style is treated as having this many extra orders with zero effect.
_PRIOR_ORDERS = 1


def predict_production_lead_time(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    holdout_start: datetime = datetime(2023, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on orders finished before ``holdout_start`` and predict those started from then on.

    ``actual_days`` is null for unfinished orders. Logs the mean absolute error of the model and
    of a baseline that always predicts the training median.
    """
    orders_df = materialize(build_production_orders(Warehouse(spark, source, settings)))
    is_holdout = col("started_at") >= timestamp_literal(holdout_start)
    train_df = orders_df.filter(
        ~is_holdout & (col("finished_at") < timestamp_literal(holdout_start))
    )
    with open_store(spark, source, store).change() as txn:
        fit(train_df, txn)
        predictions_df = predict_lead_times(orders_df.filter(is_holdout), txn)
        median = train_df.select(percentile_approx("actual_days", 0.5)).scalar()
        errors_df = predictions_df.withColumn("median_days", median).selectExpr(
            "avg(abs(predicted_days - actual_days)) AS mean_absolute_error",
            "avg(abs(median_days - actual_days)) AS baseline_mean_absolute_error",
        )
        log_model_metrics(txn, "lead_times", settings, errors_df.first().asDict())
    return predictions_df.select(
        "production_order", "started_at", "actual_days", "predicted_days"
    )


def build_production_orders(warehouse: Warehouse) -> DataFrame:
    """Return each opened production order with its features at opening and its actual duration.

    Order size is the piece count of the opening booking, falling back to the number of tags. The
    style is the most frequent one among the order's tags.
    """
    settings = warehouse.settings
    moves_df = warehouse.ours("erp_production_moves").filter(isnotnull("moved_at"))
    pieces = piece_count("pieces")
    opened_df = (
        moves_df.filter(col("phase") == settings.opening_phase)
        .groupBy("production_order")
        .agg(
            F.min("moved_at").alias("started_at"),
            first_by(pieces, "moved_at", pieces).alias("booked"),
        )
    )
    finished_df = (
        moves_df.filter(col("phase") == settings.finishing_phase)
        .groupBy("production_order")
        .agg(F.min("moved_at").alias("finished_at"))
    )
    tag_summary_df = (
        warehouse.ours("erp_tags")
        .groupBy("production_order", "style_code")
        .agg(count_distinct("barcode").alias("tags"))
        .groupBy("production_order")
        .agg(
            first_by("style_code", isnull("style_code"), -col("tags"), "style_code"),
            F.sum("tags"),
        )
        .toDF("production_order", "style_code", "tags")
    )
    return (
        opened_df.join(finished_df, "production_order", "left")
        .join(tag_summary_df, "production_order", "left")
        .withColumn("log_size", log1p(coalesce(nullif("booked", lit(0)), "tags")))
        .withColumn("actual_days", elapsed_time("started_at", "finished_at", DAY))
        .drop("booked", "tags")
    )


def fit(orders_df: DataFrame, txn: Transaction) -> None:
    """Fit the model on finished orders from :func:`build_production_orders` and save it."""
    train_df = orders_df.withColumn(
        "log_days", log1p(greatest("actual_days", lit(0.0)))
    )
    regression_df = train_df.selectExpr(
        "coalesce(avg(log_days), 0) AS mean_log_days",
        "coalesce(avg(log_size), 0) AS mean_log_size",
        "least(greatest(coalesce(regr_slope(log_days, log_size), 0), -1), 1) AS size_power",
    )
    weights = regression_df.first().asDict()
    save_weights(txn, WEIGHTS, weights)
    effect = F.sum(col("log_days") - _log_days_from_size(weights)) / (
        count("*") + _PRIOR_ORDERS
    )
    by_style = train_df.filter(isnotnull("style_code")).groupBy("style_code")
    txn.replace(STYLE_EFFECTS, by_style.agg(F.round(effect, 9).alias("style_effect")))


def predict_lead_times(
    orders_df: DataFrame, model: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``predicted_days`` to the output of :func:`build_production_orders`.

    An unknown size or style is treated as average.
    """
    log_days = _log_days_from_size(load_weights(model, WEIGHTS)) + coalesce(
        "style_effect", lit(0.0)
    )
    return (
        left_join(orders_df, model[STYLE_EFFECTS], "style_code")
        .withColumn("predicted_days", greatest(expm1(log_days), lit(0.0)))
        .drop("style_effect")
    )


def _log_days_from_size(weights: Mapping[str, float]) -> Column:
    centered_log_size = coalesce(col("log_size") - weights["mean_log_size"], lit(0.0))
    return centered_log_size * weights["size_power"] + weights["mean_log_days"]
