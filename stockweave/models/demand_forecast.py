"""Four-week demand forecast per SKU, in ordered pieces.

Garment demand is intermittent: most SKUs sell nothing in most weeks. The forecast is an
exponentially smoothed level of past periods, scaled and offset towards the median, which minimizes
absolute error. Its three parameters are chosen by backtesting on the last few periods.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stockweave.functions.aggregates import sum_where
from stockweave.models.storage import load_weights, log_model_metrics, save_weights
from stockweave.plans.job import open_store
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize
from stockweave.sources.store import Transaction

WEIGHTS_TABLE = "demand_forecast_weights"
PERIOD_DAYS = 28

_BACKTEST_PERIODS = (1, 2, 3)
_DECAYS = (0.0, 0.3, 0.5, 0.7, 0.85)
_SCALES = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1)
_OFFSETS = (0.0, 0.5, 1.0, 2.0)


def forecast_sku_demand(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Forecast each SKU's demand for the four weeks before the run date, using only earlier data.

    Returns ``forecast``, ``actual_pieces`` and the naive baseline ``previous_pieces``. Logs the
    absolute error of both the forecast and the baseline.
    """
    cutoff = settings.run_date - timedelta(PERIOD_DAYS)
    demand_df = materialize(
        demand_by_period(Warehouse(spark, source, settings), cutoff)
    )
    period = col("period")
    actuals_df = demand_df.groupBy("sku").agg(
        sum_where(period == 0, "pieces").alias("previous_pieces"),
        sum_where(period == -1, "pieces").alias("actual_pieces"),
    )
    with open_store(spark, source, store).change() as txn:
        fit(demand_df, txn)
        comparison_df = actuals_df.join(forecast(demand_df, txn), "sku")
        errors_df = comparison_df.selectExpr(
            "sum(abs(forecast - actual_pieces)) AS absolute_error",
            "sum(abs(previous_pieces - actual_pieces)) AS baseline_absolute_error",
        )
        log_model_metrics(txn, "demand_forecast", settings, errors_df.first().asDict())
    return comparison_df


def demand_by_period(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Sum ordered ``pieces`` by SKU and ``period``, counting back from 0 just before ``cutoff``."""
    period = floor((datediff(lit(cutoff), "generated_on") - 1) / PERIOD_DAYS)
    lines_df = warehouse.dated_lines()
    return lines_df.groupBy("sku", period.alias("period")).agg(
        F.sum("suggested_qty").alias("pieces")
    )


def fit(demand_df: DataFrame, txn: Transaction) -> None:
    """Grid-search the parameters on the pre-cutoff periods in one pass and save the best set."""
    trials = [
        struct(
            lit(decay).alias("decay"),
            _smoothed_level(decay, latest_period).alias("level"),
            sum_where(col("period") == latest_period - 1, "pieces").alias("outcome"),
        )
        for decay, latest_period in product(_DECAYS, _BACKTEST_PERIODS)
    ]
    grid_sql = ", ".join(
        f"({scale}D, {offset}D)" for scale, offset in product(_SCALES, _OFFSETS)
    )
    error = F.abs(
        _adjust_forecast(col("level"), col("scale"), col("offset")) - col("outcome")
    )
    best_params = (
        _filter_history(demand_df)
        .groupBy("sku")
        .agg(array(*trials).alias("trials"))
        .select(inline("trials"))
        .filter(col("level") > 0)
        .selectExpr("*", f"inline(array({grid_sql})) AS (scale, offset)")
        .groupBy("decay", "scale", "offset")
        .agg(F.round(F.sum(error - col("outcome")), 3).alias("error_beyond_silence"))
        .orderBy("error_beyond_silence", "decay", "scale", "offset")
        .drop("error_beyond_silence")
        .first()
    )
    naive_params = {"decay": 0.0, "scale": 1.0, "offset": 0.0}
    save_weights(
        txn, WEIGHTS_TABLE, best_params.asDict() if best_params else naive_params
    )


def forecast(demand_df: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``forecast`` for the period starting at the cutoff, per SKU ordered before it."""
    weights = load_weights(model, WEIGHTS_TABLE)
    prediction = _adjust_forecast(
        _smoothed_level(weights["decay"], 0), weights["scale"], weights["offset"]
    )
    return _filter_history(demand_df).groupBy("sku").agg(prediction.alias("forecast"))


def _filter_history(demand_df: DataFrame) -> DataFrame:
    return demand_df.filter(col("period") >= 0)


def _smoothed_level(decay: float, latest_period: int) -> Column:
    """Smooth demand up to ``latest_period``, summing as decimals to be independent of row order."""
    age = col("period") - latest_period
    weighted_pieces = when(age >= 0, col("pieces") * (1 - decay) * F.pow(decay, age))
    return F.sum(weighted_pieces.cast("decimal(28,6)")).cast("double")


def _adjust_forecast(
    level: Column, scale: Column | float, offset: Column | float
) -> Column:
    return greatest(level * scale - offset, lit(0.0))
