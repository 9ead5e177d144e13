"""Helpers for persisting model weights and evaluation metrics in a store."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from stockweave.plans.job import format_counts
from stockweave.settings import Settings
from stockweave.sources.literals import create_literal_df
from stockweave.sources.schemas import DOUBLE, TEXT, TIME, columns
from stockweave.sources.store import Transaction

log = logging.getLogger(__name__)

METRICS_TABLE = "model_metrics"


def save_weights(txn: Transaction, table: str, weights: Mapping[str, float]) -> None:
    """Overwrite ``table`` with the named weights.

    Weights are rounded to nine decimal places, since further digits depend on summation order.
    """
    rows = [(name, round(float(weight), 9)) for name, weight in weights.items()]
    txn.replace(
        table,
        create_literal_df(txn.store.spark, rows, columns(name=TEXT, weight=DOUBLE)),
    )


def load_weights(model: Mapping[str, DataFrame], table: str) -> dict[str, float]:
    """Load the weights written by :func:`save_weights`."""
    return dict(model[table].collect())


def log_model_metrics(
    txn: Transaction,
    model_name: str,
    settings: Settings,
    metrics: Mapping[str, float | None],
) -> None:
    """Log a model's evaluation metrics and append them to ``model_metrics``."""
    schema = columns(model=TEXT, run_at=TIME, metric=TEXT, value=DOUBLE)
    rows = [
        (model_name, settings.run_time, name, value) for name, value in metrics.items()
    ]
    txn.append(METRICS_TABLE, create_literal_df(txn.store.spark, rows, schema))
    log.info("%s: %s", model_name, format_counts(metrics))
