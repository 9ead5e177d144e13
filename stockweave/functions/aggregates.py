"""Aggregate expressions whose results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    unix_micros,
    when,
)


def sort_key(*cols: Column | str) -> Column:
    """Build a struct that sorts by each column in turn, ascending with nulls last."""
    fields = [field for col in cols for field in (isnull(col), col)]
    return struct(*fields)


def first_by(value: Column | str, *order_by: Column | str) -> Column:
    """Return ``value`` from the group's first row, ascending by ``order_by`` with nulls last.

    Unlike a ranking window, this is partially aggregated before the shuffle, so skewed keys add
    no extra cost.
    """
    return min_by(value, sort_key(*order_by))


def latest_first(time: Column | str) -> Column:
    """Build an ``order_by`` expression for :func:`first_by` that sorts timestamps descending."""
    return -unix_micros(time)


def sorted_set(value: Column | str) -> Column:
    """Collect the group's distinct non-null values, ascending. Use only for final output lists."""
    return sort_array(collect_set(value))


def order_group_key(order_id: Column | str) -> Column:
    """Build an order group's key: its distinct ids, sorted as strings and joined by ``/``."""
    return array_join(sorted_set(order_id), "/")


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, coalesce(value, lit(0))).otherwise(0))
