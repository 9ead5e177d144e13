"""Helpers for comparing a DataFrame with DuckDB results over the same Parquet files."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from math import isclose
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stockweave.sources.schemas import SCHEMAS


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Return the result of ``sql`` as tuples, preserving the query's row order."""
    return _to_tuples(run_sql(folder, sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first, arrays as tuples and timestamps in UTC."""
    selected = df.select(*columns) if columns else df
    return sorted(_to_tuples(selected.toArrow()), key=_sort_key)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert ``df`` has the schema and rows of ``sql``, ignoring row order and float rounding."""
    expected = run_sql(folder, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(_to_tuples(expected), key=_sort_key)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_values_match, actual_rows, expected_rows)
    ):
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; "
            f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
        )


def _to_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    ]


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return True, tuple(map(_sort_key, value))
    return value is not None, (
        value.timestamp() if isinstance(value, datetime) else value
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def max_groups_per_task(df: DataFrame) -> float:
    """Execute ``df`` and return the highest mean groups per task of any aggregation in its plan."""

    def max_in_subtree(node: Any) -> float:
        if node.nodeName() == "AdaptiveSparkPlan":
            return max_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return max_in_subtree(node.plan())
        groups_per_task, children = 0, node.children()
        if node.nodeName().endswith("Aggregate"):
            num_groups = node.metrics().apply("numOutputRows").value()
            groups_per_task = num_groups / max(node.execute().getNumPartitions(), 1)
        return max(
            [
                groups_per_task,
                *(max_in_subtree(children.apply(i)) for i in range(children.size())),
            ]
        )

    df.collect()
    return max_in_subtree(df._jdf.queryExecution().executedPlan())
