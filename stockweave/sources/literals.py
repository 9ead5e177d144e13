"""Small DataFrames built from Python values, such as log entries and model weights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Like ``createDataFrame``, but in one partition and without starting Python workers."""

    def to_struct(row: Sequence[Any]) -> Column:
        value_field_pairs = zip(row, schema, strict=True)
        return struct(
            *(lit(value).cast(field.dataType) for value, field in value_field_pairs)
        )

    records = array(*map(to_struct, rows)).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
