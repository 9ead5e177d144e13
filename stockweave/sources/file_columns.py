"""Detect individual Parquet files that are missing a column.

Spark infers a dataset's schema from one file and reads columns missing from other files as null,
so filters silently drop those rows. This module reads missing columns as a sentinel instead. The
sentinel is far below any real value, so a filter on it skips valid files using only their footer
statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from stockweave.sources.schemas import SCHEMAS, TIME, SchemaError, conform_to_schema

_MISSING_COLUMN_SENTINELS = {
    "string": r"'\u0001column absent'",
    "int": "-2147483587",
    "bigint": "-9223372036854775783L",
    "decimal(18,2)": "-9999999999999997.89",
    "date": "DATE '1583-01-02'",
    "timestamp": "TIMESTAMP '1901-01-02 03:04:05.678Z'",
}
_SCHEMA_ERROR_PATTERN = (
    r"\S+ lacks a column of table \w+|PARQUET_COLUMN_DATA_TYPE_MISMATCH.*"
)


def schema_with_sentinels(table: str) -> StructType:
    """Return the table's read schema, with a sentinel default for each column a file is missing."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
            )
            for field in SCHEMAS[table]
        ]
    )


def validate_file_schemas(spark: SparkSession, table: str, path: str) -> None:
    """Raise :class:`SchemaError` if any file is missing a column or has an incompatible type.

    The check runs on the executors. Timestamp columns are scanned separately because older files
    have no statistics for them.
    """
    df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
    timestamp_fields = [field for field in SCHEMAS[table] if field.dataType == TIME]
    other_fields = [field for field in SCHEMAS[table] if field not in timestamp_fields]
    sentinel_queries = (
        df.filter(_any_column_missing(fields)).select("_metadata.file_path")
        for fields in (other_fields, timestamp_fields)
        if fields
    )
    with translate_schema_errors():
        flagged_path = (
            reduce(DataFrame.union, sentinel_queries).agg(F.min("file_path")).first()[0]
        )
    if flagged_path:
        try:
            conform_to_schema(
                table,
                spark.read.option("basePath", path).parquet(unquote(flagged_path)),
            )
        except SchemaError as error:
            raise SchemaError(f"{error}, in {flagged_path}") from None


def fail_on_missing_columns(table: str, df: DataFrame) -> DataFrame:
    """Make a DataFrame read with :func:`schema_with_sentinels` fail the job on any sentinel."""
    error_message = concat(
        "_metadata.file_path", lit(f" lacks a column of table {table}")
    )
    check = when(_any_column_missing(SCHEMAS[table]), raise_error(error_message))
    # The generator blocks pushdown of later filters, which could otherwise hide sentinel rows.
    checked_df = df.select(inline(array(check.otherwise(struct(*df.columns)))))
    return checked_df.select(
        *(col(name).alias(name, metadata={}) for name in df.columns)
    )


@contextmanager
def translate_schema_errors() -> Iterator[None]:
    """Re-raise missing-column and type-mismatch task failures as :class:`SchemaError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search(_SCHEMA_ERROR_PATTERN, str(error)):
            raise SchemaError(match[0]) from error
        raise


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _any_column_missing(fields: Iterable[StructField]) -> Column:
    return reduce(
        or_, (col(field.name) == expr(_get_sentinel(field)) for field in fields)
    )
