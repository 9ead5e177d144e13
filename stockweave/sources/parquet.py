"""Parquet I/O for source tables: full extracts, incremental batches and file streams."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from secrets import randbits

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockweave.sources import files
from stockweave.sources.file_columns import (
    validate_file_schemas,
    fail_on_missing_columns,
    schema_with_sentinels,
)
from stockweave.sources.schemas import SCHEMAS, conform_to_schema

# Job input: a directory of ``<table>.parquet`` datasets, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet dataset as ``table``, raising on a missing or mistyped column in any file."""
    df = conform_to_schema(table, spark.read.parquet(path))
    if len(df._jdf.inputFiles()) > 1:
        validate_file_schemas(spark, table, path)
    return df


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a plain Parquet dataset.

    By default, all writes to a path share one staging directory, so files left by a killed job
    would be committed along with these rows. A random attempt ID isolates this write.
    """
    writer = df.write.option("mapreduce.job.application.attempt.id", randbits(31))
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def stream_table(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files recursively from ``input_dir`` as a stream of ``table`` rows.

    Existing files are validated against the declared schema first. A later file with a missing
    column fails its micro-batch, and nothing from that batch is committed.
    """
    try:
        conform_to_schema(
            table, spark.read.option("recursiveFileLookup", True).parquet(input_dir)
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema_with_sentinels(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return fail_on_missing_columns(table, reader.parquet(input_dir))


class ParquetTables(Mapping[str, DataFrame]):
    """Lazy mapping of a directory's tables. Each is listed and validated once, on first access."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the path of the table's dataset."""
        return f"{self._folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, table, self.path(table))
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in SCHEMAS and files.exists(self._spark, self.path(table))

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Return the tables of ``source`` by name. A directory is re-read on every call."""
    return source if isinstance(source, Mapping) else ParquetTables(spark, str(source))
