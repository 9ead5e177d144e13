"""Tag scan history stored as plain Parquet, partitioned by UTC month and day."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from datetime import date
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockweave.functions.times import to_utc_date
from stockweave.operators.joins import prefilter_by_key_hash
from stockweave.sources import files
from stockweave.sources.literals import create_empty_df
from stockweave.sources.parquet import append_rows
from stockweave.sources.schemas import DATE, SCHEMAS, columns

_DAYS_PER_WRITER, _ROWS_PER_WRITER = 16, 500_000


class ScanHistory:
    """Scans deduplicated on ``scan_columns`` and partitioned by the date of ``read_at``.

    Writes append only missing rows and never rewrite a file. They are idempotent, so retries
    after a failure and duplicate deliveries are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, scan_columns: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = list(scan_columns)
        fields = [SCHEMAS["erp_tag_reads"][name] for name in scan_columns]
        self._schema = StructType([*fields, *columns(read_month=DATE, read_on=DATE)])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read scans with their ``read_on`` date. Filtering by ``days`` lists only their months."""
        month_partitions = {
            name for name in files.children(self._spark, self._path) if "=" in name
        }
        if days is not None:
            month_partitions &= {f"read_month={day.replace(day=1)}" for day in days}
        if not month_partitions:
            return create_empty_df(self._spark, self._schema).drop("read_month")
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        scans = reader.parquet(
            *(f"{self._path}/{month}" for month in sorted(month_partitions))
        )
        if days is not None:
            date_literals = ", ".join(f"DATE '{day}'" for day in days)
            scans = scans.filter(f"read_on IN ({date_literals})")
        return scans.drop("read_month")

    def add(self, scans: DataFrame) -> list[date]:
        """Append new scans and return all dates in the input. ``read_at`` must not be null."""
        incoming = scans.select(*self._columns, to_utc_date("read_at").alias("read_on"))
        rows_per_day = _count_rows_per_day(incoming)
        if not rows_per_day:
            return []
        # For a small batch, prefilter stored rows during the scan so only duplicates are shuffled.
        stored = prefilter_by_key_hash(
            self.read(rows_per_day), incoming, rows_per_day.total(), self._columns
        )
        combined = incoming.withColumn("stored", lit(False)).unionByName(
            stored.withColumn("stored", lit(True))
        )
        # Duplicates go to the same writer, so one shuffle both deduplicates and partitions output.
        new_scans = (
            _partition_by_writer(
                combined, rows_per_day + _count_rows_per_day(stored), self._columns
            )
            .groupBy("writer", *incoming.columns)
            .agg(bool_or("stored").alias("stored"))
            .filter(~col("stored"))
            .select(*incoming.columns, trunc("read_on", "month").alias("read_month"))
        )
        append_rows(new_scans, self._path, ["read_month", "read_on"])
        return list(rows_per_day)


def _count_rows_per_day(scans: DataFrame) -> Counter[date]:
    return Counter(dict(scans.groupBy("read_on").count().collect()))


def _partition_by_writer(
    scans: DataFrame, rows_per_day: Counter[date], key: Sequence[str]
) -> DataFrame:
    """Range-partition scans by date into equal, bounded partitions, one per ``writer``.

    A low-volume day gets one or two files; a high-volume day is hashed across writers by ``key``.
    """
    days, row_counts = zip(*sorted(rows_per_day.items()))
    num_writers = max(
        ceil(len(days) / _DAYS_PER_WRITER), ceil(sum(row_counts) / _ROWS_PER_WRITER)
    )
    day_offsets = pa.table(
        {
            "read_on": days,
            "day_rows": row_counts,
            "day_end": list(accumulate(row_counts)),
        }
    )
    row_offset = col("day_end") - 1 - pmod(xxhash64(*key), "day_rows")
    return (
        scans.join(
            broadcast(scans.sparkSession.createDataFrame(day_offsets)),
            "read_on",
            "left",
        )
        .select(
            *scans.columns,
            floor(row_offset * num_writers / sum(row_counts))
            .cast("int")
            .alias("writer"),
        )
        .repartitionById(num_writers, "writer")
    )
