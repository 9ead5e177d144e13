"""Long-term archive of tag scans, loaded incrementally in batches."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from stockweave.sources import files
from stockweave.sources.history import ScanHistory
from stockweave.sources.parquet import append_rows, read_table
from stockweave.sources.schemas import SCHEMAS

_SCAN_SCHEMA = SCHEMAS["erp_tag_reads"]


class ScanArchive:
    """A deduplicated scan archive, partitioned by day, that handles late and redelivered data.

    Batches must be loaded one at a time, but can be loaded in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._quarantine = f"{path}/quarantine"
        self.history = ScanHistory(spark, f"{path}/history", _SCAN_SCHEMA.names)

    def load(self, batch_path: str) -> None:
        """Load a Parquet batch of scans, quarantining rows with a null barcode or timestamp.

        Only the affected day partitions are read or written. Loading is idempotent.
        """
        scans = read_table(self._spark, "erp_tag_reads", batch_path)
        is_valid = isnotnull("barcode") & isnotnull("read_at")
        self._set_aside(scans.filter(~is_valid), batch_path)
        self.history.add(scans.filter(is_valid))

    def quarantined(self) -> DataFrame:
        """Return quarantined scans, including duplicates, with their batch path in ``delivery``."""
        return self._spark.read.option("recursiveFileLookup", True).parquet(
            self._quarantine
        )

    def daily_totals(self) -> DataFrame:
        """Return the scan count, distinct tag count, and first and last scan time per day."""
        return (
            self.history.read()
            .groupBy("read_on")
            .agg(
                count("*").alias("scans"),
                count_distinct("barcode").alias("tags"),
                F.min("read_at").alias("first_read"),
                F.max("read_at").alias("last_read"),
            )
        )

    def _set_aside(self, scans: DataFrame, batch_path: str) -> None:
        quarantine_dir = f"{self._quarantine}/{sha256(batch_path.encode()).hexdigest()}"
        df = scans.withColumn("delivery", lit(batch_path))
        if files.exists(self._spark, quarantine_dir):
            df = df.exceptAll(
                self._spark.read.schema(df.schema).parquet(quarantine_dir)
            )
            if df.isEmpty():
                return
        append_rows(df, quarantine_dir)
