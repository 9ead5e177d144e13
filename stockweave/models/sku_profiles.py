"""Storage profiles: k-means clusters of SKUs with similar order patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, count_distinct, lit, log, struct

from stockweave.plans.job import open_store
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.literals import create_literal_df
from stockweave.sources.parquet import Source
from stockweave.sources.schemas import DOUBLE, INT, columns
from stockweave.sources.scratch import materialize, materialize_counted
from stockweave.sources.store import Transaction

CENTERS_TABLE = "sku_profile_centers"

# These metrics are log-transformed, so distances reflect ratios rather than absolute differences.
_METRIC_COLUMNS = ["order_count", "pieces", "largest_line"]
_CENTER_SCHEMA = columns(
    profile=INT, **{f"log_{name}": DOUBLE for name in _METRIC_COLUMNS}
)


def cluster_sku_profiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    num_profiles: int = 5,
) -> DataFrame:
    """Cluster SKUs by order pattern into profiles, numbered by ascending order count."""
    patterns_df = materialize(
        compute_order_patterns(Warehouse(spark, source, settings))
    )
    with open_store(spark, source, store).change() as txn:
        fit(patterns_df, txn, num_profiles)
    return assign_profiles(patterns_df, txn)


def compute_order_patterns(warehouse: Warehouse) -> DataFrame:
    """Return the order count, total pieces and largest line quantity for each ordered SKU."""
    return (
        warehouse.ordered_lines()
        .groupBy("sku")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("suggested_qty").alias("pieces"),
            F.max("suggested_qty").alias("largest_line"),
        )
    )


def fit(patterns_df: DataFrame, txn: Transaction, num_profiles: int) -> None:
    """Fit and save the cluster centers. SKUs with identical patterns form one weighted point."""
    features = array_to_vector(array(*(log(name) for name in _METRIC_COLUMNS))).alias(
        "features"
    )
    points_df, point_count = materialize_counted(
        patterns_df.groupBy(*_METRIC_COLUMNS).count()
    )
    if point_count <= num_profiles:
        # K-means would converge to the points themselves, but Spark's needs at least k points.
        centers = [
            row.features.toArray() for row in points_df.select(features).collect()
        ]
    else:
        kmeans = KMeans(
            k=num_profiles, weightCol="count", initMode="random", seed=1, tol=5e-3
        )
        centers = (
            kmeans.setMaxIter(60)
            .fit(points_df.select(features, "count"))
            .clusterCenters()
        )
    rows = [
        (n, *center)
        for n, center in enumerate(sorted(center.tolist() for center in centers))
    ]
    txn.replace(
        CENTERS_TABLE, create_literal_df(patterns_df.sparkSession, rows, _CENTER_SCHEMA)
    )


def assign_profiles(
    patterns_df: DataFrame, model: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the nearest saved center's ``profile`` to rows from :func:`compute_order_patterns`."""
    distances = [struct(lit(float("inf")).alias("distance"), lit(0).alias("profile"))]
    for profile, *center in model[CENTERS_TABLE].collect():
        squared_diffs = (
            (log(name) - value) ** 2 for name, value in zip(_METRIC_COLUMNS, center)
        )
        distances.append(
            struct(sum(squared_diffs).alias("distance"), lit(profile).alias("profile"))
        )
    return patterns_df.withColumn("profile", array_min(array(*distances))["profile"])
