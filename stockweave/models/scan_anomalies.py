"""Anomaly scoring for tag scan histories.

Few tags are ever inspected, so the model is unsupervised: it learns the value frequencies of a few
features. A feature's score is the log ratio of the most common value's frequency to that of the
tag's value (a histogram-based outlier score; Goldstein and Dengel, 2012). Each feature belongs to
one anomaly type, which takes the maximum of its features' scores: summing them would let several
unremarkable values score like one rare one. Count features use tail frequencies (the number of tags
with at least that value), so a higher count never lowers a score.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    log1p,
    log2,
    map_from_arrays,
    sequence,
    struct,
    when,
)

from stockweave.functions.codes import extract_epc_serial, normalize_address
from stockweave.functions.times import DAY, elapsed_time
from stockweave.operators.joins import repartition_by_row_count, left_join, skew_join
from stockweave.operators.sessions import sessionize
from stockweave.plans.job import open_store
from stockweave.plans.tracking.scans import deduplicate_scans, collect_route
from stockweave.plans.warehouse import SHELF, Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize
from stockweave.sources.store import Transaction

FREQUENCIES_TABLE = "scan_trait_frequencies"

# Maps each anomaly type to the features whose outliers indicate it.
ANOMALY_FEATURES = {
    "copied_label": [
        "chips",
        "tags_on_chip",
        "shelf_bins",
        "visits_to_station",
        "days_at_station",
    ],
    "skipped_station": ["journey"],
    "faulty_reader": ["scans_per_visit", "echoing_stations"],
}
_FEATURES = [feature for features in ANOMALY_FEATURES.values() for feature in features]
# An anomaly type is flagged once one of its features is this many times rarer than the mode.
RARITY_THRESHOLD = 100
# Session gap: consecutive scans at a station at most this far apart belong to the same visit.
VISIT_GAP = DAY


def score_scan_anomalies(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Fit the model on scan histories and compute an anomaly score for each of the company's tags.

    ``score`` is the sum of the three per-type scores, and is 0 for a completely typical tag.
    ``suspicion`` is the most likely anomaly type if any of them reaches the threshold, else null.
    """
    tags_df = materialize(build_tag_histories(Warehouse(spark, source, settings)))
    with open_store(spark, source, store).change() as txn:
        fit(tags_df, txn)
    return score(tags_df, txn)


def build_tag_histories(warehouse: Warehouse) -> DataFrame:
    """Return the company's tags with ``route``, ``scans`` and a ``profile`` (status and features).

    Rows from the four source tables are unioned and aggregated in one group-by, with bounded
    partition sizes.
    """
    tables = ["erp_tags", "erp_tag_reads", "warehouse_tags", "erp_tag_epcs"]
    row_counts = {name: warehouse.table(name).count() for name in tables}
    source_dfs = (
        warehouse.ours("erp_tags").select("barcode", struct("status").alias("tag")),
        _aggregate_station_visits(warehouse, row_counts["erp_tag_reads"]),
        _aggregate_shelf_locations(warehouse, row_counts["warehouse_tags"]),
        _aggregate_chip_links(warehouse, row_counts["erp_tag_epcs"]),
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    journey = concat_ws(
        " ", col("route").cast("array<string>"), when(isnotnull("shelf_bins"), "shelf")
    )
    features = (
        journey if name == "journey" else _log2_bucket(name) for name in _FEATURES
    )
    return (
        repartition_by_row_count(combined_df, sum(row_counts.values()), "barcode")
        .groupBy("barcode")
        .agg(
            first("tag", ignorenulls=True).alias("tag"),
            collect_route().alias("route"),
            F.sum("scans").alias("scans"),
            F.max("scans_per_visit").alias("scans_per_visit"),
            count_if(col("scans_per_visit") > 1).alias("echoing_stations"),
            F.max("visits").alias("visits_to_station"),
            F.max("days").alias("days_at_station"),
            F.sum("addresses").alias("shelf_bins"),
            F.count("tags_on_chip").alias("chips"),
            F.max("tags_on_chip").alias("tags_on_chip"),
        )
        .filter(isnotnull("tag"))
        .select(
            "barcode",
            "route",
            coalesce("scans", lit(0)).alias("scans"),
            struct("tag.status", array(*features).alias("traits")).alias("profile"),
        )
    )


def fit(tags_df: DataFrame, txn: Transaction) -> None:
    """Compute and save feature frequencies from the output of :func:`build_tag_histories`.

    Journeys are counted by exact value; count features by the tags in or above each bucket.
    """
    buckets = sequence(lit(0), col("value").try_cast("int")).cast("array<string>")
    counted_values = when(col("trait") == "journey", array("value")).otherwise(buckets)
    features_df = _unpivot_features(tags_df.groupBy("profile").count()).withColumn(
        "value", explode(counted_values)
    )
    txn.replace(
        FREQUENCIES_TABLE,
        features_df.groupBy("among", "value").agg(F.sum("count").alias("tags")),
    )


def score(tags_df: DataFrame, model: Mapping[str, DataFrame]) -> DataFrame:
    """Score the output of :func:`build_tag_histories`.

    Profiles have low cardinality, so each distinct profile is scored once and joined back.
    """
    frequencies_df = model[FREQUENCIES_TABLE]
    mode_counts_df = frequencies_df.groupBy("among").agg(F.max("tags").alias("usual"))
    features_df = _unpivot_features(tags_df.select("profile").distinct())
    counts_df = left_join(
        left_join(features_df, frequencies_df, ["among", "value"]),
        mode_counts_df,
        "among",
    ).fillna(0)
    feature_score = log1p("usual") - log1p("tags")
    type_scores = {
        f"{name}_score": F.round(
            F.max(when(col("trait").isin(features), feature_score)), 6
        )
        for name, features in ANOMALY_FEATURES.items()
    }
    profile_scores_df = counts_df.groupBy("profile").agg(
        *(expr.alias(name) for name, expr in type_scores.items())
    )

    max_score = greatest(*type_scores)
    # A faulty reader takes precedence, since its duplicate scans also explain repeated visits.
    anomaly_type = coalesce(
        when(col("faulty_reader_score") >= log(RARITY_THRESHOLD), "faulty_reader"),
        *(when(col(f"{name}_score") == max_score, name) for name in ANOMALY_FEATURES),
    )
    return skew_join(tags_df, profile_scores_df, "profile").select(
        "barcode",
        "profile.status",
        "route",
        "scans",
        *type_scores,
        sum(map(col, type_scores)).alias("score"),
        when(max_score >= log(RARITY_THRESHOLD), anomaly_type).alias("suspicion"),
    )


def _aggregate_station_visits(warehouse: Warehouse, count: int) -> DataFrame:
    """Aggregate visits, scans and ``days`` from first to last visit, per barcode and station."""
    group_keys = ["barcode", "transaction_code"]
    # A duplicated label revisits a station days later; a misplaced tag never leaves the station.
    return (
        sessionize(
            deduplicate_scans(warehouse, count), group_keys, "read_at", VISIT_GAP, count
        )
        .groupBy(group_keys)
        .agg(
            F.min("started_at").alias("first_read"),
            elapsed_time(F.min("started_at"), F.max("started_at"), DAY).alias("days"),
            F.count("*").alias("visits"),
            F.sum("events").alias("scans"),
            F.max("events").alias("scans_per_visit"),
        )
    )


def _aggregate_shelf_locations(warehouse: Warehouse, count: int) -> DataFrame:
    """Return one row per barcode and shelf location; ``addresses`` is 1 for a valid address."""
    shelved_df = warehouse.ledger(SHELF).filter(isnotnull("barcode"))
    locations_df = shelved_df.select(
        "barcode", normalize_address("bin").alias("address")
    )
    locations_df = repartition_by_row_count(
        locations_df, count, *locations_df.columns
    ).distinct()
    return locations_df.select(
        "barcode", isnotnull("address").cast("int").alias("addresses")
    )


def _aggregate_chip_links(warehouse: Warehouse, count: int) -> DataFrame:
    """Return one row per barcode and chip, with the number of tags linked to that chip."""
    links_df = (
        warehouse.table("erp_tag_epcs")
        .select("barcode", extract_epc_serial("epc_id").alias("serial"))
        .filter("barcode IS NOT NULL AND serial <> ''")
    )
    links_df = repartition_by_row_count(links_df, count, *links_df.columns).distinct()
    shared_chips_df = materialize(
        links_df.groupBy("serial").count().filter("count > 1")
    )
    tags_on_chip = coalesce("count", lit(1)).alias("tags_on_chip")
    return left_join(links_df, shared_chips_df, "serial").select(
        "barcode", tags_on_chip
    )


def _log2_bucket(count: str) -> Column:
    """Return a count's log2 bucket as a string.

    Zero and null are treated as 1, since only high counts are anomalous.
    """
    return ceil(log2(greatest(count, lit(1)))).cast("string")


def _unpivot_features(profiles_df: DataFrame) -> DataFrame:
    """Unpivot to one row per profile and feature, with its ``value`` and peer group (``among``).

    A tag's expected progress depends on its status, so journeys are compared within a status.
    """
    feature_map = map_from_arrays(lit(_FEATURES), "profile.traits")
    status = when(col("trait") == "journey", col("profile.status")).alias("status")
    features_df = profiles_df.select("*", explode(feature_map).alias("trait", "value"))
    return features_df.withColumn("among", struct(status, "trait"))
