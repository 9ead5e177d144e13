"""Test that models beat their baselines on held-out data, avoid data leakage and handle edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from stockweave import jobs
from stockweave.models import lead_times, short_picks, sku_profiles, sql
from stockweave.plans.warehouse import Warehouse
from stockweave.sources.parquet import ParquetTables
from stockweave.sources.store import Store
from tests.comparing import collect_sorted_rows
from tests.tables import rows

# Job name -> (reference SQL for non-predicted columns, prediction column, prediction upper bound).
MODELS = {
    "forecast_sku_demand": (sql.ORDERED_PIECES_SQL, "forecast", 1e9),
    "predict_short_picks": (sql.HELD_OUT_PICKS_SQL, "risk", 1),
    "predict_production_lead_time": (
        sql.HELD_OUT_PRODUCTION_SQL,
        "predicted_days",
        1e9,
    ),
    "cluster_sku_profiles": (sql.ORDER_PATTERNS_SQL, "profile", 4),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_model_metrics(spark, store):
    return dict(
        collect_sorted_rows(
            Store(spark, store).read("model_metrics"), "metric", "value"
        )
    )


def perturb_later_lines(spark, data_dir, cutoff_date, column):
    tables = dict(ParquetTables(spark, data_dir))
    order_dates = tables["erp_suggestions"].select(
        "company", "order_id", "generated_on"
    )
    lines = tables["erp_suggestion_lines"].join(
        order_dates, ["company", "order_id"], "left"
    )
    perturbed_col = expr(
        f"if(generated_on >= DATE '{cutoff_date}', {column} * 3 + 1, {column})"
    )
    return tables | {"erp_suggestion_lines": lines.withColumn(column, perturbed_col)}


def test_forecast_beats_naive_four_week_baseline(spark, sample, store):
    result = jobs.forecast_sku_demand(spark, sample("sf0.1"), store=store)
    skus = to_pandas(result)
    error = (skus.forecast - skus.actual_pieces).abs().sum()
    baseline_error = (skus.previous_pieces - skus.actual_pieces).abs().sum()
    assert error < 0.85 * baseline_error
    assert read_model_metrics(spark, store) == pytest.approx(
        {"absolute_error": error, "baseline_absolute_error": baseline_error}
    )
    perturbed_tables = perturb_later_lines(
        spark, sample("sf0.1"), "2024-01-03", "suggested_qty"
    )
    perturbed_result = jobs.forecast_sku_demand(spark, perturbed_tables)
    assert collect_sorted_rows(
        perturbed_result, "sku", "forecast"
    ) == collect_sorted_rows(result, "sku", "forecast")


def test_short_picks_rank_above_fully_picked_lines(spark, sample, store):
    result = jobs.predict_short_picks(spark, sample("sf0.01"), store=store)
    lines = to_pandas(result)
    positive_scores = lines.risk[lines.was_short].to_numpy()
    negative_scores = lines.risk[~lines.was_short].to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.65
    assert read_model_metrics(spark, store)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    perturbed_tables = perturb_later_lines(
        spark, sample("sf0.01"), "2023-11-01", "confirmed_qty"
    )
    perturbed_risks = dict(
        collect_sorted_rows(
            jobs.predict_short_picks(spark, perturbed_tables), "line_id", "risk"
        )
    )
    assert perturbed_risks == pytest.approx(
        dict(collect_sorted_rows(result, "line_id", "risk"))
    )

    schema = "sku string, suggested_qty long, priority int"
    unseen_df = spark.createDataFrame([("new", 2, None)], schema)
    [(risk,)] = collect_sorted_rows(
        short_picks.score(unseen_df, Store(spark, store).snapshot()), "risk"
    )
    assert 0.05 < risk < 0.4


def test_lead_time_model_beats_median_baseline_and_reloads_from_store(
    spark, sample, store
):
    result = jobs.predict_production_lead_time(spark, sample("sf0.1"), store=store)
    orders = to_pandas(result)
    metrics = read_model_metrics(spark, store)
    mae = (orders.predicted_days - orders.actual_days).abs().mean()
    assert mae < 0.7 * (orders.actual_days - orders.actual_days.median()).abs().mean()
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert mae < 0.7 * metrics["baseline_mean_absolute_error"]

    warehouse = Warehouse(spark, sample("sf0.1"))
    table_overrides = {
        "erp_production_moves": warehouse.table("erp_production_moves").where(
            "phase = 10"
        )
    }
    new_orders = lead_times.build_production_orders(warehouse.using(table_overrides))
    predictions = lead_times.predict_lead_times(
        new_orders, Store(spark, store).snapshot()
    )
    columns = ["production_order", "predicted_days"]
    assert set(collect_sorted_rows(result, *columns)) <= set(
        collect_sorted_rows(predictions, *columns)
    )


def test_clusters_are_compact_and_stored_centroids_reproduce_assignments(
    spark, sample, store
):
    result = jobs.cluster_sku_profiles(spark, sample("sf0.01"), store=store)
    skus = to_pandas(result)
    features = np.log(skus[["order_count", "pieces", "largest_line"]])
    centroids = features.groupby(skus.profile).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (sq_distances.argmin(axis=1) == skus.profile).mean() > 0.97
    )
    within_cluster_sq_distances = sq_distances[skus.index, skus.profile]
    assert (
        within_cluster_sq_distances.sum()
        < 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assigned_df = sku_profiles.assign_profiles(
        result.drop("profile"), Store(spark, store).snapshot()
    )
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(result)


def test_most_flagged_anomalies_match_inspection_findings(spark, sample):
    inspections = spark.read.parquet(
        f"{sample('sf0.1')}/tag_inspections.parquet"
    ).dropna()
    flagged_df = jobs.score_scan_anomalies(spark, sample("sf0.1")).dropna(
        subset="suspicion"
    )
    label_pairs = collect_sorted_rows(
        flagged_df.join(inspections, "barcode"), "suspicion", "finding"
    )
    assert len(set(label_pairs) & {(label, label) for label, _ in label_pairs}) == 3
    assert np.mean([suspicion == finding for suspicion, finding in label_pairs]) > 0.5
