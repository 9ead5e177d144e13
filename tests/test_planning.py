"""Test invariants of wave planning, pick routing and slotting, which have many valid solutions."""

from collections import Counter, defaultdict
from dataclasses import replace
from math import ceil
from statistics import median

import pytest

from stockweave import jobs
from stockweave.plans.demand.sql import SKU_AFFINITY_SQL
from stockweave.plans.sql import DEMAND_SQL
from stockweave.settings import DEFAULTS
from tests.comparing import collect_sorted_rows, fetch_sql_rows


def validate_and_get_wave_loads(spark, data_dir, settings, capacity, **options):
    """Validate the wave plan and return pieces per wave, excluding over-capacity single-customer waves."""
    assignments = collect_sorted_rows(
        jobs.pick_waves(spark, data_dir, settings, capacity, **options)
    )
    customer_sql = (
        "SELECT min(customer_id) FROM pick_queue q WHERE q.order_id = d.order_id"
    )
    orders_sql = f"SELECT order_id, ({customer_sql}), sum(need) FROM ({DEMAND_SQL}) d GROUP BY 1 ORDER BY 1"
    assert [row[:3] for row in assignments] == fetch_sql_rows(data_dir, orders_sql)

    waves = defaultdict(Counter)
    for order_id, customer_id, pieces, wave_id in assignments:
        waves[wave_id][customer_id, order_id if customer_id is None else None] += pieces
    customer_keys = [key for wave in waves.values() for key in wave]
    assert len(customer_keys) == len(set(customer_keys)) and None not in waves
    assert all(wave.total() <= capacity or len(wave) == 1 for wave in waves.values())
    return [wave.total() for wave in waves.values() if wave.total() <= capacity]


def test_wave_count_is_near_optimal(spark, sample):
    loads = validate_and_get_wave_loads(spark, sample("sf0.1"), DEFAULTS, capacity=500)
    assert len(loads) <= ceil(sum(loads) / 500) + 1


def test_waves_are_independent_of_task_size(spark, sample):
    settings_variants = (
        replace(DEFAULTS, task_rows=task_rows) for task_rows in (100, 100_000)
    )
    small_task_df, large_task_df = (
        jobs.pick_waves(spark, sample("sf0.01"), settings, 50)
        for settings in settings_variants
    )
    assert collect_sorted_rows(small_task_df) == collect_sorted_rows(large_task_df)


@pytest.mark.parametrize(("front_share", "walk_left"), [(0.1, 0.75), (0.2, 0.7)])
def test_reslotting_reduces_travel_and_colocates_high_affinity_skus(
    spark, sample, front_share, walk_left
):
    slotted_df = jobs.reslot_skus(spark, sample("sf0.1"), front_share=front_share)
    plan = {row.sku: row for row in slotted_df.collect()}
    high_affinity_sql = f"FROM ({SKU_AFFINITY_SQL}) WHERE together >= 0.3 * (orders_a + orders_b - together)"
    affinity_pairs = [
        pair[:2]
        for pair in fetch_sql_rows(sample("sf0.1"), high_affinity_sql)
        if plan.keys() >= set(pair[:2])
    ]

    def travel_cost(slot_col):
        return sum(row.picks * row[slot_col] for row in plan.values())

    def pair_distances(slot_col):
        return [abs(plan[a][slot_col] - plan[b][slot_col]) for a, b in affinity_pairs]

    assert travel_cost("to_slot") < walk_left * travel_cost("from_slot")
    assert median(pair_distances("to_slot")) <= 5 < median(pair_distances("from_slot"))
    assert sum(distance <= 10 for distance in pair_distances("to_slot")) > 0.9 * len(
        affinity_pairs
    )
    family_sizes = Counter(row.family for row in plan.values())
    singletons = [row for row in plan.values() if family_sizes[row.family] == 1]
    assert sum(row.moves for row in singletons) < 2 * front_share * len(singletons)
