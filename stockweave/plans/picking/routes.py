"""Route optimization for the bins of each pick wave."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockweave.operators.joins import left_join, skew_join
from stockweave.operators.running import running_count, with_running_aggregates
from stockweave.plans.picking.lists import pick_waves
from stockweave.plans.warehouse import Warehouse
from stockweave.settings import DEFAULTS, Settings
from stockweave.sources.parquet import Source
from stockweave.sources.scratch import materialize

# A 2-opt move is applied only if it saves more than this fraction of the tour length.
_MIN_DISTANCE_SAVING = 0.001
_INITIAL_SEARCH_RADIUS_CM = 200


def pick_routes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    capacity: int = 500,
) -> DataFrame:
    """Sequence the stops of each pick wave into a short round trip from the dock.

    Each outstanding line gets its ``wave_id``, its bin's ``stop_no`` (null if the bin has no
    coordinates) and the wave's total Manhattan distance, ``walk_cm``. The route is built with the
    nearest-neighbor heuristic and then improved with 2-opt.

    A task receives only a wave's distinct locations, regardless of its line and shelf level counts.
    """
    warehouse = Warehouse(spark, source, settings)
    waves = pick_waves(spark, warehouse.tables, settings, capacity).select(
        "order_id", "wave_id"
    )
    line_cols = ["line_id", "order_id", "sku", "need", "bin", "wave_id"]
    lines = materialize(
        skew_join(warehouse.outstanding_lines(), waves, "order_id").select(line_cols)
    )
    bins = warehouse.table("storage_bins").drop("capacity")
    stops = materialize(
        skew_join(lines.select("wave_id", "bin").distinct(), bins, "bin")
    )

    location_keys = ["wave_id", "x_cm", "y_cm"]
    routes = materialize(
        stops.groupBy(location_keys)
        .agg(F.min("bin").alias("bin"))
        .groupBy("wave_id")
        .applyInArrow(
            _plan_route, "wave_id long, x_cm int, y_cm int, turn long, walk_cm long"
        )
    )
    numbered_stops = with_running_aggregates(
        skew_join(stops, routes, location_keys),
        ["wave_id"],
        ["turn", "bin"],
        stop_no=running_count(),
    )
    routed_lines = left_join(
        lines, numbered_stops.select("wave_id", "bin", "stop_no"), ["wave_id", "bin"]
    )
    route_lengths = routes.filter("turn = 0").select("wave_id", "walk_cm")
    result = left_join(routed_lines, route_lengths, "wave_id").fillna(0, ["walk_cm"])
    return result.select(*line_cols, "stop_no", "walk_cm")


def _plan_route(places: pa.Table) -> pa.Table:
    """Plan one wave's route. Point 0 is the dock; the rest are sorted by bin to break ties."""
    places = places.sort_by("bin").drop_columns("bin")
    points = np.column_stack([np.append(0, places[axis]) for axis in ("x_cm", "y_cm")])
    tour = _build_nearest_neighbor_tour(points.astype(np.int64))
    while _apply_two_opt_move(tour, points):
        pass
    route = places.take(tour[1:-1] - 1).append_column(
        "turn", pa.array(range(len(places)))
    )
    tour_length = _manhattan_distances(points[tour[:-1]], points[tour[1:]]).sum()
    return route.append_column("walk_cm", pa.repeat(int(tour_length), len(places)))


def _manhattan_distances(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.abs(origins - targets).sum(axis=-1)


def _build_nearest_neighbor_tour(points: np.ndarray) -> np.ndarray:
    """Build a greedy tour, doubling an x-axis search radius until the nearest point is in range."""
    x_order = np.argsort(points[:, 0])
    sorted_x = points[x_order, 0]
    is_unvisited = np.arange(len(points)) > 0
    tour = [0]
    radius = _INITIAL_SEARCH_RADIUS_CM
    while len(tour) < len(points):
        current = points[tour[-1]]
        candidates = x_order[
            slice(
                *np.searchsorted(
                    sorted_x, [current[0] - radius, current[0] + radius + 1]
                )
            )
        ]
        candidates = candidates[is_unvisited[candidates]]
        distances = _manhattan_distances(points[candidates], current)
        if distances.min(initial=radius + 1) > radius:
            radius *= 2
            continue
        tour.append(candidates[distances == distances.min()].min())
        is_unvisited[tour[-1]], radius = False, _INITIAL_SEARCH_RADIUS_CM
    return np.array([*tour, 0])


def _apply_two_opt_move(tour: np.ndarray, points: np.ndarray) -> bool:
    """Apply one 2-opt move in place if any exceeds the minimum saving, and return whether it did.

    A move saves at most the length of the two edges it removes, so one of them must be longer than
    half the minimum saving.
    """
    origins = points[tour[:-1]]
    targets = points[tour[1:]]
    edge_lengths = _manhattan_distances(origins, targets)
    min_saving = _MIN_DISTANCE_SAVING * edge_lengths.sum()
    long_edges = np.flatnonzero(2 * edge_lengths > min_saving)
    for edge in long_edges[np.argsort(-edge_lengths[long_edges], kind="stable")]:
        new_lengths = _manhattan_distances(
            origins, origins[edge]
        ) + _manhattan_distances(targets, targets[edge])
        savings = edge_lengths + edge_lengths[edge] - new_lengths
        savings[edge] = 0
        if savings.max() > min_saving:
            first, last = sorted([edge, savings.argmax()])
            tour[first + 1 : last + 1] = tour[last:first:-1]
            return True
    return False
