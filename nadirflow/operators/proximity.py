"""Spatial joins between positions and ground sites, as equi-joins on grid cells."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from nadirflow.constants import COVERAGE_RADIUS_KM, EARTH_RADIUS_KM
from nadirflow.functions.clock import floor_div
from nadirflow.functions.geo import (
    arc_degrees,
    distance_km,
    has_valid_coordinates,
    point,
)
from nadirflow.operators.joins import BROADCAST_ROWS, join_dimension
from nadirflow.operators.selection import filter_located, top_n_per_group
from nadirflow.sources.workspace import checkpoint

_CONTACT_CELL_DEGREES = 3.0
_MARGIN_DEGREES = 1e-6

# The nearest-vehicle search refines through cells of 30, 3 and 0.3 degrees.
_FINE_CELL_DEGREES = 0.3
_SEARCH_SCALES = (100, 10, 1)
_DISTANCE_DECIMALS = 3


def select_valid_sites(sites: DataFrame) -> DataFrame:
    """Return site_id, site_latitude and site_longitude for sites with valid coordinates."""
    return sites.filter(has_valid_coordinates()).select(
        "site_id",
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
    )


def _cell_row(latitude: Column, cell_degrees: float) -> Column:
    last_row = round(180 / cell_degrees) - 1
    return greatest(least(floor((latitude + 90) / cell_degrees), lit(last_row)), lit(0))


def _cell_column(longitude: Column, cell_degrees: float) -> Column:
    return pmod(floor((longitude + 180) / cell_degrees), round(360 / cell_degrees))


def find_site_contacts(
    positions: DataFrame,
    sites: DataFrame,
    radius_km: float = COVERAGE_RADIUS_KM,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join valid positions to sites within `radius_km`, adding the site columns and distance_km.

    Each site is indexed by the grid cells its radius can intersect, so a position is compared only
    with the sites indexed under its own cell. `positions` may be a streaming DataFrame.
    """
    cell_degrees = _CONTACT_CELL_DEGREES
    num_columns = round(360 / cell_degrees)
    radius_degrees = arc_degrees(radius_km) + _MARGIN_DEGREES
    latitude, longitude = point("site_")
    longitude_delta = when(F.abs(latitude) + radius_degrees >= 90, 180.0).otherwise(
        degrees(asin(math.sin(math.radians(radius_degrees)) / cos(radians(latitude))))
    )
    west = floor((longitude - longitude_delta + 180) / cell_degrees)
    east = least(
        floor((longitude + longitude_delta + 180) / cell_degrees),
        west + num_columns - 1,
    )
    grid_rows = sequence(
        _cell_row(latitude - radius_degrees, cell_degrees),
        _cell_row(latitude + radius_degrees, cell_degrees),
    )
    site_cells = (
        select_valid_sites(sites)
        .withColumn("_row", explode(grid_rows))
        .withColumn("_column", explode(sequence(west, east)))
        .withColumn(
            "_cell", col("_row") * num_columns + pmod("_column", lit(num_columns))
        )
    )
    cell_id = _cell_row(col("latitude"), cell_degrees) * num_columns + _cell_column(
        col("longitude"), cell_degrees
    )
    pairs = join_dimension(
        filter_located(positions).withColumn("_cell", cell_id),
        site_cells,
        ["_cell"],
        max_rows=broadcast_rows,
    )
    distance = distance_km(point(), point("site_")).alias("distance_km")
    pairs_with_distance = pairs.select(
        *positions.columns, "site_id", *point("site_"), distance
    )
    return pairs_with_distance.filter(col("distance_km") <= radius_km)


def find_nearest_vehicles(vehicles: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Find each site's `k` nearest vehicles at any distance, adding site_id, place and distance_km.

    `vehicles` must have one row per id, with valid coordinates. Distances are rounded to whole
    metres, and ties are broken by id. The grid search runs from coarse to fine. At each scale, a
    site keeps only the occupied cells that could contain one of its nearest neighbors, so it is
    joined only with nearby vehicles.
    """
    # Among vehicles with identical coordinates, only the k lowest ids can be in the result.
    candidates = top_n_per_group(vehicles, ["latitude", "longitude"], ["id"], k).select(
        *vehicles.columns,
        _cell_row(col("latitude"), _FINE_CELL_DEGREES).alias("_row"),
        _cell_column(col("longitude"), _FINE_CELL_DEGREES).alias("_column"),
    )
    candidates = checkpoint(candidates)

    def cell_key(scale: int) -> Column:
        return struct(
            floor_div("_row", scale).alias("row"),
            floor_div("_column", scale).alias("column"),
        )

    parent_scale = _SEARCH_SCALES[0]
    num_rows = round(180 / _FINE_CELL_DEGREES)
    candidate_cells = (
        select_valid_sites(sites)
        .withColumn("_row", explode(lit(list(range(0, num_rows, parent_scale)))))
        .withColumn("_column", explode(lit(list(range(0, 2 * num_rows, parent_scale)))))
        .select("site_id", *point("site_"), cell_key(parent_scale).alias("_cell"))
    )
    for scale in _SEARCH_SCALES:
        occupied_cells = candidates.groupBy(
            cell_key(parent_scale).alias("_cell"), cell_key(scale).alias("_inner")
        )
        candidate_cells = _prune_distant_cells(
            candidate_cells.join(occupied_cells.count(), "_cell"), scale, k
        )
        parent_scale = scale

    distance = F.round(distance_km(point(), point("site_")), _DISTANCE_DECIMALS)
    pairs = candidate_cells.join(
        candidates.withColumn("_cell", cell_key(parent_scale)), "_cell"
    ).select("site_id", *vehicles.columns, distance.alias("distance_km"))
    return top_n_per_group(pairs, ["site_id"], ["distance_km", "id"], k)


def _prune_distant_cells(candidate_cells: DataFrame, scale: int, k: int) -> DataFrame:
    """Drop cells that lie entirely beyond a site's nearest cells containing `k` vehicles in total."""
    cell_degrees = scale * _FINE_CELL_DEGREES
    diagonal_km = (
        math.radians(cell_degrees) * math.sqrt(2) * EARTH_RADIUS_KM
        + 10**-_DISTANCE_DECIMALS
    )
    centre = (
        (col("_inner.row") + 0.5) * cell_degrees - 90,
        (col("_inner.column") + 0.5) * cell_degrees - 180,
    )
    site_window = Window.partitionBy("site_id")
    cumulative_count = F.sum("count").over(site_window.orderBy("_km"))
    threshold_km = F.min(when(col("_gathered") >= k, col("_km"))).over(site_window)
    return (
        candidate_cells.withColumn("_km", distance_km(centre, point("site_")))
        .withColumn("_gathered", cumulative_count)
        .withColumn("_limit", coalesce(threshold_km, lit(math.inf)) + diagonal_km)
        .filter(col("_km") <= col("_limit"))
        .select("site_id", *point("site_"), col("_inner").alias("_cell"))
    )
