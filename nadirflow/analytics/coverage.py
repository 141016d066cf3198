"""Vehicle ground coverage: map outlines, a heat map and uncovered areas."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    bit_or,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    getbit,
    greatest,
    grouping,
    least,
    lit,
    pmod,
    posexplode,
    radians,
    sequence,
    sin,
    when,
)

from nadirflow.constants import COVERAGE_RADIUS_KM, KM_PER_DEGREE
from nadirflow.functions.bits import bit_range_mask
from nadirflow.functions.clock import utc_date
from nadirflow.functions.geo import arc_degrees, point
from nadirflow.operators.selection import latest_per_vehicle, filter_located

# Grid cells are identified by their centres. Rows and columns are indexed from the south-west.
CELL_DEGREES = 2
_ROWS = 180 // CELL_DEGREES
_COLUMNS = 360 // CELL_DEGREES
_SOUTH = -90 + CELL_DEGREES // 2
_WEST = -180 + CELL_DEGREES // 2

# Each grid row is stored as bit masks of this many cells each.
_CELLS_PER_MASK = 60

_UNCOVERED_AREA_SCHEMA = (
    "event_date date, cell_lat int, cell_lon int, cells long, max_lat int"
)


def coverage_outlines(
    positions: DataFrame, radius_km: float = COVERAGE_RADIUS_KM, step_degrees: int = 10
) -> DataFrame:
    """Return a closed ring around each vehicle's latest located position, in planar coordinates.

    The ring is neither wrapped nor clipped, and its longitudes are null at the poles.
    """
    latitude, longitude = point()
    radius = radius_km / KM_PER_DEGREE
    angle = radians(col("angle") % 360)
    lon_offset = when(
        F.abs(latitude) < 90, radius * cos(angle) / cos(radians(latitude))
    )
    located = filter_located(positions).select(
        "id", "ts_unix", "record_id", latitude, longitude
    )
    return (
        latest_per_vehicle(located)
        .withColumn("angle", explode(sequence(lit(0), lit(360), lit(step_degrees))))
        .select(
            "id",
            "angle",
            "record_id",
            F.round(latitude + radius * sin(angle), 6).alias("circle_lat"),
            F.round(longitude + lon_offset, 6).alias("circle_lon"),
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def _covered_spans(positions: DataFrame, radius_km: float) -> DataFrame:
    """Return one span per position and grid `row` in range: `width` cells from column `west`.

    The spherical law of cosines gives the covered longitudes directly, avoiding per-cell checks.
    """
    latitude, longitude = point()
    radius_deg = arc_degrees(radius_km)
    min_row = greatest(ceil((latitude - radius_deg - _SOUTH) / CELL_DEGREES), lit(0))
    max_row = least(
        floor((latitude + radius_deg - _SOUTH) / CELL_DEGREES), lit(_ROWS - 1)
    )
    centres = [math.radians(_SOUTH + CELL_DEGREES * row) for row in range(_ROWS)]
    row_sin, row_cos = (
        lit(trig_fn(centres))[col("row")] for trig_fn in (np.sin, np.cos)
    )
    cosine = (math.cos(math.radians(radius_deg)) - col("sin") * row_sin) / (
        col("cos") * row_cos
    )
    west = ceil((longitude - col("sideways") - _WEST) / CELL_DEGREES)
    east = floor((longitude + col("sideways") - _WEST) / CELL_DEGREES)
    return (
        filter_located(positions)
        .withColumns({"sin": sin(radians(latitude)), "cos": cos(radians(latitude))})
        .withColumn(
            "row", explode(when(min_row <= max_row, sequence(min_row, max_row)))
        )
        .withColumn("sideways", degrees(acos(_clamp(cosine, -1.0, 1.0))))
        .select(
            "id",
            "ts_unix",
            "row",
            pmod(west, _COLUMNS).alias("west"),
            least(east - west + 1, lit(_COLUMNS)).alias("width"),
        )
    )


def coverage_heat_map(
    positions: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Count the positions and vehicles covering each cell centre, with first and last timestamps.

    A single aggregation counts positions per span and collects each vehicle's cells as bit masks
    per grid row. Only these small aggregates are shuffled and exploded into cells.
    """
    west = col("west")
    end = col("west") + col("width")

    def build_mask(offset: int) -> Column:
        return bit_range_mask(west - offset, end - offset, _CELLS_PER_MASK)

    # Spans that cross the antimeridian wrap around to the first columns.
    offsets = range(0, _COLUMNS, _CELLS_PER_MASK)
    masks = [
        build_mask(offset).bitwiseOR(build_mask(offset + _COLUMNS))
        for offset in offsets
    ]
    is_span = grouping("id") == 1
    totals = (
        _covered_spans(positions, radius_km)
        .withColumns({f"mask_{index}": mask for index, mask in enumerate(masks)})
        .groupingSets(
            [("row", "west", "width"), ("row", "id")], "row", "west", "width", "id"
        )
        .agg(
            array(*(bit_or(f"mask_{index}") for index in range(len(masks)))).alias(
                "masks"
            ),
            when(is_span, count("*")).alias("positions"),
            when(is_span, F.min("ts_unix")).alias("first_ts"),
            when(is_span, F.max("ts_unix")).alias("last_ts"),
        )
    )
    grid_column = _CELLS_PER_MASK * col("index") + col("bit")
    return (
        totals.select("*", posexplode("masks").alias("index", "mask"))
        .filter(col("mask") != 0)
        .withColumn("bit", explode(sequence(lit(0), lit(_CELLS_PER_MASK - 1))))
        .filter(getbit("mask", "bit") == 1)
        .groupBy(
            (_SOUTH + CELL_DEGREES * col("row")).cast("int").alias("cell_lat"),
            (_WEST + CELL_DEGREES * grid_column).alias("cell_lon"),
        )
        .agg(
            F.sum("positions").alias("positions"),
            count("id").alias("vehicles"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def uncovered_areas(
    positions: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Return the 4-connected components of uncovered grid cells for each day.

    Each day is aggregated to at most one span per cell, regardless of the number of positions,
    so the single-task search only processes a fixed-size grid.
    """
    return (
        _covered_spans(positions, radius_km)
        .groupBy(utc_date().alias("event_date"), "row", "west")
        .agg(F.max("width").alias("width"))
        .groupBy("event_date")
        .applyInArrow(_find_daily_uncovered_areas, _UNCOVERED_AREA_SCHEMA)
    )


def _find_daily_uncovered_areas(spans: pa.Table) -> pa.Table:
    row, west, width = (spans[name].to_numpy() for name in ("row", "west", "width"))
    span_ends = np.zeros((_ROWS, 2 * _COLUMNS), dtype=int)
    span_ends[row, west] = west + width
    covered = np.maximum.accumulate(span_ends, axis=1) > np.arange(2 * _COLUMNS)
    uncovered = ~(covered[:, :_COLUMNS] | covered[:, _COLUMNS:])

    rows, columns = np.nonzero(uncovered)
    _, first_indices, area_ids, cell_counts = np.unique_all(
        _label_connected_components(uncovered)[uncovered]
    )
    max_rows = np.zeros(len(cell_counts), dtype=int)
    np.maximum.at(max_rows, area_ids, rows)
    return pa.table(
        {
            "event_date": pa.repeat(spans["event_date"][0], len(cell_counts)),
            "cell_lat": pa.array(
                _SOUTH + CELL_DEGREES * rows[first_indices], pa.int32()
            ),
            "cell_lon": pa.array(
                _WEST + CELL_DEGREES * columns[first_indices], pa.int32()
            ),
            "cells": cell_counts,
            "max_lat": pa.array(_SOUTH + CELL_DEGREES * max_rows, pa.int32()),
        }
    )


def _label_connected_components(uncovered: np.ndarray) -> np.ndarray:
    """Label connected uncovered cells using union-find over adjacent west-to-east runs."""
    west_uncovered = np.pad(uncovered[:, :-1], ((0, 0), (1, 0)))
    run_ids = (
        np.cumsum(uncovered & ~west_uncovered).reshape(uncovered.shape) * uncovered
    )
    source_runs = np.append(run_ids[:-1], run_ids[:, -1])
    north_or_wrapped_runs = np.append(run_ids[1:], run_ids[:, 0])
    parent = list(range(run_ids.max() + 1))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for source, neighbour in set(
        zip(source_runs.tolist(), north_or_wrapped_runs.tolist())
    ):
        if source and neighbour:
            parent[find_root(source)] = find_root(neighbour)
    return np.array([find_root(node) for node in range(len(parent))])[run_ids]
