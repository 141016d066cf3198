"""Simplify ground tracks with the Douglas-Peucker algorithm.

The algorithm recursively splits a polyline at the point farthest from its chord. Most segments
fall within a single track chunk and are simplified in the partition where that chunk is sorted.
The remaining segments are regrouped first. Those that fit in one task are simplified there, while
larger ones are split with Spark, one recursion level at a time, until every part fits.
"""

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    pmod,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from nadirflow.analytics.tracks import COORDINATES, starts_segment, track_points
from nadirflow.constants import HOUR, TRACK_BREAK_SECONDS
from nadirflow.operators.chunks import has_split_chunks
from nadirflow.operators.groups import find_group_starts, map_groups
from nadirflow.operators.joins import join_dimension
from nadirflow.operators.series import TRACK, Series, change, next_change
from nadirflow.session import task_rows
from nadirflow.sources.workspace import checkpoint, materialize

TOLERANCE_DEGREES = 0.1
CHUNK_SECONDS = 6 * HOUR

# Distances from a chord are rounded to this many decimals so that ties are well defined.
_DECIMALS = 9
_PART_KEYS = ["id", "segment_no", "part"]
_OUTPUT_COLUMNS = ("record_id", "id", "segment_no", "ts_unix", *COORDINATES)


def simplified_tracks(
    positions: DataFrame,
    tolerance: float = TOLERANCE_DEGREES,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Return the points that approximate each track segment within `tolerance` degrees (planar)."""
    track = replace(TRACK, span=chunk_seconds)
    simplified_chunks = materialize(
        _simplify_chunks(track, track_points(positions), tolerance), "thinned_tracks"
    )
    points = track.number_pieces(simplified_chunks, starts_segment(), COORDINATES)
    points = points.withColumnRenamed("run_no", "segment_no")
    remaining = _simplify_segments(
        points.filter(~col("is_final")).select(*_OUTPUT_COLUMNS), tolerance
    )
    return points.filter("is_final").select(*_OUTPUT_COLUMNS).unionByName(remaining)


def _simplify_chunks(track: Series, points: DataFrame, tolerance: float) -> DataFrame:
    """Simplify segments contained in one chunk and batch, flagged `is_final`. Pass others through."""
    chunked = track.in_pieces(points, starts_segment(), COORDINATES)
    may_cross_boundary = track.at_chunk_edge()
    if not has_split_chunks(chunked):
        chunk_offset = pmod("ts_unix", lit(track.span))
        may_cross_boundary &= ~chunk_offset.between(
            TRACK_BREAK_SECONDS, track.span - TRACK_BREAK_SECONDS
        )
    pieces = chunked.filter(~_is_stationary_interior_point()).select(
        *points.columns,
        "chunk",
        "piece",
        coalesce(starts_segment(), lit(True)).alias("is_start"),
        (~may_cross_boundary).alias("is_final"),
    )

    def simplify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = np.union1d(0, np.flatnonzero(batch["is_start"]))
        sizes = np.diff(starts, append=batch.num_rows)
        is_complete = np.logical_and.reduceat(np.asarray(batch["is_final"]), starts)
        # The first and last segments may extend into adjacent batches.
        is_complete[[0, -1]] = False
        is_final = np.repeat(is_complete, sizes)
        keep_mask = _douglas_peucker_mask(
            batch, starts[is_complete], (starts + sizes - 1)[is_complete], tolerance
        )
        flagged_batch = batch.set_column(
            batch.num_columns - 1, "is_final", pa.array(is_final)
        )
        return flagged_batch.filter(keep_mask | ~is_final)

    sorted_pieces = pieces.sortWithinPartitions(*track.chunk_keys, *track.order)
    return sorted_pieces.mapInArrow(
        lambda batches: map(simplify_batch, filter(len, batches)), pieces.schema
    )


def _is_stationary_interior_point() -> Column:
    """Check whether a point shares its coordinates with both neighbours, and so never wins a tie."""
    is_stationary = lit(True)
    for delta in (change, next_change):
        same_coordinates = (delta("latitude") == 0) & (delta("longitude") == 0)
        is_stationary &= same_coordinates & (delta("ts_unix") < TRACK_BREAK_SECONDS)
    return is_stationary.eqNullSafe(True)


def _simplify_segments(segments: DataFrame, tolerance: float) -> DataFrame:
    max_task_points = max(task_rows(segments.sparkSession), 2)
    points = segments.withColumn("part", lit(""))
    small_parts = []
    while True:
        sizes = points.groupBy(*_PART_KEYS).count()
        oversized_parts = checkpoint(
            sizes.filter(col("count") > max_task_points).drop("count")
        )
        if oversized_parts.isEmpty():
            break
        small_parts.append(
            join_dimension(points, oversized_parts, _PART_KEYS, "left_anti")
        )
        split_parts = _split_at_farthest_point(
            join_dimension(points, oversized_parts, _PART_KEYS), tolerance
        )
        points = materialize(split_parts, "track_parts")

    parts = reduce(DataFrame.unionByName, small_parts, points)
    simplify_batch = partial(_simplify_parts, tolerance=tolerance)
    simplified = map_groups(
        parts,
        _PART_KEYS,
        TRACK.order,
        simplify_batch,
        parts.select(*_OUTPUT_COLUMNS).schema,
    )
    # Deduplicate after splitting with Spark, since each split point belongs to both parts.
    return simplified.distinct() if small_parts else simplified


def _distance_to_line(start: Column, end: Column) -> Column:
    """Return the point's distance from the line segment between `start` and `end`."""
    x, y = (col(name) - start[name] for name in COORDINATES)
    dx, dy = (end[name] - start[name] for name in COORDINATES)
    projection = zeroifnull(try_divide(x * dx + y * dy, dx * dx + dy * dy))
    projection = greatest(least(projection, lit(1.0)), lit(0.0))
    return (
        rint(hypot(x - projection * dx, y - projection * dy) * 10**_DECIMALS)
        / 10**_DECIMALS
    )


def _split_at_farthest_point(points: DataFrame, tolerance: float) -> DataFrame:
    """Split each part at its farthest point, or keep only its endpoints if within `tolerance`."""
    sort_key = struct(*TRACK.order)
    point = struct(*TRACK.order, *COORDINATES)
    endpoints = points.groupBy(*_PART_KEYS).agg(
        F.min(point).alias("start"), F.max(point).alias("end")
    )
    distances = join_dimension(points, checkpoint(endpoints), _PART_KEYS).withColumn(
        "offset", _distance_to_line(col("start"), col("end"))
    )
    farthest = min_by(sort_key, struct(-col("offset"), sort_key))
    split_points = distances.groupBy(*_PART_KEYS).agg(
        when(F.max("offset") > tolerance, farthest).alias("cut")
    )

    split_key = col("cut")
    left_part = col("part")
    right_part = concat(lit("from "), split_key["record_id"])
    is_endpoint = col("record_id").isin(col("start.record_id"), col("end.record_id"))
    part_ids = (
        when(
            (split_key.isNull() & is_endpoint) | (sort_key < split_key),
            array(left_part),
        )
        .when(sort_key == split_key, array(left_part, right_part))
        .when(sort_key > split_key, array(right_part))
    )
    joined = join_dimension(distances, checkpoint(split_points), _PART_KEYS)
    return joined.withColumn("part", explode(part_ids)).select(*points.columns)


def _simplify_parts(parts: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    starts = find_group_starts(parts, _PART_KEYS)
    ends = np.append(starts[1:], parts.num_rows) - 1
    return parts.select(_OUTPUT_COLUMNS).filter(
        _douglas_peucker_mask(parts, starts, ends, tolerance)
    )


def _douglas_peucker_mask(
    points: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the rows to keep, vectorized over all polylines from `starts` to `ends`."""
    xs, ys = (points[name].to_numpy() for name in COORDINATES)
    keep_mask = np.zeros(len(xs), dtype=bool)
    while len(starts):
        keep_mask[starts] = keep_mask[ends] = True
        sizes = ends - starts + 1
        group_offsets = np.cumsum(sizes) - sizes
        start_idx = np.repeat(starts, sizes)
        end_idx = np.repeat(ends, sizes)
        row_idx = (
            start_idx + np.arange(len(start_idx)) - np.repeat(group_offsets, sizes)
        )

        x = xs[row_idx] - xs[start_idx]
        y = ys[row_idx] - ys[start_idx]
        dx = xs[end_idx] - xs[start_idx]
        dy = ys[end_idx] - ys[start_idx]
        length_sq = dx * dx + dy * dy
        projection = ((x * dx + y * dy) / np.where(length_sq > 0, length_sq, 1.0)).clip(
            0.0, 1.0
        )
        distances = np.hypot(x - projection * dx, y - projection * dy).round(_DECIMALS)

        max_distances = np.maximum.reduceat(distances, group_offsets)
        candidate_idx = np.where(
            distances == np.repeat(max_distances, sizes), row_idx, len(xs)
        )
        needs_split = max_distances > tolerance
        split_idx = np.minimum.reduceat(candidate_idx, group_offsets)[needs_split]
        starts = np.append(starts[needs_split], split_idx)
        ends = np.append(split_idx, ends[needs_split])
    return keep_mask
