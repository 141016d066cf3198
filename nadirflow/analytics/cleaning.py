"""Remove implausible jumps and repeated coordinates from tracks.

A position is kept if it is reachable from its anchor, the last position that was *kept*. Each
decision therefore depends on all earlier ones, but a vehicle's full history must not be processed
in one task. Tracks are split into chunks and scanned in parallel, initially assuming no anchor.
Each assumption is validated against the actual end of the preceding chunks, and invalid chunks
are rescanned from the corrected anchor until all are valid. Scans from different anchors usually
converge quickly on the same row, so one correction resolves most vehicles.

Scans never converge when several tracks are interleaved under one id, and corrections would advance
by only one chunk per iteration. For unresolved vehicles, each chunk is therefore scanned from the
end of every track in the previous chunk, and the results are chained using the chunk summaries.
This only improves the assumed anchors: all are still validated, so the result always matches a
single sequential scan.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nadirflow.analytics.tracks import COORDINATES, track_points
from nadirflow.constants import EARTH_RADIUS_KM, HOUR, VELOCITY_RANGE_KMH
from nadirflow.functions.geo import distance_km
from nadirflow.operators.groups import find_group_starts, map_groups
from nadirflow.operators.joins import broadcast_if_small
from nadirflow.operators.series import TRACK
from nadirflow.sources.workspace import checkpoint, materialize

CHUNK_SECONDS = 3 * HOUR

_CHUNK_KEYS = ["id", "chunk"]

# Columns required by a scan; `place` is the zero-based row index within the chunk.
_POINT_COLUMNS = ("place", "ts_unix", *COORDINATES)
_DROPPED = -1
_SEARCH_ROWS = 64
# Maximum number of interleaved tracks to scan speculatively. Any others just take more iterations.
_MAX_CANDIDATE_TRACKS = 8


def reachable_positions(
    positions: DataFrame,
    max_speed_kmh: float = VELOCITY_RANGE_KMH[1],
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Return reachable positions, each with the number of rows dropped since the previous one."""
    row_idx = (
        row_number()
        .over(Window.partitionBy(*_CHUNK_KEYS).orderBy(*TRACK.order))
        .cast("long")
        - 1
    )
    unanchored = (
        replace(TRACK, span=chunk_seconds)
        .chunked(track_points(positions))
        .withColumn("place", row_idx)
        .withColumn("anchor", when(lit(False), struct(*_POINT_COLUMNS)))
    )
    initial_scan = materialize(
        _flag_unreachable_points(unanchored, max_speed_kmh, has_anchors=False),
        "swept_tracks",
    )
    points, candidate_scans = initial_scan, None

    def rescan(anchors: DataFrame, df: DataFrame) -> DataFrame:
        return _flag_unreachable_points(
            df.drop("anchor", "dropped_before").join(anchors, _CHUNK_KEYS),
            max_speed_kmh,
        )

    chunks = _summarise_chunks(initial_scan)
    for iteration in count():
        checked = checkpoint(_check_guesses(chunks, max_speed_kmh))
        invalid = checked.where(~col("is_right")).select(*_CHUNK_KEYS, "anchor")
        if invalid.isEmpty():
            break
        if iteration == 1:
            unresolved = checked.join(invalid.select("id").distinct(), "id").select(
                *_CHUNK_KEYS
            )
            unresolved = initial_scan.join(
                broadcast_if_small(unresolved), _CHUNK_KEYS, "left_semi"
            )
            points = materialize(unresolved, "unsettled_tracks")
            track_ends = _find_candidate_anchors(points, max_speed_kmh)
            candidate_scans = materialize(
                _summarise_chunks(rescan(track_ends, points)), "other_sweeps"
            )
        rescanned = _summarise_chunks(rescan(broadcast_if_small(invalid), points))
        chunks = checked.where("is_right").select(*rescanned.columns).union(rescanned)
        if candidate_scans is not None:
            chunks = _resolve_chunk_anchors(chunks, candidate_scans)

    # Even a valid scan miscounts the rows dropped at the end of the previous chunk.
    needs_rescan = col("assumed").isNotNull() | (col("anchor.place") < -1)
    rescan_anchors = broadcast_if_small(
        checked.where(needs_rescan).select(*_CHUNK_KEYS, "anchor")
    )
    return (
        initial_scan.join(rescan_anchors, _CHUNK_KEYS, "left_anti")
        .unionByName(rescan(rescan_anchors, initial_scan))
        .where(_is_kept())
        .select("record_id", "id", "ts_unix", *COORDINATES, "dropped_before")
    )


def _is_kept() -> Column:
    return col("dropped_before") != _DROPPED


def _flag_unreachable_points(
    points: DataFrame, max_speed_kmh: float, has_anchors: bool = True
) -> DataFrame:
    """Scan each chunk once per `anchor`, adding the `dropped_before` column."""
    schema = StructType(list(points.schema)).add("dropped_before", "long")
    return (
        points.repartition(*_CHUNK_KEYS)
        .sortWithinPartitions(*_CHUNK_KEYS, *["anchor"] * has_anchors, *TRACK.order)
        .mapInArrow(
            partial(_flag_unreachable_in_batches, max_speed_kmh=max_speed_kmh), schema
        )
    )


def _flag_unreachable_in_batches(
    batches: Iterator[pa.RecordBatch], max_speed_kmh: float
) -> Iterator[pa.RecordBatch]:
    """Flag unreachable points in sorted batches, holding only one batch and the anchor in memory.

    Each kept row starts a run in which every row is reachable from the previous one. Runs are
    accepted in bulk, so the Python loop only iterates over the breaks between them.
    """
    anchor = None
    for batch in batches:
        points = np.array(
            [batch[name].to_numpy() for name in _POINT_COLUMNS], dtype=float
        )
        offsets, num_rows = points[0], batch.num_rows
        continues_run = _is_reachable(points[:, :-1], points[:, 1:], max_speed_kmh) & (
            offsets[1:] > 0
        )
        run_ends = np.append(np.flatnonzero(~continues_run) + 1, num_rows)
        chunk_ends = np.append(np.flatnonzero(offsets == 0), num_rows)

        dropped_before = np.full(num_rows, _DROPPED)
        idx = 0
        while idx < num_rows:
            if offsets[idx] == 0:
                chunk_anchor = batch["anchor"][idx].as_py()
                anchor = chunk_anchor and [
                    chunk_anchor[name] for name in _POINT_COLUMNS
                ]
            if anchor is not None:
                end = min(
                    idx + _SEARCH_ROWS,
                    chunk_ends[chunk_ends.searchsorted(idx, "right")],
                )
                reachable = _is_reachable(anchor, points[:, idx:end], max_speed_kmh)
                if not reachable.any():
                    idx = end
                    continue
                idx += reachable.argmax()
            end = run_ends[run_ends.searchsorted(idx, "right")]
            dropped_before[idx:end] = 0
            if anchor is not None:
                dropped_before[idx] = offsets[idx] - anchor[0] - 1
            anchor, idx = points[:, end - 1], end
        yield batch.append_column("dropped_before", pa.array(dropped_before))


def _is_reachable(
    start: np.ndarray, end: np.ndarray, max_speed_kmh: float
) -> np.ndarray:
    (_, time1, lat1, lon1), (_, time2, lat2, lon2) = start, end
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    dist_km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))
    return ((lat1 != lat2) | (lon1 != lon2)) & (
        dist_km <= max_speed_kmh * (time2 - time1) / HOUR
    )


def _summarise_chunks(flagged_points: DataFrame) -> DataFrame:
    """Return the row count and the first and last kept rows per chunk and `assumed` anchor."""
    kept_offset = when(_is_kept(), col("place"))
    first, last = (
        struct(*(agg_fn(name, kept_offset).alias(name) for name in _POINT_COLUMNS))
        for agg_fn in (min_by, max_by)
    )
    has_kept_rows = F.count(kept_offset) > 0
    return flagged_points.groupBy(*_CHUNK_KEYS, col("anchor").alias("assumed")).agg(
        F.count("*").alias("rows"),
        when(has_kept_rows, first).alias("first_kept"),
        when(has_kept_rows, last).alias("last_kept"),
    )


def _check_guesses(chunks: DataFrame, max_speed_kmh: float) -> DataFrame:
    """Derive each `anchor` from the preceding chunks and flag whether the scan is valid for it.

    An anchor's `place` is relative to the start of the chunk it applies to, so it is negative.
    """
    preceding = (
        Window.partitionBy("id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor = col("anchor")
    first_kept = col("first_kept")
    chunk_start = col("start")

    def shift_offset(row: Column, delta: Column) -> Column:
        return row.withField("place", row["place"] + delta)

    origin, target = (
        tuple(row[name] for name in COORDINATES) for row in (anchor, first_kept)
    )
    has_moved = (origin[0] != target[0]) | (origin[1] != target[1])
    max_dist_km = max_speed_kmh * (first_kept["ts_unix"] - anchor["ts_unix"]) / HOUR
    is_reachable = anchor.isNull() | (
        has_moved & (distance_km(origin, target) <= max_dist_km)
    )
    anchor_matches = anchor.dropFields("place").eqNullSafe(
        col("assumed").dropFields("place")
    )
    is_valid = anchor_matches | (first_kept["place"].eqNullSafe(0) & is_reachable)
    return (
        chunks.withColumn("start", zeroifnull(F.sum("rows").over(preceding)))
        .withColumn(
            "anchor", F.max(shift_offset(col("last_kept"), chunk_start)).over(preceding)
        )
        .withColumn("anchor", shift_offset(anchor, -chunk_start))
        .withColumn("is_right", is_valid)
    )


def _find_candidate_anchors(points: DataFrame, max_speed_kmh: float) -> DataFrame:
    """Return each chunk's candidate anchors: the last row of each track in the previous chunk."""

    def find_track_ends(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array(
            [batch[name].to_numpy() for name in _POINT_COLUMNS], dtype=float
        )
        end_indices = []
        for rows in np.split(
            np.arange(batch.num_rows), find_group_starts(batch, _CHUNK_KEYS)[1:]
        ):
            for _ in range(_MAX_CANDIDATE_TRACKS):
                if len(rows):
                    end_indices.append(rows[-1])
                    end = values[:, rows[-1:]]
                    has_moved = (values[2:, rows] != end[2:]).any(axis=0)
                    rows = rows[
                        has_moved & ~_is_reachable(values[:, rows], end, max_speed_kmh)
                    ]
        return batch.take(end_indices)

    chunk_points = points.select(*_CHUNK_KEYS, *_POINT_COLUMNS)
    ends = map_groups(
        chunk_points, _CHUNK_KEYS, ["place"], find_track_ends, chunk_points.schema
    )
    ends = ends.groupBy(*_CHUNK_KEYS).agg(
        collect_list(struct(*_POINT_COLUMNS)).alias("ends")
    )
    prev_ends = ends.withColumn(
        "ends", lag("ends").over(Window.partitionBy("id").orderBy("chunk"))
    )
    anchors = prev_ends.select(*_CHUNK_KEYS, explode("ends").alias("anchor"))
    return anchors.withColumn(
        "anchor", col("anchor").withField("place", lit(-1).cast("long"))
    )


def _resolve_chunk_anchors(chunks: DataFrame, candidate_scans: DataFrame) -> DataFrame:
    """For each chunk in order, select the scan anchored at the last row kept so far.

    Falls back to the chunk's current scan if none matches.
    """
    vehicle_ids = candidate_scans.select("id").distinct()
    current_scans = chunks.join(vehicle_ids, "id", "left_semi").withColumn(
        "preference", lit(0)
    )
    all_scans = current_scans.unionByName(
        candidate_scans.withColumn("preference", lit(1))
    )

    def get_point_key(point: dict | None) -> tuple | None:
        return point and tuple(point[name] for name in _POINT_COLUMNS[1:])

    def select_scans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, track in groupby(rows, itemgetter("id")):
            anchor = None
            for _, (*scans,) in groupby(track, itemgetter("chunk")):
                selected = next(
                    (s for s in scans if get_point_key(s["assumed"]) == anchor),
                    scans[0],
                )
                anchor = get_point_key(selected["last_kept"]) or anchor
                yield selected

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        selected = select_scans(batches)
        while batch_rows := list(islice(selected, 10_000)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    arrow_schema = to_arrow_schema(candidate_scans.schema)
    sorted_scans = all_scans.repartition("id").sortWithinPartitions(
        *_CHUNK_KEYS, "preference"
    )
    resolved = sorted_scans.mapInArrow(resolve_partition, candidate_scans.schema)
    return chunks.join(vehicle_ids, "id", "left_anti").unionByName(resolved)
