"""Brute-force reference implementations for results that can't be expressed in SQL."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np


def haversine_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 1)))
    )


def place(row: dict) -> tuple[float, float]:
    return row["latitude"], row["longitude"]


def day_of(row: dict) -> date:
    return date(1970, 1, 1) + timedelta(days=row["ts_unix"] // 86400)


def is_located(row: dict) -> bool:
    if None in (row["id"], *place(row)):
        return False
    return abs(row["latitude"]) <= 90 and abs(row["longitude"]) <= 180


def is_observed(row: dict) -> bool:
    nominal_longitude = 360 * (row["ts_unix"] % 5520) / 5520 - 180
    return is_located(row) and abs(row["longitude"] - nominal_longitude) > 1e-6


def is_placeholder(row: dict) -> bool:
    return (row["altitude_km"], row["velocity_kmh"]) == (408, 27600)


def group_by(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def group_tracks(rows: list[dict], predicate=is_located) -> dict[int, list[dict]]:
    sorted_rows = sorted(
        filter(predicate, rows), key=lambda row: (row["ts_unix"], row["record_id"])
    )
    return group_by(sorted_rows, lambda row: row["id"])


def split(track: list[dict], is_boundary) -> list[list[dict]]:
    segments = [track[:1]]
    for before, row in zip(track, track[1:]):
        if is_boundary(before, row):
            segments.append([])
        segments[-1].append(row)
    return segments


def after_silence(before: dict, row: dict) -> bool:
    return row["ts_unix"] - before["ts_unix"] >= 300


def filter_reachable_positions(rows: list[dict]) -> list[tuple[str, int]]:
    reachable = []
    for track in group_tracks(rows).values():
        anchor, dropped_count = track[0], 0
        reachable.append((anchor["record_id"], 0))
        for row in track[1:]:
            max_distance_km = 28500 * (row["ts_unix"] - anchor["ts_unix"]) / 3600
            if (
                place(row) != place(anchor)
                and haversine_km(*place(anchor), *place(row)) <= max_distance_km
            ):
                reachable.append((row["record_id"], dropped_count))
                anchor, dropped_count = row, 0
            else:
                dropped_count += 1
    return sorted(reachable)


def simplify_tracks(rows: list[dict]) -> list[tuple[str, int]]:
    def is_boundary(before, row):
        return (
            after_silence(before, row)
            or abs(row["longitude"] - before["longitude"]) > 180
        )

    def douglas_peucker(segment):
        start = complex(*place(segment[0]))
        end = complex(*place(segment[-1]))

        def distance_to_chord(index):
            point = complex(*place(segment[index]))
            fraction = (
                min(max(((point - start) / (end - start)).real, 0), 1)
                if end != start
                else 0
            )
            return round(abs(point - start - fraction * (end - start)), 9)

        farthest = max(range(len(segment)), key=distance_to_chord)
        if distance_to_chord(farthest) <= 0.1:
            return {segment[0]["record_id"], segment[-1]["record_id"]}
        return douglas_peucker(segment[: farthest + 1]) | douglas_peucker(
            segment[farthest:]
        )

    return sorted(
        (record_id, segment_no)
        for track in group_tracks(rows).values()
        for segment_no, segment in enumerate(split(track, is_boundary), 1)
        for record_id in douglas_peucker(segment)
    )


def sigma_clip(values: list[float]) -> tuple[int, int, int, float, float]:
    """Apply iterative 3-sigma clipping; return (iterations, inliers, outliers, mean, stddev)."""
    remaining, iterations = values, 0
    while True:
        mean, stddev = statistics.fmean(remaining), statistics.pstdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if len(inliers) == len(remaining):
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                mean,
                stddev,
            )
        remaining, iterations = inliers, iterations + 1


def find_coverage_gaps(rows: list[dict]) -> list[tuple]:
    """Find connected components of each day's uncovered cells by minimum-label propagation."""
    lats, lons = np.meshgrid(
        np.arange(-89, 90, 2), np.arange(-179, 180, 2), indexing="ij"
    )
    gaps = []
    for day, day_rows in group_by(filter(is_located, rows), day_of).items():
        uncovered = np.ones(lats.shape, dtype=bool)
        for latitude, longitude in set(map(place, day_rows)):
            lat_mask = np.abs(lats[:, 0] - latitude) < 5
            uncovered[lat_mask] &= (
                haversine_km(latitude, longitude, lats[lat_mask], lons[lat_mask]) > 500
            )
        labels, prev_labels = (
            np.where(
                uncovered,
                np.arange(uncovered.size).reshape(uncovered.shape),
                uncovered.size,
            ),
            None,
        )
        while not np.array_equal(labels, prev_labels):
            prev_labels = labels
            padded = np.pad(labels, ((1, 1), (0, 0)), mode="edge")
            neighbourhood = [
                labels,
                padded[2:],
                padded[:-2],
                *(np.roll(labels, s, 1) for s in (1, -1)),
            ]
            labels = np.where(uncovered, np.min(neighbourhood, axis=0), uncovered.size)
        for label in np.unique(labels[uncovered]):
            component_mask = labels == label
            min_cell = (lats.flat[label], lons.flat[label])
            gaps.append(
                (day, *min_cell, component_mask.sum(), lats[component_mask].max())
            )
    return sorted(gaps)


def min_sinusoid_rmse(times: np.ndarray, values: np.ndarray) -> float:
    """Return the lowest sinusoid-fit RMSE from a dense grid search over the allowed periods."""
    errors = []
    for period in np.linspace(5000, 6500, 1501):
        angles = 2 * math.pi * times / period
        basis = np.column_stack([np.sin(angles), np.cos(angles)])
        weights = np.linalg.solve(basis.T @ basis, basis.T @ values)
        errors.append(np.sqrt(np.mean((basis @ weights - values) ** 2)))
    return min(errors)


def roc_auc(positive_scores: list[float], negative_scores: list[float]) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return float(np.mean((differences > 0) + 0.5 * (differences == 0)))
