import math
import random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from nadirflow.analytics import cleaning, nominal
from nadirflow.analytics.baselines import clipped_baselines
from nadirflow.analytics.cleaning import reachable_positions
from nadirflow.analytics.simplify import simplified_tracks
from nadirflow.functions.orbit import nominal_reading
from nadirflow.plans import tracks as plans
from nadirflow.session import TASK_ROWS_SETTING, overridden
from nadirflow.sources.tables import POSITIONS
from tests import brute_force
from tests.builders import NOW, make_dataframe, make_position, read_rows
from tests.comparing import collect_sorted_rows


def test_nominal_reading_is_rounded_correctly_at_every_orbital_phase(spark):
    readings_df = spark.range(-5520, 0).withColumns(nominal_reading("id"))
    for ts_unix, *values in collect_sorted_rows(readings_df):
        phase = ts_unix % 5520 / 5520
        assert values == [
            round(51.6 * math.sin(2 * math.pi * phase), 6),
            round(360 * phase - 180, 6),
            round(408 + 1.5 * math.sin(4 * math.pi * phase), 2),
            round(27600 + 20 * math.cos(4 * math.pi * phase), 2),
        ]


def test_filled_series_uses_only_observations_aligned_to_step(spark):
    rows = [
        make_position(1, 1000, None),
        make_position(1, 1003),
        make_position(1, 7300),
        make_position(2, 1001),
    ]
    filled_df = nominal.filled_series(
        make_dataframe(spark, POSITIONS, rows), 1000, 15_002, step=7
    )
    assert collect_sorted_rows(filled_df, "id", "ts_unix") == [
        (vehicle_id, ts_unix)
        for vehicle_id in (1, 2)
        for ts_unix in range(1000, 15_003, 7)
    ]
    observed_rows = collect_sorted_rows(
        filled_df.filter("source = 'real'"), "id", "ts_unix", "latitude"
    )
    assert observed_rows == [(1, 1000, None), (1, 7300, 10.0)]


def test_cleaning_matches_sequential_reference(spark, data_dir):
    cleaned_rows = collect_sorted_rows(
        plans.clean_tracks(spark, data_dir), "record_id", "dropped_before"
    )
    assert cleaned_rows == brute_force.filter_reachable_positions(
        read_rows(POSITIONS, data_dir)
    )


def test_cleaning_is_exact_when_speculation_fails_for_every_chunk(spark):
    stationary_rows = [make_position(1, t) for t in range(0, 6000, 20)] + [
        make_position(1, 6000, -10.0, -160.0)
    ]
    interleaved_rows = [
        make_position(2, t, t / 100, 170.0 * (t % 2)) for t in range(39, 160)
    ]
    position_jump_rows = [
        make_position(3, 39, -40.0),
        *(make_position(3, t, t / 100) for t in range(40, 160)),
    ]
    rows = stationary_rows + interleaved_rows + position_jump_rows
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        cleaned_df = reachable_positions(
            make_dataframe(spark, POSITIONS, rows), chunk_seconds=40
        )
        assert collect_sorted_rows(
            cleaned_df, "record_id", "dropped_before"
        ) == brute_force.filter_reachable_positions(rows)


def test_cleaning_interleaved_tracks_across_many_chunks_converges_in_few_passes(
    spark, monkeypatch
):
    check_spy = Mock(wraps=cleaning._check_guesses)
    monkeypatch.setattr(cleaning, "_check_guesses", check_spy)
    rows = [make_position(1, t, t / 100, 170.0 * (t % 2)) for t in range(39, 64 * 40)]
    for t in range(35, 64 * 40):
        rows.append(make_position(2, t, t / 100, 60.0 * (t % 8 == 3) - 99 * (t % 2)))
    cleaned_df = reachable_positions(
        make_dataframe(spark, POSITIONS, rows), chunk_seconds=40
    )
    assert collect_sorted_rows(
        cleaned_df, "record_id", "dropped_before"
    ) == brute_force.filter_reachable_positions(rows)
    assert check_spy.call_count <= 3


def test_recleaning_drops_no_rows(spark, awkward_dir):
    cleaned_df = plans.clean_tracks(spark, awkward_dir)
    recleaned_df = reachable_positions(cleaned_df)
    assert collect_sorted_rows(recleaned_df) == collect_sorted_rows(
        cleaned_df.withColumn("dropped_before", lit(0))
    )


def test_simplification_matches_recursive_reference(spark, data_dir):
    simplified_rows = collect_sorted_rows(
        plans.track_simplify(spark, data_dir), "record_id", "segment_no"
    )
    assert simplified_rows == brute_force.simplify_tracks(
        read_rows(POSITIONS, data_dir)
    )


def test_simplification_is_exact_when_segments_exceed_task_row_limit(spark):
    rng = random.Random(6)
    noisy_arc = [
        make_position(1, t, 40 * math.sin(t / 64) + rng.gauss(0, 0.1), t / 2)
        for t in range(200)
    ]
    straight_line = [make_position(2, t, t / 10, t / 5) for t in range(80)]
    loop_with_ties = [
        make_position(3, t, float(t in (20, 40, 41)), 0.0) for t in range(70)
    ]
    rows = [*noisy_arc, *straight_line, *loop_with_ties, make_position(4, 0)]
    with overridden(spark, {TASK_ROWS_SETTING: "40"}):
        simplified_df = simplified_tracks(
            make_dataframe(spark, POSITIONS, rows), chunk_seconds=30
        )
    assert collect_sorted_rows(
        simplified_df, "record_id", "segment_no"
    ) == brute_force.simplify_tracks(rows)


def test_simplification_is_exact_when_segments_span_arrow_batches(spark, awkward_dir):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        simplified_rows = collect_sorted_rows(
            plans.track_simplify(spark, awkward_dir), "record_id", "segment_no"
        )
    assert simplified_rows == brute_force.simplify_tracks(
        read_rows(POSITIONS, awkward_dir)
    )


def assert_sigma_clipped_baselines(baselines_df, rows):
    metrics = {"altitude": ("altitude_km", 1), "velocity": ("velocity_kmh", 50)}
    expected = []
    for vehicle_id, track in sorted(
        brute_force.group_tracks(rows, lambda row: row["id"] is not None).items()
    ):
        for metric, (column, threshold) in metrics.items():
            if values := [row[column] for row in track if row[column] is not None]:
                *counts, mean, deviation = brute_force.sigma_clip(values)
                approx_stats = (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    for value in (mean, deviation)
                )
                label = "Stable" if deviation < threshold else "Variable"
                expected.append((vehicle_id, metric, *counts, *approx_stats, label))
    assert collect_sorted_rows(baselines_df) == expected


def test_baselines_match_iterative_sigma_clipping(spark, data_dir):
    assert_sigma_clipped_baselines(
        plans.clipped_baselines(spark, data_dir), read_rows(POSITIONS, data_dir)
    )


def test_sigma_clipping_is_exact_when_histograms_exceed_task_row_limit(spark):
    rng = random.Random(7)
    with_outliers = [400 + rng.random() for _ in range(60)] + [405.0, 500.0, 1e12]
    without_outliers = [400 + rng.random() for _ in range(30)]
    constant_with_outliers = [408.1] * 200 + [900.0 + n for n in range(6)]
    rows = [
        make_position(vehicle_id, NOW + n, altitude_km=altitude)
        for vehicle_id, altitudes in enumerate(
            (with_outliers, without_outliers, constant_with_outliers)
        )
        for n, altitude in enumerate(altitudes)
    ]
    with overridden(spark, {TASK_ROWS_SETTING: "5"}):
        baselines_df = clipped_baselines(make_dataframe(spark, POSITIONS, rows))
    assert_sigma_clipped_baselines(baselines_df, rows)
    assert collect_sorted_rows(baselines_df.filter("id = 2"), "deviation") == [
        (0.0,),
        (0.0,),
    ]
