import math
import random
import statistics

import numpy as np
import pytest

from nadirflow.learning import arcs, fleet, forecasts
from nadirflow.sources.tables import POSITIONS, REVIEWS, SITES
from tests import brute_force
from tests.brute_force import is_observed
from tests.builders import (
    NOW,
    make_dataframe,
    ground_track_point,
    make_position,
    read_rows,
    make_site,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows


def make_orbit_positions(vehicle_id: int, seconds, **orbit) -> list[dict]:
    return [
        make_position(vehicle_id, ts, *ground_track_point(ts, **orbit))
        for ts in seconds
    ]


def assert_best_fits(fits_df, rows):
    long_arcs = [
        arc
        for _, track in sorted(brute_force.group_tracks(rows, is_observed).items())
        for arc in brute_force.split(track, brute_force.after_silence)
        if len(arc) >= 30 and arc[-1]["ts_unix"] - arc[0]["ts_unix"] >= 2760
    ]
    assert long_arcs
    for arc, fit in zip(
        long_arcs, fits_df.orderBy("id", "start_ts").collect(), strict=True
    ):
        assert fit[:4] == (
            arc[0]["id"],
            arc[0]["ts_unix"],
            arc[-1]["ts_unix"],
            len(arc),
        )
        assert 5000 <= fit.period_seconds <= 6500 and 0 <= fit.phase < 2 * math.pi
        times = np.array([row["ts_unix"] - fit.start_ts for row in arc])
        observed = np.sin(np.radians([row["latitude"] for row in arc]))
        predicted = fit.amplitude * np.sin(
            2 * math.pi * times / fit.period_seconds + fit.phase
        )
        assert fit.rmse == pytest.approx(
            np.sqrt(np.mean((predicted - observed) ** 2)), abs=2e-7
        )
        assert fit.rmse <= brute_force.min_sinusoid_rmse(times, observed) + 1e-6


def test_fit_arcs_handles_long_constant_and_poorly_fitting_arcs(spark):
    rng = random.Random(8)
    rows = [
        *make_orbit_positions(
            1, range(NOW - 40 * 86400, NOW, 290), period=5561.25, inclination=63.4
        ),
        *make_orbit_positions(2, range(NOW - 9000, NOW, 60), period=7000.0),
        *(make_position(3, NOW - 100 * n, 0.0) for n in range(40)),
        *(make_position(4, NOW - 100 * n, 90.0) for n in range(40)),
        *(make_position(5, NOW - 250 * n, rng.uniform(-90, 90)) for n in range(400)),
    ]
    fits_df = arcs.fit_arcs(make_dataframe(spark, POSITIONS, rows))
    assert_best_fits(fits_df, rows)
    actual = collect_sorted_rows(
        fits_df.filter("id = 1"), "period_seconds", "inclination_deg"
    )
    assert actual == [pytest.approx((5561.25, 63.4), abs=1e-4)]


def test_backtest_paths_has_no_target_leakage(spark):
    rows = make_orbit_positions(1, range(NOW - 1000, NOW + 1, 10))
    perturbed_rows = [
        row | {"latitude": -45.0} if row["ts_unix"] > NOW - 300 else row for row in rows
    ]
    baseline_df, perturbed_df = (
        forecasts.backtest_paths(make_dataframe(spark, POSITIONS, r))
        for r in (rows, perturbed_rows)
    )
    assert baseline_df.count() == 30
    assert_tables_equal(perturbed_df.drop("error_km"), baseline_df.drop("error_km"))


def test_stationary_vehicle_has_zero_forecast_error(spark):
    positions_df = make_dataframe(
        spark, POSITIONS, [make_position(1, NOW - 10 * n) for n in range(90)]
    )
    assert max(
        collect_sorted_rows(forecasts.backtest_paths(positions_df), "error_km")
    ) < (1e-6,)


def test_next_passes_match_true_orbit(spark):
    rng = random.Random(9)
    orbits = {1: {}, 2: {"period": 6020.0, "inclination": 97.5, "node": 100.0}}
    timestamps = range(NOW - 3000, NOW, 30)
    rows = [
        row
        for vehicle_id, orbit in orbits.items()
        for row in make_orbit_positions(vehicle_id, timestamps, **orbit)
    ]
    rows[10] |= {"latitude": 0.0, "longitude": 0.0}
    rows += [
        make_position(1, NOW + 30, -80.0),
        make_position(3, NOW),
        make_position(None, NOW),
    ]
    site_locations = [(90.0, 0.0), (0.0, 180.0), ground_track_point(NOW)]
    site_locations += [
        (rng.uniform(-70, 70), rng.uniform(-180, 180)) for _ in range(40)
    ]
    sites = [
        make_site(n, *coords) for n, coords in enumerate([*site_locations, (None, 0.0)])
    ]

    expected = {}
    for vehicle_id, orbit in orbits.items():
        ground_track = np.array(
            [
                ground_track_point(NOW + seconds_ahead, **orbit)
                for seconds_ahead in range(86401)
            ]
        ).T
        for site_id, coords in enumerate(site_locations):
            if len(
                in_range := np.flatnonzero(
                    brute_force.haversine_km(*ground_track, *coords) <= 500
                )
            ):
                expected[vehicle_id, site_id] = NOW + in_range[0]

    passes_df = forecasts.next_passes(
        make_dataframe(spark, POSITIONS, rows), make_dataframe(spark, SITES, sites), NOW
    )
    actual = {(row.id, row.site_id): row.pass_ts for row in passes_df.collect()}
    assert actual == pytest.approx(expected, abs=2, rel=0)
    assert actual[1, 2] == NOW


def get_latest_review_labels(data_dir) -> dict[str, bool]:
    reviews = sorted(
        read_rows(REVIEWS, data_dir), key=lambda r: (r["reviewed_at"], r["review_id"])
    )
    return {
        r["record_id"]: r["is_anomaly"] for r in reviews if r["is_anomaly"] is not None
    }


@pytest.mark.parametrize(
    ("altitudes", "families"), [((410, 410), [0, 0]), ((410, 800, 410), [0, 1, 0])]
)
def test_orbit_families_handles_fewer_distinct_orbits_than_clusters(
    spark, altitudes, families
):
    rows = [
        make_position(vehicle_id, NOW - n, altitude_km=float(altitude))
        for vehicle_id, altitude in enumerate(altitudes)
        for n in range(10)
    ]
    result_df = fleet.orbit_families(make_dataframe(spark, POSITIONS, rows))
    assert collect_sorted_rows(result_df, "id", "family") == list(enumerate(families))
