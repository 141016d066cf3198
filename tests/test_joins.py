import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from nadirflow.operators.joins import join_dimension, join_ranges, join_skewed
from nadirflow.operators.proximity import find_nearest_vehicles, find_site_contacts
from nadirflow.operators.regions import with_region
from nadirflow.session import TASK_ROWS_SETTING, overridden
from nadirflow.sources.tables import BANDS, POSITIONS, SITES
from tests import brute_force
from tests.builders import NOW, make_band, make_dataframe, make_position, make_site
from tests.comparing import assert_tables_equal, physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_dimension_broadcasts_only_within_row_limit(spark, how):
    fact_df = spark.range(200).withColumn("key", least(col("id"), lit(12)))
    dimension_df = spark.range(3, 13).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    broadcast_df, shuffled_df = (
        join_dimension(fact_df, dimension_df, ["key"], how, limit) for limit in (10, 9)
    )
    assert "Broadcast" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(shuffled_df)
        == collect_sorted_rows(fact_df.join(dimension_df, "key", how))
    )


@pytest.mark.parametrize("max_rows", [3, 4])
def test_join_skewed_matches_plain_join(spark, max_rows):
    skewed_df = spark.range(100).withColumn("key", least(col("id"), lit(5)))
    lookup_df = skewed_df.filter("key > 1").groupBy("key").count()
    with overridden(spark, {TASK_ROWS_SETTING: "10"}):
        inner_join_df = join_skewed(skewed_df, lookup_df, ["key"], max_rows)
        left_join_df = join_skewed(skewed_df, lookup_df, ["key"], max_rows, "left")
    assert collect_sorted_rows(inner_join_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    assert collect_sorted_rows(left_join_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_join_ranges_finds_minimum_over_containing_ranges(spark):
    rng = random.Random(2)
    ranges = [
        (
            rng.randrange(2),
            start,
            start + rng.choice((-5, 0, 1, 15, 16, 17, 255, 256, 700)),
            range_id,
        )
        for range_id, start in enumerate(rng.choices(range(-1000, 1000), k=30))
    ] + [(1, 500, 2**62, 99)]
    points = [
        (key, point)
        for key in range(3)
        for point in (*range(-1100, 1800), 2**62 - 1, 2**62)
    ]
    joined_df = join_ranges(
        spark.createDataFrame(points, "key long, at long"),
        spark.createDataFrame(ranges, "key long, start long, end long, number long"),
        "key",
        "at",
        F.min("number").alias("number"),
    )
    expected = [
        (key, point, min(matching_ids))
        for key, point in points
        if (
            matching_ids := [
                n for k, start, end, n in ranges if k == key and start <= point < end
            ]
        )
    ]
    assert (
        collect_sorted_rows(
            joined_df.groupBy("key", "at").agg(F.min("number").alias("least"))
        )
        == expected
    )


@pytest.mark.parametrize("inline_bands", [64, 0])
def test_bands_include_lower_bound_and_exclude_upper_bound(spark, inline_bands):
    bands = [
        make_band(2, "Belt", 0.0, 30.0, -180.0, 180.0),
        make_band(1, "Cap", 30.0, 90.0),
    ]
    cases = {
        (0.0, -180.0): "Belt",
        (0.0, 180.0): "Ocean",
        (0.0, None): "Ocean",
        (30.0, None): "Cap",
        (90.0, 0.0): "Unknown",
        (-0.1, 0.0): "Unknown",
        (None, 0.0): "Unknown",
    }
    positions_df = make_dataframe(
        spark,
        POSITIONS,
        [make_position(n, NOW, *coords) for n, coords in enumerate(cases)],
    )
    labelled_df = with_region(
        positions_df, make_dataframe(spark, BANDS, bands), inline_bands
    )
    assert collect_sorted_rows(labelled_df, "id", "region") == list(
        enumerate(cases.values())
    )


def test_joined_and_inlined_bands_give_same_regions(spark, awkward_dir):
    positions_df = POSITIONS.read(spark, awkward_dir)
    bands_df = BANDS.read(spark, awkward_dir)
    assert_tables_equal(
        with_region(positions_df, bands_df, inline_bands=2),
        with_region(positions_df, bands_df),
    )


def random_coordinates(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate random (latitude, longitude) pairs, oversampling the poles and the antimeridian."""

    def random_angle(limit: float) -> float:
        boundary_angle = rng.choice((-1, 1)) * (
            limit - rng.choice((0, rng.uniform(0, 8)))
        )
        return rng.choice((boundary_angle, rng.uniform(-limit, limit)))

    return [(random_angle(90.0), random_angle(180.0)) for _ in range(count)]


@pytest.mark.parametrize(
    ("radius_km", "broadcast_rows"),
    [(40, 10**6), (500, 10**6), (500, 0), (12000, 10**6)],
)
def test_find_site_contacts_returns_all_pairs_within_radius(
    spark, radius_km, broadcast_rows
):
    rng = random.Random(3)
    positions = random_coordinates(rng, 400)
    sites = random_coordinates(rng, 40)
    contacts_df = find_site_contacts(
        make_dataframe(
            spark,
            POSITIONS,
            [make_position(n, NOW, *coords) for n, coords in enumerate(positions)],
        ),
        make_dataframe(
            spark, SITES, [make_site(n, *coords) for n, coords in enumerate(sites)]
        ),
        radius_km,
        broadcast_rows,
    )
    assert collect_sorted_rows(contacts_df, "id", "site_id") == [
        (vehicle_id, site_id)
        for vehicle_id, vehicle_coords in enumerate(positions)
        for site_id, site_coords in enumerate(sites)
        if brute_force.haversine_km(*vehicle_coords, *site_coords) <= radius_km
    ]


@pytest.mark.parametrize(
    "fleet", ["scattered", "in formation", "on one spot", "too few"]
)
def test_finds_nearest_vehicles_at_any_distance(spark, fleet):
    rng = random.Random(4)
    sites = random_coordinates(rng, 30)
    positions = {
        "scattered": random_coordinates(rng, 500),
        "in formation": [(rng.gauss(30, 0.2), rng.gauss(60, 0.2)) for _ in range(200)],
        "on one spot": [(0.0, 0.0)] * 50,
        "too few": random_coordinates(rng, 2),
    }[fleet]
    nearest_df = find_nearest_vehicles(
        make_dataframe(
            spark,
            POSITIONS,
            [make_position(n, NOW, *coords) for n, coords in enumerate(positions)],
        ),
        make_dataframe(
            spark, SITES, [make_site(n, *coords) for n, coords in enumerate(sites)]
        ),
        3,
    )
    expected = []
    for site_id, site_coords in enumerate(sites):
        distances_km = [
            round(brute_force.haversine_km(*vehicle_coords, *site_coords), 3)
            for vehicle_coords in positions
        ]
        ranked_ids = sorted(range(len(positions)), key=distances_km.__getitem__)
        expected += [
            (site_id, rank, vehicle_id)
            for rank, vehicle_id in enumerate(ranked_ids[:3], 1)
        ]
    assert collect_sorted_rows(nearest_df, "site_id", "place", "id") == expected
