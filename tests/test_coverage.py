from datetime import date

from nadirflow.analytics.coverage import uncovered_areas
from nadirflow.plans import geography
from nadirflow.sources.tables import POSITIONS
from tests import brute_force
from tests.builders import make_dataframe, make_position, read_rows
from tests.comparing import collect_sorted_rows

FIRST_DAY = date(1970, 1, 1)


def collect_coverage_gaps(spark, coordinates):
    rows = [make_position(1, ts, *lat_lon) for ts, lat_lon in enumerate(coordinates)]
    return collect_sorted_rows(uncovered_areas(make_dataframe(spark, POSITIONS, rows)))


def test_coverage_gaps_match_brute_force_search(spark, data_dir):
    actual = collect_sorted_rows(geography.coverage_holes(spark, data_dir))
    assert actual == brute_force.find_coverage_gaps(read_rows(POSITIONS, data_dir))


def test_equatorial_coverage_leaves_two_gaps(spark):
    equator = [(0.0, float(longitude)) for longitude in range(-180, 180)]
    assert collect_coverage_gaps(spark, equator) == [
        (FIRST_DAY, -89, -179, 43 * 180, -5),
        (FIRST_DAY, 5, -179, 43 * 180, 89),
    ]


def test_coverage_gap_wraps_across_antimeridian(spark):
    meridian = [(float(latitude), 0.0) for latitude in range(-90, 91)]
    assert len(collect_coverage_gaps(spark, meridian)) == 1


def test_fully_covered_day_has_no_gaps(spark):
    grid = [
        (float(lat), float(lon))
        for lat in range(-90, 91, 5)
        for lon in range(-180, 180, 5)
    ]
    assert collect_coverage_gaps(spark, grid) == []
