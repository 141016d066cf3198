"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

from nadirflow.plans import geography, monitoring, sql
from nadirflow.sources.tables import POSITIONS
from tests.brute_force import day_of, group_by
from tests.builders import read_rows
from tests.comparing import collect_sorted_rows, run_sql


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_key = {
        (day, metric): values
        for day, rows in group_by(read_rows(POSITIONS, data_dir), day_of).items()
        for metric, column in (
            ("altitude", "altitude_km"),
            ("velocity", "velocity_kmh"),
        )
        if (values := sorted(row[column] for row in rows if row[column] is not None))
    }
    result = collect_sorted_rows(monitoring.approx_metric_quantiles(spark, data_dir))
    estimates = group_by(result, lambda row: row[:2])
    assert estimates.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        assert [row[2] for row in estimates[key]] == [1, 25, 50, 75, 99]
        assert [row[4] for row in estimates[key]] == sorted(
            row[4] for row in estimates[key]
        )
        for *_, pct, count, estimate in estimates[key]:
            assert count == len(values)
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - count * pct / 100) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_approx_daily_and_weekly_vehicle_counts_are_within_tolerance(spark, data_dir):
    regions = run_sql(sql.part("position_regions"), data_dir).to_pydict()
    region_by_record_id = dict(zip(regions["record_id"], regions["region"]))
    rows = (row for row in read_rows(POSITIONS, data_dir) if row["id"] is not None)
    rows_by_region_day = group_by(
        rows, lambda row: (region_by_record_id[row["record_id"]], day_of(row))
    )

    result = collect_sorted_rows(geography.approx_active_vehicles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(rows)) for key, rows in rows_by_region_day.items()
    )
    for region, day, _, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7)):
            window_keys = (
                key
                for key in rows_by_region_day
                if key[0] == region and 0 <= (day - key[1]).days < window_days
            )
            exact_count = len(
                {row["id"] for key in window_keys for row in rows_by_region_day[key]}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count
