"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from nadirflow.analytics.health import last_hour_metrics
from nadirflow.plans.catalog import get_named_queries
from nadirflow.session import overridden
from nadirflow.sources.positions import PositionTable
from nadirflow.sources.tables import POSITIONS
from tests.builders import NOW
from tests.comparing import physical_plan
from tests.metering import metered


@pytest.fixture
def plan_of(spark, small_dir):
    """Yield a function that returns a query's physical plan with automatic broadcast disabled."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: physical_plan(get_named_queries()[name](spark, small_dir))


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "position_labels",
        "region_lookup",
        "local_solar_time",
        "orbit_model",
        "visibility_model",
    ],
)
def test_row_level_queries_have_no_shuffle_or_join(plan_of, name):
    assert set(operators(plan_of(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    "name",
    ["position_statistics", "hourly_summary", "vehicle_health", "fallback_share"],
)
def test_summaries_use_partial_aggregation_with_one_shuffle_and_no_sort(plan_of, name):
    plan_nodes = operators(plan_of(name))
    assert plan_nodes.count("Exchange") == 1 and "Sort" not in plan_nodes
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize(
    "name", ["ground_speed", "stale_gaps", "offset_gaps", "fill_gaps"]
)
def test_ordered_queries_split_each_key_across_partitions(plan_of, name):
    plan = plan_of(name)
    assert re.search(r"hashpartitioning\(\w+#\d+L, (chunk|block)#", plan)
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


def test_append_positions_labels_rows_in_one_scan_without_join(plan_of):
    plan_nodes = operators(plan_of("append_positions"))
    assert plan_nodes.count("Scan") == 1 and set(plan_nodes) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_filters_on_decoded_fields_do_not_reparse_json(plan_of):
    assert plan_of("duplicate_keys").count("from_json(") == 2


def test_last_hour_metrics_prunes_partitions_and_columns(spark, small_dir):
    table = PositionTable.in_workspace(spark)
    table.append(POSITIONS.read(spark, small_dir))
    plan = physical_plan(last_hour_metrics(table.read(), NOW))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2025-09-17", plan)
    assert f"GreaterThan(ts_unix,{NOW - 3600})" in plan
    assert (
        "struct<id:bigint,ts_unix:bigint,altitude_km:double,velocity_kmh:double>"
        in plan
    )


def test_ground_speed_scans_positions_twice(spark, sample_dir):
    row_count = POSITIONS.read(spark, sample_dir).count()
    with metered(spark) as metrics:
        get_named_queries()["ground_speed"](spark, sample_dir).write.format(
            "noop"
        ).save(mode="append")
    assert row_count < metrics.rows_read < 2.5 * row_count
