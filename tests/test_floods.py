"""Tests for data skew.

A single (vehicle, timestamp) hot key holds a third of all rows, far above the per-task row limit.
"""

import random

import pytest
from pyspark.sql import functions as F

from nadirflow.operators.selection import filter_identified
from nadirflow.operators.series import TRACK
from nadirflow.plans import sql
from nadirflow.plans.catalog import get_named_queries
from nadirflow.session import TASK_ROWS_SETTING, overridden
from nadirflow.sources.tables import MESSAGES, POLLS, POSITIONS
from tests import awkward
from tests.builders import (
    NOW,
    make_response_body,
    make_message,
    make_poll,
    make_position,
    make_reading_payload,
    write_tables,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

TASK_ROWS = 150
HOT_TIMESTAMP = NOW - 3000


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    rng = random.Random(11)
    rows_by_table = awkward.generate_tables()
    for i in range(700):
        lat_lon = 10.0 + (i // 90) % 2, rng.choice((20.0,) * 50 + (-170.0,))
        hot_key_row = make_position(
            1, HOT_TIMESTAMP, *lat_lon, record_id=f"copy {i:03}"
        )
        rows_by_table[POSITIONS.name].append(hot_key_row)
        rows_by_table[POLLS.name].append(
            make_poll(
                1000 + i, HOT_TIMESTAMP, rng.choice((None, make_response_body(5)))
            )
        )
        payload = make_reading_payload(1, HOT_TIMESTAMP - rng.randrange(30))
        rows_by_table[MESSAGES.name].append(
            make_message(i, payload, HOT_TIMESTAMP, partition=7)
        )
    return write_tables(tmp_path_factory.mktemp("flooded"), rows_by_table, files=3)


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 5])
def test_chunk_splitting_respects_row_limit_and_preserves_order(
    spark, flooded_dir, task_rows
):
    with overridden(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        chunked_df = TRACK.chunked(
            filter_identified(POSITIONS.read(spark, flooded_dir))
        )
    assert (
        chunked_df.groupBy("id", "chunk").count().agg(F.max("count")).first()[0]
        <= task_rows
    )
    chunk_keys = [
        (row[0], row[-1])
        for row in collect_sorted_rows(chunked_df, "id", *TRACK.order, "chunk")
    ]
    assert chunk_keys == sorted(chunk_keys)


@pytest.mark.parametrize(
    "name",
    [
        "api_outages",
        "clean_tracks",
        "frozen_feed_runs",
        "ground_speed",
        "ground_track_segments",
        "late_messages",
        "orbital_period",
        "region_visits",
        "stream_poll_delivery",
        "stream_region_entries",
        "track_simplify",
    ],
)
def test_chunk_splitting_preserves_query_results(spark, flooded_dir, name):
    query = get_named_queries()[name]
    statement = sql.load_statements().get(name)
    expected = (
        run_sql(statement, flooded_dir) if statement else query(spark, flooded_dir)
    )
    with overridden(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        assert_tables_equal(query(spark, flooded_dir), expected)


def test_chunk_splitting_preserves_close_neighbours(spark, flooded_dir):
    positions_df = filter_identified(POSITIONS.read(spark, flooded_dir))
    expected_df = TRACK.with_close_neighbours(positions_df, [], reach=15)
    with overridden(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        assert_tables_equal(
            TRACK.with_close_neighbours(positions_df, [], reach=15), expected_df
        )
