import shutil
import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, pmod

from nadirflow.jobs import backlog, publishing, reporting
from nadirflow.plans import ingestion, sql
from nadirflow.sources import leases
from nadirflow.sources.lake import MessageLake, Quarantine
from nadirflow.sources.positions import PositionTable
from nadirflow.sources.tables import MESSAGES, POLLS, POSITIONS
from nadirflow.sources.topics import FolderTopic
from nadirflow.sources.world import world_bands
from tests.builders import (
    NOW,
    make_dataframe,
    make_message,
    make_position,
    make_reading_payload,
    write_tables,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.metering import metered

CUTOFF = NOW - 86400


@pytest.fixture
def positions(spark, awkward_dir):
    return POSITIONS.read(spark, awkward_dir)


@pytest.fixture
def table(spark, positions):
    """Return a table of the edge-case positions, appended in two batches."""
    table = PositionTable.in_workspace(spark)
    for parity in range(2):
        table.append(positions.filter(pmod("ts_unix", lit(2)) == parity))
    return table


def list_data_files(table: PositionTable) -> set[Path]:
    return {Path(urlparse(file_uri).path) for file_uri in table.read().inputFiles()}


def crash_during_partition_overwrite(monkeypatch, table: PositionTable, job) -> None:
    """Run a job and fail it after a date partition is dropped but before it is rewritten."""

    def drop_partition_and_fail(*_, **__):
        table.spark.sql(
            f"ALTER TABLE {table.name} DROP PARTITION (event_date = '2025-09-16')"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", drop_partition_and_fail)
        job()


def test_lease_is_renewed_while_held_and_expires_when_abandoned(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 2)
    with leases.leased(spark, f"{tmp_path}/living"):
        shutil.copytree(tmp_path / "living", tmp_path / "killed")
        assert leases.is_leased(spark, f"{tmp_path}/killed")
        time.sleep(2.5)
        assert leases.is_leased(spark, f"{tmp_path}/living")
        assert not leases.is_leased(spark, f"{tmp_path}/killed")
    assert not leases.is_leased(spark, f"{tmp_path}/living")


def test_dashboard_refresh_overwrites_all_serving_tables(spark, tmp_path):
    for vehicle_id in (1, 2):
        positions_df = make_dataframe(
            spark,
            POSITIONS,
            [make_position(vehicle_id, NOW - n, 48.0, 2.0) for n in range(120)],
        )
        overview_df = reporting.refresh_dashboard(
            positions_df, world_bands(spark), NOW, str(tmp_path)
        )
    assert collect_sorted_rows(overview_df, "id", "region") == [(2, "Europe")]
    points_df = spark.read.parquet(f"{tmp_path}/recent_points")
    assert collect_sorted_rows(points_df, "id", "point_index", "ts_unix") == [
        (2, n, NOW - n) for n in range(100)
    ]
    hourly_df = spark.read.parquet(f"{tmp_path}/hourly")
    assert collect_sorted_rows(hourly_df, "hour_label", "record_count") == [
        ("14:00", 120)
    ]


def test_dashboard_refresh_writes_each_result_once(
    spark, monkeypatch, positions, tmp_path
):
    monkeypatch.setattr(type(positions), "checkpoint", Mock(side_effect=AssertionError))
    with metered(spark) as metrics:
        reporting.refresh_dashboard(positions, world_bands(spark), NOW, str(tmp_path))
    assert metrics.rows_written == sum(
        pq.read_table(table_path).num_rows for table_path in tmp_path.iterdir()
    )


def test_quality_rerun_overwrites_reports_and_alerts_for_affected_hours(
    spark, tmp_path
):
    reports = reporting.QualityReports(spark, str(tmp_path))
    reports.check(
        make_dataframe(
            spark, POSITIONS, [make_position(None, 10), make_position(1, 3610, 99.0)]
        )
    )
    assert collect_sorted_rows(reports.alerts.read(), "hour_start", "rule") == [
        (0, "missing_id"),
        (3600, "bad_latitude"),
    ]
    corrected_rows = [
        make_position(1, 10),
        make_position(1, 3610),
        make_position(1, 3700),
    ]
    reports.check(make_dataframe(spark, POSITIONS, corrected_rows), since=3650)
    assert collect_sorted_rows(reports.alerts.read(), "hour_start", "rule") == [
        (0, "missing_id")
    ]
    checked_counts = collect_sorted_rows(
        reports.report.read(), "hour_start", "checked_rows"
    )
    assert checked_counts == [(0, 1)] * 8 + [(3600, 2)] * 8


def test_rollup_merges_late_rows_and_skips_replayed_increments(spark, tmp_path):
    rollup = reporting.HourlyRollup(spark, str(tmp_path))
    initial_batch = make_dataframe(
        spark,
        POSITIONS,
        [make_position(1, 10, altitude_km=400.0), make_position(1, 7200)],
    )
    late_batch = [
        make_position(1, 5, altitude_km=420.0),
        make_position(1, 6, altitude_km=None),
    ]
    late_batch = make_dataframe(spark, POSITIONS, late_batch)
    merge_results = [
        rollup.merge(*args)
        for args in (
            (initial_batch, 0),
            (late_batch, 1),
            (late_batch, 1),
            (initial_batch, 0),
        )
    ]
    assert merge_results == [True, True, False, False]
    hourly_rows = collect_sorted_rows(
        rollup.read(), "hour_start", "record_count", "min_altitude", "avg_altitude"
    )
    assert hourly_rows == [(0, 3, 400.0, 410.0), (7200, 1, 410.0, 410.0)]


def test_interrupted_backfill_resumes(
    spark, monkeypatch, positions, awkward_dir, tmp_path
):
    rollup = reporting.HourlyRollup(spark, str(tmp_path))
    increment_sizes = []

    def merge_or_fail(increment_df, increment_id, original_merge=rollup.merge):
        increment_sizes.append(increment_df.count())
        if increment_id == 2:
            raise InterruptedError
        original_merge(increment_df, increment_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rollup, "merge", merge_or_fail)
        rollup.backfill(positions)
    assert all(increment_sizes) and sum(increment_sizes) == positions.count()
    rollup.backfill(positions.repartition(7))
    assert_tables_equal(
        rollup.read(),
        run_sql(sql.load_statements()["hourly_rollup_upsert"], awkward_dir),
    )


def test_backlog_merge_reports_counts_and_is_idempotent(spark, tmp_path):
    table = PositionTable.in_workspace(spark)
    quarantine = Quarantine(str(tmp_path))
    table.load(make_dataframe(spark, POSITIONS, [make_position(1, NOW, -5.0)]))
    payloads = (
        make_reading_payload(1, NOW),
        make_reading_payload(2, NOW),
        make_reading_payload(2, NOW, latitude=0.0),
        b"{",
    )
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)] * 2,
    )
    assert backlog.merge_backlog(messages_df, table, quarantine) == backlog.MergeCounts(
        1, 1, 1
    )
    assert backlog.merge_backlog(messages_df, table, quarantine) == backlog.MergeCounts(
        0, 2, 1
    )
    assert collect_sorted_rows(table.read(), "id", "latitude") == [(1, -5.0), (2, 10.0)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(quarantine.path), "msg_key", "msg_value", "reason"
    )
    assert quarantined_rows == [(b"1", b"{", "not_json_object")]


def test_backlog_merge_counts_rejected_messages_without_extra_scan(spark, tmp_path):
    # The malformed payloads are synthetic.
    message_rows = [
        make_message(0, make_reading_payload(1, NOW)),
        make_message(1, b"{"),
        make_message(2, None) | {"broker_ts": None},
    ]
    messages_df = MESSAGES.read(
        spark, write_tables(tmp_path, {MESSAGES.name: message_rows * 2})
    )
    table = PositionTable.in_workspace(spark)
    quarantine = Quarantine(f"{tmp_path}/bad")
    with metered(spark) as metrics:
        assert backlog.merge_backlog(
            messages_df, table, quarantine
        ) == backlog.MergeCounts(1, 0, 2)
    assert metrics.scans <= 5


@pytest.mark.parametrize("has_history", [True, False])
def test_merge_distinguishes_stored_from_inserted_rows_in_edge_cases(
    spark, tmp_path, has_history
):
    existing_rows = [
        make_position(1, NOW, ingested_at=None),
        make_position(2, NOW - 500_000, record_id=f"2_{NOW}"),
        make_position(3, NOW, record_id=""),
        make_position(None, 2**32, record_id="by hand"),
    ] * has_history
    payloads = [
        None,
        *(make_reading_payload(vehicle_id, NOW) for vehicle_id in (1, 2, 3, 3, None)),
    ]
    message_rows = [
        make_message(offset, payload, key=None)
        for offset, payload in enumerate(payloads)
    ]
    input_dir = write_tables(
        tmp_path,
        {POSITIONS.name: existing_rows, MESSAGES.name: message_rows * 2},
        files=2,
    )
    expected = {f"{vehicle_id}_{NOW}": "inserted" for vehicle_id in (1, 2, 3)}
    expected |= {row["record_id"]: "stored" for row in existing_rows}
    merged_df = ingestion.append_positions(spark, input_dir)
    assert collect_sorted_rows(merged_df, "record_id", "origin") == sorted(
        expected.items()
    )


def test_every_distinct_message_is_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    messages_df = MESSAGES.read(spark, awkward_dir)
    valid_topic = FolderTopic(f"{tmp_path}/good")
    quarantine = Quarantine(f"{tmp_path}/bad")
    backlog.route_messages(messages_df, valid_topic, quarantine)
    routed_df = valid_topic.read(spark).union(quarantine.read(spark).drop("reason"))
    assert_tables_equal(routed_df, messages_df.distinct())


def test_lake_append_shuffles_batch_once(spark, tmp_path):
    lake = MessageLake(str(tmp_path))
    lake.add(make_dataframe(spark, MESSAGES, [make_message(0, b"landed")]))
    with metered(spark) as metrics:
        lake.add(
            make_dataframe(
                spark,
                MESSAGES,
                [make_message(offset, b"landed") for offset in range(500)],
            )
        )
    assert metrics.rows_shuffled < 550 and metrics.rows_written == 499


def test_republishing_polls_adds_only_exact_duplicates(spark, awkward_dir, tmp_path):
    polls_df = POLLS.read(spark, awkward_dir)
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        publishing.publish_polls(polls_df, topic)
    expected_count = run_sql(
        sql.load_statements()["publish_telemetry"], awkward_dir
    ).num_rows
    assert topic.read(spark).distinct().count() == expected_count


def test_republished_positions_have_unique_offsets_per_partition(
    spark, positions, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        publishing.republish_positions(positions, topic)
    offsets_df = topic.read(spark).select("partition_id", "msg_offset").distinct()
    assert offsets_df.count() == 2 * positions.filter("id IS NOT NULL").count()
