"""Test streaming tables with out-of-order data, multiple micro-batches, crashes and batch replay."""

import dataclasses
import random
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from nadirflow.plans import sql
from nadirflow.session import overridden
from nadirflow.sources.keyed import GRACE_SETTING, KeyedTable
from nadirflow.sources.tables import BANDS, MESSAGES, POLLS, POSITIONS, SITES
from nadirflow.sources.world import world_bands
from nadirflow.streaming import deliveries, sequences, transport, vehicles
from nadirflow.streaming.ingest import land_messages
from nadirflow.streaming.runner import LIVE_TRIGGER, Sink
from tests import awkward
from tests.builders import (
    NOW,
    append_file,
    make_response_body,
    make_message,
    make_poll,
    make_position,
    make_reading_payload,
    write_tables,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.metering import metered

JOBS = {
    "stream_latest_positions": (vehicles.latest_positions, MESSAGES),
    "stream_running_statistics": (vehicles.running_statistics, POSITIONS),
    "stream_sliding_metrics": (vehicles.sliding_metrics, POSITIONS),
    "stream_site_contacts": (vehicles.contacts_per_site, POSITIONS, SITES),
    "stream_sessions": (sequences.fresh_sessions, MESSAGES),
    "stream_stale_alerts": (
        lambda stream, sink: sequences.stale_alerts(stream, sink, NOW),
        POSITIONS,
    ),
    "stream_region_entries": (sequences.region_entries, POSITIONS, BANDS),
    "stream_throughput": (transport.topic_throughput, MESSAGES),
    "stream_poll_delivery": (deliveries.poll_deliveries, POLLS, MESSAGES),
    "stream_api_alerts": (transport.service_availability, POLLS),
}


class CrashingSink(Sink):
    """Sink that fails between writing and committing its second batch, forcing a replay."""

    def start(self, stream, batch_handler):
        def write_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("written, but not committed")

        return super().start(stream, write_then_fail)


class CompactingSink(Sink):
    """Sink that compacts its table versions every two batches."""

    def table(self, *args):
        return dataclasses.replace(super().table(*args), fold=2)


def read_inputs(spark, input_dir, tables):
    return [
        (
            table.read(spark, input_dir)
            if table in (BANDS, SITES)
            else table.stream(spark, input_dir, 1)
        )
        for table in tables
    ]


def run_with_crash_recovery(spark, input_dir, job, *tables):
    crashing_sink = CrashingSink.in_workspace(spark, "crash")
    with pytest.raises(StreamingQueryException, match="not committed"):
        job(*read_inputs(spark, input_dir, tables), crashing_sink).final()
    resumed = job(
        *read_inputs(spark, input_dir, tables),
        Sink(**dataclasses.asdict(crashing_sink)),
    )
    result_df = resumed.final()
    assert [progress.batchId for progress in resumed.query.recentProgress] == [1, 2]
    return result_df


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, name
):
    result_df = run_with_crash_recovery(spark, awkward_dir, *JOBS[name])
    assert_tables_equal(result_df, run_sql(sql.load_statements()[name], awkward_dir))


@pytest.mark.parametrize("name", ["stream_stale_alerts", "stream_region_entries"])
def test_scattered_late_rows_update_adjacent_results(spark, tmp_path, name):
    rows_by_table = awkward.generate_tables()
    rows = rows_by_table.pop(POSITIONS.name)
    write_tables(tmp_path, rows_by_table | {POSITIONS.name: rows[120:]})
    for start in range(0, 120, 30):
        append_file(tmp_path, POSITIONS, rows[start : start + 30])
    job, *tables = JOBS[name]
    result_df = job(
        *read_inputs(spark, tmp_path, tables), Sink.in_workspace(spark, "late")
    ).final()
    assert_tables_equal(result_df, run_sql(sql.load_statements()[name], tmp_path))


@pytest.mark.parametrize(
    "name", ["stream_region_entries", "stream_sessions", "stream_stale_alerts"]
)
def test_cost_of_new_and_late_rows_is_independent_of_history_size(
    spark, tmp_path, name
):
    job, table, *static_tables = JOBS[name]

    def run_batch(input_dir, sink, timestamps):
        messages = [make_message(ts, make_reading_payload(1, ts)) for ts in timestamps]
        positions = [make_position(1, ts, ts % 170 - 85.0) for ts in timestamps]
        append_file(input_dir, table, messages if table is MESSAGES else positions)
        live_table = job(
            table.stream(spark, input_dir),
            *(world_bands(spark) for _ in static_tables),
            sink,
        )
        live_table.query.awaitTermination()

    def measure_incremental_batch(history_days):
        input_dir = tmp_path / str(history_days)
        sink = Sink.in_workspace(spark, "history")
        run_batch(input_dir, sink, range(NOW - history_days * 86400, NOW, 40))
        with metered(spark) as metrics:
            run_batch(input_dir, sink, [NOW - 20, NOW - 86400 + 10])
        return metrics

    short_history = measure_incremental_batch(3)
    long_history = measure_incremental_batch(30)
    assert long_history.rows_read <= 1.2 * short_history.rows_read + 200
    assert long_history.rows_shuffled <= 1.2 * short_history.rows_shuffled + 10


@pytest.mark.parametrize(
    "name", ["stream_region_entries", "stream_sessions", "stream_throughput"]
)
def test_compaction_and_version_cleanup_preserve_results(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, awkward.generate_tables(), files=7)
    (job, *tables), sink = JOBS[name], CompactingSink.in_workspace(spark, "folding")
    with overridden(spark, {GRACE_SETTING: "0"}):
        result_df = job(*read_inputs(spark, input_dir, tables), sink).final()
    assert_tables_equal(result_df, run_sql(sql.load_statements()[name], input_dir))
    for table_path in Path(sink.target).iterdir():
        assert KeyedTable.open(spark, str(table_path)).superseded_folders() == []


def test_output_table_contains_exactly_the_due_alerts(spark, awkward_dir, sink):
    sequences.stale_alerts(POSITIONS.stream(spark, awkward_dir, 2), sink, NOW).final()
    written_df = KeyedTable.open(spark, f"{sink.target}/stale_alerts").read()
    assert_tables_equal(
        written_df, run_sql(sql.load_statements()["stream_stale_alerts"], awkward_dir)
    )


def test_stale_alert_is_raised_on_time_without_new_input(monkeypatch, deliver, sink):
    clock = SimpleNamespace(time=lambda: NOW + 14)
    monkeypatch.setattr(sequences, "time", clock)
    assert (
        sequences.stale_alerts(deliver(POSITIONS, make_position(1, NOW)), sink)
        .final()
        .isEmpty()
    )
    alerts = sequences.stale_alerts(
        deliver(POSITIONS), dataclasses.replace(sink, trigger=LIVE_TRIGGER)
    )
    try:
        wait_until(lambda: alerts.query.lastProgress)
        clock.time = lambda: NOW + 15
        wait_until(lambda: not alerts.read().isEmpty())
        assert collect_sorted_rows(alerts.read()) == [(1, NOW, NOW + 15, None, "open")]
    finally:
        alerts.query.stop()


def test_processing_time_alerts_recover_after_crash(spark, monkeypatch, tmp_path):
    clock_times = iter([100, 120, 130, 214])
    monkeypatch.setattr(
        sequences, "time", SimpleNamespace(time=lambda: next(clock_times))
    )
    for rows in (
        [make_position(1, 100)],
        [make_position(2, 110)],
        [make_position(1, 200)],
    ):
        append_file(tmp_path, POSITIONS, rows)
    alerts_df = run_with_crash_recovery(
        spark, tmp_path, sequences.stale_alerts, POSITIONS
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, 100, 115, 200, "cleared"),
        (2, 110, 125, None, "open"),
    ]


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


def test_throughput_state_stores_only_totals_per_offset_block(spark, deliver, sink):
    messages = [make_message(offset, b"x" * offset) for offset in range(640)]
    live_table = transport.topic_throughput(
        deliver(MESSAGES, *messages, *messages[::3]), sink
    )
    assert collect_sorted_rows(live_table.final(), "messages", "value_bytes") == [
        (640, sum(range(640)))
    ]
    state_df = spark.read.format("statestore").load(sink.checkpoint).select("value.*")
    assert state_df.count() == 10 and {dtype for _, dtype in state_df.dtypes} == {
        "bigint"
    }


def test_negative_and_extreme_durations_are_summed_exactly(deliver, sink):
    durations = (-(2**31), 2**31 - 1, -7, None)
    polls = [
        make_poll(poll_id, 61, None, elapsed=ms)
        for poll_id, ms in enumerate(durations, -2)
    ]
    availability_df = transport.service_availability(
        deliver(POLLS, *polls, *polls), sink
    ).final()
    assert collect_sorted_rows(availability_df, "polls", "avg_elapsed_ms") == [
        (4, -8 / 3)
    ]


def test_land_messages_writes_exactly_once_after_crash(spark, awkward_dir):
    landed_df = run_with_crash_recovery(spark, awkward_dir, land_messages, MESSAGES)
    assert_tables_equal(
        landed_df.drop("landing_date"), MESSAGES.read(spark, awkward_dir).distinct()
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table and reads the whole table as a stream."""

    def append_and_stream(table, *rows):
        append_file(tmp_path, table, list(rows))
        return table.stream(spark, tmp_path)

    return append_and_stream


@pytest.fixture
def sink(spark):
    return Sink.in_workspace(spark, "live")


def test_late_message_merges_two_sessions(deliver, sink):
    def get_sessions_after(*timestamps):
        message_stream = deliver(
            MESSAGES,
            *(make_message(ts, make_reading_payload(1, ts)) for ts in timestamps),
        )
        return collect_sorted_rows(
            sequences.fresh_sessions(message_stream, sink).final().drop("id")
        )

    assert get_sessions_after(100, 114, 129) == [(100, 114, 2), (129, 129, 1)]
    assert get_sessions_after() == [(100, 114, 2), (129, 129, 1)]
    assert get_sessions_after(120, 114, 50) == [(50, 50, 1), (100, 129, 4)]


def test_session_merge_does_not_reshuffle_sessions_within_an_hour(spark, deliver, sink):
    timestamps = range(NOW - 86400, NOW, 20)
    message_stream = deliver(
        MESSAGES, *(make_message(ts, make_reading_payload(1, ts)) for ts in timestamps)
    )
    with metered(spark) as metrics:
        sessions_df = sequences.fresh_sessions(message_stream, sink).final()
    assert sessions_df.count() == len(timestamps)
    assert metrics.rows_shuffled < 4 * len(timestamps)


def test_sessions_stay_linked_with_new_late_duplicate_and_invalid_messages(
    spark, deliver, sink
):
    rng, midnight, seen_keys = random.Random(1), NOW - NOW % 86400, set()
    long_session_keys = {(0, ts) for ts in range(midnight - 4000, midnight + 8000, 14)}
    # Synthetic invalid payloads: null, empty, missing id and missing timestamp.
    invalid_payloads = [
        None,
        b"",
        make_reading_payload(None, NOW),
        make_reading_payload(1, None),
    ]

    def make_random_keys(low, high, count):
        return {
            (rng.randrange(4), midnight + rng.randrange(low, high))
            for _ in range(count)
        }

    def iter_expected_sessions(vehicle_id):
        timestamps = sorted(
            ts for sender_id, ts in seen_keys if sender_id == vehicle_id
        )
        padded, start_idx = [None, *timestamps, None], 0
        for end_idx, ts in enumerate(timestamps):
            if (next_ts := padded[end_idx + 2]) is None or next_ts - ts >= 15:
                yield vehicle_id, timestamps[
                    start_idx
                ], ts, end_idx - start_idx + 1, padded[start_idx], next_ts
                start_idx = end_idx + 1

    batches = (
        long_session_keys | make_random_keys(-4000, 500, 600),
        make_random_keys(300, 3600, 500),
        set(),
        make_random_keys(12_000, 15_000, 300),
        make_random_keys(3600, 9000, 700) | make_random_keys(-9000, 20_000, 20),
    )
    for batch_idx, batch in enumerate(batches):
        payloads = [
            *(make_reading_payload(*key) for key in sorted(batch)),
            *invalid_payloads,
        ] * 2
        messages = (
            make_message(offset, payload, partition=batch_idx)
            for offset, payload in enumerate(payloads)
        )
        sessions_df = sequences.fresh_sessions(
            deliver(MESSAGES, *messages), sink
        ).final()
        seen_keys |= batch
        expected = [
            row for vehicle_id in range(4) for row in iter_expected_sessions(vehicle_id)
        ]
        assert collect_sorted_rows(sessions_df) == [row[:4] for row in expected]
        assert (
            collect_sorted_rows(
                KeyedTable.open(spark, f"{sink.target}/linked_sessions").read()
            )
            == expected
        )


def test_stale_alert_opens_clears_and_is_retracted_by_late_row(deliver, sink):
    def get_alerts_after(ts, as_of_ts):
        alerts = sequences.stale_alerts(
            deliver(POSITIONS, make_position(1, ts)), sink, as_of_ts
        )
        return collect_sorted_rows(
            alerts.final(), "raised_ts", "cleared_ts", "alert_state"
        )

    assert get_alerts_after(100, as_of_ts=114) == []
    assert get_alerts_after(100, as_of_ts=115) == [(115, None, "open")]
    assert get_alerts_after(120, as_of_ts=125) == [(115, 120, "cleared")]
    assert get_alerts_after(110, as_of_ts=130) == []


def test_late_positions_insert_update_and_delete_region_entries(spark, deliver, sink):
    def get_entries_after(*observations):
        position_stream = deliver(
            POSITIONS, *(make_position(1, ts, lat) for ts, lat in observations)
        )
        entries_df = sequences.region_entries(
            position_stream, world_bands(spark), sink
        ).final()
        return collect_sorted_rows(entries_df, "ts_unix", "from_region", "to_region")

    antarctica = "Antarctica"
    southern_ocean = "Southern Ocean"
    europe = "Europe"
    assert get_entries_after((10, -70.0), (20, -70.0), (40, -50.0)) == [
        (10, None, antarctica),
        (40, antarctica, southern_ocean),
    ]
    assert get_entries_after((5, -50.0), (15, 45.0), (30, -50.0)) == [
        (5, None, southern_ocean),
        (10, southern_ocean, antarctica),
        (15, antarctica, europe),
        (20, europe, antarctica),
        (30, antarctica, southern_ocean),
    ]


def test_polls_match_messages_regardless_of_arrival_order(deliver, sink):
    def get_delays_after(poll_times=(), arrival_times=()):
        poll_stream = deliver(
            POLLS, *(make_poll(ts, ts, make_response_body(7)) for ts in poll_times)
        )
        message_stream = deliver(
            MESSAGES,
            *(make_message(ts, make_reading_payload(1, 7), ts) for ts in arrival_times),
        )
        result_df = deliveries.poll_deliveries(
            poll_stream, message_stream, sink
        ).final()
        return dict(
            result_df.selectExpr(
                "poll_id", "unix_seconds(delivered_at) - poll_id"
            ).collect()
        )

    assert get_delays_after(poll_times=[119, 500], arrival_times=[180, 300]) == {
        119: None,
        500: None,
    }
    assert get_delays_after(poll_times=[240], arrival_times=[560]) == {
        119: None,
        240: 60,
        500: 60,
    }
    assert get_delays_after(arrival_times=[179, 499, 241]) == {119: 60, 240: 1, 500: 60}


def test_downtime_alert_is_raised_once_and_retracted_by_late_successes(deliver, sink):
    def get_alerts_after(*polls):
        poll_stream = deliver(
            POLLS, *(make_poll(poll_id, 61, None, status) for poll_id, status in polls)
        )
        availability = transport.service_availability(poll_stream, sink)
        availability.query.awaitTermination()
        return collect_sorted_rows(availability.read_alerts(), "minute_start", "polls")

    assert get_alerts_after((1, None)) == [(60, 1)]
    assert get_alerts_after((1, None), (2, 503)) == [(60, 2)]
    assert get_alerts_after((3, 200), (4, 200)) == []


def test_small_batch_writes_one_file_regardless_of_state_partitioning(deliver, sink):
    def get_files_after(ts):
        position_stream = deliver(
            POSITIONS, *(make_position(vehicle_id, ts) for vehicle_id in range(50))
        )
        return set(
            vehicles.running_statistics(position_stream, sink).final().inputFiles()
        )

    initial_files = get_files_after(1)
    assert len(initial_files) > 1 and len(get_files_after(2) - initial_files) == 1


def test_watermark_drops_late_rows_and_keeps_existing_results(deliver, sink):
    watermarked_sink = dataclasses.replace(sink, lateness="1 hour")
    for offset, arrival_ts in enumerate((NOW, NOW + 7200, NOW)):
        live_table = transport.topic_throughput(
            deliver(MESSAGES, make_message(offset, b"", arrival_ts)), watermarked_sink
        )
        counts_per_minute = collect_sorted_rows(
            live_table.final(), "minute_start", "messages"
        )
    assert counts_per_minute == [(NOW, 1), (NOW + 7200, 1)]
