import dataclasses
import logging
import threading

import pytest
from pyspark.errors import StreamingQueryException
from nadirflow.jobs.restart import restart_and_verify
from nadirflow.plans import ingestion, sql
from nadirflow.schemas import POSITION_COLUMNS
from nadirflow.session import overridden
from nadirflow.sources.lake import Quarantine
from nadirflow.sources.positions import FirstMessageTable, PositionTable
from nadirflow.sources.tables import MESSAGES
from nadirflow.sources.topics import FolderTopic
from nadirflow.streaming.ingest import BatchCounts, Ingest, land_messages
from nadirflow.streaming.progress import progress_table, run_with_progress
from nadirflow.streaming.runner import DRAIN_TRIGGER, LIVE_TRIGGER, Sink
from tests.builders import NOW, append_file, make_message, make_reading_payload
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.metering import metered


def make_ingest(spark, data_dir, tmp_path, target=None) -> Ingest:
    """Create an ingest stream that reads one file per micro-batch."""
    return Ingest(
        source=FolderTopic(MESSAGES.path(data_dir)),
        target=target or FirstMessageTable.in_workspace(spark),
        checkpoint=str(tmp_path / "checkpoint"),
        quarantine=Quarantine(str(tmp_path / "quarantine")),
        trigger=DRAIN_TRIGGER,
        batch_limit=1,
    )


def append_messages(data_dir, first_offset: int, *payloads: bytes) -> None:
    append_file(
        data_dir,
        MESSAGES,
        [
            make_message(offset, payload)
            for offset, payload in enumerate(payloads, first_offset)
        ],
    )


def assert_first_readings(stored_df, data_dir) -> None:
    stored_df = stored_df.select(*POSITION_COLUMNS)
    assert_tables_equal(
        stored_df.drop("ingested_at"), run_sql(sql.part("first_readings"), data_dir)
    )
    assert stored_df.filter("ingested_at IS NULL").isEmpty()


def test_stream_keeps_earliest_message_per_reading(spark, data_dir):
    assert_first_readings(ingestion.stream_positions(spark, data_dir), data_dir)


def test_keeps_earliest_message_when_duplicates_arrive_out_of_order(
    spark, awkward_dir, tmp_path
):
    ingest = make_ingest(spark, awkward_dir, tmp_path)
    ingest.run()
    assert not spark.table(f"{ingest.target.name}_corrections").isEmpty()
    assert_first_readings(ingest.target.read(), awkward_dir)
    expected = run_sql(sql.load_statements()["quarantine_messages"], awkward_dir).drop(
        ["value_bytes"]
    )
    assert_tables_equal(
        ingest.quarantine.read(spark).select(expected.column_names), expected
    )


def test_stopped_stream_resumes_from_checkpoint(spark, tmp_path):
    for offset in range(3):
        append_messages(tmp_path, offset, make_reading_payload(1, NOW + offset))
    ingest = make_ingest(spark, tmp_path, tmp_path)
    ingest.run(max_batches=1)
    assert collect_sorted_rows(ingest.target.read(), "ts_unix") == [(NOW,)]
    ingest.run()
    assert collect_sorted_rows(ingest.target.read(), "ts_unix") == [
        (NOW,),
        (NOW + 1,),
        (NOW + 2,),
    ]


@pytest.mark.parametrize("new_target", [FirstMessageTable.in_workspace])
def test_batch_replay_is_idempotent(spark, tmp_path, new_target):
    def fail_before_commit(_):
        raise InterruptedError("stored, but not committed")

    append_messages(tmp_path, 0, make_reading_payload(1, NOW), b"?")
    append_messages(
        tmp_path,
        2,
        make_reading_payload(1, NOW),
        make_reading_payload(2, NOW, visibility=None),
    )
    ingest = make_ingest(spark, tmp_path, tmp_path, new_target(spark))
    batch_counts = []
    with pytest.raises(StreamingQueryException, match="not committed"):
        ingest.start(fail_before_commit).awaitTermination()
    ingest.start(batch_counts.append).awaitTermination()
    assert batch_counts == [
        BatchCounts(0, 2, 1, inserted=0),
        BatchCounts(1, 2, 0, inserted=1),
    ]
    assert collect_sorted_rows(ingest.target.read(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(ingest.quarantine.path), "msg_value"
    ) == [(b"?",)]


def test_duplicate_batch_avoids_redundant_shuffles_scans_and_writes(spark, tmp_path):
    # The malformed payloads are synthetic.
    payloads = [
        *(make_reading_payload(1, NOW + i) for i in range(1000)),
        *[b"?"] * 1000,
    ]
    ingest = make_ingest(spark, tmp_path, tmp_path)
    append_messages(tmp_path, 0, *payloads)
    ingest.run()
    append_messages(tmp_path, 0, *payloads)
    with metered(spark) as metrics:
        ingest.run()
    # The readings, their keys and the matching stored rows are each shuffled once.
    assert metrics.rows_shuffled < 3100
    assert metrics.scans <= 7 and metrics.rows_written == 0


def test_invalid_messages_from_multiple_dates_are_quarantined_once_across_restart(
    spark, tmp_path
):
    # Synthetic payloads: null, empty, truncated and missing an ID.
    payloads = (None, b"", b"{", make_reading_payload(None, NOW))
    invalid_messages = [
        make_message(n, payload, NOW - n * 200_000.25, key=None)
        for n, payload in enumerate(payloads)
    ]
    append_file(
        tmp_path,
        MESSAGES,
        [
            *invalid_messages[:3],
            *invalid_messages[:3],
            make_message(9, make_reading_payload(1, NOW)),
        ],
    )
    append_file(tmp_path, MESSAGES, [])
    append_file(tmp_path, MESSAGES, invalid_messages)
    append_file(tmp_path, MESSAGES, [make_message(4, b"") | {"broker_ts": None}])
    ingest = make_ingest(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(
        restart_and_verify(ingest, NOW), "id", "stored_rows"
    ) == [(1, 1)]
    assert collect_sorted_rows(ingest.quarantine.read(spark), "msg_offset") == [
        (n,) for n in range(5)
    ]


def test_failed_write_stops_stream_without_data_loss(spark, tmp_path, monkeypatch):
    def fail_insert(positions, spans):
        raise OSError("disk full")

    append_messages(tmp_path, 0, make_reading_payload(1, NOW))
    ingest = make_ingest(spark, tmp_path, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(ingest.target, "insert_new", fail_insert)
        ingest.run()
    ingest.run()
    assert collect_sorted_rows(ingest.target.read(), "id") == [(1,)]


def test_skips_empty_batches_and_logs_non_empty_batches(spark, tmp_path, caplog):
    append_messages(tmp_path, 0)
    append_messages(
        tmp_path, 0, make_reading_payload(1, NOW), make_reading_payload(1, NOW)
    )
    with caplog.at_level(logging.INFO, "nadirflow"):
        make_ingest(spark, tmp_path, tmp_path).run()
    assert caplog.messages == ["batch 1: inserted 1 rows of 2 messages"]


def test_live_stream_ingests_new_messages_while_running(spark, tmp_path):
    append_messages(tmp_path, 0, make_reading_payload(1, NOW))
    ingest = dataclasses.replace(
        make_ingest(spark, tmp_path, tmp_path), trigger=LIVE_TRIGGER
    )
    batch_written = threading.Semaphore(0)
    query = ingest.start(lambda _: batch_written.release())
    try:
        assert batch_written.acquire(timeout=120)
        append_messages(tmp_path, 1, make_reading_payload(2, NOW))
        assert batch_written.acquire(timeout=120)
    finally:
        query.stop()
    assert collect_sorted_rows(ingest.target.read(), "id") == [(1,), (2,)]


def test_progress_counts_every_message_across_restart(spark, tmp_path):
    append_messages(tmp_path, 0, make_reading_payload(1, NOW), b"?")
    append_messages(
        tmp_path,
        2,
        make_reading_payload(1, NOW),
        make_reading_payload(2, NOW),
        make_reading_payload(3, NOW),
    )
    ingest = make_ingest(spark, tmp_path, tmp_path)
    run_with_progress(ingest, str(tmp_path / "progress"), flush_seconds=0.5)
    append_messages(tmp_path, 5, make_reading_payload(4, NOW))
    progress_df = run_with_progress(ingest, str(tmp_path / "progress")).read()
    columns = (
        "batch_id",
        "input_rows",
        "inserted_rows",
        "rejected_rows",
        "backlog_rows",
    )
    assert collect_sorted_rows(progress_df, *columns) == [
        (0, 2, 1, 1, 3),
        (1, 3, 2, 0, 0),
        (2, 1, 1, 0, 0),
    ]
    assert progress_df.select("run_id").distinct().count() == 2
    assert all(
        0 < store_ms <= batch_ms
        for store_ms, batch_ms in collect_sorted_rows(
            progress_df, "store_ms", "batch_ms"
        )
    )


def test_progress_records_every_batch_despite_recent_progress_limit_and_crash(
    spark, tmp_path, monkeypatch
):
    def start_with_failure(ingest, on_batch, original_start=Ingest.start):
        def record_then_fail(counts):
            on_batch(counts)
            if counts.batch_id == 3:
                raise InterruptedError("recorded, but not committed")

        return original_start(ingest, record_then_fail)

    for offset in range(6):
        append_messages(tmp_path, offset, make_reading_payload(1, NOW + offset))
    ingest = make_ingest(spark, tmp_path, tmp_path)
    progress_path = str(tmp_path / "progress")
    with overridden(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Ingest, "start", start_with_failure)
            run_with_progress(ingest, progress_path, flush_seconds=3600)
        assert progress_table(ingest, progress_path).read().count() == 4
        progress_df = run_with_progress(
            ingest, progress_path, flush_seconds=3600
        ).read()
    recorded_batches = collect_sorted_rows(
        progress_df.filter("batch_ms > 0"), "batch_id", "inserted_rows", "backlog_rows"
    )
    assert recorded_batches == [(batch_id, 1, 5 - batch_id) for batch_id in range(6)]


def test_restart_reports_producer_activity(spark, tmp_path):
    append_messages(
        tmp_path,
        0,
        make_reading_payload(1, NOW - 60),
        make_reading_payload(2, NOW - 59),
    )
    append_messages(
        tmp_path, 2, make_reading_payload(2, NOW - 59), make_reading_payload(2, NOW)
    )
    activity_df = restart_and_verify(make_ingest(spark, tmp_path, tmp_path), NOW)
    assert collect_sorted_rows(activity_df, "id", "stored_rows", "producer_active") == [
        (1, 1, False),
        (2, 2, True),
    ]


def test_retention_and_table_replacement_remove_corrections(spark, tmp_path):
    timestamps = (NOW - 200_000, NOW - 1, NOW)
    append_messages(tmp_path, 0, *(make_reading_payload(1, ts) for ts in timestamps))
    earlier_messages = [
        make_message(
            ts, make_reading_payload(1, ts, latitude=-1.0), NOW - 5, partition=1
        )
        for ts in timestamps
    ]
    append_file(tmp_path, MESSAGES, earlier_messages)
    ingest = make_ingest(spark, tmp_path, tmp_path)
    ingest.run()
    assert PositionTable(spark, ingest.target.name).delete_before(NOW) == 2
    assert collect_sorted_rows(ingest.target.read(), "ts_unix", "latitude") == [
        (NOW, -1.0)
    ]
    assert ingest.target.create(replace=True).read().isEmpty()


def test_lake_can_be_replayed_as_topic(spark, awkward_dir, tmp_path):
    sink = Sink.in_workspace(spark, "lake")
    land_messages(MESSAGES.stream(spark, awkward_dir), sink).final()
    ingest = make_ingest(spark, awkward_dir, tmp_path)
    replay = dataclasses.replace(
        ingest, source=FolderTopic(sink.target), batch_limit=None
    )
    replay.run()
    assert_first_readings(replay.target.read(), awkward_dir)
