import pytest

from nadirflow import cli
from nadirflow.plans import sql
from nadirflow.sources.keyed import KeyedTable
from nadirflow.sources.tables import ATTEMPTS, MESSAGES, POLLS, POSITIONS
from nadirflow.sources.workspace import unique_name
from tests.builders import (
    NOW,
    append_file,
    make_response_body,
    make_poll,
    make_position,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture
def run(spark, capsys):
    def execute(command: str) -> str:
        cli.execute(spark, cli.parse(command.split()))
        return capsys.readouterr().out

    return execute


def test_polls_to_dashboard_end_to_end(spark, run, small_dir, tmp_path):
    table = unique_name("positions")
    run(f"publish --polls {POLLS.path(small_dir)} --topic {tmp_path}/topic")
    run(
        f"ingest --topic {tmp_path}/topic --table {table} --trigger drain "
        f"--checkpoint {tmp_path}/checkpoint --quarantine {tmp_path}/bad --progress {tmp_path}/log"
    )
    run(f"dashboard --table {table} --target {tmp_path}/serving --as-of {NOW}")
    expected = run_sql(sql.load_statements()["polls_to_positions"], small_dir).drop(
        ["polls"]
    )
    overview_df = spark.read.parquet(f"{tmp_path}/serving/overview")
    assert_tables_equal(overview_df.select(expected.column_names), expected)
    assert "true" in run(f"activity --table {table} --as-of {NOW}")
    assert "true" not in run(f"activity --table {table}")


def test_maintenance_commands_on_table_with_loaded_history(
    spark, run, small_dir, tmp_path
):
    table = unique_name("positions")
    topic = MESSAGES.path(small_dir)
    run(f"load --positions {POSITIONS.path(small_dir)} --table {table}")
    run(
        f"recover --topic {topic} --attempts {ATTEMPTS.path(small_dir)} --table {table}"
    )
    assert "inserted=" in run(
        f"merge --topic {topic} --table {table} --quarantine {tmp_path}/bad"
    )
    run(f"compact --table {table}")
    expected = run_sql(sql.load_statements()["append_positions"], small_dir).drop(
        ["origin"]
    )
    assert_tables_equal(spark.table(table).select(expected.column_names), expected)

    assert "bad_" in run(f"quality --table {table} --target {tmp_path}/quality")
    assert "all_healthy" in run(
        f"monitor --table {table} --target {tmp_path}/health --as-of {NOW}"
    )
    run(f"cleanup --table {table} --as-of {NOW} --keep 60")
    retained_count = sum(ts >= NOW - 60 for ts in expected["ts_unix"].to_pylist())
    assert spark.table(table).count() == retained_count


def test_watch_writes_and_displays_live_table(run, small_dir, tmp_path):
    output = run(
        f"watch region-entries --positions {POSITIONS.path(small_dir)} --trigger drain "
        f"--target {tmp_path}/tables --checkpoint {tmp_path}/checkpoint"
    )
    assert "Ocean" in output
    assert run(f"show {tmp_path}/tables/region_entries") == output


def test_streaming_overview_matches_batch_overview(run, tmp_path):
    readings = [
        (vehicle_id, NOW - 7 * n, 5.0 * n)
        for vehicle_id in (1, 2)
        for n in range(vehicle_id + 2)
    ]
    append_file(tmp_path, POSITIONS, [make_position(*values) for values in readings])
    table = unique_name("positions")
    positions_path = POSITIONS.path(tmp_path)
    run(f"load --positions {positions_path} --table {table}")
    run(f"republish --table {table} --topic {tmp_path}/topic")
    for stream_name in ("latest-positions", "statistics"):
        run(
            f"watch {stream_name} --topic {tmp_path}/topic --positions {positions_path} --trigger drain "
            f"--target {tmp_path} --checkpoint {tmp_path}/checkpoints/{stream_name}"
        )
    live_table_args = f"--latest {tmp_path}/latest_positions --statistics {tmp_path}/running_statistics"
    dashboard_output = run(f"dashboard --table {table} --target {tmp_path}/serving")
    assert sorted(run(f"overview {live_table_args}").splitlines()) == sorted(
        dashboard_output.splitlines()
    )


def test_processing_time_stream_respects_batch_limit_with_drain_trigger(
    spark, run, tmp_path
):
    for ts in (100, 200, 110):
        append_file(tmp_path, POSITIONS, [make_position(1, ts)])
    run(
        f"watch stale-alerts --positions {POSITIONS.path(tmp_path)} --trigger drain "
        f"--batch-limit 1 --target {tmp_path}/tables --checkpoint {tmp_path}/checkpoint"
    )
    alerts = KeyedTable.open(spark, f"{tmp_path}/tables/stale_alerts")
    assert collect_sorted_rows(alerts.read(), "raised_ts", "alert_state") == [
        (125, "cleared"),
        (215, "open"),
    ]
    assert alerts.last_version() >= 2


def test_produce_supports_custom_coordinates_field(spark, run, tmp_path):
    command = (
        f"produce --polls {POLLS.path(tmp_path)} --topic {tmp_path}/topic --trigger drain "
        f"--checkpoint {tmp_path}/checkpoint --place-member craft_position"
    )
    for poll_id, body in enumerate(
        (
            make_response_body(5).replace("position", "craft_position"),
            make_response_body(6),
        )
    ):
        append_file(tmp_path, POLLS, [make_poll(poll_id, NOW, body)])
        run(command)
    published_df = spark.read.parquet(f"{tmp_path}/topic")
    assert collect_sorted_rows(published_df, "msg_offset", "source") == [
        (0, "real"),
        (1, "model"),
    ]


def test_query_writes_result_for_as_of_timestamp(spark, run, small_dir, tmp_path):
    run(
        f"query fleet_health --data {small_dir} --as-of {NOW + 1000} --target {tmp_path}/health"
    )
    assert not spark.read.parquet(f"{tmp_path}/health").first().data_fresh


def test_list_does_not_require_spark_session(capsys):
    cli.main(["list"])
    assert "site_passes" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "monitor --table positions",
        "query no_such_query --data here",
        "query ground_speed --data here --as-of 5",
        "watch sessions --target here --checkpoint there",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        cli.parse(command.split())
