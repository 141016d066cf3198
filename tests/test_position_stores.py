import dataclasses

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, current_timestamp, unix_seconds
from nadirflow.sources.positions import PositionTable
from nadirflow.sources.spans import TimeSpans
from nadirflow.sources.tables import POSITIONS
from tests.builders import NOW, make_dataframe, make_position
from tests.comparing import collect_sorted_rows
from tests.metering import metered

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture
def table(spark):
    return PositionTable.in_workspace(spark)


@pytest.fixture(params=["table", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_nonstandard_key_does_not_cause_full_scan_on_insert(spark, table):
    history = [make_position(1, NOW - 500_000 - offset) for offset in range(2000)]
    table.load(
        make_dataframe(
            spark, POSITIONS, [*history, make_position(1, 9, record_id="manual_1")]
        )
    )
    with metered(spark) as metrics:
        assert (
            table.insert_new(make_dataframe(spark, POSITIONS, [make_position(1, NOW)]))
            == 1
        )
    assert metrics.rows_read < 10


def test_load_deduplicates_nonstandard_keys(spark, table):
    for ts in (NOW, NOW - 500_000):
        table.load(
            make_dataframe(
                spark, POSITIONS, [make_position(1, ts, record_id="by hand")]
            )
        )
    assert collect_sorted_rows(table.read(), "record_id", "ts_unix") == [
        ("by hand", NOW)
    ]


@pytest.mark.parametrize(
    "fault", [{"record_id": None}, {"record_id": "1_5"}, {"ts_unix": None}]
)
def test_load_with_constraint_violation_leaves_table_unchanged(spark, table, fault):
    table.load(make_dataframe(spark, POSITIONS, [make_position(9, 9)]))
    invalid_df = make_dataframe(
        spark, POSITIONS, [make_position(1, 5), make_position(1, 6) | fault]
    )
    with pytest.raises(ValueError, match=next(iter(fault))):
        table.load(invalid_df, replace=True)
    assert collect_sorted_rows(table.read(), "id") == [(9,)]


def test_load_overwrites_only_when_replace_is_set(spark, table):
    for vehicle_id in (1, 1, 2):
        table.load(make_dataframe(spark, POSITIONS, [make_position(vehicle_id, NOW)]))
    assert collect_sorted_rows(spark.sql(f"SELECT id FROM {table.name}")) == [
        (1,),
        (2,),
    ]
    table.load(make_dataframe(spark, POSITIONS, [make_position(3, NOW)]), replace=True)
    assert collect_sorted_rows(table.read(), "id") == [(3,)]


def test_load_defaults_missing_ingested_at_to_current_time(spark, table):
    table.load(
        make_dataframe(spark, POSITIONS, [make_position(1, 5)]).drop("ingested_at")
    )
    age_seconds = unix_seconds(current_timestamp()) - unix_seconds("ingested_at")
    assert 0 <= table.read().select(age_seconds).first()[0] < 600


def test_insert_retry_does_not_duplicate_rows_in_unregistered_partition(spark, table):
    positions_df = make_dataframe(
        spark, POSITIONS, [make_position(1, 5), make_position(2, 5)]
    )
    location = spark.catalog.getDatabase(table.name.partition(".")[0]).locationUri
    positions_df.limit(1).write.parquet(f"{location}/positions/event_date=1970-01-01")
    assert table.insert_new(positions_df) == 1
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,)]


def test_missing_table_or_invalid_name_raises(spark):
    missing_table = PositionTable(spark, "never_created")
    assert not missing_table.exists()
    with pytest.raises(AnalysisException):
        missing_table.read()
    with pytest.raises(ValueError, match="not a table name"):
        PositionTable(spark, "positions; DROP TABLE positions")


def test_time_spans_cover_all_rows_and_skip_largest_gaps(spark):
    timestamps_df = spark.range(40).select(
        (col("id") * col("id") * 4000 - 9000).alias("second")
    )
    spans = TimeSpans.of(timestamps_df, col("second"))
    assert spans.rows == timestamps_df.filter(spans.hold("second")).count() == 40
    assert spans.ranges[1:] == [(n * n * 4000 - 9000,) * 2 for n in range(25, 40)]
