import dataclasses
import random

import pytest
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from nadirflow.session import overridden
from nadirflow.sources.keyed import GRACE_SETTING, KeyedTable
from nadirflow.sources.spans import TimeSpans
from tests.comparing import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL("key int, value int")
    return KeyedTable(spark, str(tmp_path / "table"), schema, ("key",), fold=3)


def make_key_value_df(spark, values: dict):
    return spark.sql(
        f"VALUES {', '.join(map(str, values.items()))} AS pairs(key, value)"
    )


def test_every_version_matches_reference_dict_after_upserts_and_deletes(spark, table):
    rng, snapshots = random.Random(1), [{}]
    assert collect_sorted_rows(table.read()) == []
    for version in range(11):
        changes = {key: rng.randrange(-2, 6) for key in rng.sample(range(8), 3)}
        table.upsert(
            make_key_value_df(spark, changes).coalesce(1),
            version,
            delete_if=col("value") < 0,
        )
        snapshots.append(
            {key: v for key, v in (snapshots[-1] | changes).items() if v >= 0}
        )
    assert [
        dict(collect_sorted_rows(table.read(version))) for version in range(11)
    ] == snapshots[1:]
    assert len(table.read().inputFiles()) == 3
    assert table.superseded_folders() == [
        f"{table.path}/0/{old_version}" for old_version in range(7, -1, -1)
    ]


def test_open_restores_table_definition_from_path(spark, table):
    with pytest.raises(LookupError):
        KeyedTable.open(spark, table.path)
    for version in range(3):
        table.upsert(make_key_value_df(spark, {0: version, version + 1: 7}), version)
    assert KeyedTable.open(spark, table.path) == table


def test_replace_writes_only_changed_rows(spark, table):
    table.upsert(make_key_value_df(spark, {1: 1, 2: 2, 3: 3, 4: 4}), 0)
    table.replace(
        table.read().filter("key < 4"), make_key_value_df(spark, {1: 1, 2: 20, 5: 5}), 1
    )
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 20), (4, 4), (5, 5)]
    assert collect_sorted_rows(spark.read.parquet(f"{table.path}/0/1"), "key") == [
        (2,),
        (3,),
        (5,),
    ]


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, table):
    table.upsert(make_key_value_df(spark, {1: 1}), 0)
    failing_df = spark.range(4).select(
        col("id").cast("int").alias("key"),
        raise_error("lost").cast("int").alias("value"),
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert (table.last_version(), collect_sorted_rows(table.read())) == (0, [(1, 1)])
    for _ in range(2):
        table.upsert(make_key_value_df(spark, {2: 2}), 1)
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("version", [0, 3])
def test_upsert_rejects_out_of_order_versions(spark, table, version):
    for existing_version in range(2):
        table.upsert(make_key_value_df(spark, {1: existing_version}), existing_version)
    with pytest.raises(ValueError, match="is at version 1"):
        table.upsert(make_key_value_df(spark, {1: 9}), version)


def test_writer_deletes_only_its_own_superseded_versions(spark, table):
    table.upsert(make_key_value_df(spark, {1: 1, 2: 2}), 0)
    second_writer = dataclasses.replace(table)
    with overridden(spark, {GRACE_SETTING: "0"}):
        for version in (1, 2, 3, 4, 5, 5, 6):
            second_writer.upsert(
                make_key_value_df(spark, {2: -1, 3: version}), version, col("value") < 0
            )
    assert table.superseded_folders() == [f"{table.path}/0/0"]
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, 6)]
    assert collect_sorted_rows(spark.read.parquet(f"{table.path}/0/2"), "key") == [
        (1,),
        (3,),
    ]


def test_read_during_returns_rows_whose_period_contains_timestamp(spark, tmp_path):
    rng = random.Random(2)
    schema = StructType.fromDDL("start long, until long")
    starts = [rng.randrange(-3_000_000, 3_000_000) for _ in range(60)]
    rows = [(start, start + int(10 ** rng.uniform(0, 7.5))) for start in starts]
    table = KeyedTable(
        spark, str(tmp_path), schema, ("start", "until"), period=("start", "until")
    )
    table.upsert(spark.createDataFrame([*rows, (None, 5), (5, None)], schema), 0)
    assert KeyedTable.open(spark, table.path) == table
    for ts in (5, *starts[:4]):
        expected_df = table.read().filter(
            f"{ts} BETWEEN nvl(start, -1e9) AND nvl(until, 1e9)"
        )
        assert collect_sorted_rows(
            table.read(during=TimeSpans.between(ts, ts))
        ) == collect_sorted_rows(expected_df)


def test_compaction_drops_rows_inserted_and_deleted_within_compacted_versions(
    spark, table
):
    for version in range(6):
        table.replace(
            table.read(), make_key_value_df(spark, {version: 0, 99: version}), version
        )
    compacted_df = spark.read.parquet(f"{table.path}/0/5")
    assert collect_sorted_rows(compacted_df, "key", "_deleted") == [
        (2, True),
        (5, False),
        (99, False),
    ]
    assert collect_sorted_rows(table.read()) == [(5, 0), (99, 5)]


def test_replace_round_trips_across_compactions(spark, table):
    rng = random.Random(3)
    for version in range(16):
        snapshot = {key: rng.randrange(2) for key in rng.sample(range(30), 15)}
        table.replace(table.read(), make_key_value_df(spark, snapshot), version)
        assert dict(collect_sorted_rows(table.read())) == snapshot
