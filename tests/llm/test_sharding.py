import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from nadirflow.llm import arranging, queries
from nadirflow.llm.sharding import assign_shards, assign_bins, write_shards
from nadirflow.llm.tables import DOCUMENTS
from nadirflow.session import TASK_ROWS_SETTING, overridden
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def assert_valid_sharding(sharded_df, rows) -> None:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = sort_rows(
        (n, len(b) + 1, zlib.crc32(b), len(b.split())) for n, b in encoded
    )
    assert (
        collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32", "tokens")
        == expected
    )
    slots_by_shard = defaultdict(list)
    shard_by_text = {}
    for shard, slot, *text_key in collect_sorted_rows(
        sharded_df, "shard", "slot", "text_crc32", "size"
    ):
        slots_by_shard[shard].append(slot)
        assert shard_by_text.setdefault(tuple(text_key), shard) == shard
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def relative_shard_loads(sharded_df) -> np.ndarray:
    """Return each shard's byte, token and row counts divided by their means across shards."""
    totals = sharded_df.groupBy("shard").agg(F.sum("size"), F.sum("tokens"), count("*"))
    totals = np.array(totals.collect())[:, 1:]
    return totals / totals.mean(axis=0)


def test_query_balances_bytes_tokens_and_rows(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert_valid_sharding(
        sharded_df,
        collect_sorted_rows(DOCUMENTS.read(spark, sample_dir), "doc_id", "text"),
    )
    assignments = set(collect_sorted_rows(sharded_df, "law", "shard", "grown_shard"))
    assert assignments == {("bytes", n, None) for n in range(8)}
    assert (
        np.abs(relative_shard_loads(sharded_df) - 1).max(axis=0) < [0.01, 0.02, 0.05]
    ).all()


def test_partitioned_assignment_balances_texts_with_different_bytes_per_token(spark):
    rng = random.Random(18)
    word_choices = ["a ", "a" * 30 + " "]
    rows = [
        (n, f"{n} " + rng.choice(word_choices) * rng.randrange(60)) for n in range(3000)
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows), 4, lane_groups=500)
    assert_valid_sharding(sharded_df, rows)
    assert np.abs(relative_shard_loads(sharded_df) - 1).max() < 0.02
    resharded_df = assign_shards(
        make_documents_df(spark, rows[::-1], partitions=1), 4, lane_groups=500
    )
    assert collect_sorted_rows(resharded_df) == collect_sorted_rows(sharded_df)


def test_large_duplicate_group_stays_in_one_shard_and_other_shards_are_balanced(
    spark, monkeypatch
):
    rng = random.Random(19)
    duplicate_text = generate_prose(rng, 30)
    rows = [
        (n, generate_prose(rng, rng.randrange(10, 50)) if n % 3 else duplicate_text)
        for n in range(2400)
    ]
    monkeypatch.setattr(arranging, "_BROADCAST_ROWS", 0)
    with overridden(spark, {TASK_ROWS_SETTING: "100"}):
        sharded_df = assign_shards(make_documents_df(spark, rows), 8)
    assert_valid_sharding(sharded_df, rows)
    *other_loads, max_load = sorted(relative_shard_loads(sharded_df)[:, 0])
    assert (
        len(other_loads) == 7
        and max_load > 2
        and other_loads[-1] / other_loads[0] < 1.03
    )


def test_assigns_group_to_bin_with_highest_dot_product():
    sizes = np.array([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]])
    assert assign_bins(sizes, capacity=sizes[[2, 0, 1]]).tolist() == [1, 2, 0]


def test_writes_edge_case_rows_to_assigned_shards_with_all_columns(spark, tmp_path):
    df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    sharded_df = assign_shards(df, 3)
    assert_valid_sharding(sharded_df, edge_case_rows())
    write_shards(df.withColumn("shard", lit("theirs")), f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert written_df.columns == [*df.columns, "shard"]
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        sharded_df, "doc_id", "shard"
    )
