"""Sharding by vector bin packing, jointly balancing bytes, tokens and rows.

Documents with identical text form a group and share a shard. Each group is assigned to the shard
whose residual capacity has the highest dot product with the group's size (Panigrahy et al., 2011).
The few groups heavy enough to cause skew are assigned first. The rest are hash-partitioned into
bounded-size buckets (lanes), which fill their shares of the remaining capacity in parallel.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from nadirflow.llm.arranging import salted_lookup_join, with_group_index
from nadirflow.llm.words import WORD_PATTERN
from nadirflow.operators.groups import find_group_starts, map_groups
from nadirflow.sources.workspace import materialize

LANE_GROUPS = 4096

# Relative priority of each dimension when they cannot all be balanced.
_DIMENSION_WEIGHTS = {"size": 128.0, "tokens": 16.0, "rows": 1.0}
# A group is heavy if it exceeds 1/64 of a shard in any dimension, so there are fewer than
# 3 * 64 heavy groups per shard regardless of corpus size.
_HEAVY_SHARE = 1 / 64
_GROUPS_PER_SHARD_AND_PASS = 32


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    token_count: Column | None = None,
    lane_groups: int = LANE_GROUPS,
) -> DataFrame:
    """Return doc_id, text_digest, text_crc32, size, tokens, shard and slot for each row.

    `slot` is a contiguous index within the shard. `size` is the text's UTF-8 byte length plus one
    for a separator. `token_count` defaults to the word count; null counts are treated as 0 and null
    text as empty. Duplicate rows and rows with a null doc_id each get a slot, and ties go to the
    lower shard. A group or text larger than the target shard size is never split; the remaining
    data is balanced across the other shards. Other columns are ignored. Empty input produces an
    empty result.
    """
    sizes_df = _measure(documents, token_count)
    assigned_df = salted_lookup_join(
        sizes_df, _assign_group_shards(sizes_df, n_shards, lane_groups), "text_digest"
    )
    assigned_df = materialize(assigned_df, "sharded_documents")
    indexed_df = with_group_index(
        assigned_df, "shard", ["doc_id", "text_digest"], "slot"
    )
    return indexed_df.select(*sizes_df.columns, "shard", "slot")


def write_shards(
    documents: DataFrame, path: str, n_shards: int, token_count: Column | None = None
) -> None:
    """Write documents as Parquet to the new directory `path`, partitioned by shard (`shard=N`).

    Any existing `shard` column is replaced. Multiple tasks write to each shard.
    """
    shards = _assign_group_shards(
        _measure(documents, token_count), n_shards, LANE_GROUPS
    )
    keyed_df = documents.drop("shard").select(struct("*").alias("row"), _text_digest())
    assigned_df = salted_lookup_join(keyed_df, shards, "text_digest").select(
        "row.*", "shard"
    )
    assigned_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def assign_bins(
    sizes: np.ndarray, capacity: np.ndarray, n_passes: int = 1
) -> np.ndarray:
    """Assign each row of `sizes` to a bin, largest first, given `capacity[bin, dimension]`.

    With multiple passes, each packs a strided sample of the items and releases their share of the
    capacity. This leaves large items available to correct imbalances after small ones are packed.
    """
    weighted_sizes = sizes * list(_DIMENSION_WEIGHTS.values())
    sorted_indices = np.argsort(-weighted_sizes.sum(axis=1), kind="stable")
    bins = np.zeros(len(sizes), dtype=np.int32)
    residual = np.zeros_like(capacity)
    for items in (sorted_indices[start::n_passes] for start in range(n_passes)):
        residual += capacity * _safe_divide(sizes[items].sum(axis=0), sizes.sum(axis=0))
        for item in items:
            bins[item] = best_bin = (residual @ weighted_sizes[item]).argmax()
            residual[best_bin] -= sizes[item]
    return bins


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _text_digest() -> Column:
    return unhex(sha2(_text_bytes(), 256)).alias("text_digest")


def _measure(documents: DataFrame, token_count: Column | None) -> DataFrame:
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if token_count is None else token_count
    )
    sizes_df = documents.select(
        "doc_id",
        _text_digest(),
        crc32(_text_bytes()).alias("text_crc32"),
        (length(_text_bytes()).cast("long") + 1).alias("size"),
        coalesce(token_count.cast("long"), lit(0)).alias("tokens"),
    )
    return materialize(sizes_df, "document_sizes")


def _assign_group_shards(
    sizes_df: DataFrame, n_shards: int, lane_groups: int
) -> DataFrame:
    """Assign each text_digest a shard. Each dimension is normalized to a per-shard target of 1."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sum_exprs = [F.sum(name).alias(name) for name in _DIMENSION_WEIGHTS]
    groups = sizes_df.withColumn("rows", lit(1)).groupBy("text_digest").agg(*sum_exprs)
    groups = materialize(groups, "text_groups")
    n_groups, *totals = groups.agg(count("*"), *sum_exprs).first()
    targets = [max(total or 0, 1) / n_shards for total in totals]
    groups = groups.withColumns(
        {name: col(name) / target for name, target in zip(_DIMENSION_WEIGHTS, targets)}
    )
    is_heavy = greatest(*_DIMENSION_WEIGHTS) > _HEAVY_SHARE

    heavy_groups = sorted(
        groups.filter(is_heavy).select("text_digest", *_DIMENSION_WEIGHTS).collect()
    )
    heavy_sizes = np.array([sizes for _, *sizes in heavy_groups]).reshape(
        -1, len(_DIMENSION_WEIGHTS)
    )
    heavy_shards = assign_bins(
        heavy_sizes, np.ones((n_shards, len(_DIMENSION_WEIGHTS)))
    )
    loads = np.zeros((n_shards, len(_DIMENSION_WEIGHTS)))
    np.add.at(loads, heavy_shards, heavy_sizes)
    remaining_capacity = np.column_stack(
        [_water_fill_capacity(load) for load in loads.T]
    )
    shares = _safe_divide(remaining_capacity, remaining_capacity.sum(axis=0))
    groups_per_pass = n_shards * _GROUPS_PER_SHARD_AND_PASS

    def assign_lane_shards(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.column_stack([batch[name].to_numpy() for name in _DIMENSION_WEIGHTS])
        starts = find_group_starts(batch, ["lane"])
        shards = []
        for lane_id, lane_sizes in zip(
            batch["lane"].to_numpy()[starts], np.split(sizes, starts[1:])
        ):
            # Rotate the starting shard per lane so rounding errors don't accumulate.
            shard_order = np.roll(np.arange(n_shards, dtype=np.int32), -lane_id)
            n_passes = max(1, len(lane_sizes) // groups_per_pass)
            shards.append(
                shard_order[
                    assign_bins(
                        lane_sizes,
                        shares[shard_order] * lane_sizes.sum(axis=0),
                        n_passes,
                    )
                ]
            )
        return batch.select(["text_digest"]).append_column(
            "shard", pa.array(np.hstack(shards))
        )

    schema = "text_digest binary, shard int"
    lane = pmod(
        xxhash64("text_digest"),
        max(1, -(-n_groups // max(lane_groups, groups_per_pass))),
    )
    light_df = groups.filter(~is_heavy).withColumn("lane", lane)
    assigned_df = map_groups(
        light_df, ["lane"], ["text_digest"], assign_lane_shards, schema
    )
    digests = pa.array([group.text_digest for group in heavy_groups], pa.binary())
    heavy_assignments = pa.table([digests, heavy_shards], assigned_df.columns)
    assigned_df = assigned_df.union(
        sizes_df.sparkSession.createDataFrame(heavy_assignments, schema)
    )
    return materialize(assigned_df, "group_shards")


def _water_fill_capacity(loads: np.ndarray) -> np.ndarray:
    """Allocate remaining capacity across bins by water-filling, targeting a mean load of 1."""
    sorted_loads = np.sort(loads)
    remaining = max(len(loads) - loads.sum(), 0)
    level = ((remaining + np.cumsum(sorted_loads)) / np.arange(1, len(loads) + 1)).min()
    return np.maximum(level - loads, 0)
