"""Distributed aggregation of DataFrame rows into a single fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_SIZE = 2048
_SCHEMA = "block long, sums binary"


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(-1, width)


def sum_over_partitions(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add each partition's batches to a zeroed array with `accumulate`, then sum the arrays.

    The partial arrays are split into blocks and reduced in a shuffle, so the driver collects only
    one array regardless of the number of tasks.
    """
    size = int(np.prod(shape))
    n_blocks = -(-size // _BLOCK_SIZE)

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if blocks:
            sums = [block.tobytes() for block in blocks.values()]
            yield pa.record_batch({"block": list(blocks), "sums": sums})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros((n_blocks, _BLOCK_SIZE))
        for batch in batches:
            accumulate(batch, blocks.reshape(-1)[:size].reshape(shape))
        return serialize_blocks(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
                blocks[block_id] = blocks.get(block_id, 0.0) + np.frombuffer(
                    sums.as_py()
                )
        return serialize_blocks(blocks)

    partial_sums = df.mapInArrow(sum_partition, _SCHEMA)
    total = np.zeros((n_blocks, _BLOCK_SIZE))
    for block_id, sums in (
        partial_sums.repartition("block").mapInArrow(sum_blocks, _SCHEMA).collect()
    ):
        total[block_id] = np.frombuffer(sums)
    return total.reshape(-1)[:size].reshape(shape)
