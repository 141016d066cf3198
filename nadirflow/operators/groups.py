"""Batch many small groups together for vectorized processing in NumPy.

`applyInArrow` calls Python once per group, and that overhead far exceeds the cost of processing a
group of a few dozen rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BATCH_ROWS = 50_000


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    batch_size: int = _BATCH_ROWS,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by `keys`, then `order_by`.

    Keys must not be null, and the caller must ensure that each group fits in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, rows_since_flush = [], 0
        for batch in batches:
            buffer.append(batch)
            rows_since_flush += batch.num_rows
            if rows_since_flush >= batch_size:
                combined = pa.concat_batches(buffer)
                last_group_start = int(find_group_starts(combined, keys)[-1])
                if last_group_start:
                    yield func(combined[:last_group_start])
                buffer, rows_since_flush = [combined[last_group_start:]], 0
        if any(batch.num_rows for batch in buffer):
            yield func(pa.concat_batches(buffer))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(process_partition, schema)


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a sorted, non-empty batch."""
    is_start = np.zeros(batch.num_rows, dtype=bool)
    is_start[0] = True
    for values in (field for key in keys for field in _flatten_fields(batch[key])):
        is_start[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_start)


def _flatten_fields(column: pa.Array) -> list[pa.Array]:
    if not pa.types.is_struct(column.type):
        return [column]
    return [field for child in column.flatten() for field in _flatten_fields(child)]
