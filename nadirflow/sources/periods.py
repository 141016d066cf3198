"""Partitioning by validity period, so that point-in-time lookups scan few partitions.

Each row is assigned to the smallest aligned block of 1, 16 or 256 days that contains its whole
period, falling back to the unbounded block. A timestamp belongs to exactly one block of each size,
regardless of how long the history is.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from nadirflow.constants import DAY
from nadirflow.functions.clock import floor_div

_BLOCK_DAYS = (1, 16, 256)
_UNBOUNDED_BLOCK = "any"


def block_name(start_col: str, end_col: str) -> Column:
    """Return the block `<first day>_<days>` for an epoch-second period. A null end is unbounded."""
    candidates = []
    for block_days in _BLOCK_DAYS:
        start_block, end_block = (
            floor_div(column, block_days * DAY) for column in (start_col, end_col)
        )
        candidates.append(
            when(
                start_block == end_block,
                concat_ws("_", start_block * block_days, lit(block_days)),
            )
        )
    return coalesce(*candidates, lit(_UNBOUNDED_BLOCK))


def block_contains_any(block: str, epoch_days: Sequence[int]) -> bool:
    """Return whether the block contains any of `epoch_days`, which must be sorted ascending."""
    if block == _UNBOUNDED_BLOCK:
        return len(epoch_days) > 0
    first_day, block_days = map(int, block.split("_"))
    return bisect_left(epoch_days, first_day) < bisect_left(
        epoch_days, first_day + block_days
    )
