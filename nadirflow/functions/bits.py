"""Bitmask sets of small integers that can be merged in a regular hash aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

WORD_BITS = 64


def bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `index` set."""
    return call_function("shiftleft", lit(1).cast("long"), index.cast("int"))


def bit_range_mask(start: Column, end: Column, width: int) -> Column:
    """Return a mask with bits [start, end) set, clamped to `width` bits. Requires `width` < 63."""

    def clamp(index: Column) -> Column:
        return greatest(least(index, lit(width)), lit(0))

    return bit_mask(clamp(end)) - bit_mask(clamp(start))


def count_bits(mask: Column) -> Column:
    """Count the set bits in the bitwise OR of a group's masks."""
    return zeroifnull(bit_count(bit_or(mask))).cast("long")


def count_distinct_small(value: Column) -> Column:
    """Return a group's exact distinct count for values from 0 to 63, without an extra shuffle."""
    return count_bits(bit_mask(value))


def set_bit_indexes(mask: Column) -> Column:
    """Return the indexes of the set bits in a mask, in ascending order."""
    indexes = sequence(lit(0), lit(WORD_BITS - 1))
    return F.filter(indexes, lambda index: bit_get(mask, index) == 1)


def sum_once_per_member(value: Column, member_mask: Column) -> Column:
    """Sum a group's 32-bit integers, counting rows with the same `member_mask` bit only once.

    Each bit position is aggregated into a mask of the members whose value has that bit set.
    Nulls are ignored.
    """
    weights = [*(2**index for index in range(31)), -(2**31)]
    bits = (bit_get(value.cast("int"), lit(index)) for index in range(32))
    terms = [
        count_bits(member_mask * bit) * weight for bit, weight in zip(bits, weights)
    ]
    while len(terms) > 1:
        terms = [left + right for left, right in zip(terms[::2], terms[1::2])]
    return terms[0]
