"""Arithmetic on epoch seconds. All functions use UTC, regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
)

from nadirflow.constants import DAY, HOUR

MICROS_PER_SECOND = 1_000_000


def floor_to(value: Column | str, width: Column | int) -> Column:
    """Round an integer towards negative infinity to a multiple of `width`."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers and round down, with full 64-bit precision."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers and round up."""
    return floor_div(value - 1, divisor) + 1


def utc_date(seconds: Column | str = "ts_unix") -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column | str = "ts_unix") -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return floor_div(pmod(seconds, lit(DAY)), HOUR).cast("int")


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as a string such as '2025-01-31 07:05:09'."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", seconds, epoch).cast("string")


def epoch_to_date(seconds: int) -> date:
    """Convert epoch seconds to a Python date in UTC."""
    return date(1970, 1, 1) + timedelta(days=seconds // DAY)


def is_in_dates(column: str, dates: Sequence[str]) -> Column:
    """Check whether a date column is in `dates`, given as strings to support years after 9999."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({literals})" if dates else "false")
