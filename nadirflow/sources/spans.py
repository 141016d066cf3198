"""Time ranges covered by a batch, used to prune reads from large tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, when

from nadirflow.constants import DAY, HOUR
from nadirflow.functions.clock import floor_div, utc_date

_MAX_RANGES = 16


@dataclass(frozen=True)
class TimeSpans:
    """A small set of inclusive epoch-second ranges and their relevant epoch days, sorted ascending.

    When computed from a DataFrame, it also holds the timestamped row count and the UTC dates.
    """

    ranges: list[tuple[int, int]]
    days: Sequence[int]
    dates: Sequence[str] = ()
    rows: int = 0
    untimed_rows: int = 0

    @classmethod
    def between(cls, start: int, end: int) -> Self:
        """Create a single range from `start` to `end` in epoch seconds, inclusive."""
        return cls([(start, end)], range(start // DAY, end // DAY + 1))

    @classmethod
    def of(cls, df: DataFrame, ts_col: Column | str = "ts_unix") -> Self:
        """Compute the spans of `ts_col` (epoch seconds), excluding the largest gaps between hours.

        A single task reduces the hourly aggregates, so only the days and those gaps are collected.
        """
        hourly_df = df.groupBy(floor_div(ts_col, HOUR)).agg(
            F.min(ts_col).alias("low"),
            F.max(ts_col).alias("high"),
            count("*").alias("rows"),
        )
        summary_df = hourly_df.coalesce(1).selectExpr(
            "sort_array(collect_list(low)) AS lows",
            "sort_array(collect_list(high)) AS highs",
            f"sort_array(collect_set((low - pmod(low, {DAY})) div {DAY})) AS days",
            "zeroifnull(sum(rows) FILTER (WHERE low IS NOT NULL)) AS timed",
            "zeroifnull(sum(rows) FILTER (WHERE low IS NULL)) AS untimed",
        )
        gaps_expr = (
            "zip_with(highs, slice(lows, 2, size(lows)), (a, b) -> struct(b - a, a, b))"
        )
        min_ts, max_ts, largest_gaps, *stats = summary_df.selectExpr(
            "array_min(lows)",
            "array_max(highs)",
            f"slice(sort_array({gaps_expr}, false), 1, {_MAX_RANGES - 1})",
            "days",
            "transform(days, day -> string(date_from_unix_date(int(day))))",
            "timed",
            "untimed",
        ).collect()[0]
        gap_bounds = (
            bound
            for width, *bounds in largest_gaps
            if width is not None
            for bound in bounds
        )
        bounds = [] if min_ts is None else sorted([min_ts, *gap_bounds, max_ts])
        return cls(list(zip(bounds[::2], bounds[1::2])), *stats)

    @classmethod
    def of_either(
        cls, df: DataFrame, ts_col: Column, fallback_col: Column
    ) -> tuple[Self, Self]:
        """Compute spans for `ts_col` and, where it is null, for `fallback_col` in a single pass.

        The fallback spans hold only dates and a single range, so task retries can't distort them.
        """
        fallback_ts = when(ts_col.isNull(), fallback_col)
        observation = Observation()
        timestamps_df = df.select(
            ts_col, fallback_ts, utc_date(fallback_ts).cast("string")
        )
        timestamps_df = timestamps_df.toDF("second", "other", "date").observe(
            observation, F.min("other"), F.max("other"), collect_set("date")
        )
        spans = cls.of(timestamps_df, "second")
        min_ts, max_ts, dates = (
            observation.get.values() if spans.untimed_rows else (None, None, [])
        )
        return spans, (
            replace(cls.between(min_ts, max_ts), dates=sorted(dates))
            if dates
            else cls([], [])
        )

    def meet(self, start_col: str, end_col: str) -> Column:
        """Return a pushdown predicate for periods overlapping any range. Null means unbounded."""
        predicates = (
            f"(({start_col} IS NULL OR {start_col} <= {end}) AND ({end_col} IS NULL OR {end_col} >= {start}))"
            for start, end in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")

    def hold(self, ts_col: str, as_timestamp: bool = False) -> Column:
        """Return a predicate for `ts_col` within any range, suitable for Parquet pushdown."""
        cast_func = "timestamp_seconds" if as_timestamp else "bigint"
        predicates = (
            f"({ts_col} >= {cast_func}({start}) AND {ts_col} < {cast_func}({end + 1}))"
            for start, end in self.ranges
        )
        return expr(" OR ".join(predicates) or "false")


def compute_balanced_boundaries(
    rows_per_hour: Mapping[int, int], max_partitions: int
) -> list[int]:
    """Return the hours that split the rows into at most `max_partitions` ranges of similar size."""
    total_rows = sum(rows_per_hour.values())
    cumulative_rows = 0
    boundaries = []
    for hour, row_count in sorted(rows_per_hour.items()):
        if cumulative_rows * max_partitions >= total_rows * (len(boundaries) + 1):
            boundaries.append(hour)
        cumulative_rows += row_count
    return boundaries
