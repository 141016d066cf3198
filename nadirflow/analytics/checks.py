"""Schedule of periodic checks over the last day, indexed from 0 in chronological order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
)

from nadirflow.constants import CHECK_INTERVAL_SECONDS, DAY
from nadirflow.functions.clock import MICROS_PER_SECOND, ceil_div


@dataclass(frozen=True)
class CheckSchedule:
    """A schedule of `count` checks, `interval` seconds apart, ending at `as_of`."""

    as_of: int
    interval: int = CHECK_INTERVAL_SECONDS
    count: int = DAY // CHECK_INTERVAL_SECONDS

    @property
    def first(self) -> int:
        """The time of the first check, in epoch seconds."""
        return self.as_of - self.interval * (self.count - 1)

    def first_from(self, epoch_seconds: Column) -> Column:
        """Return the index of the first check at or after `epoch_seconds`, or `count` if none."""
        check_index = ceil_div(epoch_seconds - self.first, self.interval)
        return greatest(least(check_index, lit(self.count)), lit(0)).cast("int")

    def unfold(self, changes: DataFrame, key: str) -> DataFrame:
        """Forward-fill each row from its `check` until the key's next row, adding `check_ts`."""
        next_check = lead("check", 1, self.count).over(
            Window.partitionBy(key).orderBy("check")
        )
        return (
            changes.withColumn("_last", next_check - 1)
            .withColumn("check", explode(sequence("check", "_last")))
            .withColumn(
                "check_ts", self.first + self.interval * col("check").cast("long")
            )
            .drop("_last")
        )


def ceil_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return ceil_div(unix_micros(timestamp_col), MICROS_PER_SECOND)
