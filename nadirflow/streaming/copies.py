"""Bitmask-based stream deduplication, so redelivered rows are counted only once.

Rows are identified by a sequence number, and 64 consecutive numbers share a bitmask. Setting a bit
is idempotent, so each task deduplicates before the shuffle and no input rows are kept in state.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    explode,
    pmod,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.types import StructType

from nadirflow.functions.bits import (
    WORD_BITS,
    bit_mask,
    count_bits,
    set_bit_indexes,
    sum_once_per_member,
)
from nadirflow.functions.clock import floor_div, floor_to
from nadirflow.sources.workspace import cached, checkpoint
from nadirflow.streaming.runner import LiveTable, Sink


class SeenReadings:
    """Tracks the epoch seconds at which each vehicle has reported, in a table of bitmasks."""

    _KEYS = ("id", "first_second")

    def __init__(self, spark: SparkSession, sink: Sink):
        schema = StructType.fromDDL("id long, first_second long, mask long")
        self._table = sink.table(
            spark, "seen_readings", schema, self._KEYS, ("first_second",) * 2
        )

    def add(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's (id, ts_unix) pairs in one scan and return the distinct new ones."""
        first_second = floor_to("ts_unix", WORD_BITS).alias("first_second")
        mask = bit_or(bit_mask(pmod("ts_unix", WORD_BITS))).alias("mask")
        masks = checkpoint(readings_df.groupBy("id", first_second).agg(mask))
        prev_masks = self._table.matching(masks, self._KEYS, batch_id - 1)
        masks = masks.join(
            prev_masks.withColumnRenamed("mask", "before"), list(self._KEYS), "left"
        )
        seen_bits = zeroifnull("before")
        masks = masks.withColumn("new", col("mask").bitwiseAND(bitwise_not(seen_bits)))
        updates_df = masks.filter("new != 0").withColumn(
            "mask", seen_bits.bitwiseOR(col("new"))
        )
        updates_df = checkpoint(updates_df)
        self._table.upsert(updates_df, batch_id)
        seconds_df = updates_df.withColumn(
            "second", explode(set_bit_indexes(col("new")))
        )
        return seconds_df.select(
            "id", (col("first_second") + col("second")).alias("ts_unix")
        )


def maintain_minute_totals(
    stream_df: DataFrame,
    sink: Sink,
    name: str,
    keys: Sequence[str],
    time: str,
    serial: str,
    counts: Mapping[str, Column],
    sums: Mapping[str, Column],
    figures: Sequence[Column | str],
    on_change: Callable[[DataFrame, int], None] | None = None,
) -> LiveTable:
    """Maintain a table of the metrics in `figures`, grouped by `keys` and `minute_start` of `time`.

    Metrics are derived from aggregates over deduplicated rows: conditional `counts`, and `sums` of
    32-bit integers. Rows with the same keys and sequence number (`serial`) must be duplicates.
    State holds a fixed number of bitmasks per block of sequence numbers. Block totals are upserted
    into `<name>_blocks`, from which the minutes affected by each batch are re-aggregated.
    """
    spark = stream_df.sparkSession
    group_cols = [*keys, "minute_start"]
    row_bit = bit_mask(pmod(serial, WORD_BITS))
    aggs = {
        alias: count_bits(when(condition, row_bit))
        for alias, condition in counts.items()
    }
    aggs |= {
        alias: sum_once_per_member(value, row_bit) for alias, value in sums.items()
    }
    blocks = (
        sink.watermarked(stream_df, time)
        .groupBy(
            *keys, window(time, "1 minute"), floor_div(serial, WORD_BITS).alias("block")
        )
        .agg(*(agg_expr.alias(alias) for alias, agg_expr in aggs.items()))
        .select(
            *keys, unix_seconds("window.start").alias("minute_start"), "block", *aggs
        )
    )

    def sum_by_minute(df: DataFrame) -> DataFrame:
        summed_df = df.groupBy(*group_cols).agg(
            *(F.sum(alias).alias(alias) for alias in aggs)
        )
        return summed_df.select(*group_cols, *figures)

    period = ("minute_start",) * 2
    block_table = sink.table(
        spark, f"{name}_blocks", blocks.schema, [*group_cols, "block"], period
    )
    totals_table = sink.table(spark, name, sum_by_minute(blocks).schema, group_cols)

    def upsert_totals(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df) as affected_blocks:
            block_table.upsert(updates_df, batch_id)
            if batch_id > 0:
                affected_blocks = block_table.matching(updates_df, group_cols)
            with cached(sum_by_minute(affected_blocks)) as totals_df:
                totals_table.upsert(totals_df, batch_id)
                if on_change:
                    on_change(totals_df, batch_id)

    return LiveTable(sink.start(blocks, upsert_totals), totals_table.read)
