"""Topic audits: duplicates, schema drift, late data, data loss and position table reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    pmod,
    posexplode,
    reverse,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from nadirflow.analytics.messages import (
    get_valid_readings,
    decode,
    message_key,
    record_key,
    to_positions,
)
from nadirflow.constants import FRESH_SECONDS, HOUR
from nadirflow.functions.bits import WORD_BITS, count_distinct_small
from nadirflow.functions.clock import MICROS_PER_SECOND, floor_div, utc_date
from nadirflow.functions.strict_json import (
    member_types,
    mask_json_values,
    with_json_object,
)
from nadirflow.operators.joins import broadcast_if_small, join_ranges
from nadirflow.operators.series import Series, change
from nadirflow.schemas import ARRIVAL_ORDER, TELEMETRY
from nadirflow.sources.workspace import checkpoint, materialize

_MEASUREMENT_COLUMNS = (
    "latitude",
    "longitude",
    "altitude_km",
    "velocity_kmh",
    "visibility",
)
_MESSAGE_ID_COLUMNS = ["partition_id", "msg_offset"]
_COMPATIBLE_JSON_TYPES = {
    StringType(): ["string"],
    LongType(): ["integer"],
    DoubleType(): ["integer", "decimal"],
}

_ARRIVAL_SERIES = Series(
    keys=("id",),
    order=("broker_us", *_MESSAGE_ID_COLUMNS),
    span=HOUR * MICROS_PER_SECOND,
    can_crowd=True,
)
_OFFSET_SERIES = Series(keys=("partition_id",), order=("msg_offset",), span=1 << 17)


def duplicate_readings(messages: DataFrame) -> DataFrame:
    """Return readings sent more than once. Multiple versions indicate conflicting duplicates."""
    readings = (
        get_valid_readings(decode(messages))
        .select("id", "ts_unix", *_MEASUREMENT_COLUMNS, *ARRIVAL_ORDER)
        .distinct()
    )
    versions = readings.groupBy("id", "ts_unix", *_MEASUREMENT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("broker_ts").alias("last_seen"),
    )
    return (
        versions.groupBy("id", "ts_unix")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("first"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(col("copies") > 1)
        .select(
            record_key().alias("record_id"),
            "copies",
            "versions",
            col("first.partition_id").alias("kept_partition"),
            col("first.msg_offset").alias("kept_offset"),
            col("first.broker_ts").alias("first_seen"),
            "last_seen",
        )
    )


def _count_distinct_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Count distinct messages per group. Offsets are dense, so they are shuffled as 64-bit masks."""
    return (
        messages.groupBy(*keys, "partition_id", floor_div("msg_offset", WORD_BITS))
        .agg(count_distinct_small(pmod("msg_offset", lit(WORD_BITS))).alias("messages"))
        .groupBy(*keys)
        .agg(F.sum("messages").alias("messages"))
    )


def field_usage(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level field and JSON type.

    Messages are first grouped by shape (their JSON with values masked), so only the few distinct
    shapes need to be parsed.
    """
    shapes = messages.withColumns(
        {
            "arrival_date": utc_date(unix_seconds("broker_ts")),
            "shape": mask_json_values(col("msg_value")),
        }
    )
    shapes = _count_distinct_messages(shapes, "arrival_date", "shape")
    members = when(col("json").isNotNull(), member_types(col("shape")))
    # If an object has duplicate keys, keep the last occurrence.
    is_last = (
        array_position(col("members.name"), col("member.name")) == col("index") + 1
    )
    usage = (
        with_json_object(shapes, col("shape"), StructType())
        .withColumn("members", reverse(members))
        .select("*", posexplode("members").alias("index", "member"))
        .filter(is_last)
        .groupBy(
            "arrival_date", col("member.name").alias("field_name"), "member.json_type"
        )
        .agg(F.sum("messages").alias("messages"))
    )
    return usage.withColumn("expected", _matches_schema())


def _matches_schema() -> Column:
    matches = lit(False)
    for field in TELEMETRY.fields:
        is_compatible = col("json_type").isin(_COMPATIBLE_JSON_TYPES[field.dataType])
        matches |= (col("field_name") == field.name) & is_compatible
    return matches


def lateness(messages: DataFrame) -> DataFrame:
    """Return out-of-order message counts and the maximum lateness for each vehicle."""
    arrivals = get_valid_readings(decode(messages)).select(
        "id",
        unix_micros("broker_ts").alias("broker_us"),
        *_MESSAGE_ID_COLUMNS,
        "ts_unix",
    )
    arrivals = materialize(arrivals.distinct(), "arrivals")
    lateness_seconds = col("newest") - col("ts_unix")
    return (
        _ARRIVAL_SERIES.with_running_max(arrivals, "newest", col("ts_unix"))
        .groupBy("id")
        .agg(
            count("*").alias("messages"),
            count_if(lateness_seconds > 0).alias("late_messages"),
            count_if(lateness_seconds >= FRESH_SECONDS).alias("stale_messages"),
            F.max(lateness_seconds).alias("max_lateness_seconds"),
        )
    )


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset gaps between consecutive messages in each partition."""
    offsets = messages.select(*_MESSAGE_ID_COLUMNS, "broker_ts").distinct()
    return (
        _OFFSET_SERIES.with_neighbours(offsets, ["broker_ts"])
        .filter(change("msg_offset") > 1)
        .select(
            "partition_id",
            (col("prev_msg_offset") + 1).alias("first_missing"),
            (col("msg_offset") - 1).alias("last_missing"),
            (change("msg_offset") - 1).alias("missing_count"),
            col("prev_broker_ts").alias("before_ts"),
            col("broker_ts").alias("after_ts"),
        )
    )


def heavy_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Return hot keys that account for at least `share` of all keyed messages.

    Computing the total requires deduplication, after which exact counts cost no more than an
    approximate sketch.
    """
    counts = _count_distinct_messages(
        messages.filter(col("msg_key").isNotNull()), "msg_key"
    )
    counts = checkpoint(counts)
    total = counts.agg(F.sum("messages")).scalar()
    return counts.filter(col("messages") / total >= share).select(
        lower(F.hex("msg_key")).alias("key_hex"),
        col("messages").alias("estimated_messages"),
        total.alias("keyed_messages"),
    )


def key_routing(messages: DataFrame) -> DataFrame:
    """Count each vehicle's missing keys, keys that don't match its id, and partitions used.

    A topic guarantees ordering only within a partition, and the key determines the partition.
    These counts therefore identify producers whose readings can arrive out of order.
    """
    key = col("msg_key")
    key_error = when(key.isNull(), "missing").when(key != message_key(), "wrong")
    valid_messages = (
        decode(messages).filter(col("reason").isNull()).withColumn("fault", key_error)
    )

    def count_key_errors(error_type: str) -> Column:
        return F.sum(when(col("fault") == error_type, col("messages")).otherwise(0))

    return (
        _count_distinct_messages(
            valid_messages.withColumn("route", col("partition_id")),
            "id",
            "fault",
            "route",
        )
        .groupBy("id")
        .agg(
            F.sum("messages").alias("messages"),
            count_key_errors("missing").alias("missing_keys"),
            count_key_errors("wrong").alias("wrong_keys"),
            count_distinct("route").alias("partitions"),
        )
    )


def reconcile(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Count matching, mismatched, topic-only and table-only records per day."""

    def prepare_for_join(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "record_id",
            col("ts_unix").alias(f"{alias}_ts"),
            struct(*_MEASUREMENT_COLUMNS).alias(alias),
        )

    sent, stored = col("sent"), col("stored")
    return (
        prepare_for_join(to_positions(get_valid_readings(decode(messages))), "sent")
        .join(prepare_for_join(positions, "stored"), "record_id", "full")
        .groupBy(utc_date(coalesce("stored_ts", "sent_ts")).alias("event_date"))
        .agg(
            count_if(sent == stored).alias("same_keys"),
            count_if(sent != stored).alias("differing_keys"),
            count_if(stored.isNull()).alias("topic_only_keys"),
            count_if(sent.isNull()).alias("table_only_keys"),
        )
    )


def lost_positions(
    messages: DataFrame, attempts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return positions missing from the table because every write attempt for their batch failed.

    `attempt_id` is the first attempt whose offset range included the message. Lost messages are
    identified from offsets alone, so only those messages are fetched and parsed.
    """
    ranges = attempts.withColumnsRenamed({"start_offset": "start", "end_offset": "end"})
    succeeded = col("outcome").eqNullSafe("ok")
    first_attempt = F.min("attempt_id").alias("attempt_id")

    def join_attempts(offsets: DataFrame, condition: Column) -> DataFrame:
        return join_ranges(
            offsets,
            ranges.filter(condition),
            "partition_id",
            "msg_offset",
            first_attempt,
        )

    failed_offsets = join_attempts(
        messages.select(*_MESSAGE_ID_COLUMNS).distinct(), ~succeeded
    )
    failed_offsets = checkpoint(
        failed_offsets.groupBy(*_MESSAGE_ID_COLUMNS).agg(first_attempt)
    )
    written_offsets = join_attempts(
        failed_offsets.select(*_MESSAGE_ID_COLUMNS), succeeded
    )
    lost_offsets = checkpoint(
        failed_offsets.join(written_offsets, _MESSAGE_ID_COLUMNS, "left_anti")
    )

    readings = get_valid_readings(
        decode(messages.join(broadcast_if_small(lost_offsets), _MESSAGE_ID_COLUMNS))
    )
    candidates = checkpoint(to_positions(readings).drop(*ARRIVAL_ORDER))
    candidate_keys = broadcast_if_small(candidates.select("record_id"))
    existing_keys = positions.select("record_id").join(
        candidate_keys, "record_id", "left_semi"
    )
    return candidates.join(existing_keys, "record_id", "left_anti")
