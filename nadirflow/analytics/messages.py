"""From raw topic messages to positions and back. The row-wise steps also work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    octet_length,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from nadirflow.constants import VALID_EPOCH_RANGE
from nadirflow.functions.strict_json import with_json_object
from nadirflow.operators.selection import first_per_group, filter_identified
from nadirflow.schemas import ARRIVAL_ORDER, ENVELOPE, POSITION_COLUMNS, TELEMETRY

# A reading is a message's eight fields, with its timestamp under the name ts_unix.
READING_COLUMNS = tuple(
    "ts_unix" if name == "timestamp" else name for name in TELEMETRY.names
)

_FIELD_TO_COLUMN = {"altitude": "altitude_km", "velocity": "velocity_kmh"}


def decode(messages: DataFrame) -> DataFrame:
    """Add the reading, `is_object`, and `reason`: why the message can't be stored, else null.

    Only a missing key rejects a message. Any other unfit field is just null.
    """
    is_object = col("json").isNotNull()
    storable = col("json.timestamp").between(*VALID_EPOCH_RANGE)
    reason = (
        when(value_bytes() == 0, "empty")
        .when(~is_object, "not_json_object")
        .when(col("json.id").isNull(), "bad_id")
        .when(~storable.eqNullSafe(True), "bad_timestamp")
    )
    fields = zip(TELEMETRY.names, READING_COLUMNS)
    return with_json_object(messages, col("msg_value"), TELEMETRY).select(
        *messages.columns,
        is_object.alias("is_object"),
        *(col("json")[field].alias(column) for field, column in fields),
        reason.alias("reason"),
    )


def decode_and_prune(messages: DataFrame) -> DataFrame:
    """`decode`, keeping raw bytes only for rejected messages, so that the result caches small."""
    is_rejected = col("reason").isNotNull()
    raw = {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
    return decode(messages).withColumns(raw)


def value_bytes() -> Column:
    """The size of a message's value; 0 for null."""
    return coalesce(octet_length("msg_value"), lit(0)).cast("long")


def message_key() -> Column:
    """The key under which a reading is published: its vehicle's id as UTF-8 digits."""
    return col("id").cast("string").cast("binary")


def record_key() -> Column:
    """The primary key of a reading: its vehicle and second, like '42_1700000000'."""
    return concat(col("id").cast("string"), lit("_"), col("ts_unix").cast("string"))


def get_valid_readings(decoded: DataFrame) -> DataFrame:
    """The storable readings of decoded messages, with the position table's column names."""
    readings = decoded.filter(col("reason").isNull())
    return readings.drop(
        "msg_key", "msg_value", "is_object", "reason"
    ).withColumnsRenamed(_FIELD_TO_COLUMN)


def rejected(decoded: DataFrame) -> DataFrame:
    """Each message that can't be stored, once, raw and with its reason."""
    return (
        decoded.filter(col("reason").isNotNull())
        .select(*ENVELOPE.names, "reason")
        .distinct()
    )


def to_positions(readings: DataFrame) -> DataFrame:
    """One position per vehicle and second, from the first of the accepted readings to arrive.

    The ten position columns come first; the arrival columns and any others follow. The rows are
    partitioned by record_id, so a join on it needs no further shuffle.
    """
    keyed = readings.drop("name").withColumn("record_id", record_key())
    first = first_per_group(keyed, ["record_id"], ARRIVAL_ORDER)
    others = [name for name in first.columns if name not in POSITION_COLUMNS]
    times = {"ts_utc": timestamp_seconds("ts_unix"), "ingested_at": current_timestamp()}
    return first.withColumns(times).select(*POSITION_COLUMNS, *others)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message once, with whatever fields are readable."""
    columns = ("partition_id", "msg_offset", "is_object", *READING_COLUMNS)
    return decode(messages).select(*columns).distinct()


def encode(readings: DataFrame) -> DataFrame:
    """Replace a reading's columns by `msg_key` and `msg_value`. Null fields are left out."""
    fields = (
        col(column).alias(field)
        for field, column in zip(TELEMETRY.names, READING_COLUMNS)
    )
    message = {
        "msg_key": message_key(),
        "msg_value": to_json(struct(*fields)).cast("binary"),
    }
    return readings.withColumns(message).drop(*READING_COLUMNS)


def positions_as_messages(positions: DataFrame) -> DataFrame:
    """The message, as record_id, msg_key and msg_value, that each identified position came from."""
    readings = filter_identified(positions).withColumn("name", lit(None).cast("string"))
    renamed = readings.withColumnsRenamed(
        {stored: sent for sent, stored in _FIELD_TO_COLUMN.items()}
    )
    return encode(renamed.select("record_id", *READING_COLUMNS))
