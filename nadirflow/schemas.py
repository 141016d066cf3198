"""Explicit schemas for tables and JSON payloads. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def service_response_schema(location_field: str) -> StructType:
    """Build the position service response schema. Coordinates may arrive as numbers or strings."""
    location_schema = _struct(latitude=StringType(), longitude=StringType())
    return _struct(**{location_field: location_schema}, timestamp=LongType())


# Default name of the response field that holds the coordinates; a service may use another.
LOCATION_FIELD = "position"

# The JSON value of a topic message.
TELEMETRY = _struct(
    name=StringType(),
    id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    altitude=DoubleType(),
    velocity=DoubleType(),
    timestamp=LongType(),
    visibility=StringType(),
)

# A raw topic record. Delivery is at-least-once: rows sharing a partition and offset are duplicates.
ENVELOPE = _struct(
    partition_id=LongType(),
    msg_offset=LongType(),
    broker_ts=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# A stored reading. record_id is the primary key and ts_unix is required.
POSITION = _struct(
    record_id=StringType(),
    id=LongType(),
    ts_unix=LongType(),
    ts_utc=TimestampType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    altitude_km=DoubleType(),
    velocity_kmh=DoubleType(),
    visibility=StringType(),
    ingested_at=TimestampType(),
)

POLL = _struct(
    poll_id=LongType(),
    vehicle_id=LongType(),
    vehicle_name=StringType(),
    polled_at=TimestampType(),
    http_status=IntegerType(),
    elapsed_ms=IntegerType(),
    response_body=StringType(),
)

BATCH_ATTEMPT = _struct(
    attempt_id=LongType(),
    run_id=StringType(),
    partition_id=LongType(),
    batch_no=LongType(),
    start_offset=LongType(),
    end_offset=LongType(),
    started_at=TimestampType(),
    duration_ms=LongType(),
    outcome=StringType(),
    rows_written=LongType(),
    error_text=StringType(),
)

REVIEW = _struct(
    review_id=LongType(),
    record_id=StringType(),
    reviewer=StringType(),
    reviewed_at=TimestampType(),
    is_anomaly=BooleanType(),
)

REGION_BAND = _struct(
    band_id=LongType(),
    lat_min=DoubleType(),
    lat_max=DoubleType(),
    lon_min=DoubleType(),
    lon_max=DoubleType(),
    region_name=StringType(),
)

GROUND_SITE = _struct(
    site_id=LongType(),
    site_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

POSITION_COLUMNS = tuple(POSITION.names)

# Sort order for deduplication: the first message for each reading is kept.
ARRIVAL_ORDER = ("broker_ts", "partition_id", "msg_offset")
