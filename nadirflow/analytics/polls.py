"""Parse position service responses from the poll log, with fallback readings for failed polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from nadirflow.analytics.messages import READING_COLUMNS
from nadirflow.constants import (
    DAYLIGHT,
    HOUR,
    PLACEHOLDER_ALTITUDE_KM,
    PLACEHOLDER_VELOCITY_KMH,
)
from nadirflow.functions.clock import MICROS_PER_SECOND
from nadirflow.functions.orbit import nominal_longitude, nominal_reading, sun_visibility
from nadirflow.functions.strict_json import parse_finite_number, with_json_object
from nadirflow.operators.series import Series, differs_from_previous
from nadirflow.schemas import LOCATION_FIELD, service_response_schema
from nadirflow.sources.workspace import materialize

FIRST_ERROR_STATUS = 400

_FOLDER_TOPIC_PARTITIONS = 64
_POLL_SERIES = Series(
    ("vehicle_id",), ("polled_us", "poll_id"), HOUR * MICROS_PER_SECOND, can_crowd=True
)


def _succeeded() -> Column:
    return col("outcome") == "ok"


def with_parsed_response(
    polls: DataFrame, location_field: str = LOCATION_FIELD
) -> DataFrame:
    """Add each poll's `outcome` and, if it is 'ok', the parsed reading.

    A failed poll gets the first matching error: 'no_answer', 'http_error', 'bad_json',
    'bad_position' or 'bad_timestamp'. `location_field` is the response field that contains the
    coordinates. `polls` may be a streaming DataFrame.
    """
    location = col("json")[location_field]
    coordinates = {
        name: parse_finite_number(location[name]) for name in ("latitude", "longitude")
    }
    outcome = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") >= FIRST_ERROR_STATUS, "http_error")
        .when(col("json").isNull(), "bad_json")
        .when(col("latitude").isNull() | col("longitude").isNull(), "bad_position")
        .when(col("json.timestamp").isNull(), "bad_timestamp")
        .otherwise("ok")
    )
    reading = {
        "ts_unix": col("json.timestamp"),
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "altitude": PLACEHOLDER_ALTITUDE_KM,
        "velocity": PLACEHOLDER_VELOCITY_KMH,
        "visibility": DAYLIGHT,
    }
    body = when(col("http_status") < FIRST_ERROR_STATUS, col("response_body"))
    return (
        with_json_object(polls, body, service_response_schema(location_field))
        .withColumns(coordinates)
        .withColumn("outcome", outcome)
        .select(
            *polls.columns,
            col("vehicle_id").alias("id"),
            col("vehicle_name").alias("name"),
            "outcome",
            *(when(_succeeded(), value).alias(name) for name, value in reading.items()),
        )
    )


def with_reading(polls: DataFrame, location_field: str = LOCATION_FIELD) -> DataFrame:
    """Add the reading to publish for each poll, and its `source`: 'real' or 'model'.

    Failed polls fall back to the orbit model evaluated at the poll time.
    """
    poll_ts = unix_seconds("polled_at")
    nominal = nominal_reading(poll_ts)
    fallback = {
        "ts_unix": poll_ts,
        "latitude": nominal["latitude"],
        "longitude": nominal["longitude"],
        "altitude": nominal["altitude_km"],
        "velocity": nominal["velocity_kmh"],
        "visibility": sun_visibility(nominal_longitude(poll_ts), poll_ts),
    }
    return (
        with_parsed_response(polls, location_field)
        .withColumns({name: coalesce(name, value) for name, value in fallback.items()})
        .withColumn("source", when(_succeeded(), "real").otherwise("model"))
    )


def readings_to_publish(
    polls: DataFrame, location_field: str = LOCATION_FIELD
) -> DataFrame:
    """Return each poll's reading and `source` with message metadata for a folder topic.

    Messages are hash-partitioned by key and use poll_id as the offset and the poll time as the
    timestamp. This preserves poll order, and republishing only produces exact duplicates.
    """
    return with_reading(polls, location_field).select(
        pmod(xxhash64("id"), _FOLDER_TOPIC_PARTITIONS).alias("partition_id"),
        col("poll_id").alias("msg_offset"),
        col("polled_at").alias("broker_ts"),
        "source",
        *READING_COLUMNS,
    )


def normalized_polls(polls: DataFrame) -> DataFrame:
    """Return deduplicated polls as flat telemetry records with their outcomes."""
    reading_columns = (
        "ts_unix",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "visibility",
    )
    return (
        with_parsed_response(polls)
        .select("poll_id", "id", "name", "outcome", *reading_columns)
        .distinct()
    )


def outages(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls per vehicle, with the time the service recovered."""
    outcomes = with_parsed_response(polls).select(
        "vehicle_id",
        unix_micros("polled_at").alias("polled_us"),
        "poll_id",
        (~_succeeded()).alias("failed"),
        col("http_status").isNull().alias("timed_out"),
    )
    aggregations = {"timeouts": (count_if("timed_out"), F.sum)}
    outcomes = materialize(outcomes.distinct(), "poll_outcomes")
    runs = _POLL_SERIES.runs(
        outcomes,
        differs_from_previous("failed"),
        ["failed"],
        aggregations,
        skip=~col("failed"),
    )
    return runs.filter("first.failed").select(
        col("first.poll_id").alias("first_poll_id"),
        "vehicle_id",
        timestamp_micros("first.polled_us").alias("started_at"),
        timestamp_micros("last.polled_us").alias("ended_at"),
        col("points").alias("failures"),
        "timeouts",
        timestamp_micros("after.polled_us").alias("recovered_at"),
    )
