"""Publish messages to a topic from the poll log or from stored positions."""

from pyspark.sql import DataFrame

from nadirflow.analytics.messages import encode, positions_as_messages
from nadirflow.analytics.polls import readings_to_publish
from nadirflow.schemas import LOCATION_FIELD
from nadirflow.sources.topics import Topic


def publish_polls(
    polls: DataFrame, topic: Topic, location_field: str = LOCATION_FIELD
) -> None:
    """Publish one keyed JSON message per poll. Failed polls fall back to the orbit formula."""
    publish_readings(readings_to_publish(polls, location_field), topic)


def publish_readings(readings: DataFrame, topic: Topic) -> None:
    """Publish each distinct row as a keyed JSON message."""
    topic.publish(encode(readings.distinct()))


def republish_positions(positions: DataFrame, topic: Topic) -> None:
    """Replay stored positions as messages to a topic whose records have expired."""
    topic.publish(positions_as_messages(positions))
