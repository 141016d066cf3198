"""Streaming producer that publishes polls as messages as soon as they are logged."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nadirflow.analytics.polls import readings_to_publish
from nadirflow.jobs.publishing import publish_readings
from nadirflow.schemas import LOCATION_FIELD
from nadirflow.sources.topics import Topic
from nadirflow.streaming.runner import LIVE_TRIGGER, start_stream


def start_producer(
    polls_df: DataFrame,
    topic: Topic,
    checkpoint_dir: str,
    trigger: str = LIVE_TRIGGER,
    location_field: str = LOCATION_FIELD,
) -> StreamingQuery:
    """Publish a stream of polls with at-least-once delivery. The ingest job drops duplicates."""
    readings_df = readings_to_publish(polls_df, location_field)
    return start_stream(
        readings_df,
        lambda batch_df, _: publish_readings(batch_df, topic),
        checkpoint_dir,
        trigger,
    )
