"""Topic tests. Kafka requires a broker and the Spark connector, so its reads and writes are mocked."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming.listener import SourceProgress

from nadirflow.sources.tables import MESSAGES
from nadirflow.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.builders import append_file, make_dataframe, make_message
from tests.comparing import assert_tables_equal
from tests.metering import metered

# The broker addresses are placeholders.
TOPIC = KafkaTopic(
    "one.invalid:9092,two.invalid:9092", "telemetry", {"kafka.linger.ms": "50"}
)


def test_open_topic_resolves_kafka_and_folder_uris():
    assert open_topic(f"kafka://{TOPIC.servers}/fleet") == KafkaTopic(
        TOPIC.servers, "fleet"
    )
    assert open_topic("hdfs:///topics/telemetry") == FolderTopic(
        "hdfs:///topics/telemetry"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one.invalid:9092")


def test_kafka_stream_reads_envelopes_from_earliest_offset_with_batch_limit(spark):
    envelopes_df = make_dataframe(
        spark, MESSAGES, [make_message(7, b"value", partition=3)]
    )
    kafka_df = envelopes_df.toDF("partition", "offset", "timestamp", "key", "value")
    mock_spark = MagicMock(sparkContext=spark.sparkContext)
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = kafka_df.withColumn(
        "partition", kafka_df["partition"].cast("int")
    )
    assert_tables_equal(TOPIC.stream(mock_spark, batch_limit=500), envelopes_df)
    mock_spark.readStream.format.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": TOPIC.servers,
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= mock_options.call_args.kwargs.items()


def test_kafka_publish_sends_key_and_value_with_acks_all(spark, monkeypatch):
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(writer._df.first().asDict()),
    )
    TOPIC.publish(make_dataframe(spark, MESSAGES, [make_message(0, b"{}", key=b"42")]))
    expected = {"key": b"42", "value": b"{}", "topic": "telemetry"}
    assert (
        expected | {"kafka.acks": "all", "kafka.linger.ms": "50"}
    ).items() <= captured.items()


def test_kafka_backlog_sums_lag_across_partitions(spark):
    progress = SourceProgress.fromJson(
        {
            "description": "KafkaV2[Subscribe[telemetry]]",
            "startOffset": None,
            "endOffset": {"telemetry": {"0": 10, "1": 7}},
            "latestOffset": {"telemetry": {"0": 15, "1": 7, "2": 3}},
            "numInputRows": 17,
            "inputRowsPerSecond": 0.0,
            "processedRowsPerSecond": 8.5,
        }
    )
    assert TOPIC.backlog(spark).after(17, progress) == 8
    assert TOPIC.backlog(spark).after(17, None) is None


def test_folder_backlog_counts_each_file_once(spark, tmp_path):
    topic_dir = tmp_path / "a topic"
    backlog = FolderTopic(MESSAGES.path(topic_dir)).backlog(spark)
    append_file(
        topic_dir, MESSAGES, [make_message(offset, b"") for offset in range(500)]
    )
    assert backlog.after(100, None) == 400
    append_file(topic_dir, MESSAGES, [make_message(500, b"")])
    with metered(spark) as metrics:
        assert [backlog.after(100, None), backlog.after(501, None)] == [401, 0]
    assert metrics.rows_read == 1
