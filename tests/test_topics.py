"""Tests for message topics. No broker is available, so Kafka coverage stops at the connector."""

import json
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import timestamp_at, make_candle, make_df
from tests.comparison import assert_same_rows
from tickflow.operators.candles import candle_messages
from tickflow.schemas import CANDLE_SCHEMA, MESSAGE_SCHEMA
from tickflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)


def test_open_topic_resolves_kafka_url_or_folder_path(spark):
    assert open_topic(spark, "kafka://a:1,b:2/trades") == KafkaTopic(
        spark, "a:1,b:2", "trades"
    )
    assert open_topic(spark, "/data/trades/") == FolderTopic(spark, "/data/trades")
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic(spark, "kafka://a:1")


def test_kafka_stream_sets_starting_offsets_and_is_rate_limited_by_default():
    mock_spark = mock.MagicMock()
    mock_spark.sparkContext.defaultParallelism = 2
    trade_topic = KafkaTopic(mock_spark, "a:1", "trades")
    trade_topic.stream(paced=False)
    trade_topic.stream()
    trade_topic.stream_newest("unused")
    reader_options = [
        call.kwargs
        for call in mock_spark.readStream.format("kafka").options.call_args_list
    ]
    assert [options["startingOffsets"] for options in reader_options] == [
        "earliest",
        "earliest",
        "latest",
    ]
    assert ["maxOffsetsPerTrigger" in options for options in reader_options] == [
        False,
        True,
        True,
    ]
    assert {options["subscribe"] for options in reader_options} == {"trades"}


def test_messages_round_trip_through_kafka_connector_schema(spark):
    messages_df = make_df(
        spark,
        MESSAGE_SCHEMA,
        [(7, 2, timestamp_at(0), "ÉTÉ", "{}"), (7, 2, timestamp_at(0), None, None)],
    )
    binary_cols = {name: col(name).cast("binary") for name in ("key", "value")}
    metadata_cols = {
        "offset": lit(7),
        "partition": lit(2),
        "timestamp": lit(timestamp_at(0)),
    }
    assert_same_rows(
        from_kafka(to_kafka(messages_df).withColumns(binary_cols | metadata_cols)),
        messages_df,
    )


def test_candle_publish_is_idempotent_uses_utc_and_omits_missing_values(spark, topic):
    candles_df = make_df(
        spark,
        CANDLE_SCHEMA,
        [make_candle(0, float("nan"), volume=None, close_price=2.5)],
    )
    for _ in range(2):
        topic.publish(candle_messages(candles_df), "history")
    (message,) = topic.read().collect()
    assert message.msg_key == "AAA"
    assert json.loads(message.msg_value) == {
        "window_start": "2025-03-10T00:00:00.000Z",
        "window_end": "2025-03-10T00:01:00.000Z",
        "symbol": "AAA",
        "close_price": 2.5,
        "trade_count": 1,
    }
