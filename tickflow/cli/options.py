"""Shared CLI options and how each is parsed and resolved to a command argument."""

import os
from argparse import Namespace
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.functions.clock import DAY, HOUR, MINUTE, SECOND
from tickflow.operators.candles import decode_candle_updates
from tickflow.plans.catalog import MODELS, QUERIES
from tickflow.schemas import Schema
from tickflow.sources.datasets import read_files, stream_files
from tickflow.sources.topics import Topic, open_topic
from tickflow.storage.database import CandleDatabase
from tickflow.storage.store import Store
from tickflow.streaming.runner import AVAILABLE_NOW, Trigger

PERIODS = {"hour": HOUR, "day": DAY}

# JDBC properties are read from environment variables to keep credentials out of ``ps`` output.
_DATABASE_ENV_VARS = {
    "user": "TICKFLOW_DB_USER",
    "password": "TICKFLOW_DB_PASSWORD",
    "driver": "TICKFLOW_DB_DRIVER",
}
_TOPIC_HELP = "kafka://servers/name or a folder"

OptionResolver = Callable[[SparkSession, Any, Namespace], Any]


@dataclass(frozen=True)
class Option:
    """A CLI option.

    ``parse`` validates the raw string before Spark starts; ``open`` then resolves the parsed value
    to the argument passed to the command.
    """

    help: str
    parse: Callable[[str], Any] = str
    open: OptionResolver = lambda spark, value, given: value


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return float(text) * SECOND


def minutes(text: str) -> timedelta:
    """Parse a duration in minutes."""
    return float(text) * MINUTE


def days(text: str) -> timedelta:
    """Parse a duration in days."""
    return float(text) * DAY


def trigger(text: str) -> Trigger:
    """Parse a trigger interval in seconds, or ``backlog`` for an available-now trigger."""
    return AVAILABLE_NOW if text == "backlog" else seconds(text)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _make_choice_parser(names: Collection[str]) -> Callable[[str], str]:
    def name(text: str) -> str:
        if text not in names:
            raise ValueError(text)
        return text

    return name


def _table(schema: Schema) -> OptionResolver:
    return lambda spark, path, given: read_files(spark, path, schema)


def _make_file_stream_resolver(schema: Schema) -> OptionResolver:
    return lambda spark, path, given: stream_files(spark, path, schema, paced=True)


def _resolve_topic(spark: SparkSession, location: str, given: Namespace) -> Topic:
    return open_topic(spark, location)


def _store(spark: SparkSession, root: str, given: Namespace) -> Store:
    return Store(spark, root, PERIODS[given.partition_by])


def _resolve_candle_stream(
    spark: SparkSession, location: str, given: Namespace
) -> DataFrame:
    return decode_candle_updates(open_topic(spark, location).stream())


def _resolve_database(
    spark: SparkSession, url: str, given: Namespace
) -> CandleDatabase:
    properties = {
        key: os.environ.get(env_var) for key, env_var in _DATABASE_ENV_VARS.items()
    }
    return CandleDatabase(
        spark,
        url,
        properties={key: value for key, value in properties.items() if value},
    )


OPTIONS = {
    "frames": Option(
        "Parquet folder of exchange frames",
        open=_make_file_stream_resolver(schemas.FRAME_SCHEMA),
    ),
    "polls": Option(
        "Parquet folder of vendor responses",
        open=_make_file_stream_resolver(schemas.POLL_SCHEMA),
    ),
    "posts": Option(
        "Parquet folder of forum posts",
        open=_make_file_stream_resolver(schemas.POST_SCHEMA),
    ),
    "source": Option(f"the trade topic: {_TOPIC_HELP}", open=_resolve_topic),
    "candle_topic": Option(
        f"the candle job's topic: {_TOPIC_HELP}", open=_resolve_candle_stream
    ),
    "markets": Option(
        "Parquet table of the listed symbols", open=_table(schemas.MARKET_SCHEMA)
    ),
    "trades": Option(
        "Parquet table of archived trades", open=_table(schemas.TRADE_SCHEMA)
    ),
    "updates": Option(
        "Parquet table of staged candles", open=_table(schemas.CANDLE_UPDATE_SCHEMA)
    ),
    "store": Option("root folder of the tables", open=_store),
    "publish": Option(f"the topic to publish to: {_TOPIC_HELP}", open=_resolve_topic),
    "database": Option(
        "JDBC URL of a database for the candles", open=_resolve_database
    ),
    "checkpoint": Option("folder in which this job keeps its progress"),
    "trigger": Option(
        "seconds between batches, or 'backlog' to catch up and stop", trigger
    ),
    "watermark": Option("seconds that a window waits for late trades", seconds),
    "max_lead": Option(
        "seconds after its message beyond which a trade is refused", seconds
    ),
    "drift": Option(
        "minutes that a partition may fall behind and still be measured", minutes
    ),
    "from_newest": Option(
        "on the first start, skip the messages that are already there"
    ),
    "deduplicate": Option("count a trade once however often it is delivered"),
    "threshold": Option(
        "standard deviations above which a volume is an anomaly", float
    ),
    "now": Option("ISO 8601 time to run as of, instead of the clock", moment),
    "start_offset": Option("minutes before now at which the refresh starts", minutes),
    "end_offset": Option("minutes before now at which the refresh ends", minutes),
    "cooldown": Option("minutes for which an alert holds back further ones", minutes),
    "keep_trades": Option("days for which raw trades are kept", days),
    "keep_candles": Option("days for which candles are kept", days),
    "settle": Option("days after its end until a day is compacted", days),
    "delivery": Option("a name for this input, under which its refused rows are kept"),
    "name": Option("the query to run; see list-queries", _make_choice_parser(QUERIES)),
    "model": Option(f"one of {', '.join(MODELS)}", _make_choice_parser(MODELS)),
    "model_dir": Option("new folder for the model"),
    "sentiment_model": Option("the folder in which retrain saved post_sentiment_model"),
    "statement": Option("a Spark SQL query"),
    "data": Option("folder that holds the input datasets"),
    "output": Option(
        "new folder for the result as Parquet, instead of showing its first rows"
    ),
}
