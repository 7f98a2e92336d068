"""Synthetic test row builders with sensible defaults, and helpers to load them into Spark."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import Schema, to_ddl, create_empty_df
from tickflow.sources.datasets import DATASET_SCHEMAS, get_dataset_path, stream_files
from tickflow.streaming import runner

# A Monday, so that it aligns with both day and week boundaries.
MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds, minutes=minutes)


def millis_at(seconds: float) -> int:
    """Return ``timestamp_at(seconds)`` as epoch milliseconds."""
    return round((MIDNIGHT.timestamp() + seconds) * 1000)


def make_trade(seconds: float, price: float | None = 1.0, **overrides) -> dict:
    trade_time_ms = millis_at(seconds)
    return {
        "symbol": "AAA",
        "trade_id": trade_time_ms,
        "price": price,
        "quantity": 1.0,
        "buyer_market_maker": False,
        "trade_time": trade_time_ms,
        "event_time": trade_time_ms + 1,
        "ingestion_time": trade_time_ms + 50,
    } | overrides


def make_messages(
    payloads: Iterable[dict | str | None], first_offset: int = 0
) -> list[dict]:
    """Build one message per payload with consecutive offsets, serializing dicts as JSON."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "msg_time": timestamp_at(offset),
            "msg_value": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_candle(minute: float, price: float | None = 1.0, **overrides) -> dict:
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price", "vwap"), price
    )
    window = {
        "window_start": timestamp_at(minutes=minute),
        "window_end": timestamp_at(minutes=minute + 1),
    }
    return (
        window | prices | {"symbol": "AAA", "volume": 1.0, "trade_count": 1} | overrides
    )


def update(
    written_seconds: float, minute: float, price: float | None = 1.0, **overrides
) -> dict:
    """Build a candle update staged ``written_seconds`` after ``MIDNIGHT``."""
    return {"batch_id": 0, "written_at": timestamp_at(written_seconds)} | make_candle(
        minute, price, **overrides
    )


def make_post(post_id: str, title: str, seconds: float = 0, **overrides) -> dict:
    timestamps = {
        "created_utc": timestamp_at(seconds).timestamp(),
        "ingested_at": millis_at(seconds + 5),
    }
    return (
        {"post_id": post_id, "subreddit": "coins", "title": title}
        | timestamps
        | overrides
    )


def market(symbol: str, *keywords: str | None, **overrides) -> dict:
    return {"symbol": symbol, "supported": True, "keywords": list(keywords)} | overrides


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Missing columns are filled with null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(make_arrow_table(schema, records), to_ddl(schema))


def write_dataset(data_dir: str | Path, name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        make_arrow_table(DATASET_SCHEMAS[name], rows), get_dataset_path(data_dir, name)
    )


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_dataset_path(data_dir, name)).to_pylist()


def list_data_files(directory: str) -> set[Path]:
    """Return the Parquet part files under a directory. Each write produces new file names."""
    return set(Path(directory).rglob("part-*.parquet"))


class FileStreamSource:
    """A streaming source directory that tests add Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: Schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def add(self, rows: Iterable[dict]) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / f"{file_index}.parquet"
        )

    def stream(self) -> DataFrame:
        return stream_files(self.spark, str(self.folder), self.schema)


@contextmanager
def crashing_after_delivery() -> Iterator[None]:
    """Inject and expect a stream failure after a batch is written but before it is committed."""
    original_cached = runner.cached

    @contextmanager
    def cached_then_fail(df: DataFrame) -> Iterator[DataFrame]:
        with original_cached(df) as batch_df:
            yield batch_df
        raise OSError("made-up crash")

    with mock.patch.object(runner, "cached", cached_then_fail):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield
