"""Readers for the input datasets, each a Parquet file or directory named ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.schemas import Schema, to_ddl
from tickflow.storage import files

DATASET_SCHEMAS: dict[str, Schema] = {
    "trades": schemas.TRADE_SCHEMA,
    "trade_messages": schemas.MESSAGE_SCHEMA,
    "exchange_frames": schemas.FRAME_SCHEMA,
    "trade_indicators": schemas.CANDLE_SCHEMA,
    "candle_updates": schemas.CANDLE_UPDATE_SCHEMA,
    "market_polls": schemas.POLL_SCHEMA,
    "market_metadata": schemas.METADATA_SCHEMA,
    "social_posts": schemas.POST_SCHEMA,
    "post_labels": schemas.POST_LABEL_SCHEMA,
    "api_requests": schemas.REQUEST_SCHEMA,
    "markets": schemas.MARKET_SCHEMA,
}

# Bytes read per task: the default Parquet row group size, since a row group cannot be split.
TASK_BYTES = 128 * 1024 * 1024


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from ``data_dir``."""
    return read_files(spark, get_dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def read_files(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, paced: bool = True
) -> DataFrame:
    """Read the named dataset from ``data_dir`` as a stream."""
    return stream_files(
        spark, get_dataset_path(data_dir, name), DATASET_SCHEMAS[name], paced
    )


def stream_files(
    spark: SparkSession, path: str, schema: Schema, paced: bool = True
) -> DataFrame:
    """Stream a Parquet file, or the existing and newly arriving files in a directory.

    If ``paced``, the backlog is split at file boundaries into micro-batches small enough to cache.
    Otherwise it is read as one batch, so the watermark treats none of it as late. Partition
    discovery is disabled, so every file must contain all columns.
    """
    rate_limit = {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism * TASK_BYTES
    }
    reader = spark.readStream.schema(to_ddl(schema)).options(
        **rate_limit if paced else {}
    )
    # The file source requires a directory or glob, so turn a file path into a glob matching it.
    source_path = (
        re.sub(r"(\w)$", r"[\1]", path) if files.is_file(spark, path) else path
    )
    return reader.option("recursiveFileLookup", True).parquet(source_path)
