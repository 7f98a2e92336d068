"""Read WARC archives (ISO 28500) into DataFrames, and parse and build record headers."""

import gzip
import io
import re
import string
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha1,
    substr,
    substring,
    substring_index,
    translate,
)

from tickflow.functions.numbers import ColumnOrName
from tickflow.session import get_shuffle_partitions

VERSION = "WARC/1.1"
BLANK_LINE = "\r\n\r\n"

# Spark's conv() uses the base32hex alphabet, while digests use standard RFC 4648 base32.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_HEADER_FIELD_PATTERN = r"\n([^:\r\n]++):[ \t]*+([^\r\n]*+)"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d{1,10})\s", re.I)

_BATCH_BYTES = 16 * 1024 * 1024
_RAW_RECORD_SCHEMA = "file string, record binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB into rows of ``file`` and ``record`` bytes.

    Bytes between records are skipped. Truncated records are returned as far as they can be read,
    and reading a file stops at corrupt gzip data. This works on any file system Spark supports,
    but tasks load each file fully into memory; use ``stream_archives`` to avoid that.
    """
    return (
        _read_binary_files(spark, path)
        .select("path", "content")
        .mapInArrow(_split_contents, _RAW_RECORD_SCHEMA)
    )


def open_with_arrow(uri: str) -> BinaryIO:
    """Open a mounted, HDFS, S3 or GCS file as a binary stream, using Arrow's own credentials."""
    # Hadoop uses its own S3 schemes and leaves non-ASCII characters unescaped.
    normalized_uri = quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    filesystem, path = FileSystem.from_uri(normalized_uri)
    return filesystem.open_input_stream(path, compression=None)


def stream_archives(
    spark: SparkSession, path: str, opener: Callable[[str], BinaryIO] = open_with_arrow
) -> DataFrame:
    """Read files of any size like ``read_archives``, buffering only a few records per task.

    Spark only lists the files; tasks stream each one by calling ``opener`` with its URI. File
    system errors fail the task, so that Spark retries it and no data is lost.
    """
    files = _read_binary_files(spark, path).select(
        "path", col("_metadata.file_path").alias("uri")
    )
    repartitioned = files.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        partial(_split_streams, opener=opener), _RAW_RECORD_SCHEMA
    )


def extract_header(message: Column) -> Column:
    """Return a WARC record or HTTP message up to its first blank line, as a string."""
    return substring_index(message.cast("string"), BLANK_LINE, 1)


def extract_body(message: ColumnOrName, header: ColumnOrName) -> Column:
    """Return the bytes after ``header`` (from ``extract_header``) and the blank line."""
    return substr(message, octet_length(header) + len(BLANK_LINE) + 1)


def unfold_header(header: ColumnOrName) -> Column:
    """Replace invalid UTF-8 and unfold continuation lines so that each field is on one line."""
    return regexp_replace(make_valid_utf8(header), r"\r?\n[ \t]++", " ")


def get_header_field(header: ColumnOrName, name: str) -> Column:
    """Return the first value of a field in an unfolded header, or null if missing or empty."""
    value = rtrim(regexp_extract(header, rf"\n(?i:{name}):[ \t]*+([^\r\n]*+)", 1))
    return nullif(value, lit(""))


def parse_header_fields(header: ColumnOrName) -> Column:
    """Parse an unfolded header into ``(name, value)`` structs, preserving order and duplicates."""
    parts = (
        regexp_extract_all(header, lit(_HEADER_FIELD_PATTERN), group)
        for group in (1, 2)
    )
    return arrays_zip(*parts).cast("array<struct<name: string, value: string>>")


def build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header ending in a blank line, omitting null fields and line breaks within values."""
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]", ""))
        for name, value in fields.items()
    )
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE))


def format_sha1_digest(sha1_hex: ColumnOrName) -> Column:
    """Format a hex SHA-1 as a WARC digest: ``sha1:`` followed by 32 base32 characters."""
    chunks = (
        conv(substring(sha1_hex, offset + 1, 10), 16, 32) for offset in range(0, 40, 10)
    )
    base32hex = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
    return concat(
        lit("sha1:"), translate(base32hex, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
    )


def record_id(name: Column) -> Column:
    """Return a name-based UUID, so that record IDs are deterministic across reruns."""
    uuid_groups_pattern = r"\A(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha1(name), uuid_groups_pattern, r"<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _split_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _split_file(path, pa.BufferReader(content.as_buffer()))


def _split_streams(
    batches: Iterator[pa.RecordBatch], opener: Callable[[str], BinaryIO]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, uri in zip(batch["path"], batch["uri"].to_pylist()):
            with opener(uri) as source:
                yield from _split_file(path, source)


def _split_file(path: pa.Scalar, source: BinaryIO) -> Iterator[pa.RecordBatch]:
    def build_batch(records: list[bytes]) -> pa.RecordBatch:
        columns = [pa.repeat(path, len(records)), pa.array(records, pa.binary())]
        return pa.record_batch(columns, ["file", "record"])

    records, buffered_bytes = [], 0
    for record in _iter_records(source):
        records.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= _BATCH_BYTES:
            yield build_batch(records)
            records, buffered_bytes = [], 0
    yield build_batch(records)


def _iter_records(source: BinaryIO) -> Iterator[bytes]:
    stream = io.BufferedReader(source)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    record = bytearray()
    try:
        for line in stream:
            if record or line.startswith(b"WARC/"):
                record += line
            if record and not line.strip():
                length_match = _CONTENT_LENGTH_PATTERN.search(record)
                record_size = len(record) + (
                    int(length_match[1]) if length_match else 0
                )
                while chunk := stream.read1(
                    min(record_size - len(record), _BATCH_BYTES)
                ):
                    record += chunk
                yield bytes(record)
                record.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        pass
    if record:
        yield bytes(record)
