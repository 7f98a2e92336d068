"""Corpus table schemas, and the row keys and word patterns shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tickflow.functions.numbers import ColumnOrName
from tickflow.sources.datasets import get_dataset_path, read_files

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return read_files(spark, get_dataset_path(data_dir, name), TABLES[name])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key(*extra_columns: ColumnOrName) -> Column:
    """Build a row's join key from ``doc_id`` and a hash of ``text`` and ``extra_columns``.

    The key is a struct, so it matches even if the id is null. The hash distinguishes texts that
    share an id.
    """
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content"))


def digest(value: ColumnOrName) -> Column:
    """Return the SHA-256 digest of ``value``, truncated to 16 bytes."""
    return unhex(substring(sha2(value, 256), 1, 32))


def group_key(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` into a null-safe, 16-byte composite key."""
    return digest(to_json(struct(*columns)))


def bounded_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning all of them if they fit the limit.

    A prefilter passes only about twice that many rows to the sort, regardless of the task count.
    """
    uniform_hash = xxhash64(row_key()) / 2.0**64 + 0.5
    return (
        docs.filter(uniform_hash * docs.count() <= 2 * max_rows + 100)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``columns``."""
    helper_columns = [value.alias(name) for name, value in columns.items()]
    return rows.select(struct("*").alias("row"), *helper_columns)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the struct built by ``pack_rows``, adding or replacing the given columns."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
