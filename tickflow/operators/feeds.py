"""Normalisation of the raw exchange and market-data vendor feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    unix_millis,
    when,
)

from tickflow.functions.clock import HOUR, floor_time, from_millis
from tickflow.functions.json_records import (
    IS_OBJECT,
    has_fields,
    with_json_fields,
    with_parsed_json,
)
from tickflow.functions.numbers import finite_or_null
from tickflow.operators.trades import REJECT_REASON
from tickflow.schemas import METADATA_SCHEMA, Schema

# Exchange frame fields as (source field, column name, type). Prices and quantities arrive as
# strings or numbers, and are kept raw until they have been validated.
_FRAME_FIELDS = (
    ("e", "kind", "raw"),
    ("s", "symbol", "string"),
    ("t", "trade_id", "bigint"),
    ("p", "price", "raw"),
    ("q", "quantity", "raw"),
    ("m", "buyer_market_maker", "boolean"),
    ("T", "trade_time", "bigint"),
    ("E", "event_time", "bigint"),
)
_TRADE_KIND = "trade"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Maps metadata columns to vendor field names where the two differ.
_VENDOR_FIELD_MAP = {"coin_id": "id", "total_volume_24h": "total_volume"}
_VENDOR_ENTRY_SCHEMA: Schema = {
    name: dtype
    for name, dtype in METADATA_SCHEMA.items()
    if name not in ("symbol", "polled_at")
}
# Fields that must be present in a vendor entry. The percentage changes are optional.
_VENDOR_REQUIRED_FIELDS = (
    "name",
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume_24h",
    "high_24h",
    "low_24h",
    "circulating_supply",
)
_FIRST_ERROR_STATUS = 400
_TOO_MANY_REQUESTS = 429


def normalize_frames(frames: DataFrame) -> DataFrame:
    """Parse frames into trade columns and a ``reject_reason``, dropping non-trade events.

    Only the format is validated here. Zero and negative values are left to downstream validation.
    """
    field_map = {name: source_field for source_field, name, _ in _FRAME_FIELDS}
    is_malformed = ~col(IS_OBJECT)
    reject_reason = (
        when(is_malformed, "unreadable")
        .when(~has_fields("payload", field_map), "missing_field")
        .when(col("price").isNull() | col("quantity").isNull(), "not_a_number")
    )
    return (
        with_json_fields(
            frames,
            "payload",
            {name: dtype for _, name, dtype in _FRAME_FIELDS},
            field_map,
        )
        .filter(is_malformed | (col("kind") == _TRADE_KIND))
        .withColumns({name: _parse_number(col(name)) for name in ("price", "quantity")})
        .withColumns(
            {"ingestion_time": unix_millis("received_at"), REJECT_REASON: reject_reason}
        )
        .drop("kind", IS_OBJECT)
    )


def _parse_number(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def normalize_polls(polls: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one metadata record per response entry and matching market, with a ``reject_reason``.

    A failed or malformed response produces one rejected row. An incomplete entry is rejected
    without affecting other entries. Unknown coins are dropped. ``text`` holds the raw input.
    """
    responses = with_parsed_json(polls, "_entries", "response_body", "array<string>")
    succeeded = coalesce(col("http_status") < _FIRST_ERROR_STATUS, lit(False))
    error = when(~succeeded, "failed_request").when(
        col("_entries").isNull(), "unreadable"
    )
    response_ok = col("_fault").isNull()
    payloads = when(response_ok, col("_entries")).otherwise(array("response_body"))
    raw_entries = responses.withColumn("_fault", error).select(
        "poll_id", "polled_at", "http_status", "_fault", explode(payloads).alias("text")
    )
    entries = with_json_fields(
        raw_entries,
        when(response_ok, col("text")),
        _VENDOR_ENTRY_SCHEMA,
        _VENDOR_FIELD_MAP,
    )
    required_fields = {
        name: _VENDOR_FIELD_MAP.get(name, name) for name in _VENDOR_REQUIRED_FIELDS
    }
    missing_field_reason = when(~has_fields("text", required_fields), "missing_field")
    return (
        entries.join(markets.select("coin_id", "symbol"), "coin_id", "left")
        .filter(~response_ok | col("symbol").isNotNull())
        .withColumn(REJECT_REASON, coalesce("_fault", missing_field_reason))
        .drop("_fault", IS_OBJECT)
    )


def hourly_poll_health(polls: DataFrame) -> DataFrame:
    """Return hourly counts of vendor requests by outcome and of the entries received."""
    status = col("http_status")
    outcome = (
        when(status.isNull(), "timed_out")
        .when(status == _TOO_MANY_REQUESTS, "throttled")
        .when(status >= _FIRST_ERROR_STATUS, "failed")
        .when(col("_entries").isNull(), "unreadable")
        .otherwise("usable")
    )
    outcomes = ("usable", "unreadable", "throttled", "failed", "timed_out")
    entry_count = when(col("outcome") == "usable", size("_entries")).otherwise(0)
    return (
        with_parsed_json(polls, "_entries", "response_body", "array<string>")
        .withColumn("outcome", outcome)
        .groupBy(floor_time(from_millis("polled_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("polls"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
            F.sum(entry_count).alias("entries"),
        )
    )
