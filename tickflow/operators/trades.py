"""Decoding and validating trades."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tickflow.functions.clock import fits_timestamp, from_millis, shift
from tickflow.functions.json_records import IS_OBJECT, with_json_fields
from tickflow.functions.numbers import is_non_negative, is_positive
from tickflow.schemas import TRADE_SCHEMA

REJECT_REASON = "reject_reason"

_REQUIRED = ("symbol", "price", "quantity", "trade_time")


def notional() -> Column:
    """The value of a trade in the quote currency."""
    return col("price") * col("quantity")


def _validation_rules() -> dict[str, Column]:
    """What a trade must satisfy, each under the reason given when it does not, in order."""
    present = [col(name).isNotNull() for name in _REQUIRED]
    return {
        "missing_field": reduce(and_, present),
        "bad_price": is_positive("price"),
        "bad_quantity": is_non_negative("quantity"),
    }


def _first_reject_reason() -> Column:
    return coalesce(
        *(when(~holds, reason) for reason, holds in _validation_rules().items())
    )


def validate_trades(trades: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``reject_reason``, which is null for a valid trade."""
    verdict = {
        "event_ts": from_millis("trade_time"),
        REJECT_REASON: _first_reject_reason(),
    }
    return trades.withColumns(verdict)


def validate_trade_times(
    checked: DataFrame, max_lead: timedelta | None = None
) -> DataFrame:
    """Give a ``reject_reason`` to valid trades that a job which stores them by time cannot take.

    It is ``time_out_of_range`` if no timestamp can hold the time, and ``ahead_of_time`` if that
    lies more than ``max_lead`` after the message's arrival.
    """
    reasons = [col(REJECT_REASON), when(col("event_ts").isNull(), "time_out_of_range")]
    if max_lead is not None:
        reasons.append(
            when(col("event_ts") > shift("msg_time", max_lead), "ahead_of_time")
        )
    return checked.withColumn(REJECT_REASON, coalesce(*reasons))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """The trades with a symbol, a time, a positive price and a quantity of zero or more.

    The filter is made of plain comparisons and so reaches the scan.
    """
    return trades.filter(reduce(and_, _validation_rules().values()))


def timestamped_trades(trades: DataFrame) -> DataFrame:
    """The valid trades with their ``event_ts``, for results that are keyed by a timestamp or date.

    No such key exists for a time more than 285,000 years from 1970, so those trades have no row.
    """
    dated = filter_valid_trades(trades).filter(fits_timestamp("trade_time"))
    return dated.withColumn("event_ts", timestamp_millis("trade_time"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the trade in each message's JSON, its ``event_ts`` and its ``reject_reason``.

    A field of the wrong type is null. Anything but one complete JSON object is ``unreadable``.
    """
    if_readable = {name: when(col(IS_OBJECT), col(name)) for name in TRADE_SCHEMA}
    checked = validate_trades(
        with_json_fields(messages, "msg_value", TRADE_SCHEMA).withColumns(if_readable)
    )
    reason = when(col(IS_OBJECT), col(REJECT_REASON)).otherwise("unreadable")
    return checked.withColumn(REJECT_REASON, reason).drop(IS_OBJECT)


def decode_trades(messages: DataFrame) -> DataFrame:
    """The dated trades in a batch or stream of messages, with only the fields that candles need."""
    needed = {name: TRADE_SCHEMA[name] for name in ("trade_id", *_REQUIRED)}
    return timestamped_trades(
        with_json_fields(messages, "msg_value", needed).filter(IS_OBJECT)
    ).drop(IS_OBJECT)


def filter_accepted(rows: DataFrame) -> DataFrame:
    """The rows without a ``reject_reason``."""
    return rows.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(rows: DataFrame) -> DataFrame:
    """The rows with a ``reject_reason``."""
    return rows.filter(col(REJECT_REASON).isNotNull())


def to_raw_trade_rows(trades: DataFrame) -> DataFrame:
    """Valid trades in the shape of the raw trade table, stamped with the moment of writing."""
    return trades.select(
        col("event_ts").alias("time"),
        "symbol",
        "price",
        "quantity",
        notional().alias("notional_value"),
        "buyer_market_maker",
        current_timestamp().alias("ingested_at"),
    )


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """One row per symbol and trade id: the one received first, with the number of its ``copies``.

    An aggregate picks the row, so any number of copies collapses before the shuffle. Trades
    without an id cannot be told apart and all stay.
    """
    by_arrival = struct(
        "ingestion_time",
        "trade_time",
        "price",
        "quantity",
        "event_time",
        "buyer_market_maker",
    )
    has_id = col("trade_id").isNotNull()
    identified = (
        trades.filter(has_id)
        .groupBy("trade_id", "symbol")
        .agg(F.min(by_arrival).alias("first"), count("*").alias("copies"))
        .select("symbol", "trade_id", "first.*", "copies")
    )
    anonymous = trades.filter(~has_id).select(
        *TRADE_SCHEMA, lit(1).cast("bigint").alias("copies")
    )
    return anonymous.unionByName(identified)
