"""Tests for decoding messages, frames and vendor responses. All malformed payloads are synthetic."""

import json
import math
from itertools import product

import pytest
from pyspark.sql.functions import unix_micros

from tests.builders import (
    timestamp_at,
    make_df,
    market,
    make_messages,
    millis_at,
    make_trade,
)
from tests.comparison import assert_same_rows
from tickflow.operators.feeds import normalize_frames, normalize_polls
from tickflow.operators.trades import (
    REJECT_REASON,
    filter_accepted,
    decode_messages,
    validate_trade_times,
    filter_rejected,
    decode_trades,
)
from tickflow.schemas import (
    FRAME_SCHEMA,
    MARKET_SCHEMA,
    MESSAGE_SCHEMA,
    POLL_SCHEMA,
    TRADE_SCHEMA,
)

VALID_MESSAGE = json.dumps(make_trade(1.5, 2.0))


def _message_with_raw_field(field: str, raw_value: str) -> str:
    """Return the valid message with one field's value replaced verbatim by `raw_value`."""
    return json.dumps(make_trade(1.5, 2.0) | {field: "?"}).replace('"?"', raw_value)


MESSAGE_CASES = {
    "valid": (VALID_MESSAGE, None),
    "line breaks": (json.dumps(make_trade(1), indent=2), None),
    "padded": (f" {VALID_MESSAGE}\n", None),
    "nested extras": (json.dumps({"extra": {"price": -1}} | make_trade(1)), None),
    "whole price": (_message_with_raw_field("price", "2"), None),
    "zero quantity": (_message_with_raw_field("quantity", "0"), None),
    "fractional id": (_message_with_raw_field("trade_id", "1.5"), None),
    "symbol like a number": (_message_with_raw_field("symbol", '"1000"'), None),
    "null": (None, "unreadable"),
    "empty": ("", "unreadable"),
    "cut off": (VALID_MESSAGE[:-1], "unreadable"),
    "trailing text": (VALID_MESSAGE + " and more", "unreadable"),
    "two objects": (f"{VALID_MESSAGE},{VALID_MESSAGE}", "unreadable"),
    "closing an array": (f"{VALID_MESSAGE},null]", "unreadable"),
    "closing an object": (VALID_MESSAGE + "}", "unreadable"),
    "bad number inside": (_message_with_raw_field("trade_id", "01"), "unreadable"),
    "bad escape inside": (_message_with_raw_field("symbol", '"A\\qB"'), "unreadable"),
    "bad nested value": (_message_with_raw_field("trade_id", "[1,, 2]"), "unreadable"),
    "array": (f"[{VALID_MESSAGE}]", "unreadable"),
    "single quotes": (VALID_MESSAGE.replace('"', "'"), "unreadable"),
    "bare NaN": (_message_with_raw_field("price", "NaN"), "unreadable"),
    "no fields": ("{}", "missing_field"),
    "other case": (VALID_MESSAGE.replace("price", "Price"), "missing_field"),
    "number text": (_message_with_raw_field("price", '"1.5"'), "missing_field"),
    "nested price": (_message_with_raw_field("price", '{"price": 1}'), "missing_field"),
    "numeric symbol": (_message_with_raw_field("symbol", "7"), "missing_field"),
    "true symbol": (_message_with_raw_field("symbol", "true"), "missing_field"),
    "fractional time": (_message_with_raw_field("trade_time", "1.5"), "missing_field"),
    "time beyond any calendar": (
        _message_with_raw_field("trade_time", str(2**62)),
        None,
    ),
    "zero price": (_message_with_raw_field("price", "0.0"), "bad_price"),
    "overflowing price": (_message_with_raw_field("price", "1e999"), "bad_price"),
    "negative quantity": (_message_with_raw_field("quantity", "-1"), "bad_quantity"),
}


def test_decode_messages_assigns_reject_reasons(spark):
    payloads, expected_reasons = zip(*MESSAGE_CASES.values())
    decoded_df = decode_messages(
        make_df(spark, MESSAGE_SCHEMA, make_messages(payloads))
    ).orderBy("msg_offset")
    actual_reasons = decoded_df.select(REJECT_REASON).toArrow()[0].to_pylist()
    assert dict(zip(MESSAGE_CASES, actual_reasons)) == dict(
        zip(MESSAGE_CASES, expected_reasons)
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    decoded_df = decode_messages(
        make_df(
            spark,
            MESSAGE_SCHEMA,
            make_messages([_message_with_raw_field("trade_id", "[1, 2]")]),
        )
    )
    expected = make_trade(1.5, 2.0, trade_id=None)
    assert_same_rows(
        decoded_df.select(*TRADE_SCHEMA, "event_ts"),
        [(*expected.values(), timestamp_at(1.5))],
    )


def test_fast_path_matches_full_decoding(spark):
    raw_values = "0 0.0 0.001 00 01 1. .5 -0 -1 1e2 1e999 1E-999 null true nul".split()
    raw_values += [
        '""',
        '"A"',
        '"a b"',
        '"\\"',
        "9" * 15,
        "9" * 16,
        "9" * 400,
        f"0.{'0' * 400}1",
    ]
    payloads = [
        _message_with_raw_field(field, raw_value)
        for field, raw_value in product(TRADE_SCHEMA, raw_values)
    ]
    payloads += [payload for payload, _ in MESSAGE_CASES.values()]
    messages_df = make_df(spark, MESSAGE_SCHEMA, make_messages(payloads))
    decoded_df = validate_trade_times(decode_messages(messages_df))
    columns = [
        "msg_offset",
        "symbol",
        "trade_id",
        "price",
        "quantity",
        unix_micros("event_ts"),
    ]
    assert_same_rows(
        decode_trades(messages_df).select(columns),
        filter_accepted(decoded_df).select(columns),
    )


def test_corrupted_message_is_unreadable_iff_python_cannot_parse_it(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = json.dumps(make_trade(1) | {"extra": {"list": [1, "é"]}})
    replacements = ["", *'"\\,:{}[]0-.e x\n']
    payloads = [valid_json[:pos] for pos in range(len(valid_json))] + [
        valid_json[:pos] + replacement + valid_json[pos + skip :]
        for pos, replacement, skip in product(
            range(len(valid_json)), replacements, (0, 1)
        )
    ]
    decoded_df = decode_messages(
        make_df(spark, MESSAGE_SCHEMA, make_messages(payloads))
    )
    results = decoded_df.select("msg_value", REJECT_REASON).collect()
    assert [
        payload
        for payload, reason in results
        if (reason == "unreadable") == is_json_object(payload)
    ] == []


PAYLOAD = {
    "e": "trade",
    "E": 9,
    "s": "aaa ",
    "t": 7,
    "p": "1.5",
    "q": "2",
    "T": 8,
    "m": False,
}


def _normalize_payloads(spark, payloads):
    rows = [
        {
            "frame_id": frame_id,
            "received_at": timestamp_at(1.0009),
            "payload": json.dumps(payload),
        }
        for frame_id, payload in enumerate(payloads)
    ]
    return normalize_frames(make_df(spark, FRAME_SCHEMA, rows))


def test_frame_field_names_are_case_sensitive(spark):
    normalized_df = _normalize_payloads(spark, [PAYLOAD | {"M": True, "S": "other"}])
    assert_same_rows(
        normalized_df.select(*TRADE_SCHEMA),
        [("aaa ", 7, 1.5, 2.0, False, 8, 9, millis_at(1))],
    )


@pytest.mark.parametrize(
    ("payloads", "reason"),
    [
        ([PAYLOAD | {"p": price} for price in (2, -0.5, "0", "-3", "1e-8")], None),
        ([PAYLOAD | {name: None} for name in "stmTE"], None),
        (
            [
                PAYLOAD | {"q": quantity}
                for quantity in ("1,5", "NaN", "", "1f", None, True)
            ],
            "not_a_number",
        ),
        (
            [{k: v for k, v in PAYLOAD.items() if k != name} for name in "stpqmTE"],
            "missing_field",
        ),
        ([[PAYLOAD], "trade", None, PAYLOAD | {"p": math.nan}], "unreadable"),
    ],
)
def test_normalize_frames_assigns_reject_reasons(spark, payloads, reason):
    assert_same_rows(
        _normalize_payloads(spark, payloads).select(REJECT_REASON),
        [(reason,)] * len(payloads),
    )


def test_skips_non_trade_frames(spark):
    non_trade_payloads = [
        PAYLOAD | {"e": event_type}
        for event_type in ("Trade", "aggTrade", None, ["trade"])
    ]
    assert _normalize_payloads(spark, [*non_trade_payloads, {}]).isEmpty()


def test_incomplete_entry_does_not_affect_rest_of_response(spark):
    numeric_fields = "current_price market_cap total_volume high_24h low_24h circulating_supply".split()
    entry = dict.fromkeys(numeric_fields, 2.5) | {
        "id": "alpha",
        "name": "Alpha",
        "market_cap_rank": "1",
    }
    body = json.dumps([{"id": "alpha"}, 7, entry | {"id": "ALPHA"}, entry])
    responses = [
        (1, 10, 200, body),
        (2, 20, 429, body),
        (3, 30, None, None),
        (4, 40, 200, "["),
    ]
    markets_df = make_df(
        spark, MARKET_SCHEMA, [market("AAA", coin_id="alpha"), market("BBB")]
    )
    normalized_df = normalize_polls(make_df(spark, POLL_SCHEMA, responses), markets_df)
    assert_same_rows(
        filter_accepted(normalized_df).select(
            "symbol", "total_volume_24h", "market_cap_rank", "polled_at"
        ),
        [("AAA", 2.5, None, 10)],
    )
    assert_same_rows(
        filter_rejected(normalized_df).select("poll_id", REJECT_REASON),
        [
            (1, "missing_field"),
            (2, "failed_request"),
            (3, "failed_request"),
            (4, "unreadable"),
        ],
    )
