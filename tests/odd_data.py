"""Generate small versions of all datasets with the edge cases their data contracts allow.

All data, including the malformed text, is synthetic. The rows span a midnight that is also a week
boundary and are skewed, with one symbol holding over a third of them. They include ties,
duplicates, nulls, non-finite numbers and multi-day gaps.
"""

import json
import math
from random import Random

from tests.builders import (
    timestamp_at,
    make_candle,
    market,
    millis_at,
    make_post,
    make_trade,
    write_dataset,
)
from tickflow.schemas import METADATA_SCHEMA

SYMBOLS = ["AAA", "BBB", "CCC", "PEG", "aaa", "AAA ", "ÉTÉ", ""]
_SYMBOL_WEIGHTS = [12, 4, 3, 3, 1, 1, 1, 1]
_INVALID_NUMBERS = [None, 0.0, -0.0, -2.5, math.nan, math.inf, -math.inf]
_WRONG_TYPE_VALUES = [None, "1.5", "", "NaN", True, 7, 2.5, [1], {"price": 1}]
_INVALID_JSON_OBJECTS = [
    "",
    " ",
    "not json",
    "null",
    "12",
    '"text"',
    "[]",
    "[{}]",
    "{'a': 1}",
    "{} {}",
]
_CANDLE_NUMERIC_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "vwap",
]
_WORDS = (
    "ket market $KET ket/usd ket_ 9ket Bee beetle a.b axb ÉTÉ étés 币 比特币 🚀 up down the line\n"
).split(" ")

MARKETS = [
    market("AAA", "ket", "ket", "a.b", coin_id="alpha"),
    market("BBB", "bee", "", None, "up down", coin_id="beta"),
    market("CCC", "ket", "币", "🚀", coin_id="beta", supported=False),
    market("ÉTÉ", "été", "UP"),
    market("PEG", keywords=None, coin_id="peg"),
    market("IDLE"),
]


def write_edge_case_datasets(data_dir: str, seed: int = 1) -> None:
    rng = Random(seed)
    posts = _generate_posts(rng)
    post_ids = sorted({row["post_id"] for row in posts})
    sentiments = ["bullish", "bearish", "neutral"]
    datasets = {
        "trades": _generate_trades(rng, 1500),
        "trade_messages": _generate_messages(rng),
        "exchange_frames": _generate_frames(rng),
        "trade_indicators": _generate_candles(rng),
        "candle_updates": _generate_updates(rng),
        "market_polls": _generate_polls(rng),
        "market_metadata": _generate_metadata(rng),
        "social_posts": posts,
        "post_labels": [
            {"post_id": post_id, "sentiment": rng.choice(sentiments)}
            for post_id in [*post_ids[::2], "unknown"]
        ],
        "api_requests": _generate_requests(rng),
        "markets": MARKETS,
    }
    for name, rows in datasets.items():
        write_dataset(data_dir, name, rng.sample(rows, len(rows)))


def _random_symbol(rng: Random) -> str:
    return rng.choices(SYMBOLS, _SYMBOL_WEIGHTS)[0]


def _random_offset_seconds(rng: Random) -> float:
    """Return a random offset, usually near midnight and often exactly on a window boundary."""
    offset = rng.choice(
        [rng.randint(-90, 90) * 10, rng.randint(-900_000, 900_000) / 1000]
    )
    return offset - rng.choices([0, 3600, 86_400, 9 * 86_400], [17, 1, 1, 1])[0]


def _corrupt_fields(
    rng: Random, row: dict, names: list[str], values: list, rate: float
) -> dict:
    return row | {name: rng.choice(values) for name in names if rng.random() < rate}


def _generate_trades(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        price = round(rng.gauss(100, 1), 1) * rng.choices([1, 3], [30, 1])[0]
        row = make_trade(_random_offset_seconds(rng), price, symbol=_random_symbol(rng))
        row["trade_id"] = rng.choice([0, 2**40]) + rng.randint(-300, 300)
        row["quantity"] = round(rng.expovariate(1), 3) * rng.choice([1, 30, 400])
        row["buyer_market_maker"] = rng.random() < 0.5
        row["ingestion_time"] += rng.choice([-80, 0, 0, 7, 300, 45_000, 4_000_000])
        row = _corrupt_fields(rng, row, ["price", "quantity"], _INVALID_NUMBERS, 0.04)
        row = _corrupt_fields(
            rng, row, sorted(set(row) - {"ingestion_time"}), [None], 0.02
        )
        rows += [row] * rng.choices([1, 2, 40], [180, 19, 1])[0]
        if rng.random() < 0.05:
            rows.append(row | {"price": 99.0, "buyer_market_maker": None})
    return rows


def _to_fuzzed_json(rng: Random, record: dict) -> str:
    def should_include(value: object) -> bool:
        return rng.random() > 0.01 and (
            not isinstance(value, float) or math.isfinite(value)
        )

    record = _corrupt_fields(rng, record, list(record), _WRONG_TYPE_VALUES, 0.01)
    fields = [(name, value) for name, value in record.items() if should_include(value)]
    if rng.random() < 0.1:
        fields.append(("extra", {"price": [1, {"symbol": "é"}]}))
        rng.shuffle(fields)
    text = json.dumps(dict(fields), indent=rng.choices([None, 1], [9, 1])[0])
    malformed_variants = [
        text[:-1],
        text + "x",
        f"[{text}]",
        rng.choice(_INVALID_JSON_OBJECTS),
    ]
    return rng.choice(malformed_variants) if rng.random() < 0.05 else text


def _generate_messages(rng: Random) -> list[dict]:
    return [
        {
            "msg_offset": 2 * i,
            "msg_partition": i % 3,
            "msg_time": timestamp_at(
                (row["ingestion_time"] - millis_at(0)) / 1000 % 3000
            ),
            "msg_key": row["symbol"],
            "msg_value": _to_fuzzed_json(rng, row) if i % 97 else None,
        }
        for i, row in enumerate(_generate_trades(rng, 1200))
    ]


def _generate_frames(rng: Random) -> list[dict]:
    frames = []
    for i, row in enumerate(_generate_trades(rng, 500)):
        payload = {
            "e": rng.choices(["trade", "Trade", "kline"], [18, 1, 1])[0],
            "E": row["event_time"],
            "s": row["symbol"],
            "t": row["trade_id"],
            "p": str(row["price"]),
            "q": str(row["quantity"]),
            "T": row["trade_time"],
            "m": row["buyer_market_maker"],
            "M": True,
        }
        payload = _corrupt_fields(
            rng, payload, ["p", "q"], ["1,5", "1e-3", " 1", "1d", 4, 0.5], 0.03
        )
        frame_metadata = {"frame_id": i, "received_at": timestamp_at(i + 0.0007)}
        frames.append(
            frame_metadata
            | {"channel": "trades", "payload": _to_fuzzed_json(rng, payload)}
        )
    return frames


def _generate_candle(
    rng: Random, symbol: str | None, minute: float, price: float
) -> dict:
    row = make_candle(
        minute, price, symbol=symbol, volume=0.1, trade_count=rng.randint(1, 9)
    )
    if symbol == "PEG":
        return row
    row |= {"open_price": price * rng.uniform(0.99, 1.01), "low_price": price * 0.992}
    row |= {"volume": rng.lognormvariate(0, 1.5), "high_price": price * 1.01}
    row = _corrupt_fields(rng, row, _CANDLE_NUMERIC_COLUMNS, _INVALID_NUMBERS, 0.03)
    return _corrupt_fields(rng, row, ["trade_count"], [None, 0, -1], 0.03)


def _generate_candles(rng: Random) -> list[dict]:
    minute_ranges = [
        (-46_085, -46_075),
        (-43_205, -43_195),
        (-2885, -2878),
        (-1450, -1420),
        (-150, 90),
    ]
    minutes = [
        minute for start, end in minute_ranges for minute in range(start, end)
    ] + [7.5]
    prices, rows = dict.fromkeys(SYMBOLS, 100.0), []
    for minute in minutes:
        market_return = rng.gauss(0, 0.004)
        for symbol, weight in zip(SYMBOLS, _SYMBOL_WEIGHTS):
            if symbol != "PEG":
                prices[symbol] *= 1 + rng.gauss(0, 0.002) + market_return * (weight > 3)
            if rng.random() < weight / 3.2:
                rows.append(
                    _generate_candle(rng, symbol, minute, round(prices[symbol], 2))
                )
    return rows


def _generate_updates(rng: Random) -> list[dict]:
    rows = {}
    for batch_index, write_seconds in enumerate(
        [*range(5100, 6000, 30), *range(6300, 7500, 30)]
    ):
        for symbol in rng.choices([*SYMBOLS, None], [*_SYMBOL_WEIGHTS, 1], k=6):
            minute = (
                write_seconds // 60
                - rng.choices([0, 1, 70, 100, 1530], [9, 4, 1, 1, 1])[0]
            )
            batch_metadata = {
                "batch_id": batch_index % 40,
                "written_at": timestamp_at(write_seconds),
            }
            rows[write_seconds, minute, symbol] = batch_metadata | _generate_candle(
                rng, symbol, minute, 100.0
            )
    return list(rows.values())


def _generate_vendor_record(rng: Random) -> dict:
    double_columns = [
        name for name, dtype in METADATA_SCHEMA.items() if dtype == "double"
    ]
    record = {
        name: rng.choice([-7.0, -5.0, 0.0, 1.5, 2.0, 98.0, 101.0])
        for name in double_columns
    }
    name = rng.choices(["Coin", "Cöin", None], [18, 1, 1])[0]
    return record | {
        "name": name,
        "market_cap_rank": rng.choices([1, 2, None], [8, 1, 1])[0],
    }


def _generate_polls(rng: Random) -> list[dict]:
    polls = []
    for i in range(120):
        entries = []
        for coin_id in rng.choices(["alpha", "beta", "peg", "ALPHA", None], k=i % 5):
            record = _generate_vendor_record(rng) | {"id": coin_id, "symbol": "theirs"}
            record["total_volume"] = record.pop("total_volume_24h")
            entries.append(
                _to_fuzzed_json(rng, record) if i % 11 else json.dumps(coin_id)
            )
        body = rng.choices(
            [f"[{', '.join(entries)}]", None, "", '{"a": 1}'], [27, 1, 1, 1]
        )[0]
        status = rng.choices([200, 304, 400, None], [17, 1, 1, 1])[0]
        poll_metadata = {"poll_id": i, "polled_at": millis_at(60 * (i - 60))}
        polls.append(poll_metadata | {"http_status": status, "response_body": body})
    return polls


def _generate_metadata(rng: Random) -> list[dict]:
    rows = {}
    for _ in range(400):
        key = {
            "symbol": _random_symbol(rng),
            "polled_at": millis_at(_random_offset_seconds(rng) * 4),
        }
        record = _generate_vendor_record(rng)
        double_columns = [name for name in record if METADATA_SCHEMA[name] == "double"]
        corrupted_record = _corrupt_fields(
            rng, record, double_columns, _INVALID_NUMBERS, 0.08
        )
        rows[*key.values()] = key | corrupted_record | {"coin_id": "alpha"}
    return [*rows.values(), *list(rows.values())[::9]]


def _generate_posts(rng: Random) -> list[dict]:
    def generate_text(word_count: int) -> str:
        return " ".join(rng.choices(_WORDS, k=word_count))

    rows = []
    for i in range(200):
        row = make_post(
            f"p{i}",
            generate_text(i % 3),
            _random_offset_seconds(rng),
            selftext=generate_text(i % 5),
        )
        row |= {"score": i - 9, "num_comments": i % 4, "url": f"/posts/{i}"}
        row["upvote_ratio"] = rng.choice([0.5, 0.9, math.nan])
        row["subreddit"] = rng.choice(["coins", "Coins", "charts"])
        row = _corrupt_fields(
            rng, row, ["selftext", "score", "upvote_ratio", "url"], [None], 0.15
        )
        rows += [row] * rng.choices([1, 2], [9, 1])[0]
        if i % 10 == 0:
            edit = {
                "selftext": "filler " * 3000 + generate_text(2),
                "created_utc": row["created_utc"] + 70,
            }
            rows.append(row | edit | {"ingested_at": row["ingested_at"] + 9_000_000})
    return rows


def _generate_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(
                30 * (rng.choice([0, 165]) + rng.randint(0, 95))
            ),
            "route": rng.choice(["indicators", "active", "ohlcv", "anomalies"]),
            "symbol": rng.choice([*SYMBOLS, "bbb", "été", "IDLE", "nope", None]),
            "bar_interval": rng.choice(
                ["1min", "5min", "15min", "1h", "1d", "1w", "1H", None]
            ),
            "lookback_hours": rng.choice([1, 2, 25, 0, -1, 2**31 - 1, None]),
            "min_score": rng.choice([0.0, 5.0, -math.inf, math.inf, None]),
        }
        for request_id in range(500)
    ]
