"""Compare the block-parallel series operators with sequential Python reference implementations."""

import math
import statistics
from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    nullif,
    spark_partition_id,
    timestamp_seconds,
    unix_micros,
)

from tests.builders import timestamp_at, make_df
from tests.comparison import assert_same_rows
from tickflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_micros,
    floor_time,
    duration_micros,
)
from tickflow.series import ranks
from tickflow.series.bitmaps import find_gaps
from tickflow.series.blocks import (
    BLOCK_COL,
    block_window,
    drop_overlap_rows,
    with_running_aggregates,
    with_trailing_aggregates,
    with_lookback,
    with_previous_rows,
)
from tickflow.series.breaks import find_range_breaks
from tickflow.series.extent import split_by_time
from tickflow.series.groups import with_cumulative_sum
from tickflow.series.joins import as_of_join, clip_ranges, range_join, lookback_join
from tickflow.series.runs import Sessionizer
from tickflow.series.smoothing import apply_exponential_smoothing

POINT_SCHEMA = {"symbol": "string", "time": "timestamp", "value": "double"}
PARAMETRIZE_WIDTH = pytest.mark.parametrize("width", [3 * MINUTE, HOUR, DAY], ids=str)


def _generate_series(seed: int, length: int) -> list[tuple]:
    """Generate irregularly spaced ``(time, value)`` points with occasional multi-day gaps."""
    rng = Random(seed)
    seconds = -7200
    value = 0.0
    points = []
    for _ in range(length):
        seconds += rng.choices([15, 60, 120, 5400, 200_000], [100, 200, 80, 4, 1])[0]
        value += rng.choice([-1.0, -0.25, 0.0, 0.25, 1.0])
        points.append((timestamp_at(seconds), value))
    return points


SERIES = {
    "busy": _generate_series(1, 900),
    "quiet": _generate_series(2, 40),
    "single": _generate_series(3, 1),
}
PROBES = {
    "busy": _generate_series(4, 300),
    "quiet": _generate_series(5, 300),
    "unknown": _generate_series(6, 3),
}


def _flatten_series(series_by_symbol: dict) -> list[tuple]:
    return [
        (symbol, *point)
        for symbol, points in series_by_symbol.items()
        for point in points
    ]


@pytest.fixture(scope="module")
def points(spark):
    return make_df(spark, POINT_SCHEMA, _flatten_series(SERIES))


@PARAMETRIZE_WIDTH
def test_previous_rows_are_available_across_time_gaps(points, width):
    blocks_df = with_previous_rows(points, "symbol", "time", 7, width)
    lagged_df = blocks_df.withColumn(
        "value", lag("value", 7).over(block_window("symbol", "time"))
    )
    expected = [
        (symbol, time, series[index - 7][1] if index >= 7 else None)
        for symbol, series in SERIES.items()
        for index, (time, _) in enumerate(series)
    ]
    assert_same_rows(drop_overlap_rows(lagged_df).drop(BLOCK_COL), expected)


@PARAMETRIZE_WIDTH
def test_lookback_includes_each_row_in_range_once(points, width):
    lookback = 10 * MINUTE
    window = block_window("symbol", unix_micros("time")).rangeBetween(
        -duration_micros(lookback), 0
    )
    counts_df = with_lookback(points, "time", lookback, width).withColumn(
        "n", count("*").over(window)
    )
    expected = [
        (symbol, time, sum(time - lookback <= ts <= time for ts, _ in SERIES[symbol]))
        for symbol, time, _ in _flatten_series(SERIES)
    ]
    assert_same_rows(
        drop_overlap_rows(counts_df).select("symbol", "time", "n"), expected
    )


@pytest.mark.parametrize("include_current", [True, False])
@pytest.mark.parametrize("widths", [(), (HOUR,), (5 * MINUTE, HOUR, DAY)], ids=len)
def test_running_aggregates_are_independent_of_block_boundaries(
    points, widths, include_current
):
    block_cols = [floor_time("time", width) for width in widths]
    aggregates = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    aggregated_df = with_running_aggregates(
        points, ["symbol"], "time", block_cols, aggregates, include_current
    )
    expected = []
    for symbol, series in SERIES.items():
        for index, point in enumerate(series):
            frame = [value for _, value in series[: index + include_current]]
            expected.append(
                (
                    symbol,
                    *point,
                    sum(frame) if frame else None,
                    max(frame, default=None),
                )
            )
    assert_same_rows(aggregated_df, expected)


@pytest.mark.parametrize("include_current", [True, False])
def test_trailing_aggregates_use_documented_frame_bounds(points, include_current):
    lookback = 5 * MINUTE

    def is_in_frame(age: timedelta) -> bool:
        return (
            timedelta() <= age < lookback
            if include_current
            else timedelta() < age <= lookback
        )

    aggregates = {"total": (F.sum, "value"), "low": (F.min, "value")}
    expected = []
    for symbol, time, value in _flatten_series(SERIES):
        frame = [x for ts, x in SERIES[symbol] if is_in_frame(time - ts)]
        expected.append(
            (
                symbol,
                time,
                value,
                sum(frame) if frame else None,
                min(frame, default=None),
            )
        )
    assert_same_rows(
        with_trailing_aggregates(
            points, "symbol", "time", lookback, aggregates, include_current
        ),
        expected,
    )


def test_trailing_sums_keep_precision_after_large_value(spark):
    df = make_df(
        spark,
        POINT_SCHEMA,
        [
            ("a", timestamp_at(0), 1e300),
            ("a", timestamp_at(70), 0.5),
            ("a", timestamp_at(80), 0.25),
        ],
    )
    sums_df = with_trailing_aggregates(
        df, "symbol", "time", MINUTE, {"total": (F.sum, "value")}, True
    )
    assert_same_rows(sums_df.select("total"), [(1e300,), (0.5,), (0.75,)])


def test_trailing_sum_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tickflow.series.blocks.ROWS_PER_TASK", 1000)
    time_col = timestamp_seconds(60 * col("id")).alias("time")
    df = spark.range(40_000).select((col("id") % 2).alias("symbol"), time_col)
    sums_df = with_trailing_aggregates(
        df, "symbol", "time", MINUTE, {"total": (F.sum, lit(1))}, True
    )
    partition_sizes = [
        size for _, size in sums_df.groupBy(spark_partition_id()).sum("total").collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 2000


@PARAMETRIZE_WIDTH
def test_exponential_smoothing_matches_recurrence(points, width):
    decays = {"fast": 0.1, "slow": 0.97}
    blocks_df = points.withColumn(BLOCK_COL, floor_time("time", width))
    inputs = {name: (decay, col("value")) for name, decay in decays.items()}
    expected = []
    for symbol, series in SERIES.items():
        state = [0.0, 0.0]
        for time, value in series:
            state = [
                decay * previous + value
                for decay, previous in zip(decays.values(), state)
            ]
            expected.append((symbol, time, *state))
    smoothed_df = apply_exponential_smoothing(blocks_df, "symbol", "time", inputs)
    assert_same_rows(smoothed_df.select("symbol", "time", *decays), expected)


@PARAMETRIZE_WIDTH
@pytest.mark.parametrize("size", [0.25, 3.0, 12.0])
def test_range_breaks_match_sequential_scan(points, width, size):
    expected = []
    for symbol, series in SERIES.items():
        low, high = -math.inf, math.inf
        for time, value in series:
            if value - low >= size or high - value >= size:
                move = value - low if value - low >= size else value - high
                expected.append((symbol, time, value, move))
                low = high = value
            low, high = min(low, value), max(high, value)
    assert_same_rows(
        find_range_breaks(points, "symbol", "time", "value", size, width), expected
    )


def _expected_as_of_rows(max_age: timedelta) -> list[tuple]:
    expected = []
    for symbol, time, _ in _flatten_series(PROBES):
        matches = [
            value
            for ts, value in SERIES.get(symbol, [])
            if time - max_age <= ts <= time
        ]
        expected.append((symbol, time, matches[-1] if matches else None))
    return expected


@pytest.mark.parametrize(
    "candidates", [1024, 2, 1], ids=["minutes", "seconds", "instants"]
)
def test_as_of_join_matches_latest_row_regardless_of_age(spark, points, candidates):
    probes_df = make_df(spark, POINT_SCHEMA, _flatten_series(PROBES))
    joined_df = as_of_join(
        probes_df, points.union(points), "symbol", "time", "time", candidates
    )
    assert_same_rows(
        joined_df.select("symbol", "time", "match.value"),
        _expected_as_of_rows(1000 * DAY),
    )


def test_lookback_join_bounds_are_inclusive(spark, points):
    probes_df = make_df(spark, POINT_SCHEMA, _flatten_series(PROBES))
    joined_df = lookback_join(probes_df, points, "symbol", "time", "time", MINUTE)
    assert_same_rows(
        joined_df.select("symbol", "time", "match.value"), _expected_as_of_rows(MINUTE)
    )


@pytest.mark.parametrize("ranges_per_lane", [3, 256])
def test_range_join_returns_each_match_once(spark, points, ranges_per_lane):
    durations = [timedelta(), MINUTE, 3 * HOUR, 100_000 * DAY]
    range_rows = [
        (
            range_id,
            symbol,
            epoch_micros(time - durations[range_id % 4]),
            epoch_micros(time),
        )
        for range_id, (symbol, time, _) in enumerate(_flatten_series(PROBES))
    ]
    schema = {"number": "int", "symbol": "string", "since": "bigint", "until": "bigint"}
    ranges_df = clip_ranges(
        make_df(spark, schema, range_rows), points, "symbol", "time"
    )
    joined_df = range_join(
        ranges_df,
        points,
        ["symbol"],
        "time",
        lit(duration_micros(HOUR)),
        ranges_per_lane,
    )
    expected = [
        (range_id, time)
        for range_id, symbol, since, until in range_rows
        for time, _ in SERIES.get(symbol, [])
        if since <= epoch_micros(time) < until
    ]
    assert_same_rows(joined_df.select("number", "time"), expected)


def test_finds_gaps_within_and_across_bitmap_words(spark):
    boundary_values = [
        -(2**63),
        -(2**40),
        -65,
        -64,
        -1,
        0,
        62,
        63,
        64,
        66,
        2**22,
        2**38,
        2**63 - 1,
    ]
    numbers_by_key = {
        "edges": boundary_values,
        "scattered": Random(1).choices(range(-500, 500), k=1500),
        "complete": list(range(-100, 300)),
    }
    rows = [
        (key, number) for key, numbers in numbers_by_key.items() for number in numbers
    ]
    expected = [
        (key, lower, upper)
        for key, numbers in numbers_by_key.items()
        for lower, upper in pairwise(sorted(set(numbers)))
        if upper - lower > 1
    ]
    df = make_df(spark, {"key": "string", "number": "bigint"}, rows)
    assert_same_rows(find_gaps(df, "key", "number"), expected)


@pytest.mark.parametrize("split", [False, True], ids=["whole", "split"])
def test_cumulative_sum_is_unchanged_by_splitting_skewed_keys(points, split):
    nullable_key_df = points.withColumn("symbol", nullif("symbol", lit("busy")))
    skewed_keys_df = (
        nullable_key_df.select("symbol").filter("symbol IS NULL") if split else None
    )
    sums_df = with_cumulative_sum(
        nullable_key_df, ["symbol"], ["time"], col("value"), skewed_keys_df
    )
    expected = [
        (
            None if symbol == "busy" else symbol,
            *point,
            running_total,
            sum(value for _, value in series),
        )
        for symbol, series in SERIES.items()
        for point, running_total in zip(
            series, accumulate(value for _, value in series)
        )
    ]
    assert_same_rows(sums_df, expected)


def test_percentiles_and_medians_are_exact(points):
    ranked_df = ranks.rank_values(points, ["symbol"], "value")
    percentiles_df = ranked_df.groupBy("symbol").agg(
        ranks.median("value"), ranks.percentile("value", 95)
    )
    expected = []
    for symbol, series in SERIES.items():
        values = sorted(value for _, value in series)
        p95_rank = math.ceil(len(values) * 95 / 100)
        expected.append((symbol, statistics.median(values), values[p95_rank - 1]))
    assert_same_rows(percentiles_df, expected)


@PARAMETRIZE_WIDTH
def test_sessions_are_independent_of_period_width(points, width):
    sessionizer = Sessionizer(MINUTE, width, ["value"])
    intervals_df = points.withColumns({"first_at": col("time"), "last_at": col("time")})
    expected = []
    for symbol, time, value in _flatten_series(SERIES):
        if expected and expected[-1][0] == symbol and time - expected[-1][2] <= MINUTE:
            expected[-1][2:] = time, expected[-1][3] + value
        else:
            expected.append([symbol, time, time, value])
    assert_same_rows(
        sessionizer.across_periods(sessionizer.within_periods(intervals_df)), expected
    )


def test_split_by_time_returns_each_row_once_in_order(points):
    batches = split_by_time(points, "time", 3).values()
    times = [
        time
        for batch_df in batches
        for time in sorted(batch_df.toArrow()["time"].to_pylist())
    ]
    assert times == sorted(time for _, time, _ in _flatten_series(SERIES))
