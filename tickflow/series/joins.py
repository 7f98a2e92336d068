"""Temporal joins, implemented as equi-joins on a key and a time bucket.

Bucketing spreads a hot key across tasks and limits the number of comparisons per row. Because these
are plain equi-joins, Spark can still broadcast a small side and split a skewed bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from tickflow.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    shift,
)
from tickflow.functions.numbers import ColumnOrName, as_column, ceil_div, floor_div
from tickflow.series.blocks import block_window, with_running_aggregates_in_blocks
from tickflow.series.groups import get_max_and_total_counts
from tickflow.session import get_shuffle_partitions

MATCH_COL = "match"

_BLOCK_WIDTHS_BY_SLOT = {MINUTE: [DAY], SECOND: [HOUR], MICROSECOND: [MINUTE, DAY]}


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: ColumnOrName,
    right_time: ColumnOrName,
    max_candidates: int = 1024,
) -> DataFrame:
    """Add ``match``: the key's latest right row at or before each left row, with no age limit.

    Each time bucket present on the left is split into the validity intervals of the right rows.
    The left side is joined to these intervals and never sorted by time. The bucket width is chosen
    so that a bucket holds at most ``max_candidates`` right rows. Right rows are deduplicated.
    Both inputs are read twice, so pass materialized DataFrames.
    """
    right_time, left_time = as_column(right_time), as_column(left_time)

    def fits_candidate_limit(width: timedelta) -> bool:
        max_count, _ = get_max_and_total_counts(
            right, [key, floor_time(right_time, width)]
        )
        return max_count <= max_candidates

    bucket_width = next(filter(fits_candidate_limit, (MINUTE, SECOND)), MICROSECOND)
    record = struct(right_time.alias("_at"), *_get_non_key_columns(right, key))
    candidates = right.select(key, right_time.alias("_from"), record.alias(MATCH_COL))
    left_buckets = left.select(
        key, floor_time(left_time, bucket_width).alias("_from")
    ).distinct()
    boundaries = (
        candidates.unionByName(left_buckets, allowMissingColumns=True)
        .filter(col("_from").isNotNull())
        .groupBy("_from", key)
        .agg(F.max(MATCH_COL).alias(MATCH_COL))
    )
    blocks = [
        floor_time("_from", width) for width in _BLOCK_WIDTHS_BY_SLOT[bucket_width]
    ]
    forward_filled = with_running_aggregates_in_blocks(
        boundaries, [key], "_from", blocks, {MATCH_COL: (F.max, MATCH_COL)}
    )
    next_boundary = lead("_from").over(block_window(key, "_from"))
    intervals = forward_filled.select(
        col(key).alias("_key"),
        "_from",
        coalesce(next_boundary, shift("_from", bucket_width)).alias("_until"),
        MATCH_COL,
    ).filter(col(MATCH_COL).isNotNull())
    join_conditions = [
        floor_time(left_time, bucket_width) == floor_time("_from", bucket_width),
        col(key) == col("_key"),
        left_time >= col("_from"),
        left_time < col("_until"),
    ]
    return left.join(intervals, join_conditions, "left").select(
        *left.columns, MATCH_COL
    )


def lookback_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: ColumnOrName,
    right_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``match``: the key's greatest right row in ``[left_time - lookback, left_time]``.

    Right rows are compared column by column, so put the sort column first. They should form a
    regular series with only a few rows per key in any ``lookback`` interval.
    """
    right_bucket = floor_time(right_time, lookback)
    candidates = (
        right.withColumn(
            "_slot", explode(array(right_bucket, shift(right_bucket, lookback)))
        )
        .groupBy(key, "_slot")
        .agg(collect_list(struct(*_get_non_key_columns(right, key))).alias("_rows"))
    )
    since = shift(left_time, -lookback)
    until = as_column(left_time)
    matches = F.filter("_rows", lambda row: row[right_time].between(since, until))
    return (
        left.withColumn("_slot", floor_time(left_time, lookback))
        .join(candidates, [key, "_slot"], "left")
        .select(*left.columns, array_max(matches).alias(MATCH_COL))
    )


def clip_ranges(ranges: DataFrame, df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Clip each ``[since, until)`` range to the days spanned by its key's rows in ``df``.

    This keeps the cost of ``range_join`` proportional to its output, even for very long ranges.
    """
    day = floor_time(time_col, DAY)
    key_bounds = df.groupBy(key).agg(
        unix_micros(F.min(day)).alias("_first"),
        unix_micros(shift(F.max(day), DAY)).alias("_last"),
    )
    clipped_bounds = {
        "since": greatest("since", "_first"),
        "until": least("until", "_last"),
    }
    clipped = (
        ranges.join(key_bounds, key).withColumns(clipped_bounds).select(ranges.columns)
    )
    return clipped.filter(col("since") < col("until"))


def range_join(
    ranges: DataFrame,
    df: DataFrame,
    keys: list[str],
    time_col: str,
    bucket_micros: Column,
    ranges_per_salt: int = 256,
) -> DataFrame:
    """Join each range to the rows with matching keys and a timestamp in ``[since, until)``.

    Bounds are in epoch microseconds, and ``bucket_micros`` may depend on the keys. The output can
    be far larger than either input, which Spark's skew join handling cannot detect. Buckets that
    overlap many ranges are therefore salted, with their rows replicated for each salt value.
    """
    time_micros = unix_micros(time_col)
    since = col("since")
    until = col("until")
    bucket_ids = sequence(
        floor_div(since, bucket_micros), floor_div(until - 1, bucket_micros)
    )
    bucketed_ranges = ranges.filter(since < until).withColumn(
        "_slot", explode(bucket_ids)
    )
    bucketed_rows = df.withColumn("_slot", floor_div(time_micros, bucket_micros))

    bucket_keys = [*keys, "_slot"]
    salted_keys = [*keys, "_slot", "_lane"]
    salt_counts = bucketed_ranges.groupBy(*bucket_keys).agg(
        ceil_div(count("*"), ranges_per_salt).alias("_lanes")
    )
    salt = pmod(xxhash64(*ranges.columns), "_lanes")
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    # Set the partition count explicitly, or AQE would coalesce because the inputs look small.
    num_partitions = get_shuffle_partitions(ranges.sparkSession)
    salted_ranges = (
        bucketed_ranges.join(salt_counts, bucket_keys)
        .withColumn("_lane", salt)
        .repartition(num_partitions, *salted_keys)
    )
    replicated_rows = bucketed_rows.join(salt_counts, bucket_keys).withColumn(
        "_lane", all_salts
    )
    return (
        salted_ranges.join(replicated_rows.hint("merge"), salted_keys)
        .filter((time_micros >= since) & (time_micros < until))
        .drop("_slot", "_lanes", "_lane")
    )


def _get_non_key_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name != key]
