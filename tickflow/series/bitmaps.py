"""Sets of integers, such as trade ids, stored as bitmaps of 64-bit words.

Sequential ids are dense, so partial aggregation packs up to 64 rows into one word before the
shuffle and collapses duplicates into one bit. The results are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from tickflow.functions.numbers import ColumnOrName, as_column
from tickflow.series.blocks import with_running_aggregates

_WORD_BITS = 64


def get_word_index(value: ColumnOrName) -> Column:
    """Return the index of the word that holds a value's bit, for use as a grouping key."""
    return shiftright(value, 6)


def aggregate_bitmap(value: ColumnOrName) -> Column:
    """Aggregate values that share a word index into a 64-bit bitmap."""
    return bit_or(_shift_left(1, as_column(value).bitwiseAND(_WORD_BITS - 1)))


def find_gaps(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return ``(key, lower, upper)`` for each pair of adjacent values differing by more than one."""
    bits, position = col("bits"), col("position")
    word_start = col("word") * _WORD_BITS

    def get_max_value(bitmap: Column) -> Column:
        return when(bitmap != 0, word_start + (length(F.bin(bitmap)) - 1))

    words = df.groupBy(key, get_word_index(value_col).alias("word")).agg(
        aggregate_bitmap(value_col).alias("bits")
    )
    words_with_prior_max = with_running_aggregates(
        words,
        [key],
        "word",
        [shiftright("word", 16), shiftright("word", 32)],
        {"earlier": (F.max, get_max_value(bits))},
        include_current=False,
    )
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(bitwise_not(_shift_left(-1, position)))
    return (
        words_with_prior_max.withColumn(
            "position", explode(sequence(lit(0), lit(_WORD_BITS - 1)))
        )
        .filter(bit_get(run_starts, position) == 1)
        .select(
            key,
            coalesce(get_max_value(lower_bits), "earlier").alias("lower"),
            (word_start + position).alias("upper"),
        )
        .filter(col("upper") > col("lower") + 1)
    )


def _shift_left(pattern: int, position: Column) -> Column:
    return call_function("shiftleft", lit(pattern).cast("bigint"), position.cast("int"))
