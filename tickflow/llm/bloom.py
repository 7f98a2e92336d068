"""A blocked Bloom filter, built and probed with built-in functions.

A key sets one bit in each of the eight words of one 512-bit block, so a probe touches a single row
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tickflow.llm.staging import materialize_result

# 32 MB of bits. More keys than fit only let more false positives through.
MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"_word{number}" for number in range(8)]


class BloomFilter:
    """The values of one column, as a table of at most ``max_blocks`` rows that is broadcast."""

    def __init__(
        self, keys: DataFrame, bits_per_key: int = 16, max_blocks: int = MAX_BLOCKS
    ):
        needed = math.ceil(keys.count() * bits_per_key / (64 * len(_WORD_COLUMNS)))
        self.blocks = min(max(needed, 1), max_blocks)
        key = keys[0]
        bits = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
        self._table = materialize_result(
            keys.groupBy(self._block(key)).agg(*bits), "bloom-filter"
        )

    def probe(self, rows: DataFrame, key: str, flag: str) -> DataFrame:
        """Add ``flag``: true for every key in the filter, and for a few of the others."""
        blocks = rows.select("*", self._block(col(key)))
        joined = blocks.join(broadcast(self._table), "_block", "left")
        bits = [
            col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(col(key)).items()
        ]
        all_set = coalesce(reduce(operator.and_, bits), lit(False))
        return joined.withColumn(flag, all_set).drop("_block", *_WORD_COLUMNS)

    def _block(self, key: Column) -> Column:
        return pmod(xxhash64(key), lit(self.blocks)).alias("_block")


def _bit_masks(key: Column) -> dict[str, Column]:
    """For each word the bit that six bits of a second hash select."""
    second = xxhash64(key, lit(1))

    def mask(number: int) -> Column:
        place = shiftright(second, 6 * number).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), place)

    return {word: mask(number) for number, word in enumerate(_WORD_COLUMNS)}
