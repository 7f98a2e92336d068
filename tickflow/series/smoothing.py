"""Exponential smoothing as a parallel prefix computation, entirely in Spark expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lit,
    row_number,
    sort_array,
    struct,
)

from tickflow.functions.numbers import floor_div
from tickflow.series.blocks import BLOCK_COL, block_window

# Within a chunk, inputs are scaled by decay ** -step. These two bounds keep that below 1e128.
_CHUNK_ROWS = 128
_MIN_DECAY = 0.1


def apply_exponential_smoothing(
    df: DataFrame, key: str, order_col: str, series: Mapping[str, tuple[float, Column]]
) -> DataFrame:
    """For each ``name: (decay, input)``, add ``y = decay * previous y + input``, starting at 0.

    ``df`` must contain ``BLOCK_COL``. The recurrence unrolls to a weighted running sum, which each
    chunk of a block computes from zero. The carry-over from earlier chunks is computed from one
    summary row per chunk, decayed and added in. There is no warm-up or reset: the result matches
    a single sequential pass over the whole series.
    """
    decays = {name: decay for name, (decay, _) in series.items()}
    if not all(_MIN_DECAY <= decay < 1 for decay in decays.values()):
        raise ValueError(f"decays must lie in [{_MIN_DECAY}, 1), got {decays}")

    def decay_weight(name: str, steps: Column) -> Column:
        return F.pow(lit(decays[name]), steps)

    step = col("_step")
    scaled = (
        df.withColumn("_index", row_number().over(block_window(key, order_col)) - 1)
        .withColumn("_chunk", floor_div("_index", _CHUNK_ROWS).cast("int"))
        .withColumn("_step", col("_index") % _CHUNK_ROWS + 1)
        .withColumns(
            {
                name: value / decay_weight(name, step)
                for name, (_, value) in series.items()
            }
        )
    )
    chunks = scaled.groupBy(key, BLOCK_COL, "_chunk").agg(
        F.max(step).alias("_rows"),
        *(
            (F.sum(name) * decay_weight(name, F.max(step))).alias(name)
            for name in series
        ),
    )
    running_window = (
        Window.partitionBy(key, BLOCK_COL, "_chunk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial_values = get("_inherited", "_chunk")
    smoothed_cols = {
        name: (initial_values[name] + F.sum(name).over(running_window))
        * decay_weight(name, step)
        for name in series
    }
    return (
        scaled.join(
            _compute_chunk_initial_values(chunks, key, decays), [key, BLOCK_COL], "left"
        )
        .withColumns(smoothed_cols)
        .drop("_index", "_chunk", "_step", "_inherited")
    )


def _compute_chunk_initial_values(
    chunks: DataFrame, key: str, decays: Mapping[str, float]
) -> DataFrame:
    """Return each series' value just before each chunk, as one chunk-ordered array per block."""
    # Beyond this many rows the weight underflows to zero as a double, so older chunks add nothing.
    lookback_rows = (
        math.ceil(math.log(math.ulp(0.0)) / math.log(max(decays.values())))
        + 2 * _CHUNK_ROWS
    )
    chunk_window = Window.partitionBy(key).orderBy(BLOCK_COL, "_chunk")
    lookback_window = (
        Window.partitionBy(key).orderBy("_end").rangeBetween(-lookback_rows, -1)
    )
    chunk_start = col("_end") - col("_rows")

    def compute_initial_value(name: str) -> Column:
        def add_decayed_chunk(acc: Column, chunk: Column) -> Column:
            return acc + chunk[name] * F.pow(
                lit(decays[name]), chunk_start - chunk["_end"]
            )

        return aggregate("_earlier", lit(0.0), add_decayed_chunk).alias(name)

    return (
        chunks.withColumn("_end", F.sum("_rows").over(chunk_window))
        .withColumn(
            "_earlier", collect_list(struct("_end", *decays)).over(lookback_window)
        )
        .withColumn("_values", struct("_chunk", *map(compute_initial_value, decays)))
        .groupBy(key, BLOCK_COL)
        .agg(sort_array(collect_list("_values")).alias("_inherited"))
    )
