"""Label the sliding windows of a byte string so that identical windows get the same label.

A window's label is the hash of its minimizer: the k-gram with the smallest hash (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share a minimizer, so a whole run
of windows can be shuffled as one row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickflow.llm.batches import run_starts

MIN_GRAM = 8

# Number of windows per chunk, sized to fit in the CPU cache.
_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinimizerRuns(NamedTuple):
    """Per-run arrays: source value index, start offset in that value, window count and label."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_minimizer_runs(values: pa.Array, window: int, gram_size: int) -> MinimizerRuns:
    """Find runs of ``window``-byte windows that share a minimizer of ``gram_size`` bytes.

    Every value must be at least one window long. Ties go to the leftmost k-gram, so two identical
    windows are never in the same run.
    """
    data, offsets = flatten_binary(values)
    chunks = [
        _chunk_runs(
            data[offset : offset + _CHUNK + window - 1], window, gram_size, offset
        )
        for offset in range(0, len(data) - window + 1, _CHUNK)
    ]
    starts, positions, labels = map(np.concatenate, zip(*chunks))
    run_indices = run_starts(positions)
    starts = starts[run_indices]
    labels = labels[run_indices]

    splits = np.sort(np.concatenate([starts, offsets[:-1]]), kind="stable")
    value_indices = np.searchsorted(offsets, splits, "right") - 1
    counts = (
        np.minimum(
            np.append(splits[1:], len(data)), offsets[value_indices + 1] - window + 1
        )
        - splits
    )
    splits, value_indices, counts = (
        column[counts > 0] for column in (splits, value_indices, counts)
    )
    run_labels = labels[np.searchsorted(starts, splits, "right") - 1]
    return MinimizerRuns(
        value_indices,
        splits - offsets[value_indices],
        counts,
        run_labels.view(np.int64),
    )


def _chunk_runs(
    data: np.ndarray, window: int, gram_size: int, chunk_offset: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset, minimizer position and minimizer hash of each run in a chunk."""
    block_hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    block_hashes ^= block_hashes >> np.uint64(29)
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for offset in [*range(0, gram_size - 8, 8), gram_size - 8]:
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER

    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    grams_per_window = window - gram_size + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = run_starts(minima)
    positions = (minima[starts] & _POSITION_MASK).view(np.int64)
    return starts + chunk_offset, positions + chunk_offset, hashes[positions]
