"""SetSketch: small integer registers that support merging, LSH banding and similarity estimation.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Every element
draws an exponential value for each register. A register keeps the minimum, quantized to powers of
``BASE``. The probability that two sets agree in a register is at least their Jaccard similarity.
"""

import numpy as np

from tickflow.llm.batches import mix64

# With this base and rate, 16-bit registers support sets of up to 10**18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 24


def build_set_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set. ``elements`` holds the sets' concatenated 64-bit hashes.

    Each element draws values in ascending order, as arrivals of a Poisson process assigned to
    random registers. It stops once it exceeds every register minimum of its set, so most elements
    of a large set need only one draw.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_arrival = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        draws = np.arange(num_drawn, num_drawn + 1 + num_drawn // 4, dtype=np.uint64)
        bits = mix64(elements + (draws[:, None] + np.uint64(1)) * _STREAM_STEP)
        uniform = ((bits >> _SLOT_BITS).view(np.int64) + 0.5) / 2 ** (64 - _SLOT_BITS)
        arrivals = last_arrival - np.cumsum(np.log(uniform), axis=0)
        register_idx = (
            bits.view(np.int64) & (2**_SLOT_BITS - 1)
        ) * num_registers >> _SLOT_BITS
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_idx).ravel(),
            arrivals.ravel(),
        )
        is_active = arrivals[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_arrival = arrivals[-1][is_active]
        num_drawn += len(draws)
    levels = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of rows, given the set sizes.

    Let ``u`` and ``v`` be each set's fraction of the summed sizes. The left register is greater with
    probability ``u - vJ`` and the right with ``v - uJ``, to within ``BASE - 1``. The estimate is the
    root that maximizes the joint likelihood of the greater, lesser and equal register counts.
    """
    u = left_size / (left_size + right_size)
    v = 1 - u
    frac_greater = np.count_nonzero(left > right, axis=-1) / left.shape[-1]
    frac_less = np.count_nonzero(left < right, axis=-1) / left.shape[-1]
    left_term = u**2 * (1 - frac_greater)
    right_term = v**2 * (1 - frac_less)
    root = np.sqrt(
        (left_term - right_term) ** 2 + 4 * frac_greater * frac_less * (u * v) ** 2
    )
    return (left_term + right_term - root) / (2 * u * v)
