"""Compare shingle sets within tiles: size-bounded groups of sets that share an LSH band.

Candidate pairs exist only inside a task, which outputs one row per set or per edge. A tile yields
fewer edges than it has sets, because sets in the same connected component are not compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickflow.llm.batches import factorize, concat_ranges, slice_by_size, rebatch_by_key
from tickflow.llm.setsketch import REGISTER, estimate_jaccard
from tickflow.llm.shingles import build_shingle_sets

# Two-sided tiles only compare sets from opposite sides; sets with this side are compared with all.
EITHER_SIDE = -1

# A single-band tile skips pairs that also share an earlier band; this value disables that check.
ANY_BAND = -1

_PAIR_BATCH_SIZE = 8192

# The probability of underestimating by this many standard errors is about one in 10**8.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts match if their ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. Bands are sized so that the false negative rate at the threshold is at most
    ``miss_rate``. The rate is much lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent < 100 or not 0 < self.miss_rate < 1:
            raise ValueError(f"{self} is out of range")

    @property
    def band_width(self) -> int:
        """Registers per band, chosen so a pair at the threshold collides in about 25% of bands."""
        return min(max(round(math.log(0.25, self.percent / 100)), 1), 16)

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate, 1 - (self.percent / 100) ** self.band_width)
        )

    @property
    def registers(self) -> int:
        return self.bands * self.band_width

    @property
    def least_estimate(self) -> float:
        """Minimum estimated Jaccard similarity for a pair to qualify for exact verification."""
        threshold = self.percent / 100
        standard_error = math.sqrt(threshold * (1 - threshold) / self.registers)
        return threshold - _STANDARD_ERRORS * standard_error


def screen(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Keep sets that form at least one candidate pair in their tile, based on sketch similarity."""
    for tiles in rebatch_by_key(batches, "tile", "registers"):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _find_candidate_pairs(
            tiles, _component_labels(tiles), similarity
        ):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.filter(is_candidate)


def confirm(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's ``(node, root)`` spanning edges, verified by exact Jaccard similarity."""
    for tiles in rebatch_by_key(batches, "tile", "text"):
        edges = np.array(
            list(_find_spanning_edges(tiles, similarity)), np.int64
        ).reshape(-1, 2)
        yield pa.record_batch(
            [tiles["node"].take(indices) for indices in edges.T], ["node", "root"]
        )


def _find_spanning_edges(
    tiles: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[int, int]]:
    shingles, sizes = build_shingle_sets(tiles["text"], similarity.words)
    shingle_sets = np.split(shingles, np.cumsum(sizes))
    labels = _component_labels(tiles)
    for left_indices, right_indices in _find_candidate_pairs(tiles, labels, similarity):
        for left, right in zip(left_indices.tolist(), right_indices.tolist()):
            if labels[left] == labels[right]:
                continue
            intersection_size = len(
                np.intersect1d(
                    shingle_sets[left], shingle_sets[right], assume_unique=True
                )
            )
            if 100 * intersection_size >= similarity.percent * (
                sizes[left] + sizes[right] - intersection_size
            ):
                labels[labels == labels[right]] = labels[left]
                yield right, left


def _component_labels(tiles: pa.RecordBatch) -> np.ndarray:
    """Label each set with an integer that identifies its tile and known connected component."""
    return factorize(tiles["tile"]) * len(tiles) + factorize(tiles["component"])


def _find_candidate_pairs(
    tiles: pa.RecordBatch, labels: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs. Merging ``labels`` in place prunes later pairs."""
    sizes, sides, bands = (
        tiles[name].to_numpy() for name in ("n_shingles", "side", "band")
    )
    registers = np.frombuffer(b"".join(tiles["registers"].to_pylist()), REGISTER)
    registers = registers.reshape(len(tiles), similarity.registers)
    indices = np.arange(len(tiles))
    tile_ids = factorize(tiles["tile"])
    pair_counts = np.cumsum(np.bincount(tile_ids))[tile_ids] - indices - 1

    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[chunk], pair_counts[chunk])
        right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        compatible_sides = (sides[left] == EITHER_SIDE) | (sides[left] != sides[right])
        different_components = labels[left] != labels[right]
        is_eligible = (
            compatible_sides
            & different_components
            & (100 * smaller >= similarity.percent * larger)
        )
        left = left[is_eligible]
        right = right[is_eligible]

        estimate = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_similar = estimate >= similarity.least_estimate
        left, right = left[is_similar], right[is_similar]

        register_matches = registers[left] == registers[right]
        band_matches = register_matches.reshape(
            -1, similarity.bands, similarity.band_width
        ).all(axis=2)
        belongs_to_tile = (bands[left] == ANY_BAND) | (
            bands[left] == band_matches.argmax(axis=1)
        )
        yield left[belongs_to_tile], right[belongs_to_tile]
