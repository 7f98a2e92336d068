"""Array helpers for processing Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time, to limit the size of per-word and per-byte arrays.
SLICE_BYTES = 2 * 1024 * 1024


class TokenizedTexts(NamedTuple):
    """The tokens (words or lines) of several texts in order, as indices into ``vocabulary``."""

    owners: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    return _encode_non_blank(pc.ascii_split_whitespace(texts))


def tokenize_lines(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into non-blank lines."""
    return _encode_non_blank(pc.split_pattern(texts, "\n"))


def _encode_non_blank(token_lists: pa.Array) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(tokens), 0), pc.ascii_is_space(tokens)
    )
    encoded = tokens.filter(is_non_blank).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_blank).to_numpy()
    return TokenizedTexts(
        text_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or zero for null."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices that exceed ``target_size`` by less than their last element's size."""
    if len(sizes):
        starts = run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
        yield from map(slice, starts, [*starts[1:], len(sizes)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index zero and every index at which any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_col: str,
    payload_col: str,
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key_col`` so that no key spans multiple batches.

    Each batch holds about ``target_bytes`` of ``payload_col``, so one call can process many small
    groups. The caller must bound the size of each group.
    """
    for batch in _align_to_group_boundaries(batches, key_col):
        starts = run_starts(batch[key_col].to_numpy())
        bounds = np.append(starts, len(batch))
        for group_slice in slice_by_size(
            np.add.reduceat(byte_lengths(batch[payload_col]), starts), target_bytes
        ):
            yield batch[bounds[group_slice.start] : bounds[group_slice.stop]]


def _align_to_group_boundaries(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(run_starts(keys)[-1])
        if last_group_start or (buffer and buffer[-1][key_col][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
