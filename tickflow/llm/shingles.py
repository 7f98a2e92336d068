"""Compute each text's set of word shingles as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickflow.llm.batches import run_starts, words

_WORD_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, and the size of each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    tokens = words(pc.ascii_lower(texts.fill_null("")))
    vocabulary = tokens.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        tokens.codes
    ]
    word_counts = np.bincount(tokens.owners, minlength=len(texts))
    words_left = np.cumsum(word_counts)[tokens.owners] - np.arange(len(word_hashes))

    shingles = word_hashes.copy()
    padded = np.pad(word_hashes, (0, width))
    for offset in range(1, width):
        shingles *= _WORD_HASH_MULTIPLIER
        shingles += padded[offset : offset + len(word_hashes)] * (words_left > offset)
    is_complete = words_left >= np.minimum(word_counts, width)[tokens.owners]
    shingles = shingles[is_complete]
    text_ids = tokens.owners[is_complete]

    for text_shingles in np.split(shingles, run_starts(text_ids)[1:]):
        text_shingles.sort()
    distinct_idx = run_starts(text_ids, shingles)
    return shingles[distinct_idx], np.bincount(
        text_ids[distinct_idx], minlength=len(texts)
    )
