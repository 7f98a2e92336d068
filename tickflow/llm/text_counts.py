"""Exact word, symbol and repetition counts over the full text of each document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tickflow.llm.batches import (
    TokenizedTexts,
    byte_lengths,
    factorize,
    tokenize_lines,
    slice_by_size,
    words,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS``, all zero for a null text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a trigram that is repeated within the text.
    """
    return arrow_udf(
        _count_batch, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(text)


def _count_batch(texts: pa.Array) -> pa.Array:
    chunk_counts = [
        _count(texts[chunk].fill_null(""))
        for chunk in slice_by_size(byte_lengths(texts))
    ]
    columns = [
        np.concatenate([counts[name] for counts in chunk_counts])
        for name in COUNT_FIELDS
    ]
    return pa.StructArray.from_arrays(
        [column.astype(np.int64) for column in columns], COUNT_FIELDS
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    def sum_over_words(vocab_values: pa.Array) -> np.ndarray:
        return count_per_text(
            tokens.owners, vocab_values.to_numpy(zero_copy_only=False)[tokens.codes]
        )

    tokens = words(texts)
    lines = tokenize_lines(texts)
    vocabulary = tokens.vocabulary
    lengths = pc.utf8_length(vocabulary)
    distinct_line_text_indices = np.unique(
        lines.codes * len(texts) + lines.owners
    ) % len(texts)
    return {
        "n_words": count_per_text(tokens.owners),
        "word_chars": sum_over_words(lengths),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(distinct_line_text_indices),
        "n_repeat_words": count_per_text(tokens.owners[_in_repeated_window(tokens)]),
        "n_lines": count_per_text(lines.owners),
        "n_upper_words": sum_over_words(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_letterless_words": sum_over_words(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }


def _in_repeated_window(tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within its text.

    N-grams are extended one word at a time, discarding unique prefixes at each step.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(tokens.owners[:-last_offset] == tokens.owners[last_offset:])
    ngram_ids = tokens.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = factorize(
            ngram_ids * len(tokens.vocabulary) + tokens.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(tokens.codes), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
