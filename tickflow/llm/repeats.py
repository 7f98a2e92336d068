"""Exact substring deduplication, within and across documents.

A byte is removed if it is in a substring of ``min_bytes`` that also starts earlier in the corpus.
Suffixes are ranked to that depth by prefix doubling, and all but the first of each rank are
duplicates. Two lossless prefilters exclude most bytes from ranking: one skips later copies of a
whole text, and the other skips suffixes containing a substring that occurs nowhere else.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tickflow.llm.batches import factorize, run_starts
from tickflow.llm.corpus import digest, pack_rows, text_or_empty, unpack_rows
from tickflow.llm.minimizers import MIN_GRAM, find_minimizer_runs
from tickflow.llm.prefix_doubling import merge_adjacent_spans, rank_suffixes
from tickflow.llm.prefix_sums import with_prefix_sums
from tickflow.llm.repeated_rows import join_once
from tickflow.llm.staging import ScratchTables, materialize_result

MIN_BYTES = 100


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and ``kept`` for each row of ``docs``.

    Texts are compared as UTF-8 bytes in ``doc_id`` order. Spans are maximal, sorted and
    end-exclusive; ``kept`` holds the remaining bytes. Matches may overlap but never cross documents.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows count as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input produces empty output.
    """
    with_spans = _with_repeat_spans(docs.select("doc_id", "text"), min_bytes)
    text_bytes = coalesce("row.text", lit("")).cast("binary")
    deduped = arrow_udf(_remove_spans_as_binary, "binary")(text_bytes, "spans")
    size = length(text_bytes).cast("bigint")
    return with_spans.select(
        "row.doc_id", size.alias("n_bytes"), "spans", deduped.alias("kept")
    )


def remove_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``docs`` with the spans found by ``cut_repeats`` removed from each text.

    A character split by a span boundary is dropped. Null texts and other columns are unchanged.
    """
    text = col("row.text")
    deduped = arrow_udf(_remove_spans_as_text, "string")(
        coalesce(text, lit("")).cast("binary"), "spans"
    )
    return unpack_rows(
        _with_repeat_spans(docs, min_bytes), text=when(text.isNotNull(), deduped)
    )


def _document_sort_key() -> Column:
    """Build a key that sorts documents by id (nulls last), then by the ``digest`` of their text."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", digest(text_or_empty()).alias("digest"))


def _with_repeat_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Pack rows and add ``spans``. Duplicate texts of at least ``min_bytes`` get one full span."""
    if min_bytes < 2 * MIN_GRAM:
        raise ValueError(f"repeats must be at least {2 * MIN_GRAM} bytes long")
    originals = _find_spans_in_distinct_texts(docs, min_bytes)
    size = octet_length("row.text").cast("bigint")
    full_span = array(struct(lit(0).cast("bigint").alias("start"), size.alias("end")))
    is_duplicate = col("doc").isNull() & (size >= min_bytes)
    joined = pack_rows(docs, key=_document_sort_key()).join(originals, "key", "left")
    spans = coalesce("spans", when(is_duplicate, full_span), array())
    return joined.select("row", spans.alias("spans"))


def _find_spans_in_distinct_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the first ``key`` and any ``spans`` of each distinct text of at least ``min_bytes``.

    Texts get a sequential ``doc`` number, so those sharing an id are still spread across tasks.
    """
    rows = docs.select(_document_sort_key().alias("key"), col("text").cast("binary"))
    rows = rows.filter(length("text") >= min_bytes)

    with ScratchTables(docs.sparkSession, "repeats") as scratch:
        all_keys = scratch.write(rows.select("key"))
        first_keys = (
            all_keys.groupBy("key.digest").agg(F.min("key").alias("key")).select("key")
        )
        numbered = with_prefix_sums(
            first_keys, ["key"], {"doc": lit(1).cast("bigint")}, scratch
        )
        doc_index = scratch.write(numbered)
        texts = scratch.write(join_once(rows, doc_index, all_keys).drop("key"))
        candidates = scratch.write(
            _collect_merged_spans(_find_candidate_spans(texts, min_bytes))
        )
        exploded = texts.join(candidates, "doc").select("doc", "text", inline("spans"))
        span_bytes = substring("text", col("start") + 1, col("end") - col("start"))
        regions = scratch.write(
            exploded.select("doc", "start", span_bytes.alias("data"))
        )
        scratch.drop(texts)

        runs = rank_suffixes(regions, min_bytes, scratch)
        duplicate_runs = runs.filter(
            (col("rank_doc") != col("doc")) | (col("shift") != 0)
        )
        duplicate_spans = duplicate_runs.select(
            "doc", "start", (col("end") + min_bytes - 1).alias("end")
        )
        return materialize_result(
            doc_index.join(_collect_merged_spans(duplicate_spans), "doc", "left"),
            "repeats",
        )


def _find_candidate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte spans of all windows whose minimizer also occurs in a window elsewhere."""
    schema = "label bigint, recurs boolean, doc bigint, start bigint, length int"
    runs = texts.mapInArrow(
        partial(_compute_minimizer_batches, window=min_bytes), schema
    )
    partition_key = coalesce("label", xxhash64("doc", "start"))
    with_counts = runs.withColumn("label", partition_key).withColumn(
        "count", count("*").over(Window.partitionBy("label"))
    )
    candidates = with_counts.filter(col("recurs") | (col("count") > 1))
    return candidates.select(
        "doc", "start", (col("start") + col("length")).alias("end")
    )


def _compute_minimizer_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield minimizer runs, emitting each label once per batch.

    Later runs with the same label are already known to recur, so their label is set to null.
    """
    for batch in batches:
        runs = find_minimizer_runs(batch["text"], window, window // 2)
        codes = factorize(runs.labels)
        seen_before = np.ones(len(codes), bool)
        seen_before[run_starts(np.maximum.accumulate(codes))] = False
        yield pa.record_batch(
            {
                "label": pa.array(runs.labels, mask=seen_before),
                "recurs": np.bincount(codes)[codes] > 1,
                "doc": batch["doc"].take(runs.owners),
                "start": runs.starts.astype(np.int64),
                "length": (runs.counts + window - 1).astype(np.int32),
            }
        )


def _collect_merged_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans and collect them into a sorted array."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return merge_adjacent_spans(spans, ["doc"]).groupBy("doc").agg(sorted_spans)


def _bytes_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[bytes]:
    for data, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(data)]
        yield b"".join(data[start:end] for start, end in zip(starts, ends))


def _remove_spans_as_binary(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(_bytes_outside_spans(texts, spans), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (data.decode(errors="ignore") for data in _bytes_outside_spans(texts, spans)),
        pa.string(),
    )
