"""Test repeated passage removal against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_document,
    fail_first_task_attempt,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
)
from tickflow.llm import seed_ranks
from tickflow.llm.corpus import read_table
from tickflow.llm.queries import repeated_passages
from tickflow.llm.repeats import cut_repeats, remove_repeated_text


def brute_force_cut_repeats(rows: list[dict], window_size: int) -> list[tuple]:
    """Return each row's document ID, original byte length, removed spans and remaining bytes."""

    def get_sort_key(row: dict) -> tuple:
        data = (row["text"] or "").encode()
        return row["doc_id"] is None, row["doc_id"], sha256(data).digest(), data

    seen, results = set(), {}
    for key in sorted(set(map(get_sort_key, rows))):
        data, spans = key[-1], []
        for offset in range(len(data) - window_size + 1):
            if data[offset : offset + window_size] not in seen:
                seen.add(data[offset : offset + window_size])
            elif spans and spans[-1]["end"] >= offset:
                spans[-1]["end"] = offset + window_size
            else:
                spans.append({"start": offset, "end": offset + window_size})
        remaining = bytearray(data)
        for span in reversed(spans):
            del remaining[span["start"] : span["end"]]
        results[key] = len(data), spans, bytes(remaining)
    return [(row["doc_id"], *results[get_sort_key(row)]) for row in rows]


def test_sample_corpus_repeated_passages_match_brute_force(spark, sample_dir):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_cut_repeats(
            collect_records(read_table(spark, sample_dir, "documents")), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_handles_length_threshold_overlaps_long_texts_and_edge_cases(spark):
    passage = make_text("passage", 80)
    long_text = make_text("long", 60_000)
    texts = [
        f"({passage})",
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        f"{make_text('a', 30)}!{passage[200:260]}",
        f"{passage[260:320]}!{make_text('b', 30)}",
        *("x" * 100, "y" * 101, "é" * 3000, "abc" * 40_000, "short", "short"),
        *(f"{long_text} {long_text[1000:1200]}", f"!{long_text}", f"!{long_text}"),
    ]
    rows = make_documents(texts) + make_edge_case_documents(passage)
    assert_same_rows(
        cut_repeats(with_conflicting_columns(make_documents_df(spark, rows))),
        brute_force_cut_repeats(rows, 100),
    )


@pytest.mark.parametrize("width", [17, 150])
def test_spliced_texts_match_brute_force_with_hot_keys_and_task_retries(
    spark, monkeypatch, tiny_broadcasts, width
):
    monkeypatch.setattr(seed_ranks, "CROWD_RANGE", (20, 20))
    rng = random.Random(width)
    texts = ["".join(rng.choices("abç", k=900))]
    for _ in range(60):
        left, right = rng.choices(texts, k=2)
        prefix = left[: rng.randrange(900)]
        suffix = right[rng.randrange(len(right)) :]
        texts.append(f"{prefix}b{suffix[:900]}")
    rng.shuffle(texts)
    rows = make_documents(texts)
    assert_same_rows(
        cut_repeats(fail_first_task_attempt(make_documents_df(spark, rows)), width),
        brute_force_cut_repeats(rows, width),
    )


def test_null_doc_ids_sort_after_max_doc_id(spark, large_plans):
    passage = make_text("passage", 40)
    rows = [
        make_document(None, f"{make_text(seed, 30)} {passage}") for seed in range(100)
    ]
    rows += [rows[0]] * 100 + [
        make_document(2**63 - 1, passage),
        make_document(None, passage),
    ]
    assert_same_rows(
        cut_repeats(make_documents_df(spark, rows)), brute_force_cut_repeats(rows, 100)
    )


def test_removal_returns_valid_utf8_and_preserves_columns(spark):
    passage = make_text("passage", 40)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, make_documents([f"{passage}é", f"new:{passage}è!", None])
        )
    )
    result = remove_repeated_text(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"), [(0, f"{passage}é"), (1, "new:!"), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(make_documents_df(spark, [])).isEmpty()
