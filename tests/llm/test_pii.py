"""Test rule-based PII spans against reference regexes, and model predictions on held-out texts. All values are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
)
from tickflow.llm.corpus import read_table, row_key
from tickflow.llm.pii import Detector, find_personal_data, redact, train_detector
from tickflow.llm.pii_candidates import BASE_KINDS
from tickflow.llm.spans import build_span_report

LABELLED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
BASE_COLUMNS = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]

# The same format may or may not be PII depending on the preceding word; "#" is a digit placeholder.
CASES = (
    ("phone", "call", "###-555-####"),
    (None, "order", "###-555-####"),
    ("birthdate", "born", "19##-0#-1#"),
    (None, "published", "19##-0#-1#"),
    ("card", "card", "#### #### #### ####"),
    (None, "serial", "978#########"),
    ("email", "or", "user# at example dot org"),
)


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (i % 2 + 1)) for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def brute_force(row: dict) -> tuple:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = {
        kind: [
            match.span()
            for match in re.finditer(pattern, row["text"] or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in rules.items()
    }
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for kind in spans for start, end in spans[kind]
    )
    return (
        row["doc_id"],
        *map(len, spans.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def labelled(doc_id: int) -> tuple:
    rng, text, spans = random.Random(doc_id), "", []
    for kind, context_word, template in rng.choices(CASES, k=4):
        text += f" {make_text(rng.random(), 8)} {context_word} "
        value = re.sub("#", lambda _: rng.choice("0123456789"), template)
        spans += [(kind, len(text), len(text) + len(value))] if kind else []
        text += value
    return doc_id, text, spans or None


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    rows = [*map(labelled, range(300)), (None, None, None)]
    return train_detector(
        spark.createDataFrame(rows, LABELLED_SCHEMA), max_documents=250, trees=6
    )


def build_pii_report(docs, detector):
    spans = find_personal_data(docs, detector)
    return build_span_report(docs, row_key(), spans, BASE_KINDS, by_kind=True)


def test_reloaded_detector_classifies_held_out_values_by_context(
    spark, detector, tmp_path
):
    detector.save(str(tmp_path / "detector"))
    loaded = Detector.load(spark, str(tmp_path / "detector"))
    assert loaded.thresholds == detector.thresholds
    rows = [labelled(doc_id) for doc_id in range(1000, 1200)]
    spans = find_personal_data(spark.createDataFrame(rows, LABELLED_SCHEMA), loaded)
    predicted = set(
        map(tuple, spans.select("doc_id", "kind", "start", "end").collect())
    )
    expected = {
        (doc_id, *span) for doc_id, _, doc_spans in rows for span in doc_spans or []
    }
    assert len(predicted & expected) >= 0.98 * len(predicted | expected)


def test_sample_corpus_base_spans_match_brute_force(spark, detector, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    assert_same_rows(
        build_pii_report(docs, detector).select(BASE_COLUMNS),
        map(brute_force, collect_records(docs)),
    )


def test_handles_random_fragments_long_texts_and_edge_cases(spark, detector):
    fragments = [
        "4111",
        "1111 ",
        "1.",
        "255",
        "256.",
        "007",
        "+1",
        " (",
        "x.y",
        *"-_@😀 ",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(500)]
    texts += [
        f"{make_text('long', 200_000)} a@b.example",
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    rows = make_documents(texts) + make_edge_case_documents(
        "4111 1111 1111 1111 or +1 (212) 555-0100"
    )
    report = build_pii_report(
        with_conflicting_columns(make_documents_df(spark, rows)), detector
    )
    assert_same_rows(report.select(BASE_COLUMNS), map(brute_force, rows))


def test_redaction_replaces_only_pii_spans(spark, detector):
    expected_by_text = {
        "😀 a@b.example, call 212-555-0100 now": "😀 [EMAIL], call [PHONE] now",
        "your order 212-555-0100 left": "your order 212-555-0100 left",
        "root@192.0.2.1": "[EMAIL]",
        None: None,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, make_documents(expected_by_text))
    )
    redacted = redact(docs, find_personal_data(docs, detector))
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"), enumerate(expected_by_text.values())
    )


def test_empty_input_returns_empty_report_and_fails_training(spark, detector):
    assert build_pii_report(make_documents_df(spark, []), detector).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        train_detector(spark.createDataFrame([], LABELLED_SCHEMA))
