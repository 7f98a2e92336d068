"""Test secret detection and ownership-based classification. All credentials here are fake."""

import random
import re
from hashlib import sha256

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_documents,
    make_document,
    make_documents_df,
    make_documents,
    make_text,
    collect_records,
    with_conflicting_columns,
)
from tickflow.llm.corpus import read_table
from tickflow.llm.queries import secrets_by_document
from tickflow.llm.secret_scan import BASE_PATTERNS, find_secrets, scan_key
from tickflow.llm.spans import build_span_report

REFERENCE_RULES = {
    "assign": (
        r"""(?ia:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
BASE_COLUMNS = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]


def brute_force(row: dict, group: int = 1) -> tuple:
    spans = sorted(
        (match.start(group), rank, kind, match.end(group))
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES]
    return row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest()


def make_fake_secret(seed: str) -> str:
    return sha256(seed.encode()).hexdigest()[:32]


def test_sample_corpus_base_spans_match_brute_force(spark, sample_dir):
    rows = collect_records(read_table(spark, sample_dir, "documents"))
    expected = [brute_force(row, group=0) for row in rows]
    assert_same_rows(
        secrets_by_document(spark, sample_dir).select(BASE_COLUMNS), expected
    )


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{make_fake_secret("a")}"',
        "secret=short passwd:abcdef",
        None,
    ]
    make_documents_df(spark, make_documents(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = ["assign:2:43,hex:11:43", "assign:13:26", ""]
    assert_same_rows(
        secrets_by_document(spark, str(tmp_path)).select(
            "doc_id", "spans", "base_sha256"
        ),
        [
            (doc_id, spans, sha256(spans.encode()).hexdigest())
            for doc_id, spans in enumerate(expected_spans)
        ],
    )


def test_handles_random_fragments_long_texts_and_edge_cases(spark):
    fragments = ["token", "PassWd", "api_key", "AKIA", "Q7" * 4, "0a1b2c", *'=: "😀\n']
    rng = random.Random(5)
    texts = [
        "".join(rng.choices([*fragments, make_fake_secret("a")], k=60))
        for _ in range(300)
    ]
    texts += [f"{make_text('long', 200_000)} secret='{make_fake_secret('b')}'"]
    texts += ["f" * 500_000, "token=abcdef " * 9000]
    rows = make_documents(texts) + make_edge_case_documents(
        f"apikey: {make_fake_secret('c')}"
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    report = build_span_report(
        docs, scan_key(), find_secrets(docs), list(BASE_PATTERNS), by_kind=False
    )
    assert_same_rows(report.select(BASE_COLUMNS), map(brute_force, rows))


def test_ownership_distinguishes_examples_from_live_secrets(spark, tiny_broadcasts):
    owners_by_text = {
        f"token={make_fake_secret('manual')}": ["a", "b", None],
        f"token={make_fake_secret('forked')}": ["a", "b"] * 5,
        f"token={make_fake_secret('own')}": ["a"] * 40,
        f"token={make_fake_secret('partners')}": ["a", "b"],
        "password=changeme1": ["a"],
        f"use glpat-{make_fake_secret('vendor').upper()} here": ["a"],
        f"use glpat-{make_fake_secret('tutorial').upper()} here": ["a", "b", "c"],
        "see db://admin:Zk3v9Qx7Lm@db.example": ["a"],
    }
    rows = [
        make_document(100 * case_index + copy_index, f"{text} {text}", source=owner)
        for case_index, (text, owners) in enumerate(owners_by_text.items())
        for copy_index, owner in enumerate(owners)
    ]
    secrets = find_secrets(make_documents_df(spark, rows))
    actual = secrets.filter("doc_id % 100 = 0 and start < 16 and kind != 'hex'")
    assert_same_rows(
        actual.select("doc_id", "kind", "n_owners", "n_repositories", "status"),
        [
            (0, "assign", 3, 3, "example"),
            (100, "assign", 2, 10, "example"),
            (200, "assign", 1, 40, "live"),
            (300, "assign", 2, 2, "live"),
            (400, "assign", 1, 1, "placeholder"),
            (500, "vendor", 1, 1, "live"),
            (700, "url", 1, 1, "live"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
